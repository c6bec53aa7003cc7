"""Licence notices in wordings that are no template."""

from __future__ import annotations

import pytest

from barflow.llm import licences

NOTICES = {
    "apache": ["This file is licensed under the Apache License 2.0", "Code: Apache-2.0, see the repository."],
    "mit": ["The code is released under the MIT license.", "Distributed under the terms of the MIT License"],
    "gpl": ["License: GPLv3", "You may use it under the GNU General Public License, version 2."],
    "creative_commons": ["Available under CC BY 4.0.", "The photos are licensed under a Creative Commons Attribution 4.0 licence."],
    None: ["Licensed under the ISC license.", "Licensed under the zlib license.", "Licensed under the EUPL license.",
           "Licensed under the European Union Public Licence 1.2", "She holds a driving licence.", "This work is licensed to the city.", ""],
}


def test_families_of_notices(spark):
    rows = [(i, text, family) for i, (family, text) in enumerate((f, t) for f, texts in NOTICES.items() for t in texts)]
    assert not {t for _, t, _ in rows} & {t for texts in licences.TEMPLATES.values() for t in texts}
    found = {r["doc_id"]: r["family"] for r in licences.find(spark.createDataFrame(rows, "doc_id long, text string, wanted string")).collect() if r["confirmed"]}
    assert found == {i: family for i, _, family in rows if family}


@pytest.mark.parametrize("text", ["Licensed under the ISC license.", "Licensed under the zlib license."])
def test_other_licences_are_unknown(spark, text):
    assert [r["family"] for r in licences.find(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()] == [licences.UNKNOWN]
