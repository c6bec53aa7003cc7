"""Finding licence notices in documents with a trained paragraph classifier.

A multinomial logistic regression over word n-grams names the licence family of
each line that mentions licensing at all. Lines below the family's probability
limit, set on lines kept from training, stay unknown, and so do lines without the
words that only this family's notices have: "ISC" in place of "MIT" leaves most of a
notice as it was. A comparison with the family's templates confirms each finding. All steps are built-in DataFrame
functions and Spark's own learning library.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.corpus import read_documents, text_or_empty

#: Customary notices by licence family.
TEMPLATES: dict[str, tuple[str, ...]] = {
    "apache": ("Licensed under the Apache License, Version 2.0.", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
               "Apache License Version 2.0, January 2004", "SPDX-License-Identifier: Apache-2.0", "Apache-2.0"),
    "mit": ("Released under the MIT License.", "Licensed under the MIT license.", "The MIT License (MIT)", "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    "gpl": ("This work is licensed under the GNU General Public License, version 3.", "GNU General Public License version 2 or later", "SPDX-License-Identifier: GPL-3.0-or-later", "GPLv2", "GPLv3", "GPL-2.0", "GPL-3.0",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    "bsd": ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", "Licensed under the 3-clause BSD license.",
            "BSD 2-Clause License", "SPDX-License-Identifier: BSD-3-Clause"),
    "mpl": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Licensed under the Mozilla Public License 2.0", "SPDX-License-Identifier: MPL-2.0", "MPL-2.0"),
    "creative_commons": ("Licensed under CC BY-NC 4.0.", "Licensed under CC BY 4.0.", "Licensed under CC BY-SA 4.0.",
                         "This work is licensed under a Creative Commons Attribution 4.0 International License.", "SPDX-License-Identifier: CC-BY-4.0", "CC BY 4.0"),
}
#: Sentences on rights and terms that grant no known licence.
OTHERS = ("All rights reserved.", "Copyright by the authors.", "You need a driving license to rent a car.", "The agency issued a new license for the station.", "Read the terms of use and the privacy policy.",
          "The public may use the free software room of the library.", "Version 2.0 of the document was released in January.", "This work is about modern art.", "Permission was granted by the city.",
          "Please do not redistribute.", "The license agreement ended last year.", "Common creatures of the forest are not rare.", "Source and binary stars in the sky.", "A general public meeting was held under the bridge.")
UNKNOWN = "unknown"
MARKS = r"(?i)licen[cs]|spdx|creative commons|redistribut|permission is hereby|free software|public license|\bl?gpl|\bcc[- ]by|\b(apache|mpl|bsd)[- ]\d"
FEATURES = 1 << 12
#: Shares of a template's words, and of those that only its family's templates have, that a line must hold.
LEAST_OVERLAP = LEAST_OWN = 0.5
#: Share of a held-back unknown line's highest scores that a finding must exceed.
MARGIN = 0.05


def _tokens(text: Column | str) -> Column:
    return F.filter(F.split(F.lower(text), "[^\\p{L}\\p{N}]+"), lambda w: w != "")


def _likeness(name: str) -> Column:
    """How much a line's ``words`` have of the family's nearest template, among those whose own words it holds."""
    of = lambda texts: [F.array_distinct(_tokens(F.lit(t))) for t in texts]
    others = F.array_union(F.flatten(F.array(*of(t for other, texts in TEMPLATES.items() if other != name for t in texts))), F.flatten(F.array(*of(OTHERS))))
    share = lambda words: F.try_divide(F.size(F.array_intersect("words", words)), F.size(words))
    return F.greatest(F.lit(0.0), *[F.when(share(F.array_except(t, others)) >= LEAST_OWN, share(t)) for t in of(TEMPLATES[name])])


def _examples(spark: SparkSession) -> DataFrame:
    """Templates, whole and without their first or last words, with their family; every fourth of no family is held back."""
    rows = [(name, t) for name, texts in TEMPLATES.items() for t in texts] + [(UNKNOWN, t) for t in OTHERS]
    whole = spark.createDataFrame(rows, "family string, line string").withColumn("words", _tokens("line"))
    cuts = F.explode(F.expr("flatten(transform(sequence(0, greatest(0, least(3, size(words) - 2))), a -> transform(sequence(0, greatest(0, least(3, size(words) - 2 - a))), b -> slice(words, a + 1, size(words) - a - b))))"))
    return whole.select("family", cuts.alias("words")).withColumn("held_back", (F.col("family") == UNKNOWN) & (F.pmod(F.xxhash64("words"), F.lit(4)) == 0))


def train(spark: SparkSession) -> tuple[PipelineModel, list[str], float]:
    """The classifier, its families by class number and the probability that a finding needs."""
    families = [*TEMPLATES, UNKNOWN]
    number = F.array_position(F.array(*map(F.lit, families)), F.col("family")).cast("double") - 1
    rows = _examples(spark).withColumn("label", number).coalesce(1)  # some hundred lines, read again in each step
    pipeline = Pipeline(stages=[
        NGram(n=2, inputCol="words", outputCol="pairs"),
        SQLTransformer(statement="SELECT *, concat(words, pairs) AS grams FROM __THIS__"),
        HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features"),
        LogisticRegression(regParam=0.002, maxIter=25, family="multinomial")])
    model = pipeline.fit(rows.filter("not held_back"))
    tested = model.transform(rows.filter("held_back"))
    known = F.array_max(F.slice(vector_to_array("probability"), 1, len(TEMPLATES)))
    highest = tested.agg(F.max(known)).first()[0] or 0.0
    return model, families, min(0.9, max(0.5, highest + MARGIN))


def find(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per line that mentions licensing: ``key, line_no, line, family, probability, overlap, confirmed``.

    A null text has no lines. Rows with an equal or null key keep their own lines.
    """
    model, families, limit = train(df.sparkSession)
    lines = df.select(F.col(key), F.posexplode(F.split(text_or_empty(text), "\n")).alias("line_no", "line"))
    named = lines.filter(F.col("line").rlike(MARKS)).withColumn("words", _tokens("line"))
    scored = model.transform(named).withColumn("p", vector_to_array("probability"))
    best = F.col("prediction").cast("int")
    family = F.when(F.get("p", best) >= limit, F.get(F.array(*map(F.lit, families)), best)).otherwise(UNKNOWN)
    found = scored.select(key, "line_no", "line", "words", family.alias("family"), F.get("p", best).alias("probability"))
    shared = reduce(lambda rest, name: F.when(F.col("family") == name, _likeness(name)).otherwise(rest), TEMPLATES, F.lit(0.0))
    compared = found.withColumn("overlap", shared).withColumn("family", F.when(F.col("overlap") > 0, F.col("family")).otherwise(UNKNOWN))
    return compared.drop("words").withColumn("confirmed", F.col("overlap") >= LEAST_OVERLAP)


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the confirmed licence families and every line that was looked at."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    notice = F.struct("line_no", "line", "family", "probability", "overlap", "confirmed")
    found = find(docs).groupBy("doc_id").agg(F.sort_array(F.collect_set(F.when(F.col("confirmed"), F.col("family")))).alias("families"),
                                            F.sort_array(F.collect_list(notice)).alias("notices"))
    return docs.select("doc_id").join(found, "doc_id", "left").withColumn("families", F.coalesce("families", F.array().cast("array<string>")))
