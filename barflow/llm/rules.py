"""Quality rules as a ledger: every rule is evaluated once, policies are applied later.

``measure`` adds the measurements, ``ledger`` the set of failed rules as bits of
one number. A policy is a mask over those bits, so another version of it, or the
effect of leaving one rule out, needs no second pass over the texts. All of it
is built-in SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.corpus import read_documents, text_or_empty, words_of

WORD_CHARACTER = "[^\\x20\\x09-\\x0D]"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")

#: Rule name -> condition that a text fails by. A rule's bit is its position; append only.
RULES: dict[str, Callable[[], Column]] = {
    "few_words": lambda: F.col("n_words") < 10,
    "repeated_phrases": lambda: 100 * F.col("n_repeat_words") > 20 * F.col("n_words"),
    "symbols": lambda: 100 * F.col("n_symbols") > 6 * F.col("word_chars"),
    "repeated_lines": lambda: 100 * F.col("n_dup_lines") > 50 * F.col("n_lines"),
    "capitals": lambda: 100 * F.col("n_capitals") > 40 * F.col("word_chars"),
}
#: Policy version -> rules that reject a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_phrases"),
    "v1": ("few_words", "repeated_phrases", "symbols", "repeated_lines", "capitals"),
}


def _covered(sorted_windows: str) -> Column:
    """Words inside windows found more than once. The windows come as (hash, start), sorted."""
    rows = F.col(sorted_windows)
    same = lambda x, at: F.coalesce(x["hash"] == F.get(rows, at)["hash"], F.lit(False))
    starts = F.sort_array(F.transform(F.filter(rows, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["start"]))
    zero = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    step = lambda a, s: F.struct((a["words"] + WINDOW - F.greatest(a["end"] - s, F.lit(0))).alias("words"), (s + WINDOW).alias("end"))
    return F.aggregate(starts, zero, step, lambda a: a["words"])


def measure(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements of each whole text; a null text counts as empty.

    Columns that already carry a measurement's name are replaced; others pass through.
    """
    keep = [c for c in df.drop(*MEASURES).columns]
    start = df.drop(*MEASURES).select("*", text_or_empty(text).alias("_text"))
    split = start.select(
        *keep,
        words_of(F.col("_text")).alias("_words"),
        F.filter(F.split("_text", "\n"), lambda x: x.rlike(WORD_CHARACTER)).alias("_lines"),
        F.regexp_count("_text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count("_text", F.lit("[A-Z]")).cast("long").alias("n_capitals"))
    word = lambda i: F.get(F.col("_words"), i)
    windows = F.transform(F.sequence(F.lit(0), F.size("_words") - WINDOW),
                          lambda i: F.xxhash64(*(word(i + k) for k in range(WINDOW))))
    hashed = split.select(
        *keep, "n_symbols", "n_capitals",
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.size("_words").cast("long").alias("n_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("_words") > WINDOW, windows).alias("_windows"))
    # Only texts with a repeated window, a small part, pay for the sort.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))
    found = hashed.select(*[c for c in hashed.columns if c != "_windows"], F.when(repeats, placed).alias("_placed"))
    return found.select(*keep, *MEASURES[:4], F.coalesce(_covered("_placed"), F.lit(0)).cast("long").alias("n_repeat_words"), *MEASURES[5:])


def ledger(df: DataFrame, text: str = "text") -> DataFrame:
    """Measurements, and the failed rules as bits of ``failed_rules``."""
    bits = [F.when(rule(), F.lit(1 << i)).otherwise(0) for i, rule in enumerate(RULES.values())]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return measure(df, text).withColumn("failed_rules", total.cast("long"))


def policy_mask(rules: tuple[str, ...]) -> int:
    return sum(1 << [*RULES].index(r) for r in rules)


def passes(rules: tuple[str, ...]) -> Column:
    """Whether a ledger row fails none of the given rules."""
    return F.col("failed_rules").bitwiseAND(policy_mask(rules)) == 0


def ablation(entries: DataFrame, rules: tuple[str, ...] = POLICIES["v1"]) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that it alone rejects."""
    mask = policy_mask(rules)
    patterns = entries.groupBy(F.col("failed_rules").bitwiseAND(mask).alias("bits")).count()
    names = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(policy_mask((r,))).alias("bit")) for r in rules)))
    each = patterns.select("bits", "count", names.alias("r")).select("bits", "count", "r.*")
    counted = lambda found: F.coalesce(F.sum(F.when(found, F.col("count"))), F.lit(0)).cast("long")
    return each.groupBy("rule").agg(counted(F.col("bits").bitwiseAND(F.col("bit")) != 0).alias("failed"),
                                    counted(F.col("bits") == F.col("bit")).alias("rejected_alone"))


def document_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its measurements, the failed rules and whether the current policy keeps it."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    return ledger(docs).select("doc_id", *MEASURES[:5], (~passes(POLICIES["base"])).alias("base_failed"),
                               passes(POLICIES["v1"]).alias("kept"), "failed_rules", "n_lines", "n_capitals")
