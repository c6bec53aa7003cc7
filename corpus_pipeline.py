"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept, and returns documents
with the same columns; the last returns the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm import near_copies, packing, passages, quality_model, rules
from barflow.llm.corpus import filter_computed, numbered, read_documents, stored


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    model = quality_model.train(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return filter_computed(quality_model.score(docs, model, out="_score"), F.col("_score") >= 0.5).drop("_score")


def rule_abiding(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail a rule of the current policy."""
    return filter_computed(rules.ledger(docs), rules.passes(rules.POLICIES["v1"])).select(*docs.columns)


def told_apart(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents, and a column that differs for all their rows and rises with the id.

    That is the id itself, unless some rows share an id or have none; then all rows
    are put in order and numbered.
    """
    if docs.groupBy("doc_id").count().filter("count > 1 or doc_id is null").isEmpty():
        return docs, "doc_id"
    return stored(numbered(docs, out="_row"), "numbered"), "_row"


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies, one row even if its id occurs twice or is null."""
    rows, key = told_apart(docs)
    kept = near_copies.group(rows, key=key).filter("kept").select(key)
    return rows.join(kept, key, "left_semi").select(*docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents with nothing left go.

    A character that loses some of its bytes goes as a whole. Rows count one by
    one, as different texts may share an id or have none.
    """
    rows, key = told_apart(docs)
    text = F.try_validate_utf8(F.col("kept_bytes").cast("string"))
    cleaned = F.coalesce(text, F.regexp_replace(F.make_valid_utf8(F.col("kept_bytes").cast("string")), "�", ""))
    cut = passages.remove_repeats(rows, key=key).withColumn("text", cleaned).withColumn("n_chars", F.char_length("text").cast("long"))
    return filter_computed(cut, F.col("text") != "").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the remaining documents in training sequences."""
    return packing.pack_texts(docs)


STAGES = [
    ("quality model", good_quality),
    ("quality rules", rule_abiding),
    ("near copies", one_of_each),
    ("repeated passages", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table, writing each stage's result before the next reads it."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
