"""From raw documents to packed training sequences.

``STAGES`` lists the stages in order.  Each takes the documents that the one
before it kept and returns a table; all but the last return documents with the
same columns.  Stages drop or change documents as follows.

- toxicity: drops documents that score as toxic.
- exact_copies: of equal texts, one row with the largest id stays.
- near_copies: of each group of similar texts, one row with the smallest id stays.
- secrets: masks passwords, keys and random strings; drops nothing.
- packing: tokenises the rest and packs it into sequences.

Copies are told row by row, so a table loaded twice is packed once.  A row
without ``doc_id`` stays only if no copy of it has one.  Further columns of the
input are passed on as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdlake.llm import content_sort, packing, secrets, shingle_join, toxicity
from holdlake.llm.common import materialize, table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return toxicity.without_toxic(docs, toxicity.fit_lexicon(docs, table(spark, sf_dir, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    # Repeated rows share a key, and one of them is taken before the keys are compared.
    rows = docs.select(F.struct("*").alias("row"), _row_key(F.col("doc_id"), content_sort.text_digest(F.col("text"))).alias("key"))
    stays = content_sort.exact_copies(docs).where("kept").select(_row_key(F.col("doc_id"), F.col("text_sha256")).alias("key"))
    return rows.dropDuplicates(["key"]).join(stays, "key", "left_semi").select("row.*")


def _row_key(doc_id: Column, digest: Column) -> Column:
    """The digest, followed by the id if there is one."""
    return F.concat_ws("/", digest, doc_id.cast("string"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    # Rows are numbered in the order of their ids, so repeated and missing ids are compared like all others.
    ordered = docs.select(F.struct("*").alias("row")).orderBy(F.asc_nulls_last("row.doc_id"), F.xxhash64("row.text"))
    rows = materialize(ordered.withColumn("number", F.monotonically_increasing_id()), "numbered-rows")
    groups = shingle_join.near_copies(rows.select(F.col("number").alias("doc_id"), F.col("row.text").alias("text")))
    copies = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("number"))
    return rows.join(copies, "number", "left_anti").select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return secrets.without_secrets(docs, secrets.fit_random_strings(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack_documents(docs, packing.default_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each stage's result is written and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
