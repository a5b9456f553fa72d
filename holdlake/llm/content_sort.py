"""Exact deduplication by sorting documents on their content.

Splitters sampled from the data cut the key space into ranges, each range is
sorted on the whole normalised text (spilling to disk as needed), and equal
texts then lie next to each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdlake.llm.common import LOWER, UPPER, lower_ascii, materialize

OPENING_CHARS = 64
PARTS = 32


def text_digest(text: Column) -> Column:
    """The ``text_sha256`` that ``exact_copies`` gives for a text."""
    return F.sha2(lower_ascii(F.coalesce(text, F.lit(""))), 256)


def exact_copies(docs: DataFrame) -> DataFrame:
    """Which document stays for every document.

    Texts are equal when they are identical after lower-casing A-Z.  Of equal
    texts the row with the largest ``doc_id`` stays.  Returns ``doc_id``,
    ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input
    row; a null text counts as empty, and a repeated ``doc_id`` counts as
    often as it occurs.  A row without ``doc_id`` stays only if no equal text
    has one.

    Rows are range-partitioned by the opening of their text, its length and
    ``doc_id`` modulo ``PARTS``.  The last one splits a text that very many
    documents share into as many sorted runs; each run keeps its last
    document, and the runs of a text are then merged.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    keyed = rows.select(
        F.translate(F.substring("text", 1, OPENING_CHARS), UPPER, LOWER).alias("opening"),
        F.char_length("text").alias("chars"),
        F.pmod("doc_id", F.lit(PARTS)).alias("part"),
        "doc_id",
        "text",
    )
    ranged = keyed.repartitionByRange("opening", "chars", "part").withColumn("text", lower_ascii(F.col("text")))
    same = Window.partitionBy("opening", "chars", "part", "text")
    runs = materialize(
        ranged.select(
            "doc_id",
            F.sha2("text", 256).alias("text_sha256"),
            F.row_number().over(same.orderBy(F.desc("doc_id"))).alias("place"),
            F.count(F.lit(1)).over(same).alias("copies"),
        ),
        "content-sort",
    )
    groups = (
        runs.where("place = 1")
        .groupBy("text_sha256")
        .agg(F.max("doc_id").alias("keep_id"), F.sum("copies").alias("group_size"))
    )
    return runs.join(groups, "text_sha256").select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("place") == 1)).alias("kept"),
        "text_sha256",
    )


EXACT_COPIES_SQL = """
WITH normalised AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS norm
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(norm) AS text_sha256
FROM normalised
WINDOW same AS (PARTITION BY norm)
"""
