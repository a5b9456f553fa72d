"""Mixing sources of documents to target weights by systematic sampling.

Every document of a source is expected to be taken equally often.  The expected
copies are summed up along the source, beginning at one random offset, and a
document is taken once for each whole number that its share of the sum passes.
Documents are lined up by size, so the words that a source gives miss its target
by no more than about one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdlake.llm.common import group_key, numbered, sorted_runs, with_places

OFFSET_STEPS = 1 << 20


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cyclic_weights(docs: DataFrame, weights: list[int]) -> DataFrame:
    """``source`` and ``weight``: the sources in code point order, null last, weigh as listed, over and over."""
    sources = docs.select("source").distinct().select("source", F.lit("").alias("all"), F.col("source").isNull().alias("last"))
    placed = numbered(sources, "all", ["last", "source"])
    listed = F.array(*(F.lit(weight) for weight in weights))
    return placed.select("source", F.get(listed, F.pmod("place", F.lit(len(weights))).cast("int")).alias("weight"))


def share_out(sources: DataFrame, total: float, most: float) -> DataFrame:
    """Adds ``target``: ``total`` shared out by ``weight``, but at most ``most`` times ``source_size`` for each source.

    What a source can't take is shared out anew among the others, until none
    has more than it can take.
    """
    limit, each, before = most * F.col("source_size"), 0.0, None
    while True:
        full = F.col("weight") * F.lit(each) >= limit
        row = sources.agg(
            F.count(F.when(full, 1)).alias("n"), F.sum(F.when(full, limit)).alias("taken"), F.sum(F.when(~full, F.col("weight"))).alias("weights")
        ).first()
        if row["n"] == before or not row["weights"]:
            break
        before, each = row["n"], (total - (row["taken"] or 0.0)) / float(row["weights"])
    return sources.withColumn("target", F.when(full, limit).otherwise(F.col("weight") * F.lit(each)))


def plan_mix(docs: DataFrame, weights: DataFrame, share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has ``doc_id``, ``source`` and ``size``, ``weights`` a ``weight``
    for each ``source``.  All sources together are to give ``share`` times the
    size of the table, and none more than ``most`` times its own.  Returns
    ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``
    for every row.  The same rows and ``seed`` give the same copies.

    Null is a source of its own, and a null size counts as 0.  Sources without
    a weight, or without any size, have a target of 0 and give nothing.  Repeated
    rows are taken one by one.  An empty table has no rows.
    """
    sized = docs.select(group_key(F.col("source")).alias("key"), F.coalesce("size", F.lit(0)).cast("long").alias("size"), "doc_id", "source")
    laid, runs = sorted_runs(sized, "key", ["size", "doc_id"])
    weighed = weights.select(group_key(F.col("source")).alias("key"), "weight")
    sources = laid.groupBy("key").agg(F.sum("size").alias("source_size")).join(weighed, "key", "left").fillna(0, ["weight"])
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    targets = share_out(sources, share * total, most)

    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.lit(seed), "key"), F.lit(OFFSET_STEPS)) / OFFSET_STEPS
    passed = lambda place: F.floor(place * rate + offset)
    copies = passed(F.col("place") + 1) - passed(F.col("place"))
    placed = with_places(laid, runs.join(targets, "key"), "key")
    return placed.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"))


def take_copies(plan: DataFrame) -> DataFrame:
    """The rows of the mix, one for each copy, numbered from 1."""
    return plan.where("copies > 0").select("*", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
