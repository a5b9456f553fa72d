"""What each day of landed lines holds, told by a digest, to find days that changed after they were loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTENTS_SCHEMA = "ingested_date date, lines long, digest string, loaded_at timestamp"


def content_columns() -> list[Column]:
    """Number and digest of a group's lines with their accounts.

    The digest sums two hashes of every line, so neither the order of lines nor
    the files they lie in change it, while a repeated line does.
    """
    total = lambda *columns: F.sum(F.xxhash64(*columns).cast("decimal(38,0)")).cast("string")
    return [
        F.count("*").alias("lines"),
        F.concat(total("account_id", "line"), F.lit("/"), total("line", "account_id")).alias("digest"),
    ]


def changed_contents(loaded: DataFrame, dated: DataFrame) -> DataFrame:
    """Days whose lines now differ from those last loaded.

    ``loaded`` is the log of loads; ``dated`` holds lines with ``folder_date``.
    A side that has no lines of a day counts 0.
    """
    before = loaded.groupBy("ingested_date").agg(F.max_by(F.struct("lines", "digest"), "loaded_at").alias("old"))
    now = dated.groupBy(F.col("folder_date").alias("ingested_date")).agg(*content_columns())
    both = before.join(now.select("ingested_date", F.struct("lines", "digest").alias("new")), "ingested_date", "full")
    count = lambda side: F.coalesce(F.col(f"{side}.lines"), F.lit(0))
    return both.where((count("old") + count("new") > 0) & ~F.col("old").eqNullSafe(F.col("new"))).select(
        "ingested_date", count("old").alias("lines_before"), count("new").alias("lines_after")
    )
