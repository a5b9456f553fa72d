"""Hard negatives for training embeddings: rows of other labels that score nearly as high as true matches.

Scores are exact integers.  The components are turned into residues of several
small primes; products of residue matrices stay below 2 ** 24, where float32
is exact, and the Chinese remainder theorem gives back the score.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdlake.llm.common import materialize

STEPS_PER_UNIT = 256
PRIMES = (251, 241, 239, 233, 229, 227, 223, 211, 199)
# So many products of two residues of at most 125 add up to less than 2 ** 24.
EXACT_PRODUCTS = 2**24 // 125**2
# Scores of vectors whose squared length stays below this fit into a long.
MAX_SQUARE = 2.0**62
# Vector components on each side of one task's comparison, and rows at a time within it.
CELL_COMPONENTS = 1 << 21
TILE_QUERIES, TILE_ROWS = 512, 2048
NONE = np.iinfo(np.int64).min


def primes_for(largest: float) -> tuple[int, ...]:
    """As few primes as can tell apart all scores from ``-largest`` to ``largest``."""
    count, product = 1, PRIMES[0]
    while product <= 2 * largest + 1:
        product *= PRIMES[count]
        count += 1
    return PRIMES[:count]


def _centred(x: np.ndarray, prime: int) -> np.ndarray:
    x = x % prime
    return np.where(x > prime // 2, x - prime, x)


def residues(vectors: np.ndarray, primes: tuple[int, ...]) -> list[np.ndarray]:
    return [_centred(vectors, prime).astype(np.float32) for prime in primes]


def exact_scores(a: list[np.ndarray], b: list[np.ndarray], primes: tuple[int, ...]) -> np.ndarray:
    """Inner products of all rows of ``a`` and ``b``, both given as residues."""
    total, scale = np.zeros((len(a[0]), len(b[0])), dtype=np.int64), 1
    for x, y, prime in zip(a, b, primes, strict=True):
        product = np.zeros_like(total)
        for at in range(0, x.shape[1], EXACT_PRODUCTS):
            product += (x[:, at : at + EXACT_PRODUCTS] @ y[:, at : at + EXACT_PRODUCTS].T).astype(np.int64)
        digit = _centred((product - total) % prime * pow(scale, -1, prime), prime)
        total += digit * scale
        scale *= prime
    return total


class Best:
    """The ``k`` highest scores of each query so far; of equal ones, those with the smallest ids."""

    def __init__(self, queries: int, k: int) -> None:
        self.k = k
        self.query = self.score = self.id = np.zeros(0, dtype=np.int64)
        self.least = np.full(queries, NONE)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """``scores`` has a row for each query and is ``NONE`` where an id doesn't count; ids must come in ascending order."""
        better = scores > self.least[:, None]
        if scores.shape[1] > self.k and np.count_nonzero(better) > 4 * self.k * len(scores):
            better &= scores >= np.partition(scores, -self.k, axis=1)[:, -self.k, None]
        query, at = np.nonzero(better)
        query, score, found = (np.concatenate(x) for x in ((self.query, query), (self.score, scores[query, at]), (self.id, ids[at])))
        order = np.lexsort((found, -score, query))
        query, score, found = query[order], score[order], found[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        keep = place < self.k
        self.query, self.score, self.id = query[keep], score[keep], found[keep]
        last = place == self.k - 1
        self.least[query[last]] = score[last]


def _matrix(rows: pa.Table) -> np.ndarray:
    numbers = rows["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return np.floor(STEPS_PER_UNIT * numbers.astype(np.float64)).astype(np.int64).reshape(len(rows), -1)


def _search(queries: DataFrame, rows: DataFrame, keys: list[str], same_label: bool, k: int, primes: tuple[int, ...]) -> DataFrame:
    """The ``k`` best rows for every query between its ``low`` and ``high`` score.

    Only rows that agree in ``keys`` are compared.  Both sides are dealt out
    over a grid whose cells hold a bounded number of components, however many
    rows share a key.
    """
    parallel = F.lit(rows.sparkSession.sparkContext.defaultParallelism).cast("double")
    per_cell = F.greatest(F.lit(1.0), F.floor(CELL_COMPONENTS / F.greatest("length", F.lit(1))))
    counts = rows.groupBy(*keys).agg(F.count("*").alias("n_rows")).join(queries.groupBy(*keys).agg(F.count("*").alias("n_queries")), keys)
    grid = counts.select(
        *keys,
        F.ceil(F.greatest(F.col("n_rows") / per_cell, F.least(parallel, F.col("n_rows") / TILE_ROWS))).alias("across"),
        F.ceil(F.col("n_queries") / per_cell).alias("down"),
    )
    part = lambda name, of: F.pmod(F.xxhash64(name), F.col(of)).alias(of[0])
    every = lambda of: F.explode(F.sequence(F.lit(0).cast("long"), F.col(of) - 1)).alias(of[0])
    # New aliases tell the columns of the anchors from those of the rows that they come from.
    left = queries.join(grid, keys).select(*(F.col(name).alias(name) for name in queries.columns), part("anchor_id", "down"), every("across"))
    right = rows.join(grid, keys).select(*rows.columns, part("vec_id", "across"), every("down"))

    def compare(asked: pa.Table, given: pa.Table) -> pa.Table:
        given = given.sort_by("vec_id")
        ids, labels, vectors = given["vec_id"].to_numpy(), given["label"].to_numpy(), residues(_matrix(given), primes)
        asked = asked.sort_by("anchor_id")
        out = []
        for start in range(0, len(asked), TILE_QUERIES):
            part = asked.slice(start, TILE_QUERIES)
            anchors, label, low, high = (part[name].to_numpy()[:, None] for name in ("anchor_id", "label", "low", "high"))
            # An anchor with several score windows is multiplied once.
            _, first, which = np.unique(anchors, return_index=True, return_inverse=True)
            own, best = residues(_matrix(part.take(first)), primes), Best(len(part), k)
            for at in range(0, len(ids), TILE_ROWS):
                tile = slice(at, at + TILE_ROWS)
                scores = exact_scores(own, [x[tile] for x in vectors], primes)[which.ravel()]
                counts = (scores >= low) & (scores <= high) & ((label == labels[tile]) == same_label) & (anchors != ids[tile])
                best.add(np.where(counts, scores, NONE), ids[tile])
            chosen = part.select(["anchor_id", "positive_id", "positive_score"]).take(best.query)
            out.append(chosen.append_column("vec_id", pa.array(best.id)).append_column("score", pa.array(best.score)))
        return pa.concat_tables(out)

    grouped = [side.groupBy(*keys, "a", "d") for side in (left, right)]
    schema = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"
    found = grouped[0].cogroup(grouped[1]).applyInArrow(compare, schema)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: Decimal = Decimal("0.3"), high: Decimal = Decimal("0.9")
) -> DataFrame:
    """For each anchor and each of its positives, the highest-scoring rows of other labels within a window.

    ``embeddings`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor``
    chooses the anchors by these columns.  A score is the inner product of two
    vectors whose components are rounded down to steps of 1/256.  Higher scores
    come first, and of equal ones the smaller ``vec_id``.  An anchor's positives
    are its best rows of the same label; a negative's score lies between
    ``low`` and ``high`` times the positive's.

    Rows take no part if the id, the label, the vector or any component is null
    or not finite, or if their scores could exceed a long.  Vectors are compared
    with those of their own length.  Rows that share an id count as one, the
    smallest by label and vector.  An empty table gives no rows.
    """
    given = embeddings.select("vec_id", F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector"), is_anchor.alias("anchor"))
    given = given.where("vec_id IS NOT NULL AND label IS NOT NULL").where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + F.pow(F.floor(x.cast("double") * STEPS_PER_UNIT).cast("double"), F.lit(2.0)))
    given = given.withColumn("square", square).where(F.col("square") < MAX_SQUARE)
    one = F.min(F.struct("label", "vector", "square", "anchor")).alias("one")
    rows = given.groupBy("vec_id").agg(one).select("vec_id", "one.*", F.size("one.vector").alias("length"))
    rows = materialize(rows, "vectors")
    primes = primes_for(rows.agg(F.max("square")).first()[0] or 0.0)

    anchors = rows.where("anchor").select(F.col("vec_id").alias("anchor_id"), "label", "length", "vector")
    rows = rows.select("vec_id", "label", "length", "vector")
    whole = lambda value: F.lit(value).cast("long")
    open_windows = anchors.select(
        "*", whole(-1).alias("positive_id"), whole(0).alias("positive_score"), whole(int(NONE) + 1).alias("low"), whole(np.iinfo(np.int64).max).alias("high")
    )
    matches = _search(open_windows, rows, ["length", "label"], True, positives, primes)
    matches = materialize(matches.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    windows = anchors.join(matches, "anchor_id").select(
        "*", F.ceil(F.col("positive_score") * F.lit(low)).alias("low"), F.floor(F.col("positive_score") * F.lit(high)).alias("high")
    )
    found = _search(windows, rows, ["length"], False, negatives, primes)
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
