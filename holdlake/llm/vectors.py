"""Near-duplicate embeddings by product quantisation.

Vectors are sorted into inverted lists by their nearest coarse centroid, and
their residuals are stored as one short code for each subspace.  Every vector
then searches its own list and those whose border is close.  Distances come
from lookup tables over the codes; what may reach the threshold is checked with
the exact cosine.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdlake.llm.common import map_batches, materialize
from holdlake.llm.components import connected_components

MIN_COSINE = 0.95
SAMPLE_ROWS = 20_000
# Lists grow in number with the table, so that each keeps about this many vectors.  Above so many lists, each is divided once more.
LIST_SIZE, LEVEL_LISTS = 200, 2_000
SUBSPACES, CODES = 8, 64
# A list is searched if its border is closer than this share of the largest distance between linked vectors.
PROBE_MARGIN = 0.35
BLOCK_ROWS, CHECKED_PAIRS = 1024, 1 << 16


@dataclass
class Quantiser:
    """A vector's list is the nearest centroid of the first level, then the one nearest to what that leaves over, and so on."""

    levels: list[np.ndarray]
    codebooks: list[np.ndarray]  # for each subspace, centroids of the residuals

    @property
    def bounds(self) -> list[tuple[int, int]]:
        ends = np.cumsum([book.shape[1] for book in self.codebooks]).tolist()
        return list(zip([0, *ends[:-1]], ends, strict=True))

    @cached_property
    def between(self) -> list[np.ndarray]:
        """Distances between the centroids of each level."""
        return [np.sqrt(_distances(level, level)) for level in self.levels]

    def centre(self, number: int) -> np.ndarray:
        """The sum of the centroids that lead to a list."""
        total = np.zeros(self.levels[0].shape[1])
        for level in reversed(self.levels):
            number, at = divmod(number, len(level))
            total += level[at]
        return total

    def lists_near(self, x: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Lists of which ``x`` is closer than ``reach`` to the border: row of ``x``, list, residual, and whether it is the row's own list."""
        row, number, rest, own = np.arange(len(x)), np.zeros(len(x), dtype=np.int64), x, np.ones(len(x), dtype=bool)
        for level, between in zip(self.levels, self.between, strict=True):
            squared, every = _distances(rest, level), np.arange(len(rest))
            nearest = squared.argmin(1)
            near = (squared - squared[every, nearest][:, None]) / np.maximum(2 * between[nearest], 1e-12) <= reach
            near[every, nearest] = True
            at, chosen = np.nonzero(near)
            row, number, rest, own = row[at], number[at] * len(level) + chosen, rest[at] - level[chosen], own[at] & (chosen == nearest[at])
        return row, number, rest, own


def _distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of all rows to all centroids."""
    return np.maximum((x**2).sum(1)[:, None] - 2 * x @ centroids.T + (centroids**2).sum(1), 0)


def _k_means(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    random = np.random.default_rng(5)
    centroids = x[random.choice(len(x), min(k, len(x)), replace=False)].copy()
    for _ in range(rounds):
        nearest = _distances(x, centroids).argmin(1)
        order = np.argsort(nearest, kind="stable")
        present, first = np.unique(nearest[order], return_index=True)
        centroids[present] = np.add.reduceat(x[order], first) / np.diff([*first, len(x)])[:, None]
    return centroids


def fit_quantiser(sample: np.ndarray, n_lists: int) -> Quantiser:
    n_levels = 1
    while LEVEL_LISTS**n_levels < n_lists:
        n_levels += 1
    levels, rest = [], sample
    for _ in range(n_levels):
        levels.append(_k_means(rest, math.ceil(n_lists ** (1 / n_levels))))
        rest = rest - levels[-1][_distances(rest, levels[-1]).argmin(1)]
    return Quantiser(levels, [_k_means(part, CODES) for part in np.array_split(rest, min(SUBSPACES, sample.shape[1]), axis=1)])


def fit_quantisers(distinct: DataFrame) -> dict[int, Quantiser]:
    """A quantiser for each length of vectors that fills more than one list, fitted on about ``SAMPLE_ROWS`` of them at most.

    Vectors of one model share a length, so there are few.
    """
    lengths = distinct.groupBy(F.size("vector").alias("length")).count().where(F.col("count") > LIST_SIZE).collect()
    quantisers = {}
    for length, count in lengths:
        chosen = F.pmod(F.xxhash64("id"), F.lit(1 << 62)) < int(min(1.0, SAMPLE_ROWS / count) * (1 << 62))
        sample = distinct.where(F.size("vector") == length).where(chosen).select("id", "vector").collect()
        if sample:
            quantisers[length] = fit_quantiser(_unit([row["vector"] for row in sorted(sample)]), count // LIST_SIZE)
    return quantisers


def _one_list(length: int) -> Quantiser:
    return fit_quantiser(np.zeros((1, length)), 1)


def _unit(vectors: list | np.ndarray) -> np.ndarray:
    x = np.array(vectors, dtype=np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _entries(distinct: DataFrame, quantisers: Broadcast[dict[int, Quantiser]], min_cosine: float, kind: str) -> DataFrame:
    """Each vector as a member of its own list and as a query of all lists that it searches."""
    reach = PROBE_MARGIN * math.sqrt(2 - 2 * min_cosine)

    def start():
        def batch(columns: dict[str, list]) -> dict[str, list]:
            names = ("length", "list", "query", "id", "copies", "vector", "codes", "error")
            out = {name: [] for name in names}
            lengths = np.array([len(vector) for vector in columns["vector"]])
            for length in np.unique(lengths).tolist():
                quantiser = quantisers.value.get(length) or _one_list(length)
                places = np.flatnonzero(lengths == length)
                for at in range(0, len(places), 1024):
                    part = places[at : at + 1024]
                    given = np.array([columns["vector"][i] for i in part], dtype=kind)
                    row, number, residual, own = quantiser.lists_near(_unit(given), reach)
                    coded, codes = np.zeros_like(residual[own]), []
                    for (low, high), book in zip(quantiser.bounds, quantiser.codebooks, strict=True):
                        code = _distances(residual[own, low:high], book).argmin(1)
                        codes.append(code)
                        coded[:, low:high] = book[code]
                    errors = np.linalg.norm(residual[own] - coded, axis=1).tolist()
                    codes = np.stack(codes, axis=1).astype(np.uint8)
                    one = [(columns["id"][i], columns["copies"][i], vector.tobytes()) for i, vector in zip(part, given, strict=True)]
                    rows = [(length, n, True, *one[i], None, None) for i, n in zip(row.tolist(), number.tolist(), strict=True)]
                    rows += [(length, n, False, *one[i], codes[i].tobytes(), errors[i]) for i, n in enumerate(number[own].tolist())]
                    for name, values in zip(names, zip(*rows, strict=True), strict=True):
                        out[name] += values
            return out

        return batch

    schema = "length int, list long, query boolean, id long, copies long, vector binary, codes binary, error double"
    return map_batches(distinct, schema, start)


def _search(blocks: DataFrame, quantisers: Broadcast[dict[int, Quantiser]], min_cosine: float, kind: str) -> DataFrame:
    """For blocks of queries and members of one list: the links of each query, and ties that join what is linked."""
    farthest = math.sqrt(2 - 2 * min_cosine)

    def start():
        def linked(near: np.ndarray, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            a, b = np.nonzero(near)
            parts = [slice(at, at + CHECKED_PAIRS) for at in range(0, len(a), CHECKED_PAIRS)]
            sure = np.concatenate([np.zeros(0, dtype=bool), *(np.einsum("ij,ij->i", x[a[part]], y[b[part]]) >= min_cosine for part in parts)])
            return a[sure], b[sure]

        def batch(columns: dict[str, list]) -> dict[str, list]:
            out = {"id": [], "found": [], "tie": []}
            for length, number, queries, members in zip(*(columns[name] for name in ("length", "list", "queries", "members")), strict=True):
                quantiser = quantisers.value.get(length) or _one_list(length)
                x, y = (_unit(np.frombuffer(b"".join(e["vector"] for e in side), dtype=kind).reshape(len(side), -1)) for side in (queries, members))
                codes = np.frombuffer(b"".join(m["codes"] for m in members), dtype=np.uint8).reshape(len(members), -1)
                residual = x - quantiser.centre(number)
                squared = np.zeros((len(x), len(y)))
                for i, ((low, high), book) in enumerate(zip(quantiser.bounds, quantiser.codebooks, strict=True)):
                    squared += _distances(residual[:, low:high], book)[:, codes[:, i]]
                ids, others = np.array([q["id"] for q in queries]), np.array([m["id"] for m in members])
                # A coded vector lies within its coding error of the true one, so no link is lost here.
                near = np.sqrt(squared) <= farthest + np.array([m["error"] for m in members]) + 1e-9
                a, b = linked(near & (ids[:, None] != others), x, y)
                if not len(a):
                    continue
                found = np.bincount(a, weights=np.array([m["copies"] for m in members])[b], minlength=len(x)).astype(np.int64)
                # The smallest id of each group within the blocks stands for the group.
                left, right, before = ids.copy(), others.copy(), -1
                while before != (before := int(left.sum() + right.sum())):
                    np.minimum.at(left, a, right[b])
                    np.minimum.at(right, b, left[a])
                asked, given = np.unique(a), np.unique(b)
                out["id"] += [*ids[asked].tolist(), *others[given].tolist()]
                out["found"] += [*found[asked].tolist(), *[0] * len(given)]
                out["tie"] += [*left[asked].tolist(), *right[given].tolist()]
            return out

        return batch

    return map_batches(blocks, "id long, found long, tie long", start)


def near_vectors(embeddings: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every vector.

    Vectors link when they have the same length and their cosine is at least
    ``min_cosine``.  ``component_id`` is the smallest ``vec_id`` reachable over
    links, and that vector is kept.  Null and zero vectors and those with null
    or non-finite components link with nothing.  Equal vectors are searched
    once, as one.  The quantisers are fitted on samples; all vectors are indexed
    and searched.
    """
    spark = embeddings.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = embeddings.select("vec_id", F.when(finite, F.col("embedding")).alias("embedding"))
    usable = rows.where("embedding IS NOT NULL")
    distinct = materialize(
        usable.groupBy(F.col("embedding").alias("vector")).agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "distinct-vectors"
    )
    quantisers = spark.sparkContext.broadcast(fit_quantisers(distinct))

    # Vectors travel as they are stored; all arithmetic is in double precision.
    kind = "float32" if rows.schema["embedding"].dataType.elementType.typeName() == "float" else "float64"
    entries = materialize(_entries(distinct.select("id", "copies", "vector"), quantisers, min_cosine, kind), "inverted-lists")
    blocks = lambda query: F.ceil(F.count_if(F.col("query") == query) / BLOCK_ROWS)
    sizes = entries.groupBy("length", "list").agg(blocks(True).alias("query_blocks"), blocks(False).alias("member_blocks"))
    packed = (
        entries.join(sizes.where("member_blocks > 0"), ["length", "list"])
        .withColumn("block", F.pmod(F.xxhash64("id"), F.when(F.col("query"), F.col("query_blocks")).otherwise(F.col("member_blocks"))))
        .groupBy("length", "list", "query", "block", "member_blocks")
        .agg(F.collect_list(F.struct("id", "copies", "vector", "codes", "error")).alias("rows"))
    )
    packed = materialize(packed, "blocks")
    # Small lists take long to compare, so their tasks are not merged by size.
    dealt = lambda side: side.repartition(spark.sparkContext.defaultParallelism * 4, "length", "list", "block")
    every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.col("member_blocks") - 1)).alias("block")
    queries = packed.where("query").select("length", "list", F.col("rows").alias("queries"), every_block)
    members = packed.where("NOT query").select("length", "list", F.col("rows").alias("members"), "block")
    found = materialize(_search(dealt(queries).join(dealt(members), ["length", "list", "block"]), quantisers, min_cosine, kind), "vector-links")

    components = connected_components(found.select(F.col("id").alias("a"), F.col("tie").alias("b")))
    links = found.groupBy("id").agg(F.sum("found").alias("found"))
    classes = (
        distinct.join(links, "id", "left")
        .join(components, "id", "left")
        .select(
            F.col("vector").alias("embedding"),
            (F.coalesce("found", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
    )
    linked = usable.join(classes, "embedding").select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))
    alone = rows.where("embedding IS NULL").select("vec_id", F.lit(0).cast("long"), F.col("vec_id"), F.lit(True))
    return linked.union(alone)
