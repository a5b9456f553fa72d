"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Documents that may be similar meet in buckets (equal minima of several hash
functions).  Each is first compared with the smallest document of its bucket,
which joins large groups of copies in as many comparisons as they have members.
Buckets that still hold separate groups are cut into tiles of similar size, and
tiles are compared with each other: first each document with its likeliest
partner, then all that is still apart.  The bit counts of hashed bitmaps always
bound the overlap from above, and only pairs that can reach the threshold have
their sorted shingle arrays intersected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdlake.llm.common import map_batches, materialize
from holdlake.llm.components import component_links, connected_components

SHINGLE_WORDS = 5
PERCENT = 80
# A pair at the threshold shares no bucket with probability (1 - 0.8 ** 4) ** 30, about one in ten million.
BANDS, ROWS = 30, 4
BITMAP_BITS = 2048
# Limits of one tile, so that two of them fit into a task's memory however long the texts are.
TILE_DOCS, TILE_SHINGLES = 512, 1 << 20


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingler:
    """Turns texts into sorted arrays of distinct 64-bit shingle hashes."""

    BASE = 0x9E3779B97F4A7C15

    def __init__(self) -> None:
        self.byte_values = _mix(np.arange(1, 257, dtype=np.uint64))
        self.white = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
        self.powers = self.inverses = np.ones(1, dtype=np.uint64)

    def _grow(self, size: int) -> None:
        size = max(2 * len(self.powers), size, 1 << 16)
        for name, base in (("powers", self.BASE), ("inverses", pow(self.BASE, -1, 1 << 64))):
            factors = np.full(size, base, dtype=np.uint64)
            factors[0] = 1
            setattr(self, name, np.multiply.accumulate(factors))

    def hashes(self, text: str | None) -> np.ndarray:
        """Lower-cases A-Z and splits at ASCII white space; a text of fewer words than a shingle is one."""
        data = np.frombuffer((text or "").encode().lower(), dtype=np.uint8)
        if len(data) + 1 > len(self.powers):
            self._grow(len(data) + 1)
        white = np.concatenate(([True], self.white[data], [True]))
        edges = np.flatnonzero(white[1:] != white[:-1])
        starts, ends = edges[::2], edges[1::2]
        if not len(starts):
            return np.empty(0, dtype=np.uint64)
        sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(self.byte_values[data] * self.powers[: len(data)], dtype=np.uint64)))
        words = _mix((sums[ends] - sums[starts]) * self.inverses[starts])
        size = min(SHINGLE_WORDS, len(words))
        out = np.full(len(words) - size + 1, size, dtype=np.uint64)
        for i in range(size):
            out = out * np.uint64(self.BASE) + words[i : len(words) - size + 1 + i]
        return np.unique(_mix(out))


def _bitmap(hashes: np.ndarray) -> bytes:
    """One bit for each hash value; a bit hit twice is 0 again, so two maps differ in no more bits than the sets in elements."""
    hits = np.bincount((hashes % np.uint64(BITMAP_BITS)).astype(np.int64), minlength=BITMAP_BITS)
    return np.packbits((hits & 1).astype(np.uint8)).tobytes()


def shingle_features(docs: DataFrame) -> DataFrame:
    """Size, digest, bitmap and bucket keys of every document's shingle set."""

    def start():
        shingler = Shingler()
        random = np.random.default_rng(17)
        factors = random.integers(0, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        shifts = random.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)
        band_numbers = np.arange(1, BANDS + 1, dtype=np.uint64)

        def keys(hashes: np.ndarray) -> np.ndarray:
            short = (hashes >> np.uint64(32)).astype(np.uint32)
            least = np.full(BANDS * ROWS, 0xFFFFFFFF, dtype=np.uint32)
            for at in range(0, len(short), 512):  # small enough for the processor's cache
                np.minimum(least, (short[at : at + 512, None] * factors + shifts).min(axis=0), out=least)
            key = band_numbers
            for row in least.astype(np.uint64).reshape(BANDS, ROWS).T:
                key = _mix(key * np.uint64(Shingler.BASE) + row)
            return key.view(np.int64)

        def batch(columns: dict[str, list]) -> dict[str, list]:
            out = {"doc_id": columns["doc_id"], "n_shingles": [], "set_hash": [], "bitmap": [], "keys": []}
            for text in columns["text"]:
                hashes = shingler.hashes(text)
                out["n_shingles"].append(len(hashes))
                out["set_hash"].append(int(_mix(hashes).sum(dtype=np.uint64).view(np.int64)))
                out["bitmap"].append(_bitmap(hashes) if len(hashes) else b"")
                out["keys"].append(keys(hashes) if len(hashes) else [])
            return out

        return batch

    schema = "doc_id long, n_shingles long, set_hash long, bitmap binary, keys array<long>"
    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), schema, start)


def _can_link(sizes_a, bits_a, sizes_b, bits_b) -> np.ndarray:
    """Whether the largest overlap that the bitmaps allow reaches the threshold."""
    differing = np.bitwise_count(bits_a ^ bits_b).sum(axis=-1, dtype=np.int64)
    overlap = np.minimum((sizes_a + sizes_b - differing) // 2, np.minimum(sizes_a, sizes_b))
    return 100 * overlap >= PERCENT * (sizes_a + sizes_b - overlap)


def _bits(bitmaps: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(bitmaps), dtype=np.uint64).reshape(len(bitmaps), BITMAP_BITS // 64)


def _bounded_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs ``a``, ``b`` that may link by their sizes and bitmaps."""
    side = lambda x: sets.select(F.col("doc_id").alias(x), F.col("n_shingles").alias(f"size_{x}"), F.col("bitmap").alias(f"bitmap_{x}"))

    def start():
        def batch(columns: dict[str, list]) -> dict[str, list]:
            may = _can_link(
                np.array(columns["size_a"]), _bits(columns["bitmap_a"]), np.array(columns["size_b"]), _bits(columns["bitmap_b"])
            ) if columns["a"] else np.zeros(0, dtype=bool)
            return {x: np.array(columns[x], dtype=np.int64)[may] for x in ("a", "b")}

        return batch

    sized = pairs.join(side("a"), "a").join(side("b"), "b").where(
        100 * F.least("size_a", "size_b") >= PERCENT * F.greatest("size_a", "size_b")
    )
    return map_batches(sized, "a long, b long", start)


def _shingle_arrays(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """``hashes``, the sorted shingle array, of every document in ``ids``."""

    def start():
        shingler = Shingler()
        return lambda columns: {"doc_id": columns["doc_id"], "hashes": [shingler.hashes(x).tobytes() for x in columns["text"]]}

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(ids.select("doc_id").distinct(), "doc_id", "left_semi")
    return materialize(map_batches(texts, "doc_id long, hashes binary", start), "shingles")


def _linked(x: np.ndarray, y: np.ndarray) -> bool:
    both = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * both >= PERCENT * (len(x) + len(y) - both)


def _verified(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Pairs whose shingle sets reach the threshold, by intersecting their sorted arrays."""
    arrays = _shingle_arrays(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), docs)
    side = lambda x: arrays.select(F.col("doc_id").alias(x), F.col("hashes").alias(f"hashes_{x}"))

    def start():
        def batch(columns: dict[str, list]) -> dict[str, list]:
            numbers = ([np.frombuffer(x, dtype=np.uint64) for x in columns[name]] for name in ("hashes_a", "hashes_b"))
            keep = [_linked(a, b) for a, b in zip(*numbers, strict=True)]
            return {x: [v for v, k in zip(columns[x], keep, strict=True) if k] for x in ("a", "b")}

        return batch

    return map_batches(pairs.join(side("a"), "a").join(side("b"), "b"), "a long, b long", start)


def _meetings(placed: DataFrame, components: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of tiles that hold documents of one bucket which no component joins.

    Tiles hold sets of one size band; a component with many sets in a bucket
    has tiles of its own, which are never compared with each other.
    """
    # Joined rows are written before they are used twice, as a large group of copies has many of them.
    places = placed.where("n > 2").drop("n").join(components.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    places = materialize(places.withColumn("component_id", F.coalesce("component_id", "doc_id")), "bucket-members")
    apart = places.groupBy("key").agg(F.min("component_id").alias("low"), F.max("component_id").alias("high")).where("low < high")
    own = places.groupBy("key", "component_id").agg(F.count("*").alias("n")).where(F.col("n") >= TILE_DOCS // 8)
    sized = (
        places.join(apart.select("key"), "key", "left_semi")
        .join(own.select("key", "component_id", F.col("component_id").alias("own")), ["key", "component_id"], "left")
        .withColumn("own", F.coalesce("own", F.lit(-1)))
        # Sizes of linked sets differ by a factor of 1.25 at most, so their bands are equal or neighbours.
        .withColumn("band", F.floor(F.log("n_shingles") / F.log(F.lit(100 / PERCENT)) + 1e-9).cast("int"))
    )
    sized = materialize(sized, "buckets-apart")
    fill = F.greatest(F.count("*") / TILE_DOCS, F.sum("n_shingles") / TILE_SHINGLES)
    blocks = sized.groupBy("key", "own", "band").agg(F.ceil(fill).alias("blocks"))
    tiles = (
        sized.join(blocks, ["key", "own", "band"])
        .join(sets.select("doc_id", "bitmap"), "doc_id")
        .groupBy("key", "own", "band", F.pmod(F.xxhash64("doc_id"), "blocks").alias("block"))
        .agg(F.collect_list(F.struct("doc_id", "component_id", "n_shingles", "bitmap")).alias("sets"))
    )
    tiles = materialize(tiles, "tiles")
    other = tiles.select("key", *(F.col(x).alias(f"{x}_b") for x in ("own", "band", "block", "sets")))
    first, second = F.struct("band", "own", "block"), F.struct("band_b", "own_b", "block_b")
    met = tiles.join(other, "key").where(
        F.col("band_b").between(F.col("band"), F.col("band") + 1) & (first <= second) & ((F.col("own") != F.col("own_b")) | (F.col("own") == -1))
    )
    return met.select(F.xxhash64("key", first, second).alias("meeting"), "own", "own_b", "sets", "sets_b")


def _columns(tile: list[dict]) -> list[np.ndarray]:
    """Ids, components, sizes and bitmaps of a tile's sets."""
    return [np.array([x[k] for x in tile]) for k in ("doc_id", "component_id", "n_shingles")] + [_bits([x["bitmap"] for x in tile])]


def _best_partners(met: DataFrame) -> DataFrame:
    """For each set outside the large components, the one of another component that it may overlap most."""

    def start():
        def batch(columns: dict[str, list]) -> dict[str, list]:
            out = {"a": [], "b": [], "differing": []}
            for own, own_b, *tiles in zip(*(columns[x] for x in ("own", "own_b", "sets", "sets_b")), strict=True):
                for large, (tile, others) in ((own, tiles), (own_b, tiles[::-1])):
                    if large != -1:
                        continue
                    ids, components, sizes, bits = _columns(others)
                    for one in tile:
                        mine = _bits([one["bitmap"]])
                        may = np.flatnonzero(_can_link(one["n_shingles"], mine, sizes, bits) & (components != one["component_id"]))
                        if len(may):
                            differing = np.bitwise_count(bits[may] ^ mine).sum(axis=1, dtype=np.int64)
                            least = differing.argmin()
                            for name, value in zip(out, (one["doc_id"], int(ids[may[least]]), int(differing[least])), strict=True):
                                out[name].append(value)
            return out

        return batch

    found = map_batches(met.select("own", "own_b", "sets", "sets_b"), "a long, b long, differing long", start)
    return found.groupBy("a").agg(F.min(F.struct("differing", "b"))["b"].alias("b"))


def _in_doubt(met: DataFrame) -> DataFrame:
    """The sets of each meeting that may link with one of another component."""

    def start():
        def batch(columns: dict[str, list]) -> dict[str, list]:
            out = {"meeting": [], "doc_id": [], "component_id": []}
            for meeting, left, right in zip(columns["meeting"], columns["sets"], columns["sets_b"], strict=True):
                ids, components, sizes, bits = _columns(right)
                involved = {}
                for one in left:
                    may = _can_link(one["n_shingles"], _bits([one["bitmap"]]), sizes, bits) & (components != one["component_id"])
                    if may.any():
                        involved[one["doc_id"]] = one["component_id"]
                        involved.update(zip(ids[may].tolist(), components[may].tolist(), strict=True))
                out["meeting"] += [meeting] * len(involved)
                out["doc_id"] += involved.keys()
                out["component_id"] += involved.values()
            return out

        return batch

    return map_batches(met.select("meeting", "sets", "sets_b"), "meeting long, doc_id long, component_id long", start)


def _ties(doubtful: DataFrame, docs: DataFrame) -> DataFrame:
    """Links that join the components of a meeting, no more than it has components.

    Arrays are intersected one by one, and never for sets that are joined by then.
    """
    doubtful = materialize(doubtful, "in-doubt")

    def unite(rows: pa.Table) -> pa.Table:
        ids, groups = rows["doc_id"].to_numpy(), rows["component_id"].to_numpy().copy()
        arrays = [np.frombuffer(x, dtype=np.uint64) for x in rows["hashes"].to_pylist()]
        sizes, bits = np.array([len(x) for x in arrays]), _bits([_bitmap(x) for x in arrays])
        ties = []
        for i in range(len(ids)):
            may = _can_link(sizes[i], bits[i], sizes[i + 1 :], bits[i + 1 :])
            for j in (np.flatnonzero(may) + i + 1).tolist():
                if groups[i] != groups[j] and _linked(arrays[i], arrays[j]):
                    groups[groups == groups[j]] = groups[i]
                    ties.append((ids[i], ids[j]))
        a, b = zip(*ties, strict=True) if ties else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return doubtful.join(_shingle_arrays(doubtful, docs), "doc_id").groupBy("meeting").applyInArrow(unite, "a long, b long")


def near_copies(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every document.

    Two documents link when their shingle sets share at least ``PERCENT`` % of
    their union.  ``component_id`` is the smallest ``doc_id`` reachable over
    links.  Texts without words have no shingles and link with nothing, not
    even with each other.  Equal sets are compared once, as one.
    """
    features = materialize(shingle_features(docs), "shingle-sets")
    equal = features.where("n_shingles > 0").groupBy("set_hash", "n_shingles").agg(F.min("doc_id").alias("class_id"))
    sets = materialize(features.join(equal.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi"), "distinct-sets")

    keys = sets.select(F.explode("keys").alias("key"), "doc_id", "n_shingles")
    buckets = keys.groupBy("key").agg(F.count("*").alias("n"), F.min("doc_id").alias("first")).where("n > 1")
    placed = materialize(keys.join(buckets, "key"), "buckets")
    to_first = placed.where("doc_id > first").select(F.col("first").alias("a"), F.col("doc_id").alias("b")).distinct()
    components = connected_components(_verified(materialize(_bounded_pairs(to_first, sets), "pairs"), docs))

    # What a bucket's first document did not join may still link with the others in it: most often with the likeliest one.
    partners = materialize(_best_partners(_meetings(placed, components, sets)), "pairs")
    components = connected_components(component_links(components).union(_verified(partners, docs)))
    ties = _ties(_in_doubt(_meetings(placed, components, sets)), docs)
    components = connected_components(component_links(components).union(ties))

    classes = equal.join(components.withColumnRenamed("id", "class_id"), "class_id", "left").select(
        "set_hash", "n_shingles", F.coalesce("component_id", "class_id").alias("component_id")
    )
    return features.join(classes, ["set_hash", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
