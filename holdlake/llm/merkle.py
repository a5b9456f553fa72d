"""A Merkle manifest of a table of documents: one digest for all of it, and a proof for every document.

The documents of a source are the leaves of a tree, and the roots of the
sources are the leaves of one more.  Trees are hashed in aligned blocks of
``ARITY ** HEIGHT`` leaves; the roots of the blocks are leaves of the next ones.
A block keeps its digests in van Emde Boas order: the tree is cut at half its
height, the upper part comes first and the lower ones follow, each laid out in
the same way, so that a path to the root touches few memory pages of any size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdlake.llm.common import group_key, map_batches, materialize, numbered

ARITY, HEIGHT = 3, 6
BLOCK = ARITY**HEIGHT
HEX = 64


def record_digest(*fields: Column) -> Column:
    """SHA-256 over all fields, each written as its length in bytes, a colon and its value, or ``-`` if it is null."""
    texts = [field.cast("string") for field in fields]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts), 256)


def _hash(digests: bytes) -> bytes:
    return hashlib.sha256(digests).hexdigest().encode()


def _nodes(levels: int) -> int:
    return (ARITY**levels - 1) // (ARITY - 1)


@lru_cache(maxsize=HEIGHT + 1)
def addresses(levels: int) -> list[np.ndarray]:
    """For each level from the root down, where its nodes lie in van Emde Boas order."""
    if levels == 1:
        return [np.zeros(1, dtype=np.int64)]
    upper = levels // 2
    starts = _nodes(upper) + _nodes(levels - upper) * np.arange(ARITY**upper)
    return addresses(upper) + [(starts[:, None] + below).ravel() for below in addresses(levels - upper)]


def _levels(tree_leaves: int) -> int:
    """Levels of a block: a tree that fits into one ends at its root, others go on above it."""
    levels = 1
    while ARITY ** (levels - 1) < min(tree_leaves, BLOCK):
        levels += 1
    return levels


def hash_block(leaves: list[bytes], levels: int) -> np.ndarray:
    """All digests of a block in van Emde Boas order; places without a node are empty."""
    places, nodes = addresses(levels), np.zeros(_nodes(levels), dtype=f"S{HEX}")
    nodes[places[-1][: len(leaves)]] = leaves
    count = len(leaves)
    for below, here in zip(places[:0:-1], places[-2::-1], strict=True):
        level = nodes[below[:count]].tobytes()
        count = -(-count // ARITY)
        nodes[here[:count]] = [_hash(level[i * ARITY * HEX : (i + 1) * ARITY * HEX]) for i in range(count)]
    return nodes


def siblings(nodes: np.ndarray, levels: int, leaves: int) -> Iterator[list[bytes]]:
    """For each leaf of a block, what stands before and after its node on each level, from the leaf up."""
    rows = []
    for place in addresses(levels)[:0:-1]:
        rows.append(nodes[place[:leaves]].tobytes())
        leaves = -(-leaves // ARITY)
    for leaf in range(len(rows[0]) // HEX if rows else 1):
        steps = []
        for row in rows:
            run = leaf // ARITY * ARITY
            steps += row[run * HEX : leaf * HEX], row[(leaf + 1) * HEX : (run + ARITY) * HEX]
            leaf //= ARITY
        yield steps


def fold(leaf: bytes, steps: list[bytes]) -> bytes:
    """The root that follows from a leaf and its siblings."""
    for before, after in zip(steps[::2], steps[1::2], strict=True):
        leaf = _hash(before + leaf + after)
    return leaf


def _hash_blocks(nodes: DataFrame) -> DataFrame:
    """One row for each block of nodes with ``tree``, ``place``, ``tree_nodes`` and ``digest``."""

    def build(rows: pa.Table) -> pa.Table:
        place = rows["place"].to_numpy()
        leaves = np.array(rows["digest"].to_pylist(), dtype=f"S{HEX}")[np.argsort(place)]
        tree, total = (rows[name][0].as_py() for name in ("tree", "tree_nodes"))
        digests = hash_block(leaves.tolist(), _levels(total))
        columns = {"tree": tree, "block": int(place[0]) // BLOCK, "tree_nodes": total, "leaves": len(leaves), "nodes": digests.tobytes(), "root": digests[0].decode()}
        return pa.table({name: [value] for name, value in columns.items()})

    schema = "tree string, block long, tree_nodes long, leaves long, nodes binary, root string"
    blocks = nodes.select("tree", "place", "tree_nodes", "digest").groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block"))
    return materialize(blocks.applyInArrow(build, schema), "hash-blocks")


def _hash_trees(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of all heights, from the leaves up to one block for each tree."""
    levels = []
    while True:
        levels.append(_hash_blocks(nodes))
        if not levels[-1].where(F.col("tree_nodes") > BLOCK).limit(1).count():
            return levels
        nodes = levels[-1].select("tree", F.col("block").alias("place"), F.ceil(F.col("tree_nodes") / BLOCK).alias("tree_nodes"), F.col("root").alias("digest"))


def _descend(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """From the way that leads up from each block to the ways that lead up from its leaves."""

    def start():
        def batch(columns: dict[str, list]) -> dict[str, list]:
            out = {"tree": [], "place": [], "steps": []}
            for tree, block, total, leaves, nodes, steps in zip(*(columns[x] for x in ("tree", "block", "tree_nodes", "leaves", "nodes", "steps")), strict=True):
                for i, own in enumerate(siblings(np.frombuffer(nodes, dtype=f"S{HEX}"), _levels(total), leaves)):
                    out["tree"].append(tree)
                    out["place"].append(block * BLOCK + i)
                    out["steps"].append(own + steps)
            return out

        return batch

    met = blocks.join(above.withColumnRenamed("place", "block"), ["tree", "block"])
    return map_batches(met.select("tree", "block", "tree_nodes", "leaves", "nodes", "steps"), "tree string, place long, steps array<binary>", start)


def _prove(leaves: DataFrame, blocks: DataFrame) -> DataFrame:
    """The proof of every document, and the root that its received form leads to."""

    def prove(rows: pa.Table, block: pa.Table) -> pa.Table:
        rows, one = rows.sort_by("place"), block.to_pylist()[0]
        nodes = np.frombuffer(one["nodes"], dtype=f"S{HEX}")
        proofs, folded = [], []
        for received, own in zip(rows["received"].to_pylist(), siblings(nodes, _levels(one["tree_nodes"]), len(rows)), strict=True):
            steps = own + one["steps"]
            proofs.append(hashlib.sha256(b"".join(steps)).hexdigest())
            folded.append(fold(received.encode(), steps).decode())
        same = lambda name: pa.array([one[name]] * len(rows), pa.string())
        columns = [rows["doc_id"], rows["digest"], same("subroot"), same("root"), pa.array(proofs, pa.string()), pa.array(folded, pa.string())]
        return pa.table(columns, names=["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root"])

    schema = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    keyed = leaves.withColumn("block", F.floor(F.col("place") / BLOCK))
    return keyed.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(prove, schema)


def document_manifest(docs: DataFrame, received: Column | None = None) -> DataFrame:
    """Digest, roots and proof of every document, and whether its received text is unaltered.

    Leaves are digests of ``doc_id``, ``source``, ``lang``, ``n_chars`` and
    ``text``.  The leaves of each source, ordered by ``doc_id``, hash up to its
    ``subroot``, and the subroots, ordered by source with null first, to
    ``root``.  ``proof_sha256`` covers all siblings on the way from the leaf to
    the root.  ``received`` is the text as it arrived elsewhere (``text`` if not
    given): ``folded_root`` follows from it and the siblings, and ``verified``
    tells whether it is ``root``.

    Nulls are told apart from empty values.  Rows with a null ``doc_id`` come
    first in their source, and rows with equal ids are ordered by their digest.
    An empty table has no rows.
    """
    text = F.col("text")
    leaf = lambda text: record_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    altered = F.lit(False) if received is None else ~received.eqNullSafe(text)
    digests = docs.select(
        group_key(F.col("source")).alias("tree"),
        F.col("doc_id").cast("long").alias("doc_id"),
        leaf(text).alias("digest"),
        F.when(altered, leaf(text if received is None else received)).alias("received"),
    )
    leaves = numbered(digests, "tree", ["doc_id", "digest"]).withColumnRenamed("group_rows", "tree_nodes")
    leaves = leaves.withColumn("received", F.coalesce("received", "digest"))
    by_source = _hash_trees(leaves)

    subroots = by_source[-1].select(F.lit("").alias("all"), "tree", F.col("root").alias("digest"))
    subroots = numbered(subroots, "all", ["tree"]).withColumnRenamed("tree", "source_tree").withColumnsRenamed({"all": "tree", "group_rows": "tree_nodes"})
    over_sources = _hash_trees(subroots)
    top = over_sources[-1].first()
    root = F.lit(top["root"] if top else None).cast("string")

    steps = over_sources[-1].select("tree", F.lit(0).cast("long").alias("place"), F.array().cast("array<binary>").alias("steps"))
    for blocks in reversed(over_sources):
        steps = _descend(blocks, steps)
    sources = steps.join(subroots, ["tree", "place"]).select(F.col("source_tree").alias("tree"), F.col("digest").alias("subroot"), "steps")
    sources = materialize(sources, "source-proofs")
    steps = sources.select("tree", F.lit(0).cast("long").alias("place"), "steps")
    for blocks in reversed(by_source[1:]):
        steps = _descend(blocks, steps)
    blocks = by_source[0].join(steps.withColumnRenamed("place", "block"), ["tree", "block"]).join(sources.select("tree", "subroot"), "tree")
    return _prove(leaves, blocks.withColumn("root", root)).withColumn("verified", F.col("folded_root") == F.col("root"))
