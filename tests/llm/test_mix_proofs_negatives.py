"""Mixing, manifests and hard negatives against plain-Python readings of what they return; all rows are made up."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdlake.llm import merkle, mixing, negatives


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*fields):
    return digest("".join("-" if x is None else f"{len(str(x).encode())}:{x}" for x in fields))


def tree(nodes):
    """The root over a list of digests, and the siblings of each on its way up."""
    above, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for own in run:
                for i in groups[own]:
                    above[i] += [nodes[x] for x in run if x != own]
        groups = [[i for x in run for i in groups[x]] for run in runs]
        nodes = [digest("".join(nodes[x] for x in run)) for run in runs]
    return nodes[0], above


@pytest.mark.parametrize("leaves", [1, 2, 3, 4, 10, 27, 28, 100, 729])
def test_block_layout(leaves):
    """Every node has a place of its own, and every leaf folds back to the root."""
    levels = merkle._levels(leaves)
    assert sorted(np.concatenate(merkle.addresses(levels)).tolist()) == list(range(merkle._nodes(levels)))
    digests = [digest(str(i)) for i in range(leaves)]
    nodes = merkle.hash_block([x.encode() for x in digests], levels)
    root, above = tree(digests)
    for own, siblings, steps in zip(digests, above, merkle.siblings(nodes, levels, leaves), strict=True):
        assert b"".join(steps).decode() == "".join(siblings)
        assert merkle.fold(own.encode(), steps).decode() == nodes[0].decode() == root


def test_manifest_matches_plain_reading(spark):
    rows = [(i, random.Random(i).choice(["a", "b", "é", None]), "en", i, f"line {i}\nend") for i in range(120)]
    rows += [(200, "one", None, None, None), (201, None, "", 0, ""), (202, "", "de", 5, "\n" * 5), *((300 + i, "large", "en", 1, "x" * i) for i in range(800))]
    rows += [(2000, "long", "en", 10**6, "wörd\n" * 200_000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").withColumn("tree", F.lit(1))
    received = F.when(F.col("doc_id") % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    found = {r["doc_id"]: r for r in merkle.document_manifest(docs.repartition(3), received).collect()}

    sources = defaultdict(list)
    for row in rows:
        sources[row[1]].append((row[0], leaf(*row)))
    order = sorted(sources, key=lambda x: (x is not None, (x or "").encode()))
    trees = {source: tree([x for _, x in sources[source]]) for source in order}
    root, above_sources = tree([trees[source][0] for source in order])
    for source, above in zip(order, above_sources, strict=True):
        for (doc_id, own), siblings in zip(sources[source], trees[source][1], strict=True):
            one = found[doc_id]
            assert (one["leaf"], one["subroot"], one["root"]) == (own, trees[source][0], root)
            assert one["proof_sha256"] == digest("".join(siblings + above))
    for doc_id, *_, text in rows:
        assert found[doc_id]["verified"] == (doc_id % 2 == 1 or "\n" not in (text or ""))
    assert len(found) == len(rows)


def test_manifest_of_odd_rows(spark):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    rows = [(1, "a", None, None, "x"), (1, "a", None, None, "x"), (None, None, None, None, None)]
    found = merkle.document_manifest(spark.createDataFrame(rows, schema)).collect()
    assert len(found) == 3 and all(r["verified"] for r in found)
    assert merkle.document_manifest(spark.createDataFrame([], schema)).collect() == []


def test_mix_reaches_its_targets(spark):
    rows = [(i, f"s{i % 4}" if i % 5 else None, " ".join(["w"] * (i * 37 % 211))) for i in range(3000)]
    rows += [(5000, "empty", None), (5001, "empty", " \n"), (5002, "tiny", "one two\tthree\x0bfour\xa0five")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").select("*", mixing.word_count(F.col("text")).alias("size"), F.lit(0).alias("place"))
    weights = mixing.cyclic_weights(docs, [5, 2, 1])
    assert [tuple(r) for r in weights.orderBy(F.asc_nulls_last("source")).collect()] == [
        ("empty", 5), ("s0", 2), ("s1", 1), ("s2", 5), ("s3", 2), ("tiny", 1), (None, 5)
    ]
    plan = mixing.plan_mix(docs, weights)
    found = plan.collect()
    assert len(found) == len(rows)
    sizes, targets, taken, largest = defaultdict(int), {}, defaultdict(int), defaultdict(int)
    for r in found:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
        largest[r["source"]] = max(largest[r["source"]], r["size"])
        targets[r["source"]] = r["target"]
        assert 0 <= r["copies"] <= 2
    assert sizes["tiny"] == 4 and targets["empty"] == 0
    weight = {r["source"]: r["weight"] for r in weights.collect()}
    expected, left, total = {}, set(sizes), 1.5 * sum(sizes.values())
    while True:
        each = (total - sum(expected.values())) / sum(weight[s] for s in left)
        over = {s for s in left if each * weight[s] > 2 * sizes[s]}
        if not over:
            break
        expected |= {s: 2.0 * sizes[s] for s in over}
        left -= over
    expected |= {s: each * weight[s] for s in left}
    for source in sizes:
        assert targets[source] == pytest.approx(expected[source])
        assert abs(taken[source] - targets[source]) <= largest[source]
    again = {r["doc_id"]: r["copies"] for r in mixing.plan_mix(docs.repartition(5), weights).collect()}
    assert again == {r["doc_id"]: r["copies"] for r in found}
    assert mixing.take_copies(plan).count() == sum(r["copies"] for r in found)


def test_mix_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None), (1, None, None), (None, "a", 3), (None, "a", 3)], "doc_id long, source string, size long")
    assert mixing.plan_mix(docs, mixing.cyclic_weights(docs, [1])).count() == 4
    assert mixing.plan_mix(docs.limit(0), mixing.cyclic_weights(docs.limit(0), [1])).collect() == []


@pytest.mark.parametrize("largest", [10, 2**20, 2**30])
def test_scores_from_residues_are_exact(largest):
    numbers = np.random.default_rng(largest)
    a, b = numbers.integers(-largest, largest, (5, 1100)), numbers.integers(-largest, largest, (7, 1100))
    exact = np.array([[sum(int(x) * int(y) for x, y in zip(p, q, strict=True)) for q in b] for p in a], dtype=object)
    if abs(exact).max() >= 2**62:
        a, b = a[:, :2], b[:, :2]
        exact = a.astype(object) @ b.T.astype(object)
    primes = negatives.primes_for(float(abs(exact).max()))
    found = negatives.exact_scores(negatives.residues(a, primes), negatives.residues(b, primes), primes)
    assert (found.astype(object) == exact).all()


def brute_negatives(rows, is_anchor):
    good = {i: (label, [int(np.floor(256 * float(x))) for x in vector]) for i, label, vector in rows if None not in (i, label, vector) and None not in vector and np.isfinite(vector).all()}
    score = lambda a, b: sum(x * y for x, y in zip(good[a][1], good[b][1], strict=True))
    out = set()
    for anchor in filter(is_anchor, good):
        others = sorted((-score(anchor, i), i) for i in good if i != anchor and len(good[i][1]) == len(good[anchor][1]))
        for s, positive in [x for x in others if good[x[1]][0] == good[anchor][0]][:5]:
            window = [x for x in others if good[x[1]][0] != good[anchor][0] and -30 * s <= -100 * x[0] <= -90 * s][:10]
            out |= {(anchor, positive, rank, i, -s, -n) for rank, (n, i) in enumerate(window, 1)}
    return out


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    numbers = np.random.default_rng(3)
    centres = numbers.normal(size=(6, 8))
    rows = [(i, int(numbers.integers(4)), (centres[i % 6] + numbers.normal(scale=0.6, size=8)).astype(np.float32).tolist()) for i in range(400)]
    rows += [(400 + i, i % 4, rows[10][2]) for i in range(60)]  # one vector many times over
    rows += [(1000, None, rows[0][2]), (1010, 1, None), (1020, 1, [None] * 8), (1030, 1, [float("nan")] * 8), (1040, 1, [float("inf")] * 8), (None, 1, rows[0][2])]
    rows += [(1050, 1, [0.5, 1.0]), (1060, 2, [0.5, 0.5]), (1070, 1, [0.5, 0.9]), (1080, 1, []), (1090, 9, [0.0] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").withColumn("low", F.lit("x"))
    expected = brute_negatives(rows, lambda i: i % 10 == 0)
    found = [tuple(r) for r in negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    assert len(expected) > 1000 and len(found) == len(set(found)) and set(found) == expected
    # The same result from many small cells and tiles.
    for name, value in {"CELL_COMPONENTS": 400, "TILE_QUERIES": 7, "TILE_ROWS": 13}.items():
        monkeypatch.setattr(negatives, name, value)
    assert {tuple(r) for r in negatives.hard_negatives(table.union(table), F.col("vec_id") % 10 == 0).collect()} == expected
    assert negatives.hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).collect() == []
