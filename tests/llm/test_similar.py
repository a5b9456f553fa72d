"""Similarity joins against comparing everything with everything; texts and vectors are made up."""

import random

import numpy as np
import pytest

from holdlake.llm import shingle_join, vectors
from holdlake.llm.common import materialize


def components(ids, linked):
    """Smallest reachable id of each id."""
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if a != b and group[a] != group[b] and linked(a, b):
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_copies_match_brute_force(spark):
    random.seed(7)
    base = [random.choice("abcdefghijklmnopqrstuvwxyz") * random.randint(1, 4) for _ in range(120)]
    texts = [None, "", " \n", "one two", "ONE  two", "one two three"]
    for edits in (0, 0, *range(1, 9), *range(1, 9), 20):
        words = list(base)
        for at in random.sample(range(120), edits):
            words[at] = f"new{at}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame([(i, text, 0, 0) for i, text in enumerate(texts)], "doc_id long, text string, n_shingles int, key int")
    sets = {i: shingles(text) for i, text in enumerate(texts)}
    linked = lambda a, b: bool(sets[a] and sets[b]) and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    expected = components(list(sets), linked)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in shingle_join.near_copies(docs).collect()}
    assert found == {i: (len(sets[i]), expected[i]) for i in sets}
    assert shingle_join.near_copies(docs.limit(0)).count() == 0


@pytest.mark.parametrize("tile", [512, 16])
def test_chained_copies_match_brute_force(spark, monkeypatch, tile):
    """A large group whose smallest document links with few others, as words change one by one along it."""
    monkeypatch.setattr(shingle_join, "TILE_DOCS", tile)
    words, texts = [f"w{i}" for i in range(100)], []
    for i in range(150):
        words[i * 7 % 100] = f"changed{i}"
        texts.append(" ".join(words[: 100 - i % 3]))
    far = random.Random(4)
    texts += [" ".join(far.sample(texts[i].split(), 100 - i % 3)) for i in range(0, 60, 3)]
    sets = {i: shingles(text) for i, text in enumerate(texts)}
    linked = lambda a, b: 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    expected = components(list(sets), linked)
    assert sum(linked(0, i) for i in range(150)) < 15 and sum(x == 0 for x in expected.values()) > 100
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in shingle_join.near_copies(docs).collect()}
    assert found == expected


def test_bucket_members_are_joined_once(spark, monkeypatch):
    """What comes out of a join of all bucket members is written, not joined again for each use."""
    plans = []

    def spy(df, name):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return materialize(df, name)

    monkeypatch.setattr(shingle_join, "materialize", spy)
    placed = spark.createDataFrame([(1, i, 10, 4, 0) for i in range(4)], "key long, doc_id long, n_shingles long, n long, first long")
    components = spark.createDataFrame([(0, 0), (1, 0)], "id long, component_id long")
    sets = spark.createDataFrame([(i, bytearray(256)) for i in range(4)], "doc_id long, bitmap binary")
    assert shingle_join._meetings(placed, components, sets).count() == 1
    assert sum(plan.count("Join LeftOuter") for plan in plans) == 2


def test_near_vectors_match_brute_force(spark):
    random_numbers = np.random.default_rng(8)
    centres = random_numbers.normal(size=(20, 16))
    rows = [(centres[i % 20] + random_numbers.normal(scale=0.2, size=16)).tolist() for i in range(200)]
    rows += [rows[0], rows[0], None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0]]
    table = spark.createDataFrame([(i, row, 0) for i, row in enumerate(rows)], "vec_id long, embedding array<float>, id int")
    good = {i: np.array(row, dtype=np.float32).astype(float) for i, row in enumerate(rows) if i < 202}
    unit = {i: x / np.linalg.norm(x) for i, x in good.items()}
    linked = lambda a, b: a in unit and b in unit and float(unit[a] @ unit[b]) >= 0.95
    expected = components(list(range(len(rows))), linked)
    found = {r["vec_id"]: r for r in vectors.near_vectors(table).collect()}
    for i in range(len(rows)):
        assert found[i]["n_links"] == sum(linked(i, j) for j in range(len(rows)) if j != i)
        assert found[i]["component_id"] == expected[i] and found[i]["kept"] == (expected[i] == i)
    assert vectors.near_vectors(table.limit(0)).count() == 0


@pytest.mark.parametrize("level_lists", [2000, 4])
def test_near_vectors_across_lists(spark, monkeypatch, level_lists):
    """Many lists, on one level or on several, and equal vectors of a rare length."""
    monkeypatch.setattr(vectors, "LEVEL_LISTS", level_lists)
    numbers = np.random.default_rng(3)
    centres = numbers.normal(size=(300, 16))
    good = np.array([centres[i % 300] + numbers.normal(scale=0.15, size=16) for i in range(3000)], dtype=np.float32)
    rows = [*good.tolist(), [1.0, 2.0], [2.0, 4.0], [1.0, -2.0]]
    assert len(vectors.fit_quantiser(good.astype(float), 3000 // vectors.LIST_SIZE).levels) == (1 if level_lists == 2000 else 2)
    found = vectors.near_vectors(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<float>")).orderBy("vec_id").collect()
    unit = good.astype(float) / np.linalg.norm(good.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    links = linked.sum(1) - 1
    assert links.sum() > 5000
    n_links = np.array([r["n_links"] for r in found])
    assert (n_links[:3000] <= links).all() and n_links[:3000].sum() >= 0.99 * links.sum()
    assert [(r["n_links"], r["component_id"]) for r in found[3000:]] == [(1, 3000), (1, 3000), (0, 3002)]
