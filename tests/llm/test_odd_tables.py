"""Every operator and pipeline stage on empty tables, null ids, repeated rows and clashing column names."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from holdlake.llm import content_sort, lattice, licenses, packing, pieces, secrets, shingle_join, toxicity, vectors

CLASHING = ["known", "places", "opening", "part", "id", "score", "held_out", "length", "word", "n", "component_id", "kept", "salt", "toxic", "list"]
OPERATORS = {
    "toxicity": lambda docs: toxicity.score_toxicity(docs, toxicity.Lexicon({" grobnik ": 5.0})),
    "licenses": licenses.scan_licenses,
    "near_copies": shingle_join.near_copies,
    "likelihood": lambda docs: lattice.score_texts(docs, pieces.default_model(), F.col("doc_id") % 2 == 1),
    "subwords": lambda docs: pieces.encode_texts(docs, pieces.default_model()),
    "secrets": lambda docs: secrets.describe_secrets(secrets.find_secrets(docs, secrets.fit_random_strings(docs))),
    "packing": lambda docs: packing.pack_documents(docs, packing.default_vocabulary()),
    "exact_copies": content_sort.exact_copies,
}


@pytest.fixture(scope="module")
def odd_rows(spark):
    """Made-up documents: rows 1 and 2 are the same row, two rows have no id, and all other columns are null."""
    rows = [(1, "Some words that two rows repeat"), (1, "Some words that two rows repeat"), (2, None), (3, ""), (None, None), (None, "no id here"), (4, "é " * 400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return docs.select("*", *(F.lit(None).cast("string").alias(name) for name in CLASHING))


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_return_every_row(odd_rows, name):
    found = [row["doc_id"] for row in OPERATORS[name](odd_rows).collect()]
    assert sorted(found, key=repr) == sorted([1, 1, 2, 3, None, None, 4], key=repr)
    assert OPERATORS[name](odd_rows.limit(0)).collect() == []


def test_one_of_equal_texts_stays_without_ids(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "A"), (None, "b"), (5, "B")], "doc_id long, text string")
    kept = content_sort.exact_copies(docs).where("kept").collect()
    assert sorted((r["keep_id"] or 0, r["group_size"]) for r in kept) == [(0, 2), (5, 2)]


def test_vectors_without_ids_stay(spark):
    rows = spark.createDataFrame([(1, [1.0, 0.0]), (1, [1.0, 0.0]), (None, [0.0, 1.0]), (None, None), (2, [])], "vec_id long, embedding array<double>")
    found = vectors.near_vectors(rows.withColumn("copies", F.lit("x")).withColumn("vector", F.lit(None).cast("string")))
    assert sorted(((r["vec_id"], r["n_links"]) for r in found.collect()), key=repr) == [(1, 1), (1, 1), (2, 0), (None, 0), (None, 0)]


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES, ids=[name for name, _ in corpus_pipeline.STAGES])
def test_stages_keep_odd_rows(spark, odd_rows, odd, name, stage):
    # Null and empty texts are equal, and of equal texts the largest id stays.
    expected = {1, 3, 4, None} if name == "exact_copies" else {1, 2, 3, 4, None}
    found = [row["doc_id"] for row in stage(spark, odd_rows, odd).collect()]
    assert set(found) == expected
    assert len(found) == {"exact_copies": 4, "near_copies": 6}.get(name, 7)
    assert stage(spark, odd_rows.limit(0), odd).collect() == []


def test_copies_are_dropped_row_by_row(spark, odd):
    """A made-up table loaded twice, with ids that are missing or stand for two texts."""
    long = " ".join(f"word{i}" for i in range(60))
    rows = [(1, "a"), (1, "b"), (2, "A"), (None, "c"), (None, long), (7, f"{long} end"), (7, f"{long} stop")]
    docs = spark.createDataFrame(rows + rows, "doc_id long, text string")
    stages = dict(corpus_pipeline.STAGES)
    exact = stages["exact_copies"](spark, docs, odd)
    assert sorted(map(tuple, exact.collect()), key=repr) == sorted(rows[1:], key=repr)
    left = [tuple(row) for row in stages["near_copies"](spark, exact, odd).collect()]
    assert len(left) == 4 and {row[0] for row in left if len(row[1]) > 1} == {7}
