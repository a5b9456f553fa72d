"""The corpus operators applied to whole tables: functions of (spark, folder of the tables)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdlake.llm import content_sort, lattice, licenses, mixing, packing, pieces, secrets, shingle_join, toxicity, vectors
from holdlake.llm.common import table


def fold_of(doc_id: str, folds: int) -> Column:
    """A stable fold of each document, to hold one out of training."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(folds))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    docs, labels = table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    lexicon = toxicity.fit_lexicon(docs, labels, fold_of("doc_id", 3) != 1)
    scores = toxicity.score_toxicity(docs, lexicon)
    return scores.select("doc_id", (fold_of("doc_id", 3) == 1).alias("held_out"), "score", "predicted", "n_terms")


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences that each document names."""
    return licenses.scan_licenses(table(spark, sf_dir, "documents"))


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return shingle_join.near_copies(table(spark, sf_dir, "documents"))


def text_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of every document, learned from four fifths of them."""
    return lattice.score_texts(table(spark, sf_dir, "documents"), pieces.default_model(), fold_of("doc_id", 5) == 1)


def subword_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Subword ids of every document, each checked by decoding."""
    return pieces.encode_texts(table(spark, sf_dir, "documents"), pieces.default_model())


def near_vector_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near-duplicate vectors that each embedding belongs to."""
    return vectors.near_vectors(table(spark, sf_dir, "embeddings"))


def secret_places(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document holds secrets."""
    docs = table(spark, sf_dir, "documents")
    return secrets.describe_secrets(secrets.find_secrets(docs, secrets.fit_random_strings(docs)))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training sequence and the place in it of every piece of every document."""
    return packing.pack_documents(table(spark, sf_dir, "documents"), packing.default_vocabulary())


def exact_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which of all equal documents stays."""
    return content_sort.exact_copies(table(spark, sf_dir, "documents"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words a mix of all sources, half as large again as the table, takes from every document."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    plan = mixing.plan_mix(docs, mixing.cyclic_weights(docs, [5, 2, 1]))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
