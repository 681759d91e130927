"""The corpus operators as queries of ``(spark, data_dir)`` over the tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.llm import (
    clusters, exact_dedup, filter_audit, language_model, mixing, near_dedup, personal_data, pieces, quality, toxicity, url_filter, vectors,
)
from lakeledger.session import read_table

#: Urls that are judged by name, whatever the host list says.
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
#: A host is on the block list if a part of its name is one of these words.
BLOCKED_NAME_PARTS = ("ads", "adult", "bets", "casino", "pills", "porn", "spam")


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url is allowed, by rules and by a list of the corpus's hosts with telling names."""
    named = F.arrays_overlap(F.split("key", "[.-]"), F.array(*[F.lit(w) for w in BLOCKED_NAME_PARTS]))
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), named, URL_RULES)


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources with weights 1, 2 and 3 takes."""
    return mixing.mix_counts(read_table(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the copy of its text that stays."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share 85 hundredths of their three-word shingles, as components."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"), words=3, percent=85)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learnt from three quarters of the labels; the rest is held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = quality.learn_quality(docs, read_table(spark, data_dir, "labels"), ~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.CUT_SCORE).cast("int"))


def encode_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The piece ids of every document, and whether they decode to its text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pieces.encode_documents(docs, pieces.PieceModel.load()).drop("text")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings with a cosine of 0.95 or more, as link counts and components."""
    return vectors.similar_vectors(read_table(spark, data_dir, "embeddings"), cosine=0.95)


def score_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document under a model learnt from four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scored = language_model.score_texts(read_table(spark, data_dir, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("trains")).alias("held_out"), *scored.columns[2:])


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Email and network addresses, card and phone numbers in every document, with their places."""
    return personal_data.find_personal_data(read_table(spark, data_dir, "documents"))


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings in 16 clusters, with their distances to the centroids."""
    return clusters.cluster_vectors(read_table(spark, data_dir, "embeddings"), clusters=16, rounds=3)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learnt from three quarters of the labels; the rest is held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    machine = toxicity.learn_toxicity(docs, read_table(spark, data_dir, "labels"), ~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(machine)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.TOXIC_SCORE).cast("int"))


def audit_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five document filters remove in every order, per language."""
    return filter_audit.audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
