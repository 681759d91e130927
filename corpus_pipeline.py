"""From raw documents to token ids: reject low quality, drop copies and near copies, mix the sources, encode.

Each stage takes ``(spark, docs, data_dir)`` and works on everything its
predecessor kept; :func:`run` applies them to ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeledger.llm import exact_dedup, mixing, near_dedup, pieces, quality
from lakeledger.llm.tables import staged
from lakeledger.session import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labels of these documents."""
    model = quality.learn_quality(docs, read_table(spark, data_dir, "labels"))
    return quality.drop_low_quality(docs, model)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80 hundredths of its five-word shingles."""
    return near_dedup.drop_near_duplicates(docs, words=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents, or pieces of long ones, as often as the sources' weights ask for."""
    return mixing.mix_documents(docs, weights=(1, 2, 3)).drop("shard")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text."""
    return pieces.encode_documents(docs, pieces.PieceModel.load()).drop("text")


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("MinHash near-dedup", drop_near_copies),
    ("mixing sources", mix_sources),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``, each written to the shared work folder and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.lower().replace(" ", "-"))
    return docs
