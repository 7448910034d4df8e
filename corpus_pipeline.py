"""From raw documents to encoded training texts, in five stages.

Each stage works on all that the one before it kept.  Its result is written
as Parquet and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.llm import language_id, near_duplicates, piece_encoding, pseudonyms, source_mix
from stormledger.session import work_dir


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones are in."""
    model = language_id.fit_language_model(docs)
    found = docs.withColumn("_language", language_id.language("text", model, spark))
    return found.where("not _language.rejected").drop("_language")


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with pseudonyms in place of personal data and secrets."""
    return pseudonyms.with_pseudonyms(docs, key=pseudonyms.pseudonym_key(spark)).withColumn("n_chars", F.length("text").cast("long"))


def target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return source_mix.mixed(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of each document."""
    found = docs.select("doc_id", "lang", "source", piece_encoding.piece_ids("text").alias("piece_ids"))
    return found.withColumn("n_tokens", F.size("piece_ids").cast("long"))


STAGES = [
    ("language identification", known_languages),
    ("near duplicates", distinct_texts),
    ("pseudonyms", private_data),
    ("source weights", target_weights),
    ("piece encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, from the table ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.mode("overwrite").parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
