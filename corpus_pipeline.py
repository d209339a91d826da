"""The corpus pipeline: from raw documents to the token ids of a training mix.

``run`` applies ``STAGES`` in order.  Each stage is written to the cluster's shared folder and read
again, so a later failure does not repeat it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import bpe, exact_dedup, language, mixing, near_dedup
from quarry.llm.columns import spare
from quarry.session import work_dir
from quarry.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which a language can be recognised; those without any letters go.  Where ``lang`` is
    missing, the recognised one is filled in, if any document has one to learn from."""
    lettered = docs.where(language.has_letters(docs["text"]))
    model = language.train(lettered)
    if not model.names:
        return lettered
    found, sure = spare(docs, "found", "sure")
    scored = language.with_language(lettered, model, out=found, score=sure)
    return scored.withColumn("lang", F.coalesce("lang", found)).select(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each different text."""
    return exact_dedup.drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's share of the mix asks for."""
    return mixing.mixed(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix with their token ids."""
    return bpe.with_token_ids(docs)


STAGES = [
    ("language", known_language),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("source mix", source_mix),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages for the ``documents`` table of a folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), work_dir(spark, "corpus-pipeline")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{n}")
        docs = spark.read.parquet(f"{folder}/{n}")
    return docs
