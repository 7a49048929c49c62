"""Prepare a corpus for training: filter, deduplicate, decontaminate, pseudonymise and encode it.

``run(spark, folder)`` takes the folder's ``documents`` through all stages.  What a stage returns is
written as Parquet and read back, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.llm.decontamination import remove_contaminated
from talentlake.llm.jaccard_join import keep_one_of_each
from talentlake.llm.piece_codec import encode_pieces
from talentlake.llm.quality_rules import keep_good_texts
from talentlake.llm.shipping import ship_package
from talentlake.llm.surrogates import replace_personal_data
from talentlake.session import new_run_dir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the weighed quality rules keep."""
    return keep_good_texts(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    ship_package(spark)
    return keep_one_of_each(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the folder's ``benchmark`` table."""
    ship_package(spark)
    return remove_contaminated(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"))


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with surrogates for personal data, drawn under ``talentlake.surrogate.key``."""
    out = replace_personal_data(docs, spark.conf.get("talentlake.surrogate.key", "talentlake"))
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their ``piece_ids``."""
    ship_package(spark)
    return docs.withColumn("piece_ids", encode_pieces("text"))


STAGES = [
    ("quality rules", filter_quality),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("personal-data surrogates", pseudonymise),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The folder's ``documents`` after all stages."""
    target = new_run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{target}/stage-{number}")
        docs = spark.read.parquet(f"{target}/stage-{number}")
    return docs
