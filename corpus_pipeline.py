"""A training corpus from raw documents: identify, deduplicate, decontaminate, mix and shard.

Every stage takes all that the one before it kept and returns the documents it keeps itself, in
the columns of the documents table; the last adds each document's place in the output shards.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession

from martkit.llm.decontamination import drop_contaminated
from martkit.llm.language import UNKNOWN, fit_languages, identify_language
from martkit.llm.mixing import mixed_documents
from martkit.llm.ngram_join import drop_near_duplicates
from martkit.llm.sharding import shard_by_bytes
from martkit.llm.storage import materialize_alone


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents whose text shows no language, and corrects the language of the others."""
    found = identify_language(docs.select("*"), fit_languages(docs))
    return found.where(found["lang_pred"] != UNKNOWN).withColumn("lang", found["lang_pred"]).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves one document of every group of exact and near copies."""
    return drop_near_duplicates(docs)


def keep_clean_of_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes each source's documents until its share of the words is met, more than once if needed."""
    return mixed_documents(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Gives every document its shard and slot; shards have near equal bytes."""
    return shard_by_bytes(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", keep_clean_of_benchmarks),
    ("source mixing", mix_to_weights),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs all stages on the documents table; each stage's result is written and read again.

    A stage's own scratch tables are removed once its result is written.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize_alone(functools.partial(stage, spark, docs, data_dir), spark, name.replace(" ", "-"))
    return docs
