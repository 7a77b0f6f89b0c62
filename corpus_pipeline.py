"""From raw documents to a training stream, in five stages.

Each stage takes the documents that the one before it kept.  ``run`` writes
every stage's result as Parquet below ``spark.checkpoint.dir`` and hands the
files on, so a lost executor costs a stage some tasks and never the run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from plantao.llm.decontaminate import drop_contaminated
from plantao.llm.mixing import mix_sources
from plantao.llm.personal_data import mask_personal_data
from plantao.llm.quality import keep_good
from plantao.llm.simhash import drop_near_duplicates
from plantao.session import job_dir


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle=3, max_bits=2)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask personal data in the text."""
    return mask_personal_data(docs)


def mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Order the documents as a stream that mixes their sources to target weights, with their masked text."""
    return mix_sources(docs, carry=["text"])


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal_data", personal_data),
    ("mixture", mixture),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over ``folder``'s documents; returns the last one's result."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = job_dir(spark, "corpus", uuid.uuid4().hex)
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
