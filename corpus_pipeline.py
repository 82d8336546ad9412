"""From raw documents to a training mix: the stages in their order, and a job that runs them.

Each stage takes the documents that the one before it kept and returns
documents again, so a stage can be rerun or replaced alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsekit.llm.decontamination import decontaminated
from pulsekit.llm.mixing import mixed_documents
from pulsekit.llm.near_duplicates import one_of_each
from pulsekit.llm.secrets import redacted
from pulsekit.llm.tokenizer_quality import well_formed
from pulsekit.session import scratch_folder


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return well_formed(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return one_of_each(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return decontaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the secrets in the texts."""
    return redacted(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents as often as the mix needs them; ``copy`` numbers the repeats."""
    return mixed_documents(docs)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", deduplicate),
    ("benchmark decontamination", decontaminate),
    ("secret redaction", redact_secrets),
    ("source mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``; each result is stored in the shared work folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = scratch_folder(spark, "corpus")
    for n, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{n}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
