"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the input table directory. All
but the last preserve their input columns, including extra ones. Every stage accepts text of any
length and returns an empty result for empty input. Rows with a null id are dropped and the rest
are deduplicated by id, except in decontamination, which evaluates each row independently.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from farebox.llm import decontamination, jaccard, packing, privacy, quality
from farebox.llm.queries import read_table
from farebox.llm.tokens import Tokenizer
from farebox.plans.scratch import new_scratch_path, workspace
from farebox.sources.files import StoragePath


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base quality rules and are in their language's perplexity range.

    Documents with null or empty text are dropped.
    """
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Null and empty texts are always kept."""
    return jaccard.keep_one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share an n-gram with any item in the benchmark table in `sf_dir`.

    Documents with null or empty text are kept.
    """
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal identifiers and the terms that disclose them, then recompute `n_chars`.

    Null text stays null and gets a null `n_chars`.
    """
    return privacy.sanitise(docs).withColumn("n_chars", length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence. Empty texts are skipped."""
    return packing.pack_documents(docs, Tokenizer(spark))


STAGES = [
    ("quality", drop_poor_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packing result.

    Each stage is written as Parquet under its name in `output`, which defaults to a new directory
    in the shared checkpoint directory. Reusing the `output` of an interrupted run resumes after
    its last completed stage, so use a new `output` for different documents.
    """
    output_dir = (
        StoragePath(spark, output) if output else new_scratch_path(spark, "corpus")
    )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_path = output_dir / name
        if not stage_path.exists():
            temp_path = output_dir / f"_{name}-{uuid.uuid4().hex}"
            with workspace(spark):
                stage(spark, docs, sf_dir).write.parquet(temp_path.path)
            temp_path.move_to(stage_path)
        docs = spark.read.parquet(stage_path.path)
    return docs
