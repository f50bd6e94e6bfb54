"""Five-stage pipeline that turns raw documents into a training mix. Each stage reads the previous stage's full output.

Run it with ``spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER``. The data folder holds ``documents.parquet``
and ``benchmark.parquet``.

Every stage drops rows with a null ``doc_id``, passes extra columns through regardless of their names, and returns an
empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tracemart.llm import decontamination, jaccard_join, language_id, mixing, pii
from tracemart.llm.queries import SOURCE_WEIGHTS
from tracemart.llm.tables import read_table, store
from tracemart.session import build_session


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the language labels and drop texts that are null, have no letters or match no language."""
    return language_id.filter_by_language(docs, language_id.train(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate group. Texts without words never count as duplicates."""
    return jaccard_join.deduplicate_by_group(
        docs, jaccard_join.find_near_duplicate_groups(docs)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, and all rows that share their id. Null texts are kept."""
    matches_df = decontamination.find_benchmark_matches(
        docs, read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, matches_df)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]``. Every document is kept, and null texts stay null."""
    return pii.redact(docs, pii.find_personal_data(docs).spans)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights, using each document up to three times, numbered in ``copy``."""
    return mixing.apply_mix(
        docs, mixing.plan_mix(docs, mixing.weight_round_robin(SOURCE_WEIGHTS))
    )


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir)).rows
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument("data_folder")
    parser.add_argument("output_folder", help="must not exist yet")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_folder).write.parquet(arguments.output_folder)
