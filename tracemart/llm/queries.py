"""Text-processing queries over a data folder containing the ``documents``, ``labels`` and ``benchmark`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemart.llm import (
    decontamination,
    jaccard_join,
    language_id,
    licenses,
    mixing,
    perplexity,
    pii,
    substring_dedup,
)
from tracemart.llm.pii_seeds import BASE_KINDS
from tracemart.llm.tables import filter_by_doc_ids, read_table, store

# Mixing weights, assigned to sources round-robin.
SOURCE_WEIGHTS = (5, 2, 1)


def text_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's perplexity and keep flag, using a model trained on high-quality, non-toxic documents."""
    docs = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels")
    train_docs = filter_by_doc_ids(
        docs, store(labels.where("quality = 1 AND toxic = 0").select("doc_id"))
    )
    return perplexity.apply_thresholds(
        perplexity.compute_perplexities(docs, perplexity.train(train_docs))
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, how many, and how closely they match."""
    docs = read_table(spark, sf_dir, "documents")
    matches = decontamination.find_benchmark_matches(
        docs, read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.contamination_report(docs, matches)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. About 20% are ``held_out`` from training to measure accuracy."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    predictions = language_id.identify_languages(
        docs, language_id.train(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plan how many words to take from each document for a corpus-sized mix, using each at most three times."""
    plan = mixing.plan_mix(
        read_table(spark, sf_dir, "documents"),
        mixing.weight_round_robin(SOURCE_WEIGHTS),
    )
    return plan.drop("text_hash")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licenses declared in each document and their most restrictive category."""
    docs = read_table(spark, sf_dir, "documents")
    return licenses.license_report(docs, licenses.find_licenses(docs))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents, using a Jaccard similarity threshold of 80% on five-word shingles."""
    return jaccard_join.find_near_duplicate_groups(
        read_table(spark, sf_dir, "documents")
    )


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's counts and span digest for the four base PII kinds, plus all its spans as a string."""
    docs = read_table(spark, sf_dir, "documents")
    return pii.collect_spans_by_document(
        docs, pii.find_personal_data(docs).spans
    ).select(
        "doc_id",
        *(
            F.size(_filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(_format_spans(_filter_spans_by_kind(*BASE_KINDS)), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("spans")).alias("spans"),
    )


def repeated_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document statistics from removing 50-byte substrings that occur in an earlier document."""
    deduped = substring_dedup.remove_repeated_text(
        read_table(spark, sf_dir, "documents")
    )
    n_removed = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return deduped.select(
        *(
            "doc_id",
            "n_bytes",
            n_removed.alias("n_removed"),
            F.size("removed").cast("long").alias("n_spans"),
        ),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
