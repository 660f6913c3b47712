"""Queries that run each corpus operator on a folder of Parquet tables, with the signature ``(spark, folder)``.

The folder contains ``documents`` (``doc_id``, ``text``, ``lang``), ``labels`` (``doc_id``, ``quality``, ``toxic``)
and ``benchmark`` (``item_id``, ``text``). Queries return digests instead of texts and token ids so that runs are
easy to compare. The underlying operators return the full data.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, crc32, sha2, size, transform

from tripline.llm import quality_rules, secret_scan
from tripline.llm.columns import words
from tripline.llm.decontamination import find_contained_items
from tripline.llm.near_dedup import near_duplicate_groups
from tripline.llm.packing import pack
from tripline.llm.rule_ensemble import fit_rule_ensemble
from tripline.llm.sharding import write_shards
from tripline.llm.substring_dedup import remove_repeated_words
from tripline.llm.suffix_dedup import remove_repeated_bytes
from tripline.llm.tokens import tokenize
from tripline.llm.toxicity import fit_toxicity_model
from tripline.session import new_workspace


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics, distances from its language reference, and whether it is kept."""
    docs = table(spark, folder, "documents")
    return quality_rules.quality_report(
        docs, quality_rules.fit_language_references(docs)
    )


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and token id checksum."""
    pieces = tokenize(table(spark, folder, "documents"), piece_tokens=2048)
    return pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity=2048)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents at 0.85 Jaccard similarity of five-word shingles, and flag the first in each group."""
    return near_duplicate_groups(
        table(spark, folder, "documents"), threshold=0.85, shingle_words=5
    )


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents, and return word counts and a digest of the remaining text."""
    deduplicated = remove_repeated_words(table(spark, folder, "documents"), window=50)
    digest = sha2(concat_ws(" ", words(col("text"))), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of high quality using a rule ensemble, holding out 25% of the labels."""
    docs = table(spark, folder, "documents")
    held_out = _fold(4) == 2
    model = fit_rule_ensemble(
        docs, _training_labels(spark, folder, "quality", held_out)
    )
    return _to_predictions(model.score(docs), held_out, threshold=0.7)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's match counts per pattern, a digest of those spans, and all spans including entropy hits."""

    def format_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    pattern_spans = F.filter("spans", lambda span: span.kind != secret_scan.ENTROPY)
    return secret_scan.find_secrets(table(spark, folder, "documents")).select(
        "doc_id",
        *(count_matches(pattern.kind) for pattern in secret_scan.PATTERNS),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_matches(secret_scan.ENTROPY),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out 20% of the labels from training."""
    docs = table(spark, folder, "documents")
    held_out = _fold(5) == 0
    model = fit_toxicity_model(docs, _training_labels(spark, folder, "toxic", held_out))
    return _to_predictions(model.score(docs), held_out, threshold=0.5)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag and the benchmark items it contains."""
    return find_contained_items(
        table(spark, folder, "documents"), table(spark, folder, "benchmark")
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents, and return byte counts and a digest of the remainder."""
    deduplicated = remove_repeated_bytes(table(spark, folder, "documents"), window=50)
    n_spans = size("spans").cast("long").alias("n_spans")
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        sha2("kept", 256).alias("kept_sha256"),
    )


def hash_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents as shards in a new workspace, and return each document's shard assignment."""
    assignments = write_shards(
        table(spark, folder, "documents"), new_workspace(spark, "shards")
    )
    return assignments.select("doc_id", "shard", "depth", "n_bytes")


def _fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _training_labels(
    spark: SparkSession, folder: str, label_col: str, held_out: Column
) -> DataFrame:
    return (
        table(spark, folder, "labels")
        .filter(~held_out)
        .select("doc_id", col(label_col).alias("label"))
    )


def _to_predictions(scores: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
