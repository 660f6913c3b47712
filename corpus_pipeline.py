"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the input tables. All stages
except the last preserve their input columns, including any extra ones. Every stage supports empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from tripline.llm.decontamination import drop_contaminated
from tripline.llm.near_dedup import drop_near_duplicates
from tripline.llm.packing import pack
from tripline.llm.quality_rules import drop_low_quality, fit_language_references
from tripline.llm.queries import table
from tripline.llm.secret_scan import redact_secrets
from tripline.llm.steps import store
from tripline.llm.tokens import tokenize
from tripline.session import release

SEQUENCE_TOKENS = 2048


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, repetitive, or an outlier for its language."""
    return drop_low_quality(docs, fit_language_references(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping each cluster's lowest ID and one copy of each row."""
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of any ``benchmark`` item. Null and empty texts are retained."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars`` if present. Preserve all rows and null texts."""
    redacted = redact_secrets(docs)
    return (
        redacted.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token ``ids`` and packed position. Null text yields only EOS."""
    pieces = tokenize(docs, piece_tokens=SEQUENCE_TOKENS).withColumn(
        "ids_crc32", crc32("ids")
    )
    packed = pack(pieces, SEQUENCE_TOKENS)
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written to ``spark.checkpoint.dir`` and read by the next."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = store(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs
