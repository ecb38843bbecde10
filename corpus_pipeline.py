"""Corpus preprocessing pipeline: filter, deduplicate, redact, mix and tokenize raw documents.

Each stage takes a Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve their input columns, including any extra ones. Every stage
returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm import bpe, mixing, pii, quality_classifier, queries, simhash
from ledgerloom.llm.columns import pack_columns, unpack_columns
from ledgerloom.sources.scratch import new_scratch_folder, staging_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality.

    Null text is scored as empty. If there are no training labels, all documents are kept.
    """
    return quality_classifier.drop_low_quality(
        docs, queries.train_quality_model(docs, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID row per SimHash cluster. Null and empty texts count as duplicates."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders, keeping every row. Null text stays null.

    If `n_chars` is present, it is recomputed for rows whose text changed.
    """
    redacted = pii.redact(pack_columns(docs, text=docs["text"]))
    if "n_chars" not in docs.columns:
        return unpack_columns(redacted, "text")
    n_chars_expr = "IF(text <=> row.text, row.n_chars, length(text)) AS n_chars"
    return unpack_columns(redacted.selectExpr("*", n_chars_expr), "text", "n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones by repeating their rows once per epoch.

    The total word count is roughly preserved. Null is treated as its own source, and sources with
    no words are dropped.
    """
    required_columns = {name: docs[name] for name in ("doc_id", "source", "text")}
    return unpack_columns(
        mixing.mix_sources(pack_columns(docs, **required_columns)).documents
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into `doc_id`, `ids` and `n_tokens`. Null or empty text has no tokens."""
    encoded = bpe.encode(docs, queries.load_multilingual_codec(spark))
    return encoded.selectExpr("*", "bigint(size(ids)) AS n_tokens")


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii_redaction", redact_personal_data),
    ("source_mixing", mix_sources),
    ("byte_pair_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output to shared storage.

    Once a stage's output is written, its scratch tables and the previous output are deleted.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        output_dir = new_scratch_folder(spark, name)
        with staging_scope():
            stage(spark, docs, sf_dir).write.parquet(str(output_dir))
        if previous_dir:
            previous_dir.remove()
        docs = spark.read.parquet(str(output_dir))
        previous_dir = output_dir
    return docs
