"""Corpus operators run with production settings on a folder of `<table>.parquet` tables.

Each query returns metrics and digests per input row, so two runs can be compared without storing
their texts. Vocabularies are loaded from the folder set in `TOKENIZER_DIR`.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import bpe, pii, quality_classifier
from ledgerloom.llm.boosted_trees import Forest
from ledgerloom.llm.columns import text_or_empty
from ledgerloom.llm.mixing import mix_sources
from ledgerloom.llm.neighbours import find_nearest_neighbours
from ledgerloom.llm.quality_rules import apply_rules, fit_log_ratios
from ledgerloom.llm.sharding import shuffle_table
from ledgerloom.llm.simhash import find_near_duplicate_groups
from ledgerloom.llm.token_files import (
    TokenFileLayout,
    read_documents,
    write_token_files,
)
from ledgerloom.operators.frames import broadcast_if_small
from ledgerloom.sources.scratch import new_scratch_folder
from ledgerloom.sources.table_folder import TableFolder

SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
NUM_SHARDS = 24
NUM_NEIGHBOURS = 20

# Brute-force DuckDB SQL equivalent of `nearest_vectors`.
NEAREST_VECTORS_SQL = f"""
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(value), false) FOR value IN embedding])
        AND list_bool_or([value != 0 FOR value IN embedding])
),
scored AS (
    SELECT asked.vec_id AS query_id, offered.vec_id,
        list_inner_product(asked.vector, offered.vector) AS score
    FROM usable asked JOIN usable offered ON len(asked.vector) = len(offered.vector)
    WHERE asked.vec_id % 20 = 0 AND asked.vec_id != offered.vec_id
)
SELECT query_id, (row_number() OVER nearest_first)::INT AS rank, vec_id, score
FROM scored
WINDOW nearest_first AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= {NUM_NEIGHBOURS}
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(TableFolder(spark, data_dir).path(name))


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the URI of `name` in `folder` (default `TOKENIZER_DIR`), local if it has no scheme."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return f"{folder if ':/' in folder else 'file:' + os.path.abspath(folder)}/{name}"


def load_multilingual_codec(spark: SparkSession) -> bpe.BytePairCodec:
    return bpe.read_codec(spark, resolve_vocabulary_path("byte_bpe_multi_50k.tiktoken"))


def is_held_out() -> Column:
    """Return true for the 20% of ids held out for classifier evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def train_quality_model(docs: DataFrame, data_dir: str) -> Forest:
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return quality_classifier.train(docs, labels.filter(~is_held_out()))


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.encode(
        docs, load_multilingual_codec(spark), with_decoded=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(',', CAST(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and digest for the four base PII types, plus all its spans."""
    base_kinds = [recognizer.kind for recognizer in pii.BASE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.concat_ws(",", formatted)

    return pii.detect_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and return each document's offset, length and checksum."""
    folder = str(new_scratch_folder(spark, "tokens"))
    docs = read_table(spark, data_dir, "documents")
    write_token_files(
        docs,
        resolve_vocabulary_path("byte_bpe_50k.json"),
        folder,
        TokenFileLayout(end_id=0),
    )
    return read_documents(spark, folder).selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document occurrence in a corpus-sized mix that rebalances the sources."""
    mix = mix_sources(read_table(spark, data_dir, "documents"))
    return mix.documents.select("doc_id", "source", "epoch", "progress")


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, stored size and checksum after a uniform shuffle."""
    return shuffle_table(
        spark, TableFolder(spark, data_dir).path("documents"), NUM_SHARDS
    ).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("bigint") + 8).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest neighbours by inner product for every twentieth id, excluding itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors.filter("vec_id % 20 = 0"), vectors, NUM_NEIGHBOURS
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    scored = quality_classifier.score(docs, train_quality_model(docs, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules to each document, using those labelled good as the trusted text."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    positive_labels = labels.select("doc_id", "quality").filter("quality = 1")
    labelled = docs.select("doc_id", "text").join(
        broadcast_if_small(positive_labels.distinct(), positive_labels.count()),
        "doc_id",
        "left",
    )
    return apply_rules(docs, fit_log_ratios(labelled, F.col("quality") == 1))
