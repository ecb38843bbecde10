"""Document quality classifier using gradient-boosted trees on text statistics only.

The model is trained on a bounded sample of labelled documents. Scoring is a single pass over all
documents, with no shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import build_list_array, configure_arrow_batch_size
from ledgerloom.llm.boosted_trees import BoostingParams, Forest, fit_forest
from ledgerloom.llm.columns import text_or_empty
from ledgerloom.llm.text_statistics import FEATURE_NAMES, extract_features
from ledgerloom.operators.frames import summarise
from ledgerloom.sources.scratch import Staged

MIN_SCORE = 0.3


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 100_000,
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Train on at most `max_rows` documents, using `labels` (`doc_id`, and `quality` as 0 or 1).

    Documents are sampled by id hash, so training is deterministic. Other `quality` values, null ids
    and labels with no matching document are ignored. Ids are deduplicated, keeping the lowest
    label. With no labels, the model scores every text 0.5.
    """
    configure_arrow_batch_size(docs.sparkSession)
    valid_labels = labels.select("doc_id", "quality").filter("quality IN (0, 1)")
    labelled = Staged(
        summarise(valid_labels, ["doc_id"], "min(quality) AS quality")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .selectExpr("*", "xxhash64(doc_id) / pow(2, 64) + 0.5 AS lot"),
        labels="count(*)",
    )
    # Prefilter to a small multiple of `max_rows` to keep the sort cheap.
    fraction = (2 * max_rows + 100) / max(labelled.figures["labels"], 1)
    sample = (
        labelled.rows.filter(F.col("lot") <= fraction)
        .orderBy("lot", "doc_id")
        .limit(max_rows)
    )

    @F.arrow_udf("array<float>")
    def features_udf(texts: pa.Array) -> pa.Array:
        return build_list_array(
            np.arange(len(texts) + 1) * len(FEATURE_NAMES),
            extract_features(texts).ravel(),
        )

    examples = (
        docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
        .join(F.broadcast(sample), "doc_id")
        .select("doc_id", "quality", features_udf("text").alias("statistics"))
        .groupBy("doc_id", "quality")
        .agg(F.min("statistics").alias("statistics"))
        .toArrow()
        .sort_by("doc_id")
    )
    labelled.discard()
    features = np.asarray(examples["statistics"].combine_chunks().flatten())
    return fit_forest(
        features.reshape(-1, len(FEATURE_NAMES)), examples["quality"].to_numpy(), params
    )


def score(docs: DataFrame, forest: Forest, min_score: float = MIN_SCORE) -> DataFrame:
    """Add `score` (probability of good quality) and `predicted` (1 if >= `min_score`, else 0).

    Null text is scored as empty. All rows are preserved, and identical texts get identical scores.
    """
    scored = docs.withColumn("score", _predict_quality(docs, forest))
    return scored.withColumn("predicted", (F.col("score") >= min_score).cast("int"))


def drop_low_quality(
    docs: DataFrame, forest: Forest, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows with a quality score of at least `min_score`, leaving their columns unchanged."""
    return docs.filter(_predict_quality(docs, forest) >= min_score)


def _predict_quality(docs: DataFrame, forest: Forest) -> Column:
    configure_arrow_batch_size(docs.sparkSession)

    @F.arrow_udf("double")
    def predict_udf(texts: pa.Array) -> pa.Array:
        return pa.array(forest.predict(extract_features(texts)))

    return predict_udf(text_or_empty().cast("binary"))
