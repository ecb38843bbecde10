"""Temperature-based source mixing under a token budget, using only DataFrame operations.

A source's weight is its share of all tokens raised to an exponent: 1 keeps the original
distribution and 0 makes it uniform. The weights divide the budget into quotas. Each source fills
its quota by reading its documents in hash-assigned blocks, which are permuted for each epoch.

Text is not shuffled unless there are too many sources to broadcast. A source with n documents has
about sqrt(n) blocks, which limits each window partition to about sqrt(n) rows.
"""

import math
from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ledgerloom.llm.columns import (
    pack_columns,
    text_or_empty,
    unpack_columns,
    split_words,
)
from ledgerloom.operators.frames import summarise
from ledgerloom.operators.skew import skew_join
from ledgerloom.sources.scratch import Staged

_PASSES, _HALVINGS_PER_PASS = 4, 5


@dataclass(frozen=True)
class MixingConfig:
    """Targets and limits for source mixing.

    `entropy` is the target entropy of the weights, in nats. It defaults to three quarters of the
    way from the corpus's entropy to that of uniform weights. `max_epochs` limits how often any
    source is repeated and takes precedence. `token_budget` defaults to the size of the corpus.
    """

    entropy: float | None = None
    max_epochs: float = 4.0
    token_budget: int | None = None
    seed: int = 0


@dataclass(frozen=True)
class MixResult:
    """The mixed `documents`, and each source's `tokens`, `weight` and `quota` in `weights`."""

    documents: DataFrame
    weights: DataFrame
    exponent: float


def mix_sources(
    docs_df: DataFrame,
    config: MixingConfig = MixingConfig(),
    token_count: Column | None = None,
) -> MixResult:
    """Downsample or repeat documents so each `source` meets its quota, to within half a document.

    `token_count` gives a document's size and defaults to its word count. Each output row is one
    copy of a document, with a 0-based `epoch` and its block's `progress` through the source's
    quota, from 0 to about 1. Reading in `progress` order preserves the weights throughout.

    A null `source` is its own group. Null and empty texts have zero tokens, and sources without
    tokens are dropped. Rows with the same source and `doc_id` are sampled together. Empty input
    returns no rows.
    """
    size = F.size(split_words(text_or_empty())) if token_count is None else token_count
    keyed_df = pack_columns(
        docs_df,
        source=F.col("source"),
        key=F.xxhash64(F.lit(config.seed), "doc_id"),
        size=F.greatest(size.cast("bigint"), F.lit(0)),
    )
    doc_sizes = Staged(keyed_df.drop("row"))
    source_stats_df = summarise(
        doc_sizes.rows, ["source"], "count(*) AS docs", "sum(size) AS tokens"
    )
    sources = Staged(
        source_stats_df.filter("tokens > 0"), count="count(*)", total="sum(tokens)"
    )
    total_tokens = sources.figures["total"] or 1
    budget = total_tokens if config.token_budget is None else config.token_budget
    shares_df = sources.rows.withColumn("share", F.col("tokens") / total_tokens)
    exponent, norm = 1.0, 1.0
    if sources.figures["count"]:
        exponent, norm = _bisect_exponent(
            shares_df, sources.figures["count"], budget / total_tokens, config
        )

    weights_df = shares_df.withColumn(
        "weight", F.pow("share", exponent) / norm
    ).selectExpr(
        "source",
        "docs",
        "tokens",
        "weight",
        f"bigint(round(weight * {budget})) AS quota",
    )
    plan = Staged(
        _with_quota_cutoffs(weights_df, doc_sizes.rows, config.seed), replaces=doc_sizes
    )
    sampled_df = _explode_epochs(
        skew_join(keyed_df.drop("size"), plan.rows, "source", "docs"), config.seed
    )
    return MixResult(
        unpack_columns(sampled_df, "epoch", "progress"), weights_df, exponent
    )


def _bisect_exponent(
    shares_df: DataFrame, n_sources: int, mean_epochs: float, config: MixingConfig
) -> tuple[float, float]:
    """Return the smallest exponent within both limits, and its normalization constant.

    Entropy and repetition both decrease as the exponent grows. Each pass over the sources
    evaluates every exponent that the next few bisection steps could need.
    """
    if mean_epochs > config.max_epochs:
        raise ValueError(
            f"the budget needs {mean_epochs:.3g} epochs of {config.max_epochs} allowed"
        )
    target_entropy = config.entropy
    if target_entropy is None:
        target_entropy = (
            _evaluate_exponents(shares_df, [1.0])[0].entropy + 3 * math.log(n_sources)
        ) / 4

    def is_feasible(point: Row) -> bool:
        return (
            point.entropy <= target_entropy
            and mean_epochs * point.largest_boost <= config.max_epochs
        )

    low, step = 0.0, 1.0
    for _ in range(_PASSES):
        step /= 2**_HALVINGS_PER_PASS
        points = _evaluate_exponents(
            shares_df, [low + n * step for n in range(2**_HALVINGS_PER_PASS + 1)]
        )
        best = points[bisect_left(points, True, hi=len(points) - 1, key=is_feasible)]
        low = max(best.exponent - step, 0.0)
    return best.exponent, best.norm


def _evaluate_exponents(shares_df: DataFrame, exponents: list[float]) -> list[Row]:
    """Compute the weights' entropy and the maximum weight-to-share ratio for each exponent."""
    powers_df = shares_df.withColumn(
        "exponent", F.explode(F.lit(exponents))
    ).selectExpr("exponent", "share", "pow(share, exponent) AS power")
    metrics_df = summarise(
        powers_df,
        ["exponent"],
        "sum(power) AS norm",
        "ln(sum(power)) - sum(power * ln(power)) / sum(power) AS entropy",
        "max(power / share) / sum(power) AS largest_boost",
    )
    return sorted(metrics_df.collect())


def _block_rank(epoch_col: str, seed: int) -> Column:
    """Rank a document's block within an epoch. An odd stride permutes the 2**n blocks."""

    def hash_mod_blocks(salt: str) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(seed), F.lit(salt), "source", epoch_col), F.col("blocks")
        )

    block = F.pmod("key", "blocks")
    return (
        block * hash_mod_blocks("stride").bitwiseOR(1) + hash_mod_blocks("start")
    ) % F.col("blocks")


def _with_quota_cutoffs(
    weights_df: DataFrame, sizes_df: DataFrame, seed: int
) -> DataFrame:
    """Add each source's `whole_epochs` and its cutoff: the first document beyond its quota."""
    plan_df = weights_df.selectExpr(
        "*",
        "quota DIV tokens AS whole_epochs",
        "quota % tokens AS rest",
        "shiftleft(1L, int(ceil(log2(docs) / 2))) AS blocks",
    )
    ranked_df = skew_join(sizes_df, plan_df, "source", "docs").withColumn(
        "rank", _block_rank("whole_epochs", seed)
    )
    cutoff_blocks_df = (
        summarise(ranked_df, ["source", "rest", "rank"], "sum(size) AS size")
        .selectExpr(
            "*", "sum(size) OVER (PARTITION BY source ORDER BY rank) - size AS before"
        )
        .filter("before <= rest AND rest < before + size")
        .selectExpr("struct(source, rank) AS block", "rest - before AS room")
    )
    cutoff_docs_df = ranked_df.selectExpr(
        "struct(source, rank) AS block", "key", "size"
    ).join(cutoff_blocks_df, "block")
    midpoints_df = summarise(
        cutoff_docs_df, ["block", "room", "key"], "sum(size) AS size"
    ).selectExpr(
        "*", "sum(size) OVER (PARTITION BY block ORDER BY key) - size / 2 AS halfway"
    )
    cutoffs_df = summarise(
        midpoints_df,
        ["block.source AS stop_source", "block.rank AS stop_rank"],
        "min(IF(halfway >= room, key, NULL)) AS stop_key",
    )
    return plan_df.join(cutoffs_df, F.expr("source <=> stop_source")).drop(
        "stop_source"
    )


def _explode_epochs(docs_with_plan_df: DataFrame, seed: int) -> DataFrame:
    rank = _block_rank("whole_epochs", seed)
    is_before_cutoff = (rank < F.col("stop_rank")) | (
        (rank == F.col("stop_rank")) & F.expr("stop_key IS NULL OR key < stop_key")
    )
    n_copies = F.col("whole_epochs") + (is_before_cutoff & (F.col("rest") > 0)).cast(
        "bigint"
    )
    elapsed_epochs = F.col("epoch") + _block_rank("epoch", seed) / F.col("blocks")
    return docs_with_plan_df.withColumn(
        "epoch", F.explode(F.when(n_copies > 0, F.sequence(F.lit(0), n_copies - 1)))
    ).withColumn("progress", elapsed_epochs * F.col("tokens") / F.col("quota"))
