"""Anomaly scores of postings against their two accounts' profiles, for journal review.

Each leg is compared with the account's other legs on the same side on three features: rouble
amount, weekday and counter account. Each yields a surprisal, the negative log-likelihood of the
leg relative to a typical one. Every profile is smoothed with a bank-wide prior, so an account
with few postings is scored mostly against that prior rather than its own sparse history.
"""

from pyspark.sql import DataFrame, Row

from ledgerloom.marts.turnover import SIDES
from ledgerloom.operators.amounts import pack_decimals, unpacked
from ledgerloom.operators.frames import (
    broadcast_if_small,
    should_use_hash_join,
    summarise,
)
from ledgerloom.sources.scratch import Staged
from ledgerloom.tables import POSTINGS

# Weight of the bank-wide prior in every account's profile, as a pseudo-count of legs.
_BANK_PRIOR_WEIGHT = 5
# Variance floor for log amounts, so an account with one fixed amount tolerates small deviations.
_MIN_VARIANCE = 0.05
# Score of a leg whose account is unknown or not valid on the posting date.
_INVALID_ACCOUNT_SCORE = 5.0
# Approximate maximum number of counterparties listed in one profile row.
_PARTNERS_PER_ROW = 1000
# This many listed counterparties take about as much memory as the rest of a profile row.
_COUNTERPARTIES_PER_ROW = 20

_ACCOUNT_PAIR_KEY = ("debet_account_rk", "credit_account_rk")
_SCORE_COMPONENTS = ("amount", "day", "counter_account", "validity")
_WEEKDAY_COUNTS_EXPR = (
    f"array({', '.join(f'count_if(weekday(oper_date) = {n})' for n in range(7))})"
)


def score_postings(valued_postings: DataFrame) -> DataFrame:
    """Return each posting with its component scores, their sum `score`, and the `main_reason`.

    Profiles are aggregated and staged before they are joined back, so Spark can split skewed
    partitions in each join. Postings are shuffled once per side, without any values that can be
    recomputed from their own columns.
    """
    staged = Staged(
        valued_postings.selectExpr(
            *POSTINGS.columns,
            *_leg_feature_exprs("debet"),
            *_leg_feature_exprs("credit"),
        ),
        mean=f"coalesce(avg({_log_amount_expr('debet')}), 0)",
        variance=f"coalesce(var_pop({_log_amount_expr('debet')}), 1)",
        weekdays=_WEEKDAY_COUNTS_EXPR,
        postings="count(*)",
    )
    pairs = Staged(
        summarise(staged.rows, _ACCOUNT_PAIR_KEY, "count(*) AS pair_legs"),
        novelty="(count_if(pair_legs = 1) + 1) / (coalesce(sum(pair_legs), 0) + 2)",
    )
    bank_stats = Row(**staged.figures, **pairs.figures)
    profiles = {side: _build_profiles(staged.rows, pairs.rows, side) for side in SIDES}
    sharded_postings, debit_profiles = _attach_counterparties(
        staged.rows, profiles["debet"], pairs.rows
    )
    debit_scored = (
        _join_profiles(
            sharded_postings, debit_profiles, bank_stats, "debet_account_rk", "shard"
        )
        .selectExpr(
            "*", "array_contains(partners, credit_account_rk) IS NOT TRUE AS is_one_off"
        )
        .selectExpr(
            *POSTINGS.columns,
            "credit_size",
            "credit_invalid",
            "is_one_off",
            *_leg_score_exprs("debet", bank_stats),
        )
    )
    scored = _join_profiles(
        debit_scored, profiles["credit"], bank_stats, "credit_account_rk"
    ).selectExpr(*debit_scored.columns, *_leg_score_exprs("credit", bank_stats))
    pairs.discard()
    score_columns = [f"{component}_surprise" for component in _SCORE_COMPONENTS]
    reason_cases = " ".join(
        f"WHEN {component}_surprise THEN '{component}'"
        for component in _SCORE_COMPONENTS
    )
    return scored.selectExpr(
        *POSTINGS.columns,
        *(
            f"greatest(debet_{column}, credit_{column}, 0) / 1e6 AS {column}"
            for column in score_columns
        ),
    ).selectExpr(
        "*",
        f"{_round_to_six_places(' + '.join(score_columns))} / 1e6 AS score",
        f"CASE greatest({', '.join(score_columns)}) {reason_cases} END AS main_reason",
    )


def _round_to_six_places(expr: str) -> str:
    """Round to integer millionths so float sums are reproducible. `round` would use decimals."""
    return f"bigint(rint(({expr}) * 1e6))"


def _leg_feature_exprs(side: str) -> list[str]:
    """Build a leg's log rouble amount (null if the amount is unconverted) and its invalid flag."""
    return [
        f"IF({side}_rub = {side}_amount, NULL, log1p(abs(double({side}_rub)))) AS {side}_size",
        f"{side}_ledger IS NULL AS {side}_invalid",
    ]


def _log_amount_expr(side: str) -> str:
    return f"coalesce({side}_size, IF({side}_invalid, NULL, log1p(abs(double({side}_amount)))))"


def _join_profiles(
    postings: DataFrame, profiles: DataFrame, bank_stats: Row, *join_keys: str
) -> DataFrame:
    """Shuffle-join the profiles. Their file size far understates the memory a broadcast needs."""
    counterparty_count = (
        "coalesce(sum(array_size(partners)), 0)"
        if "partners" in profiles.columns
        else "0"
    )
    staged = Staged(
        profiles, size=f"count(*) + {counterparty_count} DIV {_COUNTERPARTIES_PER_ROW}"
    )
    use_hash_join = should_use_hash_join(
        postings.sparkSession, staged.figures["size"], bank_stats.postings
    )
    lookup = staged.rows.hint("shuffle_hash" if use_hash_join else "merge")
    return unpacked(pack_decimals(postings).join(lookup, list(join_keys)))


def _build_profiles(postings: DataFrame, pairs: DataFrame, side: str) -> DataFrame:
    account_key = f"{side}_account_rk"
    leg_stats = summarise(
        postings.selectExpr(
            account_key, "oper_date", f"{_log_amount_expr(side)} AS size"
        ),
        [account_key],
        "count(*) AS legs",
        "count(size) AS sized_legs",
        "sum(size) AS size_sum",
        "sum(size * size) AS square_sum",
        f"{_WEEKDAY_COUNTS_EXPR} AS weekdays",
    )
    one_off_counts = summarise(
        pairs, [account_key], "count_if(pair_legs = 1) AS one_off_partners"
    )
    return leg_stats.join(one_off_counts, account_key)


def _attach_counterparties(
    postings: DataFrame, debit_profiles: DataFrame, pairs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return sharded postings, and profiles listing the `partners` each account paid repeatedly.

    A long list is split across several rows, and `shard` joins a posting to the right one.
    """
    account_key = "debet_account_rk"
    repeat_pairs = pairs.filter("pair_legs > 1")
    shard_counts = summarise(
        repeat_pairs,
        [account_key],
        f"int(ceil(count(*) / {_PARTNERS_PER_ROW})) AS shards",
    )
    skewed_accounts = Staged(shard_counts.filter("shards > 1"), accounts="count(*)")
    shard_lookup = broadcast_if_small(
        skewed_accounts.rows, skewed_accounts.figures["accounts"]
    )

    def with_shard(df: DataFrame, shard_expr: str) -> DataFrame:
        return df.join(shard_lookup, account_key, "left").selectExpr(
            *df.columns, f"{shard_expr} AS shard"
        )

    hash_shard_expr = "pmod(xxhash64(credit_account_rk), coalesce(shards, 1))"
    all_shards_expr = "explode(sequence(0L, coalesce(shards, 1) - 1))"
    join_keys = [account_key, "shard"]
    collect_expr = "collect_list(credit_account_rk) AS partners"
    counterparties = summarise(
        with_shard(repeat_pairs, hash_shard_expr), join_keys, collect_expr
    )
    profiles = with_shard(debit_profiles, all_shards_expr).join(
        counterparties, join_keys, "left"
    )
    return with_shard(postings, hash_shard_expr), profiles


def _leg_score_exprs(side: str, bank_stats: Row) -> list[str]:
    """Build a leg's scores from leave-one-out statistics, so an outlier can't mask itself."""
    log_amount = _log_amount_expr(side)
    weight = _BANK_PRIOR_WEIGHT
    effective_count = f"(sized_legs - 1 + {weight})"
    mean = f"((size_sum - {log_amount} + {weight * bank_stats.mean!r}D) / {effective_count})"
    prior_square_sum = weight * (bank_stats.variance + bank_stats.mean**2)
    variance = f"(square_sum - {log_amount} * {log_amount} + {prior_square_sum!r}D) / {effective_count} - pow({mean}, 2)"
    amount_score = (
        f"pow({log_amount} - {mean}, 2) / (2 * greatest({variance}, {_MIN_VARIANCE}D))"
    )

    priors = [
        weight * (count + 1) / (sum(bank_stats.weekdays) + 7)
        for count in bank_stats.weekdays
    ]
    smoothed_counts = [
        f"weekdays[{day}] + {prior!r}D" for day, prior in enumerate(priors)
    ]
    weekday_count = f"array({', '.join(smoothed_counts)})[weekday(oper_date)]"
    day_score = f"ln(greatest({', '.join(smoothed_counts)}) / ({weekday_count} - 1))"

    # The share of one-off counterparties estimates the probability of a new counterparty.
    novelty_rate = f"(one_off_partners - 1 + {weight * bank_stats.novelty!r}D) / (legs - 1 + {weight})"
    counterparty_score = f"IF(is_one_off AND legs > 1, -ln({novelty_rate}), 0D)"
    validity_score = f"IF({side}_invalid, {_INVALID_ACCOUNT_SCORE}D, 0D)"
    scores = zip(
        _SCORE_COMPONENTS,
        (amount_score, day_score, counterparty_score, validity_score),
        strict=True,
    )
    return [
        f"{_round_to_six_places(expr)} AS {side}_{component}_surprise"
        for component, expr in scores
    ]
