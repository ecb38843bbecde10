"""Classify accounts as assets or liabilities from their posting activity."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from ledgerloom.functions.accounts import ASSET, LIABILITY
from ledgerloom.marts.turnover import posting_legs
from ledgerloom.operators.frames import summarise
from ledgerloom.operators.versions import START
from ledgerloom.sources.scratch import Staged

# Each feature is an aggregate over an account's legs. Count shares are smoothed towards 0.5, so
# small samples carry little weight. Amounts are only used to compare debits with credits, which
# keeps the features currency-independent.
_FEATURES = {
    "debit_share": "(count_if(is_debit) + 2) / (count(*) + 4)",
    "settled_debit_share": "(count_if(is_debit) + 15) / (count(*) + 30)",
    "debit_value_share": "coalesce(try_divide(sum(IF(is_debit, size, 0)), sum(size)), 0.5D)",
    "debit_size_lead": "coalesce(avg(IF(is_debit, log1p(size), NULL))"
    " - avg(IF(is_debit, NULL, log1p(size))), 0D)",
    "activity": "ln(count(*))",
}


def suggest_sides(
    postings: DataFrame, accounts: DataFrame, num_folds: int = 3
) -> DataFrame:
    """Return `known_side`, `asset_probability` and `suggested_side` for each account with postings.

    Predictions are out-of-fold: accounts are hashed into folds, and each fold is scored by a
    logistic regression trained on the others. This prevents label leakage.
    """
    latest_side = f"max_by(char_type, {START})"
    labels = summarise(accounts, ["account_rk"], f"{latest_side} AS known_side").filter(
        f"known_side IN ('{ASSET}', '{LIABILITY}')"
    )
    features = summarise(
        posting_legs(postings).selectExpr("*", "abs(double(amount)) AS size"),
        ["account_rk"],
        *(f"{expr} AS {name}" for name, expr in _FEATURES.items()),
    )
    examples = Staged(
        features.join(labels, "account_rk", "left").selectExpr(
            "*",
            f"double(known_side = '{ASSET}') AS label",
            f"pmod(xxhash64(account_rk), {num_folds}) AS fold",
        ),
        **{
            f"base_rate_{fold}": f"avg(IF(fold = {fold}, NULL, label))"
            for fold in range(num_folds)
        },
    )
    when_clauses = " ".join(
        f"WHEN {fold} THEN {_fit_fold(examples.rows, fold, examples.figures[f'base_rate_{fold}'])}"
        for fold in range(num_folds)
    )
    return examples.rows.selectExpr(
        "account_rk", "known_side", f"CASE fold {when_clauses} END AS asset_probability"
    ).selectExpr(
        "*", f"IF(asset_probability >= 0.5, '{ASSET}', '{LIABILITY}') AS suggested_side"
    )


def _fit_fold(examples: DataFrame, holdout_fold: int, base_rate: float | None) -> str:
    """Fit on all folds but `holdout_fold` and return a SQL expression for the asset probability."""
    if base_rate in (None, 0, 1):
        return f"{0.5 if base_rate is None else base_rate}D"
    training_data = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(examples.filter(f"label IS NOT NULL AND fold != {holdout_fold}"))
    model = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4).fit(training_data)
    weights = zip(model.coefficients.toArray().tolist(), _FEATURES, strict=True)
    terms = " + ".join(f"{weight!r}D * {name}" for weight, name in weights)
    return f"1 / (1 + exp(-({model.intercept!r}D + {terms})))"
