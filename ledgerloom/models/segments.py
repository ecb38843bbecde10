"""Account segmentation by activity, using k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from ledgerloom.functions.money import total_sum
from ledgerloom.operators.frames import summarise
from ledgerloom.sources.scratch import Staged

_MEASURES = ("active_days", "debet_rub", "credit_rub")


def segment_accounts(
    turnover: DataFrame, num_segments: int = 6, seed: int = 1
) -> DataFrame:
    """Return each account's active days and rouble turnover, with its assigned `segment`.

    The measures span orders of magnitude, so they are log-transformed and standardised.
    """
    log_exprs = {name: f"log1p(abs(double({name})))" for name in _MEASURES}
    activity = Staged(
        summarise(
            turnover,
            ["account_rk"],
            "count(*) AS active_days",
            f"{total_sum('debet_amount_rub')} AS debet_rub",
            f"{total_sum('credit_amount_rub')} AS credit_rub",
        ),
        accounts="count(*)",
        **{f"{name}_mean": f"avg({expr})" for name, expr in log_exprs.items()},
        **{f"{name}_spread": f"stddev_pop({expr})" for name, expr in log_exprs.items()},
    )
    if not activity.figures["accounts"]:
        return activity.rows.selectExpr("*", "0 AS segment")

    def z_score_expr(name: str) -> str:
        mean = activity.figures[f"{name}_mean"]
        stddev = activity.figures[f"{name}_spread"]
        return (
            f"({log_exprs[name]} - {mean!r}D) / {stddev!r}D" if stddev > 1e-12 else "0D"
        )

    features = VectorAssembler(
        inputCols=[f"{name}_z" for name in _MEASURES], outputCol="features"
    ).transform(
        activity.rows.selectExpr(
            "*", *(f"{z_score_expr(name)} AS {name}_z" for name in _MEASURES)
        )
    )
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=40, tol=0.01, predictionCol="segment"
    )
    return (
        kmeans.fit(features)
        .transform(features)
        .select(*activity.rows.columns, "segment")
    )
