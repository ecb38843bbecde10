"""Queries that train and apply the models on the quarter's postings."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.models.account_side import suggest_sides
from ledgerloom.models.anomalies import score_postings
from ledgerloom.models.forecast import forecast_turnover
from ledgerloom.models.segments import segment_accounts
from ledgerloom.periods import Period
from ledgerloom.queries.workspace import QUARTER, load_books


def ledger_turnover_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast March's daily debit turnover per ledger code, training on January and February."""
    march = QUARTER.whole_months()[-1]
    turnover = load_books(spark, data_dir, QUARTER).turnover
    return forecast_turnover(turnover, Period(QUARTER.first, march.eve), march)


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into six segments by activity."""
    return segment_accounts(load_books(spark, data_dir).turnover)


def account_side_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the side of every account with postings, training on accounts with a known side."""
    books = load_books(spark, data_dir)
    return suggest_sides(books.postings, books.accounts)


def posting_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each posting relative to its accounts' usual activity."""
    return score_postings(load_books(spark, data_dir).valued_postings(counted=True))
