"""Evaluate the models on held-out data."""

import random
from datetime import date, timedelta

import numpy as np
import pytest

from ledgerloom import Books, Period, TableFolder
from ledgerloom.functions.accounts import ASSET, LIABILITY
from ledgerloom.models.account_side import suggest_sides
from ledgerloom.models.anomalies import score_postings
from ledgerloom.models.forecast import forecast_turnover
from ledgerloom.models.segments import segment_accounts
from ledgerloom.queries import models
from ledgerloom.tables import ACCOUNTS, POSTINGS, TURNOVER
from tests.small_bank import account, store_tables
from tests.support import to_multiset, make_df, jan, run_sql


def test_forecast_beats_training_mean_baseline_on_march_holdout(spark, data_root):
    folder = data_root / "sf0.01"
    forecast_pdf = models.ledger_turnover_forecast(spark, str(folder)).toPandas()
    training_df = Books(
        TableFolder(spark, folder), Period(jan(1), date(2018, 2, 28))
    ).turnover
    totals = dict(
        training_df.groupBy("ledger_account").sum("debet_amount_rub").collect()
    )
    actual = forecast_pdf.actual_rub.astype(float)
    baseline = forecast_pdf.ledger_account.map(totals) / 59
    assert len(forecast_pdf) == 31 * len(totals)
    assert (
        np.isfinite(forecast_pdf.forecast_rub).all()
        and forecast_pdf.forecast_rub.min() >= 0
    )
    assert (forecast_pdf.forecast_rub - actual).abs().sum() < (
        baseline.astype(float) - actual
    ).abs().sum()


def test_forecast_ignores_future_data_outliers_and_negative_turnover(spark):
    training_period = Period(jan(9), jan(28))
    horizon = Period(jan(29), date(2018, 2, 4))
    normal_rows = [
        (day, "1", 100) for day in training_period.days() if day.weekday() < 5
    ]
    reversals = [(day, "2", -1) for day, _, _ in normal_rows]
    rows = (
        normal_rows
        + reversals
        + [(jan(10), "1", 10**9), (jan(29), "1", 10**9), (jan(30), "3", 5)]
    )
    schema = "on_date date, ledger_account string, debet_amount_rub decimal(23,8)"
    forecast_df = forecast_turnover(
        make_df(spark, schema, rows), training_period, horizon
    )
    assert to_multiset(forecast_df.drop("actual_rub")) == to_multiset(
        (ledger_account, day, 100 * (ledger_account == "1" and day.weekday() < 5))
        for ledger_account in "12"
        for day in horizon.days()
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_segments_have_low_within_cluster_variance(spark, data_root, scale):
    accounts_pdf = models.account_segments(spark, str(data_root / scale)).toPandas()
    log_features = np.log1p(
        accounts_pdf[["active_days", "debet_rub", "credit_rub"]].astype(float).abs()
    )
    features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = features.groupby(accounts_pdf.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == list(range(6))
    assert (squared_distances.argmin(axis=1) == accounts_pdf.segment).mean() >= 0.95
    assert (
        squared_distances[accounts_pdf.index, accounts_pdf.segment].sum()
        <= 0.35 * features.size
    )


def test_identical_accounts_share_a_segment(spark):
    turnover_df = make_df(
        spark, TURNOVER, [(jan(1), key, 3, 3, 0, 0) for key in range(4)]
    )
    assert to_multiset(segment_accounts(turnover_df).select("segment")) == to_multiset(
        [(0,)] * 4
    )


def test_side_classifier_meets_auc_threshold_on_held_out_labels(spark, data_root):
    accounts_pdf = models.account_side_classifier(
        spark, str(data_root / "sf0.01")
    ).toPandas()
    asset_scores = accounts_pdf.asset_probability[
        accounts_pdf.known_side == ASSET
    ].to_numpy()
    liability_scores = accounts_pdf.asset_probability[
        accounts_pdf.known_side == LIABILITY
    ].to_numpy()
    assert (asset_scores[:, None] > liability_scores).mean() >= 0.65
    assert accounts_pdf.asset_probability.between(0, 1).all()
    assert (
        (accounts_pdf.suggested_side == ASSET)
        == (accounts_pdf.asset_probability >= 0.5)
    ).all()


def test_account_label_does_not_leak_into_its_own_prediction(spark):
    rows = [
        (jan(1), 20 + key, key, None, 10)
        for key in range(20)
        for _ in range(key % 4 + 1)
    ]

    def predict_asset_probability(own_side: str, label_count: int = 40) -> float:
        sides = [own_side, *[ASSET] * 19, *[LIABILITY] * 20][:label_count]
        accounts_df = make_df(
            spark,
            ACCOUNTS,
            [account(key, 11111, side) for key, side in enumerate(sides)],
        )
        predictions_df = suggest_sides(make_df(spark, POSTINGS, rows), accounts_df)
        return predictions_df.where("account_rk = 0").first().asset_probability

    baseline_probability = predict_asset_probability(ASSET)
    assert baseline_probability > 0.5
    assert predict_asset_probability(LIABILITY) == pytest.approx(baseline_probability)
    assert predict_asset_probability(LIABILITY, label_count=1) == 0.5


def test_injected_anomalies_get_highest_scores(warehouse, tmp_path):
    rng = random.Random(8)
    weekdays = [day for day in Period(jan(8), jan(31)).days() if day.weekday() < 5]
    amounts = [round(rng.lognormvariate(5, 0.2), 2) for _ in range(600)]
    normal_rows = [
        (rng.choice(weekdays), 10 + i % 3, i % 3, amount, amount)
        for i, amount in enumerate(amounts)
    ]
    anomalies = {
        "amount": (weekdays[0], 10, 0, 90_000, 90_000),
        "day": (weekdays[0] - timedelta(1), 11, 1, 150, 150),
        "counter_account": (weekdays[0], 10, 2, 150, 150),
        "validity": (weekdays[0], 98, 99, None, None),
    }
    accounts = [account(key, 11111, ASSET) for key in (0, 1, 2, 10, 11, 12)]
    store_tables(
        warehouse,
        tmp_path,
        {POSTINGS: [*normal_rows, *anomalies.values()], ACCOUNTS: accounts},
    )
    top_rows = (
        score_postings(Books(warehouse).valued_postings()).orderBy("score").tail(4)
    )
    assert {row.main_reason: row[:5] for row in top_rows} == anomalies


def test_every_posting_gets_a_finite_score(spark, ledger_folder):
    scored_postings = models.posting_anomaly_scores(spark, str(ledger_folder)).toArrow()
    assert to_multiset(scored_postings.select(POSTINGS.columns)) == to_multiset(
        run_sql(ledger_folder, "FROM ft_posting_f")
    )
    scores = scored_postings["score"].to_numpy()
    assert np.isfinite(scores).all() and scores.min() >= 0
