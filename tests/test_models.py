"""Tests for the ML models. Predictive quality is evaluated on held-out data."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallywatch.models import fraud, triage
from tallywatch.models.anomalies import score_anomalies
from tallywatch.models.forecast import forecast_hourly_volume
from tallywatch.models.scorer import Scorer
from tallywatch.models.segments import segment_accounts
from tallywatch.operators.labels import transaction_labels
from tallywatch.plans import learning
from tallywatch.plans.history import WINDOW_TOTALS_SQL
from tallywatch.sources.exports import read_export
from tests.support import (
    START,
    assert_matches_sql,
    assert_same_rows,
    make_lake_df,
    lake_row,
    rows,
    sql_rows,
)

SECONDS_PER_DAY = 86_400


@pytest.fixture(scope="module")
def large_export(data_root):
    return str(data_root / "sf0.1")


def area_under_roc(scored):
    pairs = rows(scored, "label", "score")
    negatives = sorted(score for label, score in pairs if label is False)
    positives = [score for label, score in pairs if label]
    doubled_ranks = [
        bisect_left(negatives, s) + bisect_right(negatives, s) for s in positives
    ]
    return sum(doubled_ranks) / (2 * len(doubled_ranks) * len(negatives))


def assert_all_scored(scored):
    assert all(0 <= score <= 1 for (score,) in rows(scored, "score"))


def test_triage_labels_and_scores_every_alert(spark, any_export):
    scored = learning.alert_triage_model(spark, any_export)
    assert_all_scored(scored)
    assert_matches_sql(scored.drop("score"), learning.LABELLED_ALERTS_SQL, any_export)


def test_fraud_model_labels_and_scores_every_transaction_id(spark, any_export):
    scored = learning.transaction_fraud_model(spark, any_export)
    assert_all_scored(scored)
    assert_matches_sql(
        scored.drop("score"), learning.LABELLED_TRANSACTIONS_SQL, any_export
    )


def test_stream_scores_valid_records_once_and_identical_payloads_equally(
    spark, any_export
):
    scored = learning.stream_model_scoring(spark, any_export)
    assert_all_scored(scored)
    assert_matches_sql(scored.drop("score"), learning.LABELLED_RECORDS_SQL, any_export)

    records = read_export(spark, any_export, "topic_records")
    scores_by_payload = defaultdict(set)
    for payload, score in rows(
        scored.join(records, scored.columns[:2]), "payload", "score"
    ):
        scores_by_payload[payload].add(score)
    assert all(
        len(distinct_scores) == 1 for distinct_scores in scores_by_payload.values()
    )


def test_triage_meets_holdout_auc_threshold_without_label_leakage(
    spark, large_export, tmp_path
):
    alerts = read_export(spark, large_export, "stored_alerts")
    reviews = read_export(spark, large_export, "alert_reviews")
    scored = triage.score_alerts(alerts, reviews, f"{tmp_path}/all")
    auc = area_under_roc(scored.filter("held_out"))
    assert auc >= 0.70
    reported_auc = spark.read.parquet(f"{tmp_path}/all/quality").first().area_under_roc
    assert reported_auc == pytest.approx(auc, abs=0.005)
    assert Scorer.load(f"{tmp_path}/all/model").pipeline.stages

    held_out = scored.filter("held_out").select(F.col("id").alias("alert_id"))
    refit = triage.score_alerts(
        alerts, reviews.join(held_out, "alert_id", "anti"), f"{tmp_path}/b"
    )
    assert dict(rows(refit, "id", "score")) == pytest.approx(
        dict(rows(scored, "id", "score"))
    )


def test_fraud_model_meets_holdout_auc_threshold_without_label_leakage(
    spark, sample_export, tmp_path
):
    lake = read_export(spark, sample_export, "lake_transactions")
    labels = transaction_labels(read_export(spark, sample_export, "transaction_labels"))
    scored = fraud.score_lake(lake, labels, f"{tmp_path}/all")
    assert area_under_roc(scored.filter("held_out")) >= 0.85

    train_labels = labels.join(scored.filter("held_out"), "transaction_id", "anti")
    refit = fraud.score_lake(lake, train_labels, f"{tmp_path}/blind")
    columns = ("transaction_id", "score")
    assert dict(rows(refit, *columns)) == pytest.approx(dict(rows(scored, *columns)))


def test_live_model_meets_out_of_time_auc_threshold(spark, large_export):
    assert area_under_roc(learning.stream_model_scoring(spark, large_export)) >= 0.80


def test_single_class_training_data_gives_constant_scores(spark):
    history = make_lake_df(
        spark, [lake_row(10**n, transaction_id=str(n)) for n in range(4)]
    )
    labels = history.select("transaction_id", F.lit(True).alias("label"))
    scored = fraud.score_live(history, fraud.train_live_scorer(history, labels))
    assert len(set(rows(scored, "score"))) == 1


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_have_low_inertia_and_match_nearest_centroid(spark, data_root, size):
    export = str(data_root / size)
    segmented = learning.account_segments(spark, export)
    assert_matches_sql(segmented.drop("segment"), learning.ACCOUNT_FEATURES_SQL, export)

    table = np.array(rows(segmented.drop("account_id")))
    features, segments = table[:, :3], table[:, 3].astype(int)
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    assert ((features - centroids[segments]) ** 2).sum() <= 0.4 * (features**2).sum()
    nearest = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == segments).mean() >= 0.9


@pytest.mark.parametrize("accounts", ["", "A", "AB"])
def test_segmentation_handles_fewer_accounts_than_segments(spark, accounts):
    payments = make_lake_df(
        spark, [lake_row(5, account=account) for account in accounts]
    )
    assert rows(segment_accounts(payments), "segment") == [(0,)] * len(accounts)


def test_forecast_error_is_within_25_percent_on_high_volume_day(spark, large_export):
    hours = rows(learning.hourly_volume_forecast(spark, large_export))
    assert len(hours) == 24
    error = sum(abs(actual - forecast) for _, actual, forecast in hours)
    assert error <= 0.25 * sum(actual for _, actual, _ in hours)


def test_forecast_zero_fills_empty_hours_and_uses_only_prior_days(spark):
    counts_by_day = {-4: 2, -2: 90, -1: 4, 0: 7, 1: 500}
    payments = [
        lake_row(None, day * SECONDS_PER_DAY)
        for day, n in counts_by_day.items()
        for _ in range(n)
    ]
    midnight = START.replace(hour=0)
    empty_hours = [
        (midnight + timedelta(hours=h), 0, 0.0) for h in range(24) if h != START.hour
    ]
    forecast = forecast_hourly_volume(make_lake_df(spark, payments), START.date())
    assert_same_rows(rows(forecast), [(START, 7, 3.0), *empty_hours])


def test_forecast_is_empty_for_empty_lake(spark, empty_export):
    assert learning.hourly_volume_forecast(spark, empty_export).isEmpty()


def test_every_window_is_ranked_by_descending_anomaly_score(spark, any_export):
    scored = learning.window_anomaly_scores(spark, any_export)
    totals = [(*row[:2], *row[3:]) for row in sql_rows(WINDOW_TOTALS_SQL, any_export)]
    assert_same_rows(rows(scored, *scored.columns[:4]), totals)
    ranked = rows(scored, -F.col("anomaly_score"), "anomaly_rank")
    negated_scores = sorted(score for score, _ in ranked)
    assert all(rank == bisect_left(negated_scores, score) + 1 for score, rank in ranked)


def test_injected_anomalies_rank_first_and_report_most_unusual_feature(spark):
    normal_rows = [lake_row(40, account=f"usual {i}") for i in range(300)]
    outliers = [
        lake_row(1e7, account="total"),
        *[lake_row(2, account="count")] * 20,
        lake_row(40, account="rare_category", merchant_category=None),
        lake_row(40, 9 * 3600, account="time_of_day"),
    ]
    top_df = score_anomalies(make_lake_df(spark, normal_rows + outliers)).filter(
        "anomaly_rank <= 4"
    )
    features = ["count", "rare_category", "time_of_day", "total"]
    assert sorted(rows(top_df, "account_id", "most_unusual")) == list(
        zip(features, features)
    )
