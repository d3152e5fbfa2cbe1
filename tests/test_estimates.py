"""Test that sketches stay within error bounds and models beat baselines on held-out orders."""

import json
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import make_item, order, rows, run_sql, make_transaction
from tiffinhouse.catalog import JOBS
from tiffinhouse.crosscheck import inline_dependencies
from tiffinhouse.learning.recommendations import explode_position_ranges
from tiffinhouse.model.periods import HOLDOUT_START
from tiffinhouse.runtime.session import setting

HOLDOUT_START_TS = pd.Timestamp(HOLDOUT_START)


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="module")
def run(spark, folder):
    return (
        lambda job: JOBS[job](spark, folder).toArrow().to_pandas(date_as_object=False)
    )


def select(folder: str, columns: str, table: str, condition: str) -> pd.DataFrame:
    sql = f"-- uses: {table}\nselect {columns} from {table} where {condition}"
    return run_sql(folder, inline_dependencies(sql)).to_pandas(date_as_object=False)


@pytest.fixture(scope="module")
def closed(folder) -> pd.DataFrame:
    columns = "restaurant_key, user_key, date, date_trunc('month', date) as month_start"
    return select(
        folder, columns, "last_orders", "final_status = 'CLOSED' and date is not null"
    )


@pytest.fixture(scope="module")
def deliveries(folder) -> pd.DataFrame:
    columns = """courier_id, rate, order_ts, date_trunc('month', order_ts) as month_start,
        hour(order_ts) as hour,
        (epoch_us(delivery_ts) - epoch_us(order_ts)) // 1000000 as seconds"""
    return select(folder, columns, "last_deliveries", "delivery_ts >= order_ts")


def test_active_user_estimates_are_close_to_exact_counts(run, closed):
    estimates = run("approx_active_users")
    orders = closed.dropna()
    month_keys = ["month_start"]
    levels = {
        "restaurant_month": ["restaurant_key", *month_keys],
        "month": month_keys,
        "total": [],
    }
    for level, group_keys in levels.items():
        users = orders.assign(level=level).groupby(["level", *group_keys]).user_key
        exact = users.agg(["size", "nunique"])
        joined = estimates[estimates.level == level].join(
            exact, on=["level", *group_keys]
        )
        assert (
            len(joined) == len(exact) and (joined.orders_count == joined["size"]).all()
        )
        error = (joined.users_estimate - joined["nunique"]).abs()
        assert (error <= np.maximum(1, 0.03 * joined["nunique"])).all()


def test_delivery_quantiles_are_within_rank_error_bound(run, deliveries):
    estimates = run("approx_delivery_quantiles").set_index(
        ["month_start", "order_hour"]
    )
    groups = deliveries.groupby(["month_start", "hour"]).seconds
    assert len(estimates) == groups.ngroups
    for key, seconds in groups:
        row = estimates.loc[key]
        tolerance = 0.002 * len(seconds) + 1
        assert row.deliveries == len(seconds)
        for percentile in (50, 90, 99):
            ranks = (
                np.flatnonzero(np.sort(seconds) == row[f"p{percentile}_seconds"]) + 1
            )
            assert np.abs(ranks - percentile * len(seconds) / 100).min() <= tolerance


def test_frequent_products_include_all_heavy_hitters_and_exclude_rare_items(
    run, folder
):
    sold_items = select(folder, "product_key", "last_items", "final_status = 'CLOSED'")
    counts = sold_items.product_key.value_counts()
    estimates = run("approx_frequent_products").set_index("product_key")
    total = counts.sum()
    assert len(estimates) > 0 and (estimates.total_items == total).all()
    assert set(counts[counts > 0.001 * total].index) <= set(estimates.index)
    assert (counts[estimates.index] >= 0.0005 * total).all()
    assert (
        (estimates.items_estimate - counts[estimates.index]).abs() <= 0.00025 * total
    ).all()


def test_cancellation_model_meets_auc_and_calibration_thresholds(run):
    scored = run("predict_cancellation")
    n_positive = scored.cancelled.sum()
    n_negative = (~scored.cancelled).sum()
    auc = (
        scored.probability.rank()[scored.cancelled].mean() - (n_positive + 1) / 2
    ) / n_negative
    assert len(scored) >= 5000 and scored.probability.between(0, 1).all()
    assert auc >= 0.65
    assert abs(scored.probability.mean() - scored.cancelled.mean()) <= 0.02


def test_cancellation_model_has_no_label_leakage(spark, extracts):
    def predict_probabilities(status: str):
        history = [
            order(f"o{n}", f"2022-05-01 {n:02}:00", ["CLOSED", "CANCELLED"][n % 3 == 0])
            for n in range(24)
        ]
        holdout = [
            order("new", "2022-06-01", status),
            order("odd", "2022-06-02", status, by=None),
        ]
        result = JOBS["predict_cancellation"](
            spark, extracts(order_docs=history + holdout)
        )
        return [
            probability for _, probability in rows(result, "order_key", "probability")
        ]

    assert predict_probabilities("CLOSED") == pytest.approx(
        predict_probabilities("CANCELLED")
    )


def test_predicted_ratings_beat_mean_baseline(run, deliveries):
    rated = deliveries[deliveries.rate.between(1, 5) & deliveries.courier_id.notna()]
    scored = run("predict_delivery_rate")
    train_mean = rated[rated.order_ts < HOLDOUT_START_TS].rate.mean()
    assert len(scored) == (rated.order_ts >= HOLDOUT_START_TS).sum()
    assert scored.predicted_rate.between(1, 5).all()
    assert math.dist(scored.rate, scored.predicted_rate) <= 0.85 * math.hypot(
        *(scored.rate - train_mean)
    )


def test_forecast_beats_seasonal_naive_baseline(run, closed):
    daily_counts = closed.groupby(["restaurant_key", closed.date.dt.normalize()]).size()
    forecast = run("forecast_daily_orders")

    def get_lagged_counts(lag_days: int) -> np.ndarray:
        days = forecast.forecast_date - pd.Timedelta(days=lag_days)
        return daily_counts.reindex(
            list(zip(forecast.restaurant_key, days)), fill_value=0
        ).to_numpy()

    assert (
        len(forecast)
        == 7 * closed[closed.date < HOLDOUT_START_TS].restaurant_key.nunique()
    )
    assert (forecast.actual_orders == get_lagged_counts(0)).all() and (
        forecast.forecast_orders >= 0
    ).all()
    squared_error = math.dist(forecast.forecast_orders, get_lagged_counts(0)) ** 2
    assert (
        squared_error
        <= 0.7 * math.dist(get_lagged_counts(7), get_lagged_counts(0)) ** 2
    )


def test_forecast_captures_trend_and_weekly_seasonality(spark, extracts):
    days = pd.date_range("2022-02-01", "2022-06-07")
    orders = [
        order(f"{day}-{n}", str(day))
        for day_index, day in enumerate(days)
        for n in range((30 + day_index // 2) * (2 if day.weekday() >= 5 else 1))
    ]
    forecast = JOBS["forecast_daily_orders"](spark, extracts(order_docs=orders))
    actual, predicted = zip(*rows(forecast, "actual_orders", "forecast_orders"))
    assert len(actual) == 7 and predicted == pytest.approx(actual, rel=0.05)


def test_forecast_handles_stale_history(spark, extracts):
    days = pd.date_range("2019-01-01", "2019-03-31")
    orders = [order(f"{day}-{n}", str(day)) for day in days for n in range(4)]
    forecast = JOBS["forecast_daily_orders"](spark, extracts(order_docs=orders))
    assert [value for (value,) in rows(forecast, "forecast_orders")] == pytest.approx(
        [4] * 7
    )


def test_recommendations_exclude_visited_restaurants_and_beat_popularity_baseline(
    run, closed
):
    orders = closed.dropna()
    train = orders[orders.date < HOLDOUT_START_TS]
    holdout = orders[orders.date >= HOLDOUT_START_TS]
    visited, holdout_visits = (
        split.groupby("user_key").restaurant_key.agg(set) for split in (train, holdout)
    )
    popular = (
        train.groupby("restaurant_key")
        .user_key.nunique()
        .sort_values(ascending=False)
        .index
    )

    hits = baseline_hits = 0
    recs_by_user = run("recommend_restaurants").sort_values("place").groupby("user_key")
    assert recs_by_user.ngroups == len(visited)
    for user_key, recs in recs_by_user:
        assert (
            list(recs.place) == [1, 2, 3, 4, 5] and recs.score.is_monotonic_decreasing
        )
        assert len(set(recs.restaurant_key) - visited[user_key]) == 5
        baseline = [
            key
            for key in popular[: len(visited[user_key]) + 5]
            if key not in visited[user_key]
        ][:5]
        hits += not holdout_visits.get(user_key, set()).isdisjoint(recs.restaurant_key)
        baseline_hits += not holdout_visits.get(user_key, set()).isdisjoint(baseline)
    assert hits >= 1.5 * baseline_hits


def test_recommends_fewer_restaurants_only_when_candidates_are_exhausted(
    spark, extracts
):
    visits = {"everywhere": "abcdefg", "nearly": "abcdef", "once": "a"}
    orders = [
        order(f"{user}{r}", "2022-02-01", place=r, by=user)
        for user in visits
        for r in visits[user]
    ]
    recs_df = JOBS["recommend_restaurants"](spark, extracts(order_docs=orders))
    expected = [("nearly", "g")] + [
        ("once", restaurant_key) for restaurant_key in "bcdef"
    ]
    assert rows(recs_df, "user_key", "restaurant_key") == expected


def test_candidates_of_skewed_user_are_spread_across_partitions(spark):
    skewed_user_df = spark.sql(
        "select 'guest' as user_key, 1L as first, 200000L as last"
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        partition_sizes = dict(
            rows(
                explode_position_ranges(skewed_user_df)
                .groupBy(F.spark_partition_id())
                .count()
            )
        )
    assert (
        sum(partition_sizes.values()) == 200_000
        and max(partition_sizes.values()) < 70_000
    )


def test_user_segments_have_low_within_cluster_variance(run, closed):
    users = run("segment_users").set_index("user_key").sort_index()
    days = closed.assign(day=closed.date.dt.normalize()).groupby("user_key").day
    assert (users.orders_count == days.size()).all()
    assert (users.recency_days == (days.max().max() - days.max()).dt.days).all()

    spent = users.spent.astype(float).clip(lower=0)
    features = np.column_stack(
        [users.recency_days, np.log(users.orders_count), np.log1p(spent)]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[users.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == users.segment).mean() >= 0.98
    assert (
        distances[np.arange(len(users)), users.segment].sum()
        <= 0.3 * (features**2).sum()
    )


def test_account_earning_bonuses_on_cancelled_orders_ranks_first(spark, extracts):
    orders, events = [], []
    for account_id in range(20):
        for n in range(8):
            cancelled = account_id == 13 or (n == 0 and account_id % 2)
            order_key = f"o{account_id}-{n}"
            status = "CANCELLED" if cancelled else "CLOSED"
            orders.append(
                order(order_key, status=status, items=[make_item("p", 1, 500)])
            )
            event = make_transaction(order_key, p=(0, 15))
            payload = json.loads(event["event_value"]) | {"user_id": account_id}
            events.append(event | {"event_value": json.dumps(payload)})
    ranked_df = JOBS["detect_bonus_abuse"](
        spark, extracts(order_docs=orders, bonus_outbox=events)
    )
    ranking = rows(ranked_df, "place", "account_id", "void_orders", "earned_on_void")
    assert ranking[0] == (1, 13, 8, 120) and [row[0] for row in ranking] == list(
        range(1, 21)
    )
