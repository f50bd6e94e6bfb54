"""Tests for queries with no exact expected result, checked by error bound or accuracy on later orders."""

import os
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import collect_sorted_rows, fetch_sql_rows
from tracemart.analytics import late_risk, paid_orders
from tracemart.analytics import queries as analytics
from tracemart.models.queries import fact_orders
from tracemart.sources.scratch import materialize

CUTOFF = date(2024, 7, 1)


@pytest.fixture(scope="module")
def large_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(params=["large_data", "awkward", "no_data"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def fact(spark, awkward):
    return materialize(fact_orders(spark, awkward))


def assert_rank_within(estimate, values, quantile, relative_error):
    values = np.array(values)
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (quantile + relative_error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - relative_error) * len(values) - 1


def area_under_curve(predictions):
    """Return the ROC AUC of (late, score) pairs: the probability that a late order scores above an on-time one."""
    late_scores, on_time_scores = (
        np.sort([score for is_late, score in predictions if is_late is label])
        for label in (True, False)
    )
    ranks = np.searchsorted(on_time_scores, late_scores, "left") + np.searchsorted(
        on_time_scores, late_scores, "right"
    )
    return ranks.sum() / (2 * len(late_scores) * len(on_time_scores))


def test_approx_seller_quartiles_are_within_one_percent_rank_error(spark, data):
    prices = defaultdict(list)
    for seller, price in fetch_sql_rows("stg_order_items", data, "seller_id", "price"):
        if None not in (seller, price):
            prices[seller].append(price)
    actual_rows = collect_sorted_rows(analytics.approx_seller_quartiles(spark, data))
    assert [row[0] for row in actual_rows] == sorted(prices)
    for seller, count, min_price, *quartiles, max_price in actual_rows:
        assert (count, min_price, max_price) == (
            len(prices[seller]),
            min(prices[seller]),
            max(prices[seller]),
        )
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            assert_rank_within(estimate, prices[seller], quantile, 0.01)


def test_sample_respects_limit_and_draws_fact_rows_without_replacement(
    spark, awkward, fact
):
    sample_counts = Counter(
        collect_sorted_rows(analytics.paid_orders_sample(spark, awkward, limit=40))
    )
    assert sample_counts.total() == 40
    assert sample_counts <= Counter(
        collect_sorted_rows(paid_orders.extract_paid_orders(fact))
    )


def test_risk_scores_have_no_target_leakage(fact):
    is_before_cutoff = F.col("purchased_at").cast("date") < F.lit(CUTOFF)
    outcome_columns = (
        "on_time",
        "order_status",
        "delivered_customer_at",
        "delivery_days",
    )
    masked_df = fact.withColumns(
        {name: F.when(is_before_cutoff, F.col(name)) for name in outcome_columns}
    )
    predictions = (
        late_risk.score_new_orders(orders_df, CUTOFF).collect()
        for orders_df in (fact, masked_df)
    )
    baseline_scores, masked_scores = (
        sorted(order.risk for order in scored_orders) for scored_orders in predictions
    )
    assert len(set(baseline_scores)) > 1
    assert baseline_scores == pytest.approx(masked_scores)


def test_risk_defaults_to_one_half_without_training_data(fact):
    assert set(
        collect_sorted_rows(late_risk.score_new_orders(fact, date(2000, 1, 1)), "risk")
    ) == {(0.5,)}
