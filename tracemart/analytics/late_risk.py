"""Predict the probability of late delivery for new orders using logistic regression trained on past deliveries."""

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemart.functions.times import days_between
from tracemart.operators.cleaning import filter_not_null
from tracemart.operators.joins import skew_join
from tracemart.sources.scratch import materialize, materialize_measured

# Smoothing pseudo-count for target encoding, which shrinks rare states and seasons toward the overall late rate.
_PRIOR_ORDERS = 30

_CATEGORIES = ("customer_state", "season")
_FEATURES = (
    "customer_state_odds",
    "season_odds",
    "promised_days",
    "items",
    "sellers",
    "freight",
)


def _build_purchase_features(fact_df: DataFrame) -> DataFrame:
    """Select each order's ID, purchase time, label and features, log-scaling numeric features to dampen outliers."""
    promised_days = days_between(F.col("purchased_at"), F.col("estimated_delivery_at"))
    return filter_not_null(fact_df, "purchased_at", "estimated_delivery_at").select(
        "order_id",
        "purchased_at",
        (~F.col("on_time")).alias("late"),
        "customer_state",
        F.month("purchased_at").alias("season"),
        (F.signum(promised_days) * F.log1p(F.abs(promised_days))).alias(
            "promised_days"
        ),
        F.log1p("item_count").alias("items"),
        F.log1p("seller_count").alias("sellers"),
        F.log1p("total_freight").alias("freight"),
    )


def _with_target_encoding(
    orders_df: DataFrame, train_df: DataFrame, late_rate: float
) -> DataFrame:
    """Target-encode state and season as the smoothed log odds of late delivery in the training data.

    One feature per categorical column keeps the model size fixed, however many spellings of a state occur.
    """
    late_count = F.count_if("late") + _PRIOR_ORDERS * late_rate
    on_time_count = F.count_if(~F.col("late")) + _PRIOR_ORDERS * (1 - late_rate)
    for name in _CATEGORIES:
        log_odds_df = train_df.groupBy(name).agg(
            F.log(late_count / on_time_count).alias(f"{name}_odds")
        )
        orders_df = skew_join(orders_df, log_odds_df, name).fillna(
            {f"{name}_odds": math.log(late_rate / (1 - late_rate))}
        )
    return orders_df


def _fit_risk_model(train_df: DataFrame, train_count: int) -> Column:
    """Fit the model and return its predicted probability as a column expression that Spark can compile."""
    # Materialize the input because fitting plans it several times, which would repeat the upstream joins.
    materialized_df = materialize(
        train_df.select(*_FEATURES, F.col("late").cast("double").alias("label"))
    )
    assembled_df = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(materialized_df)
    # Light L2 regularization keeps the weights finite even if a small training set is perfectly separable.
    model = LogisticRegression(regParam=1 / train_count, tol=1e-4).fit(assembled_df)
    terms = (
        F.col(name) * weight
        for name, weight in zip(_FEATURES, model.coefficients.toArray().tolist())
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def score_new_orders(fact_df: DataFrame, cutoff: date) -> DataFrame:
    """Train on orders purchased before ``cutoff`` and predict late-delivery ``risk`` for those on or after it.

    The ``late`` label is included, where known, for evaluation only. If the training set is empty or has a
    single class, no model is fitted and every order is scored with the smoothed training late rate.
    """
    is_new = F.col("purchased_at").cast("date") >= F.lit(cutoff)
    is_train = ~is_new & F.col("late").isNotNull()
    orders_df, counts = materialize_measured(
        _build_purchase_features(fact_df),
        examples=F.count_if(is_train),
        late=F.count_if(is_train & F.col("late")),
    )
    late_rate = (counts["late"] + 1) / (counts["examples"] + 2)
    risk = F.lit(late_rate)
    if 0 < counts["late"] < counts["examples"]:
        orders_df = _with_target_encoding(
            orders_df, orders_df.where(is_train), late_rate
        )
        risk = _fit_risk_model(orders_df.where(is_train), counts["examples"])
    return orders_df.where(is_new).select(
        "order_id", "purchased_at", "late", risk.alias("risk")
    )
