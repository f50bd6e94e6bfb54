"""Check query scalability by inspecting physical plans."""

import re

import pytest
from pyspark.sql import functions as F
from tracemart.analytics import queries as analytics
from tracemart.lineage import queries as lineage
from tracemart.models import fact
from tracemart.models import queries as models
from tracemart.operators.joins import skew_join
from tracemart.operators.partitioning import repartition_small_scan
from tracemart.quality import queries as quality


@pytest.fixture
def plan_of(capsys, configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.debug.maxToStringFields": "1000",
        }
    )

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def measures_of_hot_orders(spark, data_folder):
    staging_models = (
        models.stg_orders,
        models.stg_order_items,
        models.stg_order_payments,
    )
    return fact.with_measures(
        *(model(spark, data_folder) for model in staging_models), together=False
    )


@pytest.mark.usefixtures("spread_out")
@pytest.mark.parametrize(
    ("query", "exchanges"),
    [(models.item_rollup, 1), (models.fact_orders, 6), (models.monthly_kpis, 7)],
)
def test_unskewed_order_items_are_shuffled_once(
    spark, sample_data, plan_of, query, exchanges
):
    plan = plan_of(query(spark, sample_data))
    assert (plan.count("Exchange"), plan.count("src_order_items")) == (exchanges, 1)
    assert not re.findall(
        r"Expand.*(?:product_id|total_paid)|Broadcast|Cartesian|Python|Pandas|Arrow",
        plan,
    )


@pytest.mark.usefixtures("spread_out")
@pytest.mark.parametrize(
    "query",
    [
        measures_of_hot_orders,
        models.category_monthly_sales,
        models.on_time_by_seller,
        models.join_coverage,
        quality.repeated_keys,
        quality.checks_by_month,
        lineage.event_scan,
        lineage.job_io,
        lineage.job_health,
        lineage.lineage_summary,
        lineage.dead_end_datasets,
    ],
)
def test_plan_avoids_group_buffering_and_forced_broadcasts(
    spark, sample_data, plan_of, query
):
    forbidden_operators = r"Window|collect_list|collect_set|percentile\(|Broadcast|Cartesian|Python|Pandas|Arrow"
    assert not re.findall(forbidden_operators, plan_of(query(spark, sample_data)))


@pytest.mark.usefixtures("spread_out")
def test_skew_join_splits_hot_key_when_right_side_is_aggregated_by_join_key(
    spark, configure, plan_of
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 4 = 0, id, 0) AS key", "md5(string(id)) AS text"
    )
    joined_df = skew_join(df, df.groupBy("key").count(), "key")
    partition_stats_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count("count").alias("rows"), F.max("text")
    )
    partition_sizes = [partition.rows for partition in partition_stats_df.collect()]
    assert "skew=true" in plan_of(partition_stats_df)
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 10_000


def test_only_small_scans_are_repartitioned(spark, plan_of):
    parallelism = spark.sparkContext.defaultParallelism
    assert (
        repartition_small_scan(
            spark.range(0, 99, numPartitions=1), "id"
        ).rdd.getNumPartitions()
        == parallelism
    )
    assert "Exchange" not in plan_of(
        repartition_small_scan(spark.range(0, 99, numPartitions=parallelism + 1), "id")
    )


def test_not_null_key_filters_are_pushed_down(spark, sample_data, plan_of):
    plan = plan_of(models.stg_order_items(spark, sample_data))
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(product_id)]" in plan


def test_lineage_edges_avoids_shuffle_and_prunes_unused_fields(
    spark, sample_data, plan_of
):
    plan = plan_of(lineage.lineage_edges(spark, sample_data))
    assert "EqualTo(event_type,COMPLETE)" in plan
    assert not re.findall("Exchange|namespace|facets", plan)


def test_event_json_is_parsed_once(spark, sample_data, plan_of):
    assert plan_of(lineage.event_scan(spark, sample_data)).count("from_json") == 1


def test_check_suite_scans_its_table_once(spark, sample_data, plan_of):
    assert plan_of(quality.failed_checks(spark, sample_data)).count("FileScan") == 3


@pytest.mark.parametrize("query", [analytics.seasonality, analytics.delivery_histogram])
def test_payment_reports_do_not_scan_order_items_or_customers(
    spark, sample_data, plan_of, query
):
    assert set(re.findall(r"src_\w+", plan_of(query(spark, sample_data)))) == {
        "src_orders",
        "src_order_payments",
    }
