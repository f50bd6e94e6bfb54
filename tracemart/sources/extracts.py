"""Schemas and readers for the source tables.

A *data folder* stores each table as ``<table>.parquet``, either a single file or a folder of files. The nine
marketplace extracts use the prefix ``src_``.
"""

from pyspark.sql import DataFrame, SparkSession

# Timestamps are declared as strings so that they are parsed strictly, and only after deduplication.
EXTRACT_SCHEMAS = {
    "orders": """order_id string, customer_id string, order_status string, order_purchase_timestamp string,
        order_approved_at string, order_delivered_carrier_date string, order_delivered_customer_date string,
        order_estimated_delivery_date string""",
    "customers": """customer_id string, customer_unique_id string, customer_zip_code_prefix string,
        customer_city string, customer_state string""",
    "order_items": """order_id string, order_item_id bigint, product_id string, seller_id string,
        shipping_limit_date string, price double, freight_value double""",
    "order_payments": """order_id string, payment_sequential bigint, payment_type string,
        payment_installments bigint, payment_value double""",
    "products": """product_id string, product_category_name string, product_photos_qty bigint,
        product_weight_g double, product_length_cm double, product_height_cm double, product_width_cm double""",
    "sellers": "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string",
    "order_reviews": """review_id string, order_id string, review_score bigint, review_comment_title string,
        review_comment_message string, review_creation_date string, review_answer_timestamp string""",
    "geolocation": """geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double,
        geolocation_city string, geolocation_state string""",
    "product_category_translation": "product_category_name string, product_category_name_english string",
}

_DATASETS_TYPE = "array<struct<namespace: string, name: string>>"
_METRICS_TYPE = """struct<row_count: bigint, column_count: bigint, duplicates_removed: bigint, checks_total: bigint,
    checks_passed: bigint, fallback: boolean, status: string>"""

LINEAGE_SCHEMAS = {
    "lineage_events": f"""event_id bigint, received_at timestamp_ntz, event_type string, event_time string,
        run struct<run_id: string, facets: struct<metrics: {_METRICS_TYPE}, error_message: string>>,
        job struct<namespace: string, name: string>, inputs {_DATASETS_TYPE}, outputs {_DATASETS_TYPE},
        producer string, schema_url string""",
    "lineage_posts": "post_id bigint, received_at timestamp_ntz, body string",
    "job_runs": f"""run_id bigint, job_name string, started_at timestamp_ntz, ended_at timestamp_ntz,
        inputs {_DATASETS_TYPE}, outputs {_DATASETS_TYPE}, metrics {_METRICS_TYPE}, error_message string""",
}

SCHEMAS = EXTRACT_SCHEMAS | LINEAGE_SCHEMAS

# Streams process a backlog in micro-batches of this size, so an interruption does not lose all progress.
MAX_BYTES_PER_BATCH = 2**39


def get_storage_name(table: str) -> str:
    """Return the name used to store the table in a data folder."""
    return f"src_{table}" if table in EXTRACT_SCHEMAS else table


def get_source_path(data_folder: str, table: str) -> str:
    """Return the table's path in the data folder."""
    return f"{data_folder}/{get_storage_name(table)}.parquet"


def read_source(spark: SparkSession, data_folder: str, table: str) -> DataFrame:
    """Read the raw source table without any cleaning."""
    return spark.read.schema(SCHEMAS[table]).parquet(
        get_source_path(data_folder, table)
    )


def stream_source(
    spark: SparkSession,
    data_folder: str,
    table: str,
    batch_bytes: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Read the table as a file stream. Each micro-batch reads up to ``batch_bytes``, but at least one file."""
    # The streaming file source treats a plain path as a folder. A glob pattern can also match a single file.
    pattern = f"{data_folder}/{{{get_storage_name(table)}.parquet}}"
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(pattern)
    )
