"""Convert lineage events between JSON documents and event table columns."""

import json
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tracemart.functions.events import metric
from tracemart.functions.json_values import parse_object, cast_variant
from tracemart.session import set_defaults

PRODUCER = "urn:tracemart"
DEFAULT_NAMESPACE = "shop"

# The OpenLineage run event schema that the documents follow, and the two run facets used from it.
EVENT_SCHEMA_URL = "https://openlineage.io/spec/1-0-5/OpenLineage.json"
METRICS_SCHEMA_URL = (
    "https://openlineage.io/spec/facets/1-0-0/DataQualityMetricsFacet.json"
)
METRICS_FACET = "dataQualityMetrics"
ERROR_FACET = "errorMessage"

# Maps each event table metric to its JSON key in the metrics facet and its data type.
METRIC_MEMBERS = {
    "row_count": ("rowCount", "bigint"),
    "column_count": ("cols", "bigint"),
    "duplicates_removed": ("dupRemov", "bigint"),
    "checks_total": ("geTotal", "bigint"),
    "checks_passed": ("gePassaram", "bigint"),
    "fallback": ("fallback", "boolean"),
    "status": ("status", "string"),
}

_METRICS = ", ".join(
    f"{json_key} {data_type}" for json_key, data_type in METRIC_MEMBERS.values()
)
_FACETS_TYPE = (
    f"struct<{METRICS_FACET} struct<{_METRICS}>, {ERROR_FACET} struct<message string>>"
)
_NAMESPACED_NAME_TYPE = "struct<namespace string, name string>"
DOCUMENT_SCHEMA = f"""eventType string, eventTime string, run struct<runId string, facets {_FACETS_TYPE}>, job {_NAMESPACED_NAME_TYPE},
    inputs array<{_NAMESPACED_NAME_TYPE}>, outputs array<{_NAMESPACED_NAME_TYPE}>, producer string, schemaURL string"""

Metrics = dict[str, int | bool | str | dict[str, int]]

# A dataset is either an unqualified name or a mapping with ``namespace`` and ``name`` keys.
Dataset = str | Mapping[str, str]


def _struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def has_metrics() -> Column:
    """Return whether the event has at least one non-null metric."""
    return F.greatest(*(metric(name).isNotNull() for name in METRIC_MEMBERS))


def to_event_json() -> Column:
    """Serialize an event table row as single-line JSON, omitting null fields."""
    metrics = _struct(
        _producer=F.col("producer"),
        _schemaURL=F.lit(METRICS_SCHEMA_URL),
        **{json_key: metric(name) for name, (json_key, _) in METRIC_MEMBERS.items()},
    )
    message = F.col("run.facets.error_message")
    facets = {
        METRICS_FACET: F.when(has_metrics(), metrics),
        ERROR_FACET: F.when(
            message.isNotNull(), _struct(_producer=F.col("producer"), message=message)
        ),
    }
    document = _struct(
        eventType=F.col("event_type"),
        eventTime=F.col("event_time"),
        run=_struct(runId=F.col("run.run_id"), facets=_struct(**facets)),
        job=F.col("job"),
        inputs=F.col("inputs"),
        outputs=F.col("outputs"),
        producer=F.col("producer"),
        schemaURL=F.col("schema_url"),
    )
    return F.to_json(document, {"ignoreNullFields": "true"})


def event_columns(prefix: str = "") -> dict[str, Column]:
    """Map the ``DOCUMENT_SCHEMA`` fields under a prefix such as ``'event.'`` to event table columns."""

    def get_field(path: str) -> Column:
        return F.col(prefix + path)

    metrics = {
        name: get_field(f"run.facets.{METRICS_FACET}.{json_key}")
        for name, (json_key, _) in METRIC_MEMBERS.items()
    }
    facets = _struct(
        metrics=_struct(**metrics),
        error_message=get_field(f"run.facets.{ERROR_FACET}.message"),
    )
    return {
        "event_type": get_field("eventType"),
        "event_time": get_field("eventTime"),
        "run": _struct(run_id=get_field("run.runId"), facets=facets),
        "job": get_field("job"),
        "inputs": get_field("inputs"),
        "outputs": get_field("outputs"),
        "producer": get_field("producer"),
        "schema_url": get_field("schemaURL"),
    }


def parse_documents(df: DataFrame, json_column: str) -> DataFrame:
    """Parse the untrusted JSON in ``json_column`` and add the event table columns.

    The added ``accepted`` column indicates whether the input is exactly one JSON object. Fields that are null or
    have the wrong JSON type are treated as missing, and malformed input never fails the job.
    """
    # JSON allows duplicate keys, and the last value takes precedence. Spark's variant parser rejects them by default.
    set_defaults(df.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"})
    # Exploding a single-element array stops the optimizer from inlining the parse into every filter and column.
    return (
        df.withColumn("_json", F.explode(F.array(parse_object(F.col(json_column)))))
        .withColumn(
            "_document",
            cast_variant(F.col("_json"), StructType.fromDDL(DOCUMENT_SCHEMA)),
        )
        .withColumns(
            {"accepted": F.col("_json").isNotNull(), **event_columns("_document.")}
        )
        .drop("_json", "_document")
    )


def build_event_json(
    event_type: str,
    run_id: str,
    job: str,
    datasets_by_direction: Mapping[str, Sequence[Dataset]],
    namespace: str,
    metrics: Metrics | None = None,
    error_message: str | None = None,
) -> str:
    """Build the JSON for one event at the current time, so a running job can emit it without starting a Spark job."""

    def qualify_name(dataset: Dataset) -> dict[str, str]:
        return (
            {"namespace": namespace, "name": dataset}
            if isinstance(dataset, str)
            else dict(dataset)
        )

    facets = {}
    if metrics:
        json_keys = {name: json_key for name, (json_key, _) in METRIC_MEMBERS.items()}
        metric_fields = {
            json_keys.get(name, name): value for name, value in metrics.items()
        }
        facets[METRICS_FACET] = {
            "_producer": PRODUCER,
            "_schemaURL": METRICS_SCHEMA_URL,
        } | metric_fields
    if error_message is not None:
        facets[ERROR_FACET] = {"_producer": PRODUCER, "message": error_message}
    document = {
        "eventType": event_type,
        "eventTime": datetime.now(UTC).isoformat(timespec="microseconds"),
        "run": {"runId": run_id, "facets": facets},
        "job": qualify_name(job),
        **{
            direction: list(map(qualify_name, datasets))
            for direction, datasets in datasets_by_direction.items()
        },
        "producer": PRODUCER,
        "schemaURL": EVENT_SCHEMA_URL,
    }
    return json.dumps(document)
