"""Column expressions for lineage event tables.

A ``side`` argument names one of an event's two dataset arrays, ``inputs`` or ``outputs``. All
expressions ignore namespaces.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

START = "START"
COMPLETE = "COMPLETE"
FAIL = "FAIL"

# Maps each dataset array to its direction label in reports.
IO_DIRECTIONS = {"inputs": "input", "outputs": "output"}

# Placeholder for a missing job name, dataset name or event type.
NAME_PLACEHOLDER = "?"


def has_type(*event_types: str) -> Column:
    """Check whether the event type exactly matches one of ``event_types``."""
    return F.col("event_type").isin(*event_types)


def or_unnamed(name: Column) -> Column:
    """Replace a null name with the placeholder."""
    return F.coalesce(name, F.lit(NAME_PLACEHOLDER))


def job_name() -> Column:
    """Return the job name, or the placeholder if it is null."""
    return or_unnamed(F.col("job.name")).alias("job_name")


def dataset_names(side: str) -> Column:
    """Return the dataset names in ``side``, preserving order and duplicates. Null names become the placeholder."""
    return F.transform(F.col(f"{side}.name"), or_unnamed)


def dataset_set(side: str) -> Column:
    """Return the distinct non-null dataset names in ``side``."""
    return F.array_except(F.col(f"{side}.name"), F.array(F.lit(None).cast("string")))


def entry_count(side: str) -> Column:
    """Return the size of the ``side`` array, or 0 if it is null."""
    return F.coalesce(F.array_size(F.col(f"{side}.name")), F.lit(0)).cast("bigint")


def has_inputs_and_outputs() -> Column:
    """Check whether the event declares at least one input and one output."""
    return (entry_count("inputs") > 0) & (entry_count("outputs") > 0)


def is_completion_with_io() -> Column:
    """Check for a COMPLETE event with inputs and outputs. Only these events create lineage graph edges."""
    return has_type(COMPLETE) & has_inputs_and_outputs()


def metric(name: str) -> Column:
    """Return the named output metric reported by the job."""
    return F.col(f"run.facets.metrics.{name}")


def sort_time() -> Column:
    """Return the event time as an unparsed, sortable string. Events with a null time sort first."""
    return F.coalesce(F.col("event_time"), F.lit("")).alias("sort_time")


def event_sort_key() -> Column:
    """Build a sort key that orders events by time, then by event ID."""
    return F.struct(sort_time(), F.col("event_id"))


def short_label(dataset: Column) -> Column:
    """Return the part of a dataset name after the last slash."""
    return F.substring_index(dataset, "/", -1)
