"""Sort keys for aggregates such as ``min_by``, which have no null ordering option."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def nulls_last_key(*columns: Column) -> Column:
    """Build a composite sort key that orders each column ascending with nulls last."""
    return F.struct(
        *(field for column in columns for field in (column.isNull(), column))
    )
