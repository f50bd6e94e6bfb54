"""Declarative data quality checks, evaluated as aggregates in as few passes as possible."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemart.functions.text import column
from tracemart.operators.reshaping import union_all

COUNT_COLUMNS = ("evaluated_count", "unexpected_count")


@dataclass(frozen=True)
class Check(ABC):
    """A column expectation that passes if the fraction of evaluated rows meeting it is at least ``mostly``."""

    column_name: str
    mostly: float = field(default=1.0, kw_only=True)
    expectation: ClassVar[str]

    def __post_init__(self) -> None:
        if not 0 <= self.mostly <= 1:
            raise ValueError(f"mostly must lie from 0 to 1, got {self.mostly}")

    @property
    def value(self) -> Column:
        """The checked column."""
        return column(self.column_name)

    def evaluated_count(self) -> Column:
        """Return an aggregate counting the evaluated rows, by default those with a non-null value."""
        return F.count(self.value)

    @abstractmethod
    def unexpected_count(self) -> Column:
        """Return an aggregate counting the rows that violate the expectation."""


class RowCheck(Check):
    """A check that evaluates each row independently."""

    @abstractmethod
    def is_broken(self) -> Column:
        """Return a predicate that is true for rows that violate the expectation."""

    def unexpected_count(self) -> Column:
        return F.count_if(self.is_broken())


class NotNull(RowCheck):
    """Check that the column contains no nulls."""

    expectation = "not_null"

    def evaluated_count(self) -> Column:
        return F.count("*")

    def is_broken(self) -> Column:
        return self.value.isNull()


@dataclass(frozen=True)
class InSet(RowCheck):
    """Check that every non-null value exactly matches an allowed value."""

    allowed: tuple[str, ...]
    expectation = "in_set"

    def is_broken(self) -> Column:
        return self.value.isNotNull() & ~self.value.isin(*self.allowed)


@dataclass(frozen=True)
class Between(RowCheck):
    """Check that every non-null value is between ``low`` and ``high``, inclusive."""

    low: float
    high: float
    expectation = "between"

    def is_broken(self) -> Column:
        return ~self.value.between(self.low, self.high)


class Unique(Check):
    """Check that non-null values are unique. Every occurrence of a duplicate is unexpected, including the first."""

    expectation = "unique"

    def unexpected_count(self) -> Column:
        """Count duplicate rows. Requires grouping by the checked column, as :func:`compute_check_counts` does."""
        return F.when(F.count(self.value) > 1, F.count(self.value))


def _count_in_one_pass(
    df: DataFrame, checks: Sequence[Check], by: Sequence[str]
) -> DataFrame:
    """Compute check counts in one scan. Supports at most one :class:`Unique` check, pre-aggregating by its column."""
    partial_aggs, result_structs = [], []
    for index, check in enumerate(checks):
        counts = zip(COUNT_COLUMNS, (check.evaluated_count(), check.unexpected_count()))
        partial_aggs += [expr.alias(f"{name}_{index}") for name, expr in counts]
        result_structs.append(
            F.struct(
                F.lit(check.column_name).alias("column_name"),
                F.lit(check.expectation).alias("expectation"),
                F.lit(float(check.mostly)).alias("mostly"),
                *(
                    F.coalesce(F.sum(f"{name}_{index}"), F.lit(0)).alias(name)
                    for name in COUNT_COLUMNS
                ),
            )
        )
    unique_key = [
        check.value.alias("_key") for check in checks if isinstance(check, Unique)
    ]
    per_key_df = df.groupBy(*by, *unique_key).agg(*partial_aggs)
    return (
        per_key_df.groupBy(*by)
        .agg(F.array(*result_structs).alias("results"))
        .select(*by, F.inline("results"))
    )


def compute_check_counts(
    df: DataFrame, checks: Sequence[Check], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``column_name``, ``expectation``, ``mostly`` and the ``COUNT_COLUMNS`` per group and check.

    All row checks and the first uniqueness check share one scan. Each additional uniqueness check needs a
    shuffle on its own column.
    """
    if not checks:
        raise ValueError("there are no checks to run")
    unique_checks = [check for check in checks if isinstance(check, Unique)]
    first_pass = [
        check for check in checks if not isinstance(check, Unique)
    ] + unique_checks[:1]
    passes = [first_pass, *([check] for check in unique_checks[1:])]
    return union_all(_count_in_one_pass(df, pass_checks, by) for pass_checks in passes)


def with_verdict(counts_df: DataFrame) -> DataFrame:
    """Add ``passed`` using an exact decimal comparison with ``mostly``. A check with no evaluated rows passes."""
    evaluated, unexpected = map(F.col, COUNT_COLUMNS)
    required = F.col("mostly").cast("decimal(13,12)") * evaluated
    return counts_df.withColumn("passed", evaluated - unexpected >= required)


def run_checks(
    df: DataFrame, checks: Sequence[Check], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``column_name``, ``expectation``, the ``COUNT_COLUMNS`` and ``passed`` per group and check."""
    return with_verdict(compute_check_counts(df, checks, by)).drop("mostly")
