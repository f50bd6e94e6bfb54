"""Read and write the latest validation's check results as JSON."""

from pyspark.sql import DataFrame, SparkSession

from tracemart.sources import storage

RESULT_SCHEMA = """table_name string, column_name string, expectation string, evaluated_count bigint,
    unexpected_count bigint, passed boolean"""


def results_folder(location: str) -> str:
    """Return the check results directory under a warehouse or other base location."""
    return f"{location}/check_results"


def write_check_results(results_df: DataFrame, location: str) -> None:
    """Overwrite the results under ``location`` with a single JSON Lines file, one line per check."""
    storage.overwrite_table(results_df.repartition(1), results_folder(location), "json")


def read_check_results(
    spark: SparkSession, path: str, as_array: bool = False
) -> DataFrame:
    """Read results from a file or directory. With ``as_array``, each file is a JSON array instead of JSON Lines."""
    return spark.read.json(path, RESULT_SCHEMA, multiLine=as_array, mode="FAILFAST")
