"""Export cleaned readings as sorted, numbered files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, format_string

from gaugeflow.operators.numbering import with_row_number

TIME_ORDER = ("date_time", "station_id")


def export_in_time_order(
    readings: DataFrame, path: str, tasks: int | None = None
) -> DataFrame:
    """Write readings to a new directory and read them back. They must be unique by station and time.

    ``row_no`` numbers the rows by timestamp, then station, and ``tasks`` sets the sort parallelism.
    Each contiguous row range is written to one file in its own partition directory, so reading the
    files in path order preserves the global sort order.
    """
    numbered = with_row_number(
        readings, TIME_ORDER, "row_no", tasks=tasks, piece="piece"
    )
    partition_name = format_string(
        "%s-%019d", range_name(col("piece.range")), "piece.start"
    )
    export_df = numbered.withColumn("range", partition_name).drop("piece")
    writer = export_df.sortWithinPartitions("range", "row_no").write.partitionBy(
        "range"
    )
    writer.option("maxRecordsPerFile", 0).parquet(path)
    return (
        readings.sparkSession.read.schema(export_df.schema).parquet(path).drop("range")
    )


def range_name(index: Column) -> Column:
    """Zero-pad the index so names sort numerically even beyond Spark's five-digit part numbers."""
    return format_string("%010d", index)


def read_page(export_df: DataFrame, size: int, index: int = 0) -> DataFrame:
    """Read one page of an export (zero-based). File statistics let the scan skip other pages."""
    first_row = index * size + 1
    return export_df.filter(
        col("row_no").between(first_row, first_row + size - 1)
    ).orderBy("row_no")
