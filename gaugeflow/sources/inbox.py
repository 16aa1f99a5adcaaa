"""Input directory that receives typed deliveries as Parquet files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gaugeflow import schemas
from gaugeflow.operators import skew


@dataclass(frozen=True)
class Inbox:
    """An append-only directory of delivery files at ``path``."""

    spark: SparkSession
    path: str

    def backfill(self, deliveries: DataFrame) -> None:
        """Append deliveries, capping rows per file so that each fits in one task's memory."""
        writer = deliveries.write.option("maxRecordsPerFile", skew.ROWS_PER_TASK)
        writer.mode("append").parquet(self.path)

    def read_stream(self, max_files_per_batch: int | None = None) -> DataFrame:
        """Stream deliveries as new files arrive."""
        reader = self.spark.readStream.schema(schemas.DELIVERY)
        if max_files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        return reader.parquet(self.path)
