"""The persisted high watermark from which the next incremental fetch starts."""

import json
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaugeflow.functions.instants import parse_instant
from gaugeflow.operators.watermarks import max_timestamp
from gaugeflow.sources import files


def parse_watermark(df: DataFrame) -> datetime:
    """Parse the ``last_loaded`` string of a single-row DataFrame as a timestamp."""
    timestamp = max_timestamp(
        df.select(parse_instant(col("last_loaded")).alias("date_time"))
    )
    if timestamp is None:
        raise ValueError("the watermark holds no readable time")
    return timestamp


def format_watermark(timestamp: datetime) -> str:
    """Format a timestamp as ISO 8601 in UTC, e.g. ``2025-01-31T23:45:00Z``."""
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None).isoformat(timespec="seconds")
        + "Z"
    )


@dataclass(frozen=True)
class Watermark:
    """A JSON file of the form ``{"last_loaded": "2025-01-31T23:45:00Z"}``."""

    spark: SparkSession
    path: str

    def read(self) -> datetime | None:
        """Return the stored watermark, or ``None`` if none has been written."""
        if not files.exists(self.spark, self.path):
            return None
        return parse_watermark(self.document())

    def document(self) -> DataFrame:
        """Read the watermark file as a single-row DataFrame."""
        return self.spark.read.schema("last_loaded string").json(
            self.path, multiLine=True
        )

    def write(self, timestamp: datetime) -> None:
        """Overwrite the watermark. A failed write leaves the previous value in place."""
        document = {"last_loaded": format_watermark(timestamp)}
        files.write_text(self.spark, self.path, json.dumps(document))

    def seed(self, timestamp: datetime) -> None:
        """Set the initial watermark for a new store. Do nothing if one already exists."""
        if not files.exists(self.spark, self.path):
            self.write(timestamp)
