"""Bronze landing zone: raw responses, one JSON file each, partitioned by ingest date.

Responses are stored unparsed, so they can always be reprocessed after a parsing bug. Spark's
writers cannot set file names, so tasks write the files directly through Arrow's file systems.
"""

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import date
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    left,
    lit,
    regexp_extract,
    regexp_replace,
    sha2,
    substring_index,
)

from gaugeflow.session import sizes_at_most
from gaugeflow.shipping import ship_package
from gaugeflow.sources import files

_BINARY_FILE_OPTIONS = {
    "format": "binaryFile",
    "schema": "path string, modificationTime timestamp, length bigint, content binary",
    "recursiveFileLookup": True,
}
_INGEST_DATE_PATTERN = r".*/ingest_date=([^/]+)/"

# Response bodies are large, so cap each Arrow batch sent to a Python worker at about this size.
_BATCH_BYTES = 4 * 2**20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def file_name(measure_notation: Column | str, part_number: Column | str) -> Column:
    """Build a deterministic file name for one numbered part of a measure's nightly fetch.

    The notation is sanitized and truncated to suit any storage. A hash suffix prevents collisions.
    """
    notation = coalesce(measure_notation, lit("unknown"))
    slug = left(regexp_replace(notation, "[^A-Za-z0-9-]", "-"), lit(120))
    return format_string(
        "%s-%s.%d.json", slug, left(sha2(notation, 256), lit(16)), part_number
    )


def extract_file_name(source_file: Column | str) -> Column:
    """Extract the ``file_name`` from a payload's path."""
    return substring_index(source_file, "/", -1)


@dataclass(frozen=True)
class Bronze:
    """Raw JSON response files under ``path/ingest_date=<date>/``.

    Each file is read as one payload row: ``source_file``, ``ingest_date`` and the whole file as
    ``body``, so single-line and pretty-printed JSON are handled the same way.
    ``readings.parse_typed_items`` parses the bodies.
    """

    spark: SparkSession
    path: str

    def land(self, responses: DataFrame, ingest_date: date) -> None:
        """Write each ``body`` to its ``file_name``, overwriting any existing file of that name.

        Other files in the partition are kept. Each write is atomic, so tasks are safe to retry.
        """
        self._land(self._of_night(responses, ingest_date))

    def land_and_read_back(self, responses: DataFrame, ingest_date: date) -> DataFrame:
        """Return a DataFrame that, when evaluated, writes ``responses`` and reads the files back.

        A null ``body`` is not written, and is filled from the existing file if there is one.
        Evaluate the result within ``small_batches``.
        """
        payloads = self._of_night(responses, ingest_date)
        schema = f"{payloads.drop('body').schema.toDDL()}, body string"
        return payloads.mapInArrow(
            partial(_write_and_read_back, self._prepared()), schema
        )

    def small_batches(self) -> AbstractContextManager[None]:
        """Return a context manager that limits Arrow batches to a few megabytes."""
        return sizes_at_most(self.spark, {_BATCH_SETTING: _BATCH_BYTES})

    def backfill(self, payloads: DataFrame) -> None:
        """Write recorded payloads for any ingest dates, named by measure and ``payload_id``."""
        name = file_name("measure_notation", "payload_id")
        self._land(payloads.withColumn("file_name", name))

    def ingest_dates(self) -> list[date]:
        """List the ingest dates in ascending order, using only partition directory names."""
        names = files.partition_names(self.spark, self.path, "ingest_date")
        return [date.fromisoformat(name) for name in names]

    def newest_date(self) -> date:
        """Return the latest ingest date."""
        dates = self.ingest_dates()
        if not dates:
            raise FileNotFoundError(f"nothing has been landed in {self.path}")
        return dates[-1]

    def read(self, ingest_date: date) -> DataFrame:
        """Read the payloads for one ingest date without listing other partitions."""
        return _as_payloads(
            self.spark.read.load(self._folder(ingest_date), **_BINARY_FILE_OPTIONS)
        )

    def read_by_night(self) -> Iterator[DataFrame]:
        """Yield the payloads for each ingest date, listing one partition's files at a time.

        Yields a single empty DataFrame if there are no partitions.
        """
        dates = self.ingest_dates()
        yield from map(self.read, dates)
        if not dates:
            yield _as_payloads(self.spark.read.load(self.path, **_BINARY_FILE_OPTIONS))

    def read_stream(self, max_files_per_batch: int | None = None) -> DataFrame:
        """Stream payloads from all partitions. A file is read only when its path first appears."""
        reader = self.spark.readStream
        if max_files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        return _as_payloads(reader.load(self.path, **_BINARY_FILE_OPTIONS))

    def _folder(self, ingest_date: date) -> str:
        return f"{self.path}/ingest_date={ingest_date.isoformat()}"

    def _of_night(self, responses: DataFrame, ingest_date: date) -> DataFrame:
        files.make_folder(self.spark, self._folder(ingest_date))
        return responses.withColumn("ingest_date", lit(ingest_date))

    def _prepared(self) -> str:
        """Ship the package to executors, create the landing directory and return its URI."""
        ship_package(self.spark)
        return files.make_folder(self.spark, self.path)

    def _land(self, payloads: DataFrame) -> None:
        selected_df = payloads.select("ingest_date", "file_name", "body")
        write_counts = selected_df.mapInArrow(
            partial(_write, self._prepared()), "responses bigint"
        )
        with self.small_batches():
            write_counts.write.format("noop").mode("append").save()


def _write(uri: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    file_system, root = FileSystem.from_uri(uri)
    for batch in batches:
        yield pa.record_batch(
            {"responses": [len(_write_batch(file_system, root, batch))]}
        )


def _write_and_read_back(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = FileSystem.from_uri(uri)

    def read_if_exists(path: str) -> bytes | None:
        try:
            with file_system.open_input_stream(path) as stream:
                return stream.readall()
        except FileNotFoundError:
            return None

    for batch in batches:
        paths = _write_batch(file_system, root, batch)
        bodies = pa.array([read_if_exists(path) for path in paths], batch["body"].type)
        yield batch.drop_columns("body").append_column("body", bodies)


def _write_batch(
    file_system: FileSystem, root: str, batch: pa.RecordBatch
) -> list[str]:
    """Write each non-null body directly from its Arrow buffer, and return every row's path."""
    for ingest_date in batch["ingest_date"].unique():
        file_system.create_dir(f"{root}/ingest_date={ingest_date}")
    paths = []
    for ingest_date, name, body in zip(
        batch["ingest_date"], batch["file_name"], batch["body"]
    ):
        partition_dir = f"{root}/ingest_date={ingest_date}"
        paths.append(f"{partition_dir}/{name}")
        if body.is_valid:
            # Spark's readers skip underscore-prefixed files and zero-byte files.
            temp_path = f"{partition_dir}/_{uuid.uuid4().hex}"
            with file_system.open_output_stream(temp_path) as stream:
                stream.write(body.as_buffer() or b"\n")
            file_system.move(temp_path, paths[-1])
    return paths


def _as_payloads(files_df: DataFrame) -> DataFrame:
    return files_df.select(
        col("path").alias("source_file"),
        regexp_extract("path", _INGEST_DATE_PATTERN, 1)
        .try_cast("date")
        .alias("ingest_date"),
        col("content").cast("string").alias("body"),
    )
