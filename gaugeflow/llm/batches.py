"""Running numpy code over Arrow batches in tasks, in slices of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gaugeflow.operators.skew import repartition_for_fan_out
from gaugeflow.shipping import ship_package

# Work arrays are several times the size of their text. At this size they stay in the CPU's cache.
SLICE_BYTES = 2**18


def map_texts(
    rows: DataFrame,
    compute: Callable[[pa.Array], Iterable[pa.Array | np.ndarray]],
    columns: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace the non-null column ``text`` by ``columns``, which ``compute`` derives row by row."""
    carried = rows.drop("text").schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [*carried.names, *(column.split()[0] for column in columns.split(","))]
        for batch in batches:
            for part in slice_batch(batch, slice_bytes):
                arrays = [*part.drop_columns("text").columns, *compute(part["text"])]
                yield pa.record_batch(arrays, names=names)

    return map_batches(rows, run, f"{carried.toDDL()}, {columns}")


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    compute: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Call ``compute`` with many whole groups at once, and the offsets between them.

    This costs far less than a call per group where most groups are tiny. Keys must not be null, and
    the caller must have bounded the size of a group.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unfinished = []
        for batch in batches:
            held = pa.concat_batches([*unfinished, batch])
            changes = [
                np.asarray(pc.not_equal(held[key][1:], held[key][:-1])) for key in keys
            ]
            offsets = np.flatnonzero(np.append(True, np.any(changes, axis=0)))
            if offsets[-1]:
                yield compute(held.slice(0, offsets[-1]), offsets)
            unfinished = [held.slice(offsets[-1])]
        for held in unfinished:
            yield compute(held, np.array([0, len(held)]))

    return map_batches(
        repartition_for_fan_out(rows, *keys).sortWithinPartitions(*keys), run, schema
    )


def map_batches(
    rows: DataFrame,
    run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """``mapInArrow`` for a function of this package."""
    ship_package(rows.sparkSession)
    return rows.mapInArrow(run, schema)


def slice_batch(
    batch: pa.RecordBatch, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut a batch between rows, so that no slice has more ``text`` than the limit and one row."""
    sizes = pc.binary_length(batch["text"]).to_numpy()
    part = (np.cumsum(sizes, dtype=np.int64) - sizes) // slice_bytes
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    for start, length in zip(starts, np.diff(starts, append=len(batch)), strict=True):
        yield batch.slice(start, length)


def flatten_to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings end to end, and the offsets between them, from 0 to their total."""
    wide = values.cast(pa.large_binary())
    _, offset_buffer, data = wide.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        wide.offset : wide.offset + len(wide) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """The offsets between consecutive runs of the given sizes, from 0 to their total."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_in_runs(sizes: np.ndarray) -> np.ndarray:
    """Count from 0 within each of consecutive runs: sizes 2 and 3 give 0, 1, 0, 1, 2."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)
