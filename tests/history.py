"""Helper to verify that a job does not read older weekly partitions."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from pathlib import Path


@contextmanager
def unreadable_before(root: Path, week: date, *tables: str) -> Iterator[int]:
    """Temporarily corrupt the files in partitions before ``week`` and yield the file count."""
    original_contents = {
        path: path.read_bytes()
        for table in tables
        for path in root.glob(f"{table}/week=*/*.parquet")
        if path.parent.name < f"week={week}"
    }
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    try:
        yield len(original_contents)
    finally:
        for path, content in original_contents.items():
            path.write_bytes(content)
