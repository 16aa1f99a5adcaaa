"""Persistent log of the weekly silver partitions that are pending a gold refresh."""

import json
from collections.abc import Iterable

from pyspark.sql import SparkSession

from gaugeflow.sources import files


class RefreshLog:
    """Gold refresh state, stored in a small JSON file.

    Weeks are marked pending before silver is written and cleared after gold is refreshed.

    Attributes:
        pending: The weeks for which gold may be stale.
        basis: The settings used for the last gold refresh, or ``None`` if gold was never built
            or has been invalidated.
        row_counts: Weekly row counts for some tables, so that totals need no scan of old weeks.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path
        state = json.loads(files.read_text(spark, path) or "{}")
        self.pending: list[str] = state.get("pending", [])
        self.basis: dict | None = state.get("basis")
        self.row_counts: dict[str, dict[str, int]] = state.get("row_counts", {})

    def enter(self, weeks: Iterable[str]) -> None:
        """Mark ``weeks`` as pending before their silver partitions change."""
        self.pending = sorted({*self.pending, *weeks})
        self._save()

    def invalidate(self) -> None:
        """Mark all of gold as stale before a change that may affect any silver partition."""
        self.basis = None
        self._save()

    def settle(self, settings: dict, row_counts: dict[str, dict[str, int]]) -> None:
        """Record a completed gold refresh, with its settings and the changed weeks' row counts."""
        self.pending, self.basis = [], settings
        for table, counts in row_counts.items():
            self.row_counts.setdefault(table, {}).update(counts)
        self._save()

    def total(self, table: str) -> int:
        """Return a table's total row count as of the last gold refresh."""
        return sum(self.row_counts.get(table, {}).values())

    def _save(self) -> None:
        state = {
            "pending": self.pending,
            "basis": self.basis,
            "row_counts": self.row_counts,
        }
        files.write_text(self._spark, self._path, json.dumps(state))
