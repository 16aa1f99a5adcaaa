"""Materialized views over a stream of deliveries that retract rows invalidated by revisions."""

from pyspark.sql import DataFrame, SparkSession

from gaugeflow import schemas, scratch
from gaugeflow.defaults import MAX_FILL_SECONDS
from gaugeflow.operators import days, flatlines, sessions
from gaugeflow.operators.pairing import pair_simultaneous
from gaugeflow.operators.revisions import KIND_STATION_KEYS
from gaugeflow.operators.summaries import daily_summary
from gaugeflow.operators.watermarks import summarise_measure_status
from gaugeflow.plans.incremental import Footprint, RunTracker, WeekEnds
from gaugeflow.sources.tables import PartitionedTable, partition_by_hash
from gaugeflow.streaming.job import ReadingsView, StreamJob


class DailySummary(ReadingsView):
    """The daily summary of measured values, excluding superseded ones."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.output = self.weekly_table(
            "daily_summary", schemas.MEASURED_DAILY_SUMMARY, "date"
        )

    def refresh(self, readings: DataFrame, scope: Footprint) -> None:
        """Recompute the summary for the affected days."""
        scope.replace_days(self.output, daily_summary(readings))


class FlatlineAlerts(ReadingsView):
    """Stuck-sensor alerts.

    One late reading can create or split a run that ends arbitrarily later. Run markers are
    therefore stored per day, and alerts are derived from them from the first affected week onwards.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.runs = RunTracker(spark, root)
        self.output = self.weekly_table("quality_alerts", schemas.ALERT, "window_end")

    def refresh(self, readings: DataFrame, scope: Footprint) -> None:
        """Recompute the affected days' run markers and replace alerts from their first week on."""
        run_markers = flatlines.run_marks(days.gathered(readings, self.series))
        scope.replace_days(self.runs.marks, run_markers)
        with self.runs.runs_since(scope.weeks[0]) as runs:
            self.output.replace_from(
                scope.weeks[0], flatlines.extract_flatline_alerts(runs)
            )


class ReportingSessions(ReadingsView):
    """Continuous reporting sessions per station, merged when late data fills a gap.

    Sessions are stored as daily segments. Segments from the first affected week onwards are merged
    again, together with the session that was open at the start of that week.
    """

    def __init__(
        self, spark: SparkSession, root: str, max_gap_seconds: int = MAX_FILL_SECONDS
    ) -> None:
        super().__init__(spark, root)
        self.max_pause_seconds = max_gap_seconds
        self.pieces = self.weekly_table("daily_pieces", schemas.SESSION, "start_time")
        self.open_sessions = WeekEnds(
            spark, f"{root}/open_sessions", schemas.SESSION, self.series, "end_time"
        )
        # Partition by end time so sessions that can still grow are always in the latest weeks.
        self.output = self.weekly_table("sessions", schemas.SESSION, "end_time")

    def refresh(self, readings: DataFrame, scope: Footprint) -> None:
        """Recompute the affected days' segments, then replace any sessions they could change."""
        start_week = scope.weeks[0]
        max_gap = self.max_pause_seconds
        readings_by_day = days.gathered(readings, self.series)
        scope.replace_days(self.pieces, sessions.daily_pieces(readings_by_day, max_gap))
        weeks = self.pieces.weeks_from(start_week)
        segments = self.open_sessions.before(start_week).unionByName(
            self.pieces.read(weeks)
        )
        self.open_sessions.record(
            sessions.cumulative_sessions(segments, max_gap), weeks
        )
        self.output.replace_from(
            start_week,
            sessions.merge_session_segments(segments, max_gap),
            back_seconds=max_gap,
        )


class LevelFlowPairs(ReadingsView):
    """Levels paired with flows that arrive weeks later. Both share a stream, tagged by ``kind``."""

    series = KIND_STATION_KEYS

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.output = self.weekly_table(
            "level_flow_pairs", schemas.LEVEL_FLOW_PAIR, "date_time"
        )

    def refresh(self, readings: DataFrame, scope: Footprint) -> None:
        """Recompute the pairs for the affected days."""
        scope.replace_days(self.output, pair_simultaneous(readings))


class MeasureStatus(StreamJob):
    """The watermark, latest value and reject count for each measure.

    To avoid counting a batch twice, the counts are kept in Spark's state store, at one small row
    per measure. The measures that a batch changed are then upserted into the status table.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.output = PartitionedTable(
            spark,
            f"{root}/board",
            schemas.MEASURE_STATUS,
            partition_by_hash("measure_id"),
            ["measure_id"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Aggregate by measure."""
        return summarise_measure_status(stream)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert the updated totals into the status table."""
        with scratch.temporary_snapshot(batch) as totals:
            self.output.upsert(totals)
