"""Recover quarantined readings that are missing only their measure ID.

Each landed file is the response for a single measure, so a missing measure ID can be inferred from
the source file. No other errors are repaired, and existing readings are never modified.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, struct, when

from gaugeflow import scratch
from gaugeflow.functions.instants import parse_instant
from gaugeflow.functions.text import station_key
from gaugeflow.operators.dedup import preferred_row_struct
from gaugeflow.operators.readings import has_key
from gaugeflow.operators.skew import split_hot_keys_join
from gaugeflow.plans import nightly
from gaugeflow.plans.settings import Settings
from gaugeflow.sources import bronze
from gaugeflow.sources.store import Store


def read_fetch_lineage(store: Store) -> DataFrame:
    """Read lineage for landed files from the fetch log, using the page offset as ``payload_id``."""
    return (
        store.fetch_log.read()
        .filter("landed")
        .withColumnRenamed("page_offset", "payload_id")
    )


def replay_quarantine(
    store: Store, lineage: DataFrame, settings: Settings = Settings()
) -> None:
    """Insert the repairable readings into silver and refresh gold.

    ``lineage`` has the ``ingest_date``, ``measure_notation`` and ``payload_id`` of each landed
    file. Every quarantined item is recorded in ``store.replay_outcomes`` as still_invalid,
    already_stored, inserted or duplicate (of an inserted item). Replaying again inserts nothing.
    """
    key_cols = store.silver.keys
    with scratch.workspace() as stage:
        items = stage(_repair_rejects(store.quarantine.read(), lineage))
        repaired = items.filter(has_key())

        order_cols = ("ingest_date", "value", "payload_id", "source_file", "item_index")
        preferred_row = preferred_row_struct(**{name: col(name) for name in order_cols})
        existing = store.silver.read(store.silver.partitions_of(repaired))
        insert_candidates = (
            repaired.groupBy(*key_cols)
            .agg(preferred_row.alias("first"))
            .join(
                existing.select(*key_cols, lit(True).alias("is_stored")).hint("merge"),
                key_cols,
                "left",
            )
        )
        outcome = (
            when(col("is_stored"), "already_stored")
            .when(struct(*order_cols) == col("first"), "inserted")
            .otherwise("duplicate")
        )
        joined = split_hot_keys_join(
            repaired, insert_candidates, key_cols, spread_by=order_cols
        )
        outcomes = stage(
            joined.select(*items.columns, outcome.alias("outcome")).unionByName(
                items.filter(~has_key()).withColumn("outcome", lit("still_invalid"))
            )
        )
        store.replay_outcomes.overwrite(outcomes)

        imputation_flags = {"is_imputed": lit(False), "is_added": lit(False)}
        recovered = outcomes.filter(col("outcome") == "inserted").withColumns(
            imputation_flags
        )
        nightly.upsert_silver(store, recovered, settings)
    nightly.publish(store, settings)


def _repair_rejects(rejects: DataFrame, lineage: DataFrame) -> DataFrame:
    file_name = bronze.file_name("measure_notation", "payload_id").alias("file_name")
    with_lineage = split_hot_keys_join(
        rejects.withColumn(
            "file_name", coalesce(bronze.extract_file_name("source_file"), lit(""))
        ),
        lineage.select("ingest_date", file_name, "measure_notation", "payload_id"),
        ["ingest_date", "file_name"],
        "left",
        spread_by=["item_index", "raw_time", "value"],
    )
    measure_id = coalesce("measure_id", concat(lit("measures/"), "measure_notation"))
    return with_lineage.withColumns(
        {
            "measure_id": measure_id,
            "station_id": station_key(measure_id),
            "date_time": parse_instant(col("raw_time")),
        }
    )
