"""The water-quality star schema: a fact table with station and measure dimensions."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    grouping,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from gaugeflow import scratch
from gaugeflow.functions.text import quality_code
from gaugeflow.operators import constraints, water_quality
from gaugeflow.operators.numbering import with_prefix_sums
from gaugeflow.operators.skew import HotKeys, lookup_join
from gaugeflow.operators.water_quality import (
    LISTING_KEY,
    LISTINGS_PER_SALT_BUCKET,
    MEASURE_FIELDS,
    STATION_FIELDS,
)

_RESPONSE = ("response_url",)
_NOTATION = ("measure_notation",)
_LISTING_FIELDS = (*LISTING_KEY, *_RESPONSE, *STATION_FIELDS, *MEASURE_FIELDS)

NAMED_READINGS = """
    SELECT station_name, parameter, measured_timestamp, measured_value, unit
    FROM fact_readings
    JOIN dim_measures USING (parameter_id)
    JOIN dim_stations USING (station_id)
"""


class StarSchema(NamedTuple):
    """The dimension and fact tables. Field names are also the table and view names."""

    dim_stations: DataFrame
    dim_measures: DataFrame
    fact_readings: DataFrame

    def register(self) -> None:
        """Register each table as a temporary view in its Spark session."""
        for name, table in self._asdict().items():
            table.createOrReplaceTempView(name)


class StarSchemaBuilder:
    """Builds a star schema from discovered measures and responses, parsing each document once.

    Surrogate keys are assigned on the measure listings. A fact's ID is the number of facts in
    earlier listings plus its position in its response, which avoids a global sort of the facts.
    A station fetched many times can skew the joins, so the hot keys for all joins on the listings
    are detected up front in a single count. ``stage`` materialises the intermediate tables.
    """

    def __init__(
        self,
        discovered_measures: DataFrame,
        responses: DataFrame,
        stage: scratch.Stage = scratch.snapshot,
    ) -> None:
        self._stage = stage
        self._measures = stage(water_quality.clean_measures(discovered_measures))
        readings = water_quality.response_readings(responses)
        self._readings = stage(water_quality.clean_readings(readings))
        join_keys = (_RESPONSE, _NOTATION, STATION_FIELDS, MEASURE_FIELDS)
        key_hashes = explode(
            array(*(xxhash64(*key_cols) for key_cols in join_keys))
        ).alias("key_hash")
        self._hot = HotKeys(
            self._measures.select(key_hashes), ["key_hash"], LISTINGS_PER_SALT_BUCKET
        )

    def whole_star(self) -> StarSchema:
        """Build the star schema from all readings, including duplicates and invalid rows."""
        return self._build(self._counted(self._readings), self._readings)

    def loadable_star(self) -> tuple[StarSchema, DataFrame]:
        """Return a star schema of the readings that meet the constraints, and the rejected rows.

        Each rejected reading has all its enriched columns and a ``reason``: bad_time,
        bad_opening_date, or ambiguous_notation if its notation is shared by distinct measures that
        would otherwise be loaded.
        """
        timestamped_readings = self._readings.dropna(subset="measured_timestamp")
        listings = self._counted(timestamped_readings)
        has_opening_date = isnotnull("date_opened")
        measure_key = when(
            has_opening_date & (col("facts") > 0), struct(*MEASURE_FIELDS)
        )
        ambiguous_notations = (
            listings.groupBy(*_NOTATION)
            .agg((F.min(measure_key) != F.max(measure_key)).alias("ambiguous"))
            .filter("ambiguous")
        )
        listing_error = when(~has_opening_date, "bad_opening_date").when(
            col("ambiguous"), "ambiguous_notation"
        )
        validated_listings = self._stage(
            self._join(
                listings,
                _with_natural_key(ambiguous_notations, _NOTATION),
                _NOTATION,
                "left",
            ).withColumn("fault", listing_error)
        )
        reject_reason = when(isnull("measured_timestamp"), "bad_time").otherwise(
            col("fault")
        )
        rejected = self._join(
            validated_listings, _with_natural_key(self._readings, _RESPONSE), _RESPONSE
        )
        rejected = rejected.withColumn("reason", reject_reason).dropna(subset="reason")
        return (
            self._build(
                validated_listings.filter(isnull("fault")), timestamped_readings
            ),
            rejected,
        )

    def _counted(self, readings: DataFrame) -> DataFrame:
        """Return the listings with their reading count in ``facts`` (null if there are none)."""
        by_response = _with_natural_key(readings, _RESPONSE).groupBy("key_hash", "key")
        fact_counts = by_response.agg(count("*").alias("facts"))
        return self._join(self._measures, fact_counts, _RESPONSE, "left")

    def _build(self, listings: DataFrame, readings: DataFrame) -> StarSchema:
        surrogate_keys = self._stage(
            _assign_surrogate_keys(listings.dropna(subset="facts"))
        )

        def select_kind(kind: str, id_col: str, *columns: str) -> DataFrame:
            rows = surrogate_keys.filter(col("kind") == kind)
            return rows.select(col("number").alias(id_col), *columns)

        stations = select_kind("station", "station_id", *STATION_FIELDS)
        measures = select_kind("measure", "parameter_id", *MEASURE_FIELDS)
        keyed_listings = select_kind("listing", "first_fact", *_LISTING_FIELDS)
        for dimension, key_cols in (
            (stations, STATION_FIELDS),
            (measures, MEASURE_FIELDS),
        ):
            keyed_listings = self._join(
                keyed_listings, _with_natural_key(dimension, key_cols), key_cols, "left"
            )

        response_window = Window.partitionBy("key_hash", "key").orderBy("item_index")
        ranked = _with_natural_key(readings, _RESPONSE).withColumn(
            "place", row_number().over(response_window)
        )
        facts = self._join(keyed_listings, ranked, _RESPONSE).select(
            (col("first_fact") + col("place") - 1).alias("fact_id"),
            "station_id",
            "parameter_id",
            "measured_timestamp",
            "measured_value",
            quality_code("measured_quality").alias("measured_quality"),
        )
        return StarSchema(stations, measures, facts)

    def _join(
        self,
        listings: DataFrame,
        keyed_df: DataFrame,
        key_cols: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        joined = self._hot.join(
            _with_natural_key(listings, key_cols),
            keyed_df.drop(*key_cols),
            how,
            spread_by=LISTING_KEY,
            also_on=["key"],
        )
        return joined.drop("key_hash", "key")


def count_violations(star: StarSchema) -> dict[str, int]:
    """Count violations of the not-null, unique, primary key and foreign key constraints.

    Bad source data can fail the first three checks. Any other failure indicates a bug in the build.
    """
    stations, measures, facts = star
    return constraints.count_violations(
        {
            "date_opened_not_null": [
                constraints.check_not_null(stations, "date_opened")
            ],
            "measured_timestamp_not_null": [
                constraints.check_not_null(facts, "measured_timestamp")
            ],
            "measure_notation_unique": [
                constraints.unique(measures, "measure_notation")
            ],
            "other_not_null": [
                constraints.check_not_null(stations, "station_name", "status"),
                constraints.check_not_null(measures, "parameter"),
                constraints.check_not_null(facts, "station_id", "parameter_id"),
            ],
            "primary_keys": [
                constraints.check_primary_key(stations, "station_id"),
                constraints.check_primary_key(measures, "parameter_id"),
                constraints.check_primary_key(facts, "fact_id"),
            ],
            "foreign_keys": [
                constraints.check_foreign_key(facts, stations, "station_id"),
                constraints.check_foreign_key(facts, measures, "parameter_id"),
            ],
        }
    )


def named_readings(spark: SparkSession) -> DataFrame:
    """Query the registered views for every fact with its station name, parameter and unit."""
    return spark.sql(NAMED_READINGS)


def with_dimensions(star: StarSchema) -> DataFrame:
    """Join the stored facts to the station and measure dimensions."""
    stations, measures, facts = star
    with_station = lookup_join(facts, stations, ["station_id"], spread_by=["fact_id"])
    return lookup_join(with_station, measures, ["parameter_id"], spread_by=["fact_id"])


def _with_natural_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Add a ``key`` struct of ``key_cols`` for null-safe joins, along with its ``key_hash``."""
    return df.withColumns({"key_hash": xxhash64(*key_cols), "key": struct(*key_cols)})


def _assign_surrogate_keys(listings: DataFrame) -> DataFrame:
    """Return listing, station and measure rows, each kind numbered from 1 in first-listed order.

    ``number`` is the surrogate key of a distinct station or measure, or a listing's first fact ID.
    """
    grouping_sets = [
        list(columns) for columns in (_LISTING_FIELDS, STATION_FIELDS, MEASURE_FIELDS)
    ]
    kind = (
        when(grouping(LISTING_KEY[0]) == 0, "listing")
        .when(grouping(STATION_FIELDS[0]) == 0, "station")
        .otherwise("measure")
    )
    grouped = (
        listings.withColumn("listed", struct(*LISTING_KEY))
        .groupingSets(grouping_sets, *_LISTING_FIELDS)
        .agg(
            kind.alias("kind"),
            F.min("listed").alias("listed"),
            F.sum("facts").alias("facts"),
        )
    )
    steps = {"listing": col("facts"), "station": lit(1), "measure": lit(1)}
    increments = {name: when(col("kind") == name, step) for name, step in steps.items()}
    prefix_sum = coalesce(*(when(col("kind") == name, col(name)) for name in steps))
    return with_prefix_sums(grouped, ["listed", "kind"], increments).withColumn(
        "number", prefix_sum + 1
    )
