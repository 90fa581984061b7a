"""Combined temperature and wind insight reports, as metrics and as formatted messages."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.clock import DEFAULT_AS_OF
from gaugehouse.operators.narrowing import prefilter_if_broadcastable
from gaugehouse.operators.periods import filter_lookback_window
from gaugehouse.plans.ingest.planning import StationIds
from gaugehouse.plans.ingest.stations import station_key_lookup
from gaugehouse.plans.insights.selection import select_stations
from gaugehouse.plans.insights.temperature import last_week_averages
from gaugehouse.plans.insights.wind import max_wind_speed_deltas
from gaugehouse.schemas import FACTS, STATIONS, TableSpec
from gaugehouse.session import materialize
from gaugehouse.sources.warehouse import Warehouse

# Report text: message templates, insight labels, and the placeholder for null values.
FOUND_TEMPLATE = "Station ID: %s, Station Name: %s, %s: %s"
NOT_FOUND_TEMPLATE = "No insights found for station ID: %s"
INSIGHT_LABELS = {
    "avg_temperature": "Average Temperature",
    "max_wind_speed_change": "Max Wind Speed Change",
}
NO_VALUE = "None"

REPORT = TableSpec(
    "insight_report",
    {
        "requested_id": "string",
        "insight": "string",
        "found": "boolean",
        "message": "string",
    },
    key=("requested_id", "insight"),
)


def with_insight_columns(
    stations: DataFrame, facts: DataFrame, as_of: datetime
) -> DataFrame:
    """Left join each insight and its `has_` flag to the stations on `station_sk`.

    The flag distinguishes a week with no readings from one whose temperatures are all null, which counts as found.
    """
    averages = last_week_averages(facts, as_of).withColumn(
        "has_avg_temperature", F.lit(True)
    )
    max_deltas = max_wind_speed_deltas(filter_lookback_window(facts, as_of)).withColumn(
        "has_max_wind_speed_change", F.lit(True)
    )
    return stations.join(averages, "station_sk", "left").join(
        max_deltas, "station_sk", "left"
    )


def _report_row(insight: str) -> Column:
    """Build a struct with the insight's name, `found` flag and report message."""
    found = F.isnotnull(f"has_{insight}")
    name, value = (
        F.coalesce(F.col(column).cast("string"), F.lit(NO_VALUE))
        for column in ("station_name", insight)
    )
    message = F.when(
        found,
        F.format_string(
            FOUND_TEMPLATE, "requested_id", name, F.lit(INSIGHT_LABELS[insight]), value
        ),
    )
    message = message.otherwise(F.format_string(NOT_FOUND_TEMPLATE, "requested_id"))
    return F.struct(
        F.lit(insight).alias("insight"), found.alias("found"), message.alias("message")
    )


def insight_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    station_ids: StationIds = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Write one message per requested ID and insight, or a warning if it is missing. Does not ingest new data."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    selection = select_stations(warehouse, station_ids)
    requested_stations = selection.ids.join(
        warehouse.read(STATIONS), F.expr("requested_id = station_id"), "left"
    )
    insights = with_insight_columns(requested_stations, selection.facts, as_of)
    return warehouse.table(REPORT).overwrite(
        insights.select(
            "requested_id", F.inline(F.array(*map(_report_row, INSIGHT_LABELS)))
        )
    )


def insights_under_any_id(
    spark: SparkSession,
    data_dir: str,
    *,
    station_ids: StationIds = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Return both insights for each requested ID, resolving aliases to the canonical station ID.

    The API may return the current station ID for a lowercase or retired one, so the standard reports find no match.
    Each ID resolves to the identifier in its latest document, falling back to itself if there is no valid one.
    """
    lookup = station_key_lookup(spark, data_dir, station_ids=station_ids)
    warehouse = Warehouse(spark, data_dir)
    resolved_ids = lookup.select(
        "requested_id", F.coalesce("station_id", "requested_id").alias("station_id")
    )
    stations = materialize(
        resolved_ids.join(warehouse.read(STATIONS), "station_id", "left")
    )
    insights = with_insight_columns(
        stations,
        prefilter_if_broadcastable(warehouse.read(FACTS), stations, "station_sk"),
        as_of,
    )
    return insights.select(
        "requested_id", "station_id", "station_name", *INSIGHT_LABELS
    )
