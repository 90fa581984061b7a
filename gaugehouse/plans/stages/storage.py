"""Stages that load typed rows into the warehouse tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.clock import DEFAULT_AS_OF
from gaugehouse.operators.marks import advance_watermarks
from gaugehouse.operators.merge import upsert
from gaugehouse.plans.ingest.observations import (
    get_readings_in_window,
    read_landed_observations,
    station_key_lookup,
    get_station_fact_stats,
)
from gaugehouse.plans.ingest.stations import (
    get_current_attributes,
    read_landed_stations,
    upsert_stations,
)
from gaugehouse.plans.maintenance.staged import append_station_batches
from gaugehouse.schemas import FACT_KEY, READING_COLUMNS, STATION_ATTRIBUTES, STATIONS
from gaugehouse.session import materialize
from gaugehouse.sources.warehouse import Warehouse


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored station with the row count and time range of its facts."""
    return get_station_fact_stats(Warehouse(spark, data_dir))


def upsert_scd1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of upserting the landed station documents, before new stations get surrogate keys."""
    warehouse = Warehouse(spark, data_dir)
    attributes_df = materialize(get_current_attributes(read_landed_stations(warehouse)))
    matched_df = (
        warehouse.read(STATIONS)
        .join(attributes_df, "station_id", "left_semi")
        .select(*STATIONS.columns)
    )
    return upsert(matched_df, attributes_df, ["station_id"], list(STATION_ATTRIBUTES))


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the station load and return the surrogate keys it would assign to new stations."""
    warehouse = Warehouse(spark, data_dir)
    stations_df = upsert_stations(
        warehouse, get_current_attributes(read_landed_stations(warehouse))
    )
    return stations_df.where("is_new").select("station_id", "station_sk")


def incremental_filter(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return landed readings in their station's load window, before overlaps and existing keys are removed."""
    warehouse = Warehouse(spark, data_dir)
    readings_df = get_readings_in_window(
        read_landed_observations(warehouse),
        station_key_lookup(warehouse.read(STATIONS)),
        as_of,
    )
    return readings_df.select("response_id", *READING_COLUMNS)


def append_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a strict append of the staged readings and return the keys it would insert."""
    return append_station_batches(spark, data_dir, returning=FACT_KEY)


def advance_watermark(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the station dimension with the watermarks that the next load of landed readings would set."""
    return advance_watermarks(
        Warehouse(spark, data_dir).read(STATIONS),
        incremental_filter(spark, data_dir, as_of=as_of),
    )
