"""Export warehouse tables as a denormalized dataset, and publish to or import from a relational database."""

import logging
from collections.abc import Mapping
from contextlib import nullcontext
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from gaugehouse.operators.constraints import STATION_RULES, first_broken
from gaugehouse.operators.periods import filter_time_range
from gaugehouse.plans.ingest.observations import get_station_fact_stats
from gaugehouse.schemas import (
    DATE,
    FACT_KEY,
    FACTS,
    EVENT_TIME,
    WATERMARK,
    MEASUREMENT_TYPE,
    MEASUREMENTS,
    STATION_ATTRIBUTES,
    STATIONS,
    TableSpec,
)
from gaugehouse.session import materialize
from gaugehouse.sources.database import Database, in_process_database
from gaugehouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Spark config key for the JDBC URL, used when no URL argument is passed.
DATABASE_URL_SETTING = "spark.gaugehouse.database.url"

EXPORT = TableSpec(
    "observation_export",
    {
        "station_id": "string",
        EVENT_TIME: "timestamp",
        DATE: "date",
        **STATION_ATTRIBUTES,
        **dict.fromkeys(MEASUREMENTS, MEASUREMENT_TYPE),
    },
    partition=DATE,
    dated_by=EVENT_TIME,
    key=("station_id", EVENT_TIME),
)


def export_observations(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write all readings with their station attributes, partitioned by UTC date, and return the exported rows.

    A completed export fully replaces the previous one. The output directory is logged and contains plain Parquet
    that any tool can read.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    return warehouse.table(EXPORT).overwrite(
        warehouse.read(FACTS).join(warehouse.read(STATIONS), "station_sk")
    )


def publish(
    stations: DataFrame,
    facts: DataFrame,
    database: Database,
    since: datetime | None = None,
    max_attempts: int = 3,
) -> None:
    """Sync the database by upserting changed stations, then inserting missing facts.

    Stations that violate text constraints are excluded along with their facts. If `since` is set, earlier facts
    are skipped in both source and target.

    If an executor is lost just after its transaction commits, Spark's task retry causes a primary key violation.
    Each attempt therefore recomputes the diff and writes only the rows that are still missing.
    """
    stations = stations.where(first_broken(STATION_RULES).isNull())
    facts = filter_time_range(facts, since).join(stations, "station_sk", "left_semi")
    database.create_star_schema()
    for attempts_left in reversed(range(max_attempts)):
        try:
            changed_stations = materialize(stations.subtract(database.stations()))
            if not changed_stations.isEmpty():
                database.upsert_stations(changed_stations)
            missing_facts = materialize(
                facts.join(
                    filter_time_range(database.facts(), since),
                    list(FACT_KEY),
                    "left_anti",
                )
            )
            if not missing_facts.isEmpty():
                database.insert_facts(missing_facts)
            return
        except (Py4JJavaError, PySparkException):
            if not attempts_left:
                raise
            log.warning("Publishing stopped partway; comparing again.", exc_info=True)


def published_stations(database: Database) -> DataFrame:
    """Return each station in the database with control totals for its published facts."""
    stations = database.stations().select(
        "station_sk", "station_id", "station_name", WATERMARK
    )
    return stations.join(database.fact_totals(), "station_sk", "left").fillna(
        0, "fact_rows"
    )


def publish_to_database(
    spark: SparkSession,
    data_dir: str,
    *,
    database_url: str | None = None,
    properties: Mapping[str, str] | None = None,
    since: datetime | None = None,
    passes: int = 2,
    connections: int = 8,
) -> DataFrame:
    """Publish the star schema and its constraints to a database, and return control totals read back from it.

    Publishing is idempotent, so passes after the first only verify completeness. Set `since` for an incremental
    run over facts from that time onward. If neither `database_url` nor `spark.gaugehouse.database.url` is set,
    the target is an in-process database.
    """
    warehouse = Warehouse(spark, data_dir)
    url = database_url or spark.conf.get(DATABASE_URL_SETTING, None)
    target = (
        nullcontext(Database(spark, url, properties, connections))
        if url
        else in_process_database(spark)
    )
    with target as database:
        for _ in range(passes):
            publish(warehouse.read(STATIONS), warehouse.read(FACTS), database, since)
        return materialize(published_stations(database))


def import_from_database(
    spark: SparkSession,
    data_dir: str,
    *,
    database_url: str,
    output_dir: str | None = None,
    properties: Mapping[str, str] | None = None,
    connections: int = 8,
) -> DataFrame:
    """Import the star schema from a database, preserving keys and watermarks so incremental loads can resume.

    The station dimension must be empty. It is written last, so an interrupted import can be rerun.
    Returns each station with the row count and time range of its facts.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    warehouse.create_star_schema()
    if not warehouse.read(STATIONS).isEmpty():
        raise ValueError(
            f"There are stations in {data_dir} already, and imported keys would clash with theirs."
        )
    database = Database(spark, database_url, properties, connections)
    # Read watermarks before facts. Concurrent writes to the source may leave them lagging, which the next load fixes.
    stations = materialize(database.stations())
    warehouse.table(FACTS).overwrite(
        database.facts().join(stations, "station_sk", "left_semi")
    )
    warehouse.table(STATIONS).overwrite(stations)
    return get_station_fact_stats(warehouse)
