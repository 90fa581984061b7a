"""Station dimension maintenance: partial updates, watermark rebuilds, and attribute history reconstruction."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.operators.constraints import TEXT_RULES, first_broken
from gaugehouse.operators.merge import apply_updates, any_column_differs, latest_per_key
from gaugehouse.operators.series import Series
from gaugehouse.operators.station_documents import filter_valid_stations
from gaugehouse.plans.ingest.observations import get_station_fact_stats
from gaugehouse.plans.ingest.stations import read_landed_stations
from gaugehouse.schemas import (
    FACT_KEY,
    FACTS,
    EVENT_TIME,
    WATERMARK,
    STATION_ATTRIBUTES,
    STATION_UPDATES,
    STATIONS,
    UPDATE_ORDER,
    TableSpec,
)
from gaugehouse.session import run_concurrently, materialize
from gaugehouse.sources.warehouse import Warehouse

REJECTED_UPDATES = TableSpec(
    "refused_updates",
    {**STATION_UPDATES.columns, "reason": "string"},
    key=STATION_UPDATES.key,
    warning="Updates were refused",
)
_VALIDITY_COLUMNS = {"valid_from": "timestamp", "valid_to": "timestamp"}
STATION_HISTORY = TableSpec(
    "station_history",
    {
        "station_id": "string",
        "version": "int",
        **STATION_ATTRIBUTES,
        **_VALIDITY_COLUMNS,
    },
    key=("station_id", "version"),
)


def keyed_update(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    matching_columns: Sequence[str] = ("station_sk",),
    updatable_columns: Sequence[str] = (*STATION_ATTRIBUTES, WATERMARK),
) -> DataFrame:
    """Apply the table of partial updates to the dimension in the order they were issued, without inserting rows.

    An update that violates a text length limit is rejected entirely and written to `refused_updates`. Returns
    the updated dimension with the number of updates applied to each row.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    table = warehouse.table(STATIONS)
    rules = [
        rule._replace(
            broken=f"array_contains(set_fields, '{rule.column}') AND {rule.broken}"
        )
        for rule in TEXT_RULES
        if rule.column in updatable_columns
    ]
    updates = (
        warehouse.read(STATION_UPDATES)
        .withColumn("reason", first_broken(rules))
        .distinct()
    )
    updated_stations = apply_updates(
        table.read(),
        updates.where("reason IS NULL"),
        matching_columns,
        updatable_columns,
        UPDATE_ORDER,
    )
    updated_stations, _ = run_concurrently(
        spark,
        lambda: materialize(updated_stations),
        lambda: warehouse.table(REJECTED_UPDATES).append_missing(
            updates.where("reason IS NOT NULL")
        ),
    )
    table.overwrite(updated_stations)
    return updated_stations


def rebuild_marks(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Reset each station's watermark to its latest stored event time, and report if it was ok, behind or ahead."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    old_watermarks = warehouse.read(STATIONS).selectExpr(
        "station_sk", f"{WATERMARK} AS old_mark"
    )
    updated_stations = warehouse.table(STATIONS).overwrite(
        get_station_fact_stats(warehouse).withColumn(WATERMARK, F.col("newest_fact_at"))
    )
    state_expr = f"""CASE WHEN old_mark <=> {WATERMARK} THEN 'ok'
                     WHEN old_mark IS NULL OR old_mark < {WATERMARK} THEN 'behind'
                     ELSE 'ahead' END"""
    return old_watermarks.join(updated_stations, "station_sk").selectExpr(
        "station_sk", "old_mark", f"{WATERMARK} AS new_mark", f"{state_expr} AS state"
    )


def _document_timeline(warehouse: Warehouse) -> DataFrame:
    """Return valid station documents, deduplicated to the latest response per station and fetch time."""
    documents = filter_valid_stations(read_landed_stations(warehouse)).drop(
        "requested_id"
    )
    return latest_per_key(
        documents, ["station_id", "fetched_at"], ["response_id"]
    ).drop("response_id")


def station_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Rebuild and write the SCD Type 2 history of station attributes from all landed documents.

    A version is valid from its first fetch until the next version's. The current version has a null `valid_to`.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    lag_columns = {
        f"previous_{name}": name for name in ("fetched_at", *STATION_ATTRIBUTES)
    }
    versions = (
        Series.of(
            materialize(_document_timeline(warehouse)), "station_id", ["fetched_at"]
        )
        .with_neighbours(lag_columns)
        .where(
            F.isnull("previous_fetched_at")
            | any_column_differs(STATION_ATTRIBUTES, "previous_")
        )
        .with_running("sum", {"version": F.lit(1)})
        .with_neighbours(following={"valid_to": "fetched_at"})
    )
    return warehouse.table(STATION_HISTORY).overwrite(
        versions.rows.withColumnRenamed("fetched_at", "valid_from")
    )


def readings_with_station_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each reading to the name and coordinates in its station's latest document at event time, if any.

    Dimension rows, documents and readings are unioned into one series per station, and the first two are
    forward-filled. A regular join would fan out each reading to all of its station's documents.
    """
    warehouse = Warehouse(spark, data_dir)
    stations = warehouse.read(STATIONS)
    document_expr = "struct(fetched_at AS document_at, station_name, latitude, longitude) AS document"
    documents = _document_timeline(warehouse).join(
        stations.select("station_sk", "station_id"), "station_id"
    )
    event_dfs = [
        # The dimension row has a null event time, so it sorts first within its station.
        stations.selectExpr("station_sk", "false AS is_reading", "true AS is_station"),
        materialize(
            documents.selectExpr(
                "station_sk",
                f"fetched_at AS {EVENT_TIME}",
                "false AS is_reading",
                document_expr,
            )
        ),
        warehouse.read(FACTS).selectExpr(
            *FACT_KEY, "true AS is_reading", "temperature"
        ),
    ]
    events = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), event_dfs)
    forward_filled = Series.of(events, order=(EVENT_TIME, "is_reading")).with_running(
        "max", {"has_station": "is_station", "in_force": "document"}
    )
    return forward_filled.rows.where("is_reading AND has_station").select(
        *FACT_KEY, "temperature", "in_force.*"
    )
