"""End-to-end ingestion: upsert stations, append readings, advance watermarks, then compute insights."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.clock import DEFAULT_AS_OF
from gaugehouse.operators.merge import latest_per_key
from gaugehouse.operators.narrowing import prefilter_if_broadcastable
from gaugehouse.operators.observation_documents import validate_observations
from gaugehouse.plans.ingest.observations import (
    advance_marks,
    append_readings,
    read_landed_observations,
    station_key_lookup,
    get_station_fact_stats,
    with_station_keys,
)
from gaugehouse.plans.ingest.planning import StationIds, requested_ids
from gaugehouse.plans.ingest.stations import (
    read_landed_stations,
    get_latest_documents,
    resolve_station_ids,
    store_stations,
)
from gaugehouse.plans.insights.report import with_insight_columns
from gaugehouse.plans.insights.selection import select_stations
from gaugehouse.schemas import (
    WATERMARK,
    OBSERVATION_RESPONSES,
    RESPONSE_ORDER,
    STATION_RESPONSES,
)
from gaugehouse.session import materialize
from gaugehouse.sources.warehouse import Warehouse


def ingest(
    warehouse: Warehouse,
    ids: DataFrame,
    station_responses: DataFrame,
    get_observation_responses: Callable[[DataFrame], DataFrame],
    as_of: datetime,
    label: str = "",
) -> DataFrame:
    """Load the requested stations and their new readings, and return the outcome for each id.

    An outcome has `status`, `station_id`, `loaded_rows` and `reported_sk`, the surrogate key used for its insights.
    `get_observation_responses` is called after the station upsert, with the `requested_id` and watermark of each
    successful station, because the range to fetch depends on the watermark. Failures are isolated per station.
    """
    warehouse.create_star_schema()
    documents = materialize(get_latest_documents(station_responses, ids))
    stations = store_stations(
        warehouse, documents.where("response_id IS NOT NULL"), label
    )
    # Insights are looked up by requested id, even if its document has a different station id.
    reporting_keys = stations.selectExpr(
        "station_id AS requested_id", "station_sk AS reported_sk"
    )
    resolved_ids = materialize(
        resolve_station_ids(documents, stations).join(
            reporting_keys, "requested_id", "left"
        )
    )

    station_keys = resolved_ids.where("station_sk IS NOT NULL")
    # Parse before the join so that any shuffle moves parsed readings rather than raw bodies.
    responses = prefilter_if_broadcastable(
        get_observation_responses(station_keys), station_keys, "requested_id"
    )
    load_result = append_readings(
        warehouse,
        with_station_keys(validate_observations(responses), station_keys, "inner"),
        as_of,
        label,
    )
    advance_marks(warehouse, load_result.due, label)

    loaded_counts = load_result.due.where("is_new").groupBy("requested_id").count()
    validation_results = load_result.collections.select(
        "requested_id", *RESPONSE_ORDER, "accepted"
    )
    status_expr = """CASE WHEN station_sk IS NULL THEN 'station_failed'
                     WHEN NOT accepted THEN 'observations_failed'
                     ELSE 'ok' END"""
    return (
        resolved_ids.join(loaded_counts, "requested_id", "left")
        .join(
            latest_per_key(validation_results, ["requested_id"], RESPONSE_ORDER),
            "requested_id",
            "left",
        )
        .withColumns(
            {"status": F.expr(status_expr), "loaded_rows": F.zeroifnull("count")}
        )
        .select("requested_id", "status", "station_id", "loaded_rows", "reported_sk")
    )


def with_insights(
    warehouse: Warehouse, outcomes: DataFrame, station_ids: StationIds, as_of: datetime
) -> DataFrame:
    """Add the temperature and wind insights, computed from the current tables, to outcomes with status `ok`."""
    keyed_outcomes = outcomes.withColumnRenamed("reported_sk", "station_sk")
    insights = with_insight_columns(
        keyed_outcomes, select_stations(warehouse, station_ids).facts, as_of
    )
    insight_exprs = [
        f"IF(status = 'ok', {name}, NULL) AS {name}"
        for name in ("avg_temperature", "max_wind_speed_change")
    ]
    return insights.selectExpr(
        "requested_id", "status", "station_id", "loaded_rows", *insight_exprs
    )


def ingest_and_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    station_ids: StationIds = None,
    as_of: datetime = DEFAULT_AS_OF,
    fetched_since: datetime | None = None,
) -> DataFrame:
    """Run the main job: load each requested station and its new readings from landed responses, then report on it.

    The status is `station_failed` if the latest station response is missing or invalid, and `observations_failed`
    if the latest observation response is invalid. All other ids are `ok` and get both insights, even with no new
    rows. Observation responses fetched before `fetched_since`, if given, are not read.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    outcomes = ingest(
        warehouse,
        requested_ids(warehouse, station_ids),
        warehouse.read(STATION_RESPONSES),
        lambda station_keys: warehouse.read_responses(
            OBSERVATION_RESPONSES, fetched_since
        ),
        as_of,
    )
    return with_insights(warehouse, outcomes, station_ids, as_of)


def first_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Create the star schema in `output_dir` and load all landed stations and their last seven days of readings.

    Only the responses are read from `data_dir`. Returns one row per station, read from the new tables.
    """
    landing = Warehouse(spark, data_dir, output_dir)
    warehouse = Warehouse(spark, landing.output_dir, landing.output_dir)
    warehouse.create_star_schema()
    stations = store_stations(warehouse, materialize(read_landed_stations(landing)))
    load_result = append_readings(
        warehouse,
        with_station_keys(
            read_landed_observations(landing), station_key_lookup(stations)
        ),
        as_of,
    )
    advance_marks(warehouse, load_result.due)
    return get_station_fact_stats(warehouse).select(
        "station_id",
        "station_sk",
        "station_name",
        "fact_rows",
        "first_observation_at",
        WATERMARK,
    )
