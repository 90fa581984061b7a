"""Load station documents into the station dimension, which keeps only current attributes (SCD Type 1)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.operators.merge import (
    any_column_differs,
    assign_surrogate_keys,
    latest_per_key,
    upsert,
)
from gaugehouse.operators.station_documents import (
    parse_station_responses,
    parse_distinct_stations,
    station_warnings,
    filter_valid_stations,
)
from gaugehouse.plans.ingest.planning import StationIds, requested_ids
from gaugehouse.schemas import (
    FACTS,
    WATERMARK,
    RESPONSE_ENVELOPE,
    RESPONSE_ORDER,
    STATION_ATTRIBUTES,
    STATION_RESPONSES,
    STATIONS,
    WARNING_COLUMNS,
    TableSpec,
)
from gaugehouse.session import run_concurrently, materialize
from gaugehouse.sources.warehouse import Warehouse

REJECTED_STATIONS = TableSpec(
    "rejected_station_responses",
    {**RESPONSE_ENVELOPE, "reason": "string", "body": "string"},
    key=("response_id",),
    warning="Station documents were rejected",
)
STATION_WARNINGS = TableSpec(
    "station_warnings",
    WARNING_COLUMNS,
    warning="Stations lack a name, zone or position",
)


def read_landed_stations(warehouse: Warehouse) -> DataFrame:
    """Read and parse all landed station responses."""
    return parse_distinct_stations(warehouse.read_responses(STATION_RESPONSES))


def get_latest_documents(responses: DataFrame, ids: DataFrame) -> DataFrame:
    """Parse only the latest response for each requested id, valid or not. Ids with no response get nulls."""
    return ids.join(
        parse_station_responses(
            latest_per_key(responses, ["requested_id"], RESPONSE_ORDER)
        ),
        "requested_id",
        "left",
    )


def get_current_attributes(documents: DataFrame) -> DataFrame:
    """Return the latest valid document for each station, keyed by the `station_id` in the document."""
    return latest_per_key(
        filter_valid_stations(documents), ["station_id"], RESPONSE_ORDER
    )


def quarantine_rejected_stations(
    warehouse: Warehouse, documents: DataFrame, label: str = ""
) -> None:
    """Quarantine invalid documents with their bodies and rejection reasons, skipping duplicates."""
    warehouse.table(REJECTED_STATIONS).append_missing(
        documents.where("reason IS NOT NULL"), label
    )


def upsert_stations(
    warehouse: Warehouse, attributes: DataFrame, label: str = ""
) -> DataFrame:
    """Upsert one row of attributes per station into the dimension, and return the dimension with an `is_new` flag.

    Existing stations keep their surrogate key and watermark. New stations get a key above the maximum in both the
    dimension and the fact table, so they cannot inherit orphaned facts.
    """
    table = warehouse.table(STATIONS)
    facts = warehouse.table(FACTS)
    merged = upsert(table.read(), attributes, ["station_id"], list(STATION_ATTRIBUTES))
    max_sk, new_station_count = merged.selectExpr(
        "greatest(max(station_sk), 0)", "count_if(station_sk IS NULL)"
    ).first()
    if new_station_count and facts.exists():
        # Predicate pushdown lets the scan skip row groups whose statistics show no higher key.
        max_sk = (
            facts.read()
            .where(F.col("station_sk") > max_sk)
            .agg(F.max("station_sk"))
            .first()[0]
            or max_sk
        )
    dimension = table.overwrite(
        assign_surrogate_keys(merged, "station_sk", "station_id", above=max_sk), label
    )
    return dimension.withColumn("is_new", F.col("station_sk") > max_sk)


def store_stations(
    warehouse: Warehouse, documents: DataFrame, label: str = ""
) -> DataFrame:
    """Upsert valid documents, quarantine invalid ones, record warnings, and return the dimension."""
    dimension, _, _ = run_concurrently(
        warehouse.spark,
        lambda: upsert_stations(warehouse, get_current_attributes(documents), label),
        lambda: quarantine_rejected_stations(warehouse, documents, label),
        lambda: warehouse.table(STATION_WARNINGS).append_run(
            station_warnings(documents), label
        ),
    )
    return dimension


def resolve_station_ids(documents: DataFrame, stations: DataFrame) -> DataFrame:
    """Resolve each requested id from `get_latest_documents` to its station id, surrogate key and watermark."""
    resolution_expr = """CASE WHEN response_id IS NULL THEN 'no_document'
                         WHEN reason IS NOT NULL THEN 'invalid_document'
                         WHEN station_id = requested_id THEN 'same_id'
                         ELSE 'other_id' END"""
    resolved_ids = documents.selectExpr(
        "requested_id",
        f"{resolution_expr} AS resolution",
        "IF(reason IS NULL, station_id, NULL) AS station_id",
    )
    return resolved_ids.join(stations, "station_id", "left").select(
        *resolved_ids.columns, "station_sk", WATERMARK
    )


def load_stations(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Validate the landed station documents, upsert them, and return the full dimension.

    A station's latest valid document overwrites its name, zone and position, even with nulls. The job is
    idempotent.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    return store_stations(warehouse, materialize(read_landed_stations(warehouse)))


def flatten_station_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every valid landed station document as a flat, typed row, one per fetch."""
    return filter_valid_stations(read_landed_stations(Warehouse(spark, data_dir)))


def station_violations(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid station documents, and return each with its first matching rejection reason.

    The reasons are malformed, missing_id, wrong_type, too_long and overflow.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    quarantine_rejected_stations(warehouse, read_landed_stations(warehouse))
    return warehouse.read(REJECTED_STATIONS).select(
        "response_id", "requested_id", "reason"
    )


def station_key_lookup(
    spark: SparkSession, data_dir: str, *, station_ids: StationIds = None
) -> DataFrame:
    """Resolve each requested id to a stored surrogate key and watermark using its latest document.

    The service may return a different station id for a lowercase or retired id. Such an id loads successfully but
    gets no insights, and is reported here as `other_id`.
    """
    warehouse = Warehouse(spark, data_dir)
    ids = requested_ids(warehouse, station_ids)
    return resolve_station_ids(
        get_latest_documents(warehouse.read(STATION_RESPONSES), ids),
        warehouse.read(STATIONS),
    )


def station_upsert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview what `load_stations` would insert, update or set to null for each station. Nothing is written."""
    warehouse = Warehouse(spark, data_dir)
    stored_stations = warehouse.read(STATIONS).withColumnsRenamed(
        {name: f"stored_{name}" for name in STATION_ATTRIBUTES}
    )
    is_stored = F.isnotnull("station_sk")
    changed_fields = [
        F.when(is_stored & any_column_differs([name], "stored_"), name)
        for name in STATION_ATTRIBUTES
    ]
    cleared_count_expr = " + ".join(
        f"int({name} IS NULL AND stored_{name} IS NOT NULL)"
        for name in STATION_ATTRIBUTES
    )
    action = (
        F.when(~is_stored, "insert")
        .when(any_column_differs(STATION_ATTRIBUTES, "stored_"), "update")
        .otherwise("unchanged")
    )
    return (
        get_current_attributes(read_landed_stations(warehouse))
        .join(stored_stations, "station_id", "left")
        .select(
            "station_id",
            "station_sk",
            action.alias("action"),
            F.concat_ws(",", *changed_fields).alias("changed_fields"),
            F.expr(cleared_count_expr).alias("cleared_fields"),
        )
    )
