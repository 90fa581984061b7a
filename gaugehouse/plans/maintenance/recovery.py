"""Backfill readings that regular loads missed."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.clock import DEFAULT_AS_OF, to_utc
from gaugehouse.functions.text import observations_url, range_query
from gaugehouse.functions.times import format_timestamp
from gaugehouse.operators.merge import earliest_per_key
from gaugehouse.operators.observation_documents import explode_valid_readings
from gaugehouse.operators.periods import filter_time_range
from gaugehouse.operators.ranges import merge_ranges
from gaugehouse.plans.ingest.observations import (
    get_readings_in_window,
    read_landed_observations,
    station_key_lookup,
)
from gaugehouse.plans.ingest.planning import DEFAULT_BASE_URL
from gaugehouse.plans.quality.coverage import reporting_gaps
from gaugehouse.plans.quality.documents import truncated_response_audit
from gaugehouse.schemas import (
    FACT_KEY,
    FACTS,
    READING_COLUMNS,
    RESPONSE_ORDER,
    STATIONS,
)
from gaugehouse.session import materialize
from gaugehouse.sources.warehouse import Warehouse


def plan_refetch_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    base_url: str = DEFAULT_BASE_URL,
    bridge: timedelta = timedelta(hours=6),
) -> DataFrame:
    """Build the requests needed to backfill gaps in each station's time series up to `as_of`.

    A gap is an outage in the stored facts, or the interval between a truncated response's window start and its
    oldest reading. Gaps at most `bridge` apart are merged into one request.
    """
    station_keys = station_key_lookup(Warehouse(spark, data_dir).read(STATIONS))
    outages = (
        reporting_gaps(spark, data_dir)
        .join(station_keys, "station_sk")
        .select("requested_id", "gap_start", "gap_end")
    )
    truncation_gaps = truncated_response_audit(spark, data_dir, as_of=as_of).select(
        "requested_id", "window_start", "oldest_at"
    )
    gaps = (
        outages.union(truncation_gaps)
        .toDF("requested_id", "start_at", "end_at")
        .withColumn("end_at", F.least("end_at", F.lit(to_utc(as_of))))
        .where("start_at < end_at")
    )
    query = range_query(format_timestamp("start_at"), format_timestamp("end_at"))
    return (
        merge_ranges(gaps, "requested_id", bridge)
        .withColumnRenamed("ranges", "holes")
        .withColumn("url", F.concat(observations_url("requested_id", base_url), query))
    )


def salvage_rejected_readings(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Recover valid readings from rejected responses and append them to the fact table.

    Skips readings that are already stored, later than `as_of`, or pending load from an accepted response. The rest
    are deduplicated, keeping the earliest fetch. Watermarks are left unchanged so later loads do not skip data.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    facts = warehouse.table(FACTS)
    station_keys = station_key_lookup(warehouse.read(STATIONS))
    responses = materialize(read_landed_observations(warehouse).drop("body"))
    candidates = filter_time_range(
        explode_valid_readings(
            responses.where("NOT accepted").join(station_keys, "requested_id")
        ),
        end=as_of,
    )
    deduplicated = earliest_per_key(
        candidates.select(*READING_COLUMNS, *RESPONSE_ORDER), FACT_KEY, RESPONSE_ORDER
    )
    not_pending = deduplicated.join(
        get_readings_in_window(responses, station_keys, as_of)
        .select(*FACT_KEY)
        .distinct(),
        list(FACT_KEY),
        "left_anti",
    )
    recovered = materialize(facts.missing(not_pending, source=candidates))
    facts.append(recovered)
    return recovered.select(*READING_COLUMNS, "response_id")
