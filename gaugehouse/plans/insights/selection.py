"""Filter the star schema to the stations requested for a report."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.operators.narrowing import prefilter_if_broadcastable
from gaugehouse.plans.ingest.planning import StationIds, requested_ids
from gaugehouse.schemas import FACTS, STATIONS
from gaugehouse.sources.warehouse import Warehouse

# Maximum number of listed stations whose keys are collected and pushed down to the fact table scan.
MAX_PUSHED_KEYS = 100


class StationSelection(NamedTuple):
    """The requested `ids`, the `stations` that match them exactly, and a superset of those stations' `facts`."""

    ids: DataFrame
    stations: DataFrame
    facts: DataFrame


def select_stations(warehouse: Warehouse, station_ids: StationIds) -> StationSelection:
    """Select stations by ID. Fact files are sorted by station, so a short list prunes nearly all row groups.

    IDs read from the requests table cover most stations, so facts stay unfiltered and are joined after aggregation.
    """
    ids = requested_ids(warehouse, station_ids)
    stations = warehouse.read(STATIONS).join(
        ids, F.expr("station_id = requested_id"), "left_semi"
    )
    facts = warehouse.read(FACTS)
    if isinstance(station_ids, str) or (
        isinstance(station_ids, list | tuple) and len(station_ids) <= MAX_PUSHED_KEYS
    ):
        station_keys = [
            row.station_sk for row in stations.select("station_sk").collect()
        ]
        facts = facts.where(F.col("station_sk").isin(station_keys))
    elif station_ids is not None:
        facts = prefilter_if_broadcastable(facts, stations, "station_sk")
    return StationSelection(ids, stations, facts)


def join_station_attributes(
    aggregates: DataFrame, stations: DataFrame, *attributes: str
) -> DataFrame:
    """Replace the surrogate key with `station_id` and the given attributes, dropping unmatched rows."""
    value_columns = [name for name in aggregates.columns if name != "station_sk"]
    return aggregates.join(stations, "station_sk").select(
        "station_id", *attributes, *value_columns
    )
