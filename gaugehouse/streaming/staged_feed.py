"""The staged readings feed and the two kinds of deduplication its streams use.

A row may be redelivered, or a different reading may arrive for the same station and timestamp. Either can happen
arbitrarily late, so both keep their state in date-partitioned tables. A batch reads only the partitions it touches.
"""

from pyspark.sql import DataFrame

from gaugehouse.plans.maintenance.staged import deduplicate_staged_readings
from gaugehouse.schemas import FACT_KEY, STAGED, STAGED_ORDER, TableSpec
from gaugehouse.sources.warehouse import Warehouse
from gaugehouse.streaming.runner import Feed

STAGED_FEED = Feed(STAGED, "received_at")


def keyed_arrivals(staged: DataFrame) -> DataFrame:
    """Select the key and arrival-order columns of staged readings with a non-null station key."""
    return staged.where("station_sk IS NOT NULL").select(*FACT_KEY, *STAGED_ORDER)


def delivered_arrivals_spec(table_name: str) -> TableSpec:
    """Return the spec of the state table that tracks which `keyed_arrivals` rows a job has received."""
    columns = {
        column: STAGED.columns[column] for column in (*FACT_KEY, *STAGED_ORDER)
    } | {"received_date": "date"}
    return TableSpec(
        table_name,
        columns,
        "received_date",
        dated_by="received_at",
        key=("station_sk", *STAGED_ORDER),
    )


def record_new_readings(
    warehouse: Warehouse, state_spec: TableSpec, batch: DataFrame, label: str
) -> DataFrame:
    """Append the batch's valid readings with previously unseen keys to the state table and return them."""
    state_table = warehouse.table(state_spec)
    return state_table.append(
        state_table.missing(deduplicate_staged_readings(batch), source=batch), label
    )
