"""Detect late-arriving readings using per-station watermarks."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gaugehouse.operators.marks import after_mark, advance_watermarks
from gaugehouse.operators.series import Series
from gaugehouse.schemas import (
    FACT_KEY,
    EVENT_TIME,
    WATERMARK,
    STAGED_ORDER,
    STATIONS,
    TableSpec,
)
from gaugehouse.session import materialize
from gaugehouse.sources.warehouse import Warehouse
from gaugehouse.streaming.runner import (
    DEFAULT_SLICES,
    deduplicate_deliveries,
    for_each_batch,
    replay,
)
from gaugehouse.streaming.staged_feed import (
    STAGED_FEED,
    delivered_arrivals_spec,
    keyed_arrivals,
)

LATE_ARRIVALS = TableSpec(
    "late_arrivals",
    {
        "staged_id": "bigint",
        "station_sk": "bigint",
        EVENT_TIME: "timestamp",
        "mark_at_arrival": "timestamp",
    },
)
PROCESSED_ARRIVALS = delivered_arrivals_spec("judged_arrivals")
LATEST_ARRIVALS = TableSpec(
    "newest_arrivals", {"station_sk": "bigint", EVENT_TIME: "timestamp"}
)


def late_arrival_stream(warehouse: Warehouse, staged: DataFrame) -> DataStreamWriter:
    """Flag readings that arrive behind their station's watermark, which an incremental load would miss.

    The effective watermark is the maximum of the stored watermark and all previously seen event times. The dimension
    is not modified. A row delivered out of order is compared with all rows delivered before it.
    """

    def process_batch(batch_df: DataFrame, label: str) -> None:
        state_table = warehouse.table(LATEST_ARRIVALS)
        state_df = state_table.read()
        watermarks = materialize(
            advance_watermarks(
                warehouse.read(STATIONS).select("station_sk", WATERMARK), state_df
            )
        )
        arrivals = deduplicate_deliveries(
            warehouse,
            PROCESSED_ARRIVALS,
            batch_df.where(F.isnotnull(EVENT_TIME)),
            label,
        )
        late_df = (
            Series.of(arrivals, order=STAGED_ORDER)
            .with_running("max", {"newest_earlier": EVENT_TIME}, inclusive=False)
            .rows.join(watermarks, "station_sk")
            .withColumn("mark_at_arrival", F.greatest(WATERMARK, "newest_earlier"))
            .where(F.col(EVENT_TIME) < after_mark("mark_at_arrival"))
        )
        warehouse.table(LATE_ARRIVALS).append(late_df, label)
        combined_df = state_df.union(arrivals.select(*FACT_KEY))
        state_table.overwrite(
            combined_df.groupBy("station_sk").agg(F.max(EVENT_TIME).alias(EVENT_TIME)),
            label,
        )

    return for_each_batch(
        keyed_arrivals(staged), warehouse, "late_arrivals", process_batch
    )


def stream_late_arrivals(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    slices: int = DEFAULT_SLICES
) -> DataFrame:
    """Flag incoming readings that a watermark-based incremental load would miss.

    Replays the staged readings through `late_arrival_stream` and returns the flagged readings.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    replay(
        warehouse,
        "late_arrivals",
        [STAGED_FEED],
        partial(late_arrival_stream, warehouse),
        slices,
    )
    return warehouse.read(LATE_ARRIVALS)
