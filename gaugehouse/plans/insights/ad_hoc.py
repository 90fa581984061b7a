"""Ad hoc Spark SQL queries against the warehouse tables."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.catalog import tables
from gaugehouse.clock import DEFAULT_AS_OF, to_utc
from gaugehouse.sources.warehouse import Warehouse


def run_sql(
    spark: SparkSession,
    data_dir: str,
    *,
    query: str,
    as_of: datetime = DEFAULT_AS_OF,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run an ad hoc Spark SQL query that can reference the warehouse tables by name.

    The query may use the named parameter `:as_of`, and `:name` for each entry in `parameters`. Referenced tables
    remain registered in the session as temporary views.
    """
    warehouse = Warehouse(spark, data_dir, data_dir)
    for name, spec in tables().items():
        if name in query.lower() and (
            not spec.must_exist or warehouse.table(spec).exists()
        ):
            warehouse.read(spec).createOrReplaceTempView(name)
    return spark.sql(query, {"as_of": to_utc(as_of), **(parameters or {})})
