"""Access to the tables that a job reads and writes."""

from datetime import datetime
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.clock import to_utc
from gaugehouse.schemas import FACTS, STATIONS, TableSpec
from gaugehouse.session import configure, new_scratch_path, spread
from gaugehouse.sources.table import Table


class Warehouse:
    """The tables under `data_dir`, overlaid with the changes written to `output_dir`.

    If `output_dir` equals `data_dir`, jobs modify the tables in place. Any other directory acts as a shallow clone
    that stores only the changes; `data_dir` must not be modified while the clone is in use. Omitting `output_dir`
    gives a dry run, which writes the clone to a new directory under `spark.checkpoint.dir`.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ):
        self.spark = configure(spark)
        self.data_dir = str(data_dir).rstrip("/")
        self._output_dir = output_dir and str(output_dir).rstrip("/")
        self._choosing_output = Lock()

    @property
    def output_dir(self) -> str:
        """The directory that changes are written to. For a dry run, it is chosen lazily on first access."""
        with self._choosing_output:
            self._output_dir = self._output_dir or new_scratch_path(
                self.spark, "warehouse"
            )
        return self._output_dir

    def table(self, spec: TableSpec) -> Table:
        """Return a writable table for `spec`."""
        return self._table(spec, self.output_dir)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the current rows of a table."""
        return self._table(spec, self._output_dir or self.data_dir).read()

    def read_responses(
        self, spec: TableSpec, fetched_since: datetime | None = None
    ) -> DataFrame:
        """Read landed responses, optionally from `fetched_since` onward, partitioned so parsing uses all cores."""
        responses = self.read(spec)
        if fetched_since:
            responses = responses.where(F.col("fetched_at") >= to_utc(fetched_since))
        return spread(responses)

    def create_star_schema(self) -> None:
        """Create the dimension and fact tables if they do not exist."""
        self.table(STATIONS).create_if_absent()
        self.table(FACTS).create_if_absent()

    def _table(self, spec: TableSpec, output_dir: str) -> Table:
        return Table(self.spark, spec, list(dict.fromkeys([self.data_dir, output_dir])))
