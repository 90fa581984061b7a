"""Tests for reading input tables in formats other than Parquet."""

import pytest
from py4j.protocol import Py4JJavaError

from gaugehouse import schemas
from gaugehouse.sources.warehouse import Warehouse
from tests.support import assert_same_rows

# Spark needs these options to preserve microseconds, surrounding whitespace and quotes in text formats.
WRITER_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@pytest.mark.parametrize("file_format", ["orc", "json", "csv"])
def test_file_format_round_trip_preserves_rows(
    spark, awkward_dir, tmp_path, file_format
):
    for spec in (
        schemas.STATIONS,
        schemas.FACTS,
        schemas.STATION_REQUESTS,
        schemas.OBSERVATION_RESPONSES,
    ):
        source_df = Warehouse(spark, awkward_dir).read(spec)
        source_df.drop(schemas.DATE).write.save(
            f"{tmp_path}/{spec.name}.{file_format}", file_format, **WRITER_OPTIONS
        )
        assert_same_rows(Warehouse(spark, tmp_path).read(spec), source_df)


@pytest.mark.parametrize(
    "text",
    [
        "raw_id,request_id,requested_at\n7,1,2024-01-30",
        "request_id,raw_id,requested_at\n1,A,yesterday",
    ],
    ids=["swapped_columns", "bad_value"],
)
def test_malformed_csv_raises_instead_of_returning_nulls(spark, tmp_path, text):
    (tmp_path / "station_requests.csv").write_text(text)
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        Warehouse(spark, tmp_path).read(schemas.STATION_REQUESTS).collect()
