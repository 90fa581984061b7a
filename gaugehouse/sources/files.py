"""Files that others hand over, such as `station_requests.csv`: one file or one folder per table and format."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.schemas import TableSpec
from gaugehouse.session import list_paths

# Reader options by format. For text formats, a malformed row or a header that does not match the schema fails the job.
READER_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {"mode": "FAILFAST"},
    "csv": {
        "mode": "FAILFAST",
        "header": "true",
        "enforceSchema": "false",
        "multiLine": "true",
        "escape": '"',
        "nullValue": r"\N",
    },
}


def find_imports(spark: SparkSession, stem: str) -> list[str]:
    """List the files and directories whose path is `stem` plus a supported file extension."""
    return list_paths(spark, f"{stem}.{{{','.join(READER_OPTIONS)}}}")


def read_import(
    spark: SparkSession, spec: TableSpec, path: str, files: Sequence[str] = ()
) -> DataFrame:
    """Read the import at `path`, or only the given `files` in it, using the table schema minus any derived date."""
    file_format = path.rpartition(".")[2]
    derived_col = spec.partition if spec.dated_by else None
    schema = ", ".join(
        f"{name} {sql_type}"
        for name, sql_type in spec.columns.items()
        if name != derived_col
    )
    options = READER_OPTIONS[file_format] | ({"basePath": path} if files else {})
    return spark.read.load(list(files) or path, file_format, schema, **options)


def list_imported_files(path: str, df: DataFrame) -> dict[str, str]:
    """Return the import's input files as of read time, keyed by relative paths that are stable if the table moves."""
    import_name = path[path.rindex("/") :]
    return {
        file[f"{file}/".rindex(f"{import_name}/") :]: file
        for file in map(unquote, df.inputFiles())
    }
