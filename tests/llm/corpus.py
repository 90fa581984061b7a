"""Helpers for building small test corpora. All words and texts are synthetic."""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CLASHING_NAMES = (
    "text_hash row_id removed n_words score prediction findings spans class_id digest bucket term position start "
    "count ids vector cell rank segment content rewritten"
).split()


def words(
    random: Random, count: int, syllables: str = "ka lo mi ne su ta ri vo é ßu"
) -> list[str]:
    return [
        "".join(random.choices(syllables.split(), k=random.randint(1, 4)))
        for _ in range(count)
    ]


def random_text(seed: int, count: int, **options) -> str:
    return " ".join(words(Random(seed), count, **options))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("unrelated") for name in CLASHING_NAMES})


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Build a DataFrame from (doc_id, text) or (doc_id, text, lang) rows, adding columns to test name collisions."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_clashing_columns(spark.createDataFrame(table).repartition(partitions))
