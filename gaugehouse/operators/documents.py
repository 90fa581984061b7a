"""Shared helpers for parsing the service's two JSON document types.

Validation errors are recorded in a `reason` column rather than raised, so one bad document cannot fail a job and
the optimizer cannot prune a check. Bodies are parsed map-side; only the compact result is shuffled for
deduplication.

The larger expressions take hundreds of JVM calls to build, so they are cached.
"""

from collections.abc import Iterable
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions.json import parse_object


def distinct_responses(responses: DataFrame) -> DataFrame:
    """Drop redelivered responses, which are exact duplicates. Each task deduplicates locally before the shuffle."""
    return responses.dropDuplicates(["response_id"])


@cache
def document() -> Column:
    """Parse `body` as a variant, returning null unless it is a JSON object."""
    return parse_object(F.col("body"))


def with_document(responses: DataFrame) -> DataFrame:
    """Add the parsed body as the variant column `document`."""
    return responses.withColumn("document", document())


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical OR."""
    return reduce(or_, conditions)


def count_warnings(df: DataFrame, warning_exprs: dict[str, str]) -> DataFrame:
    """Count warnings per requested id, omitting zeros. Each SQL expression yields a boolean or a count per row."""
    counts = [
        F.expr(f"sum(bigint({expr})) AS {warning}")
        for warning, expr in warning_exprs.items()
    ]
    counts_by_id = df.groupBy("requested_id").agg(*counts)
    return counts_by_id.unpivot(
        "requested_id", list(warning_exprs), "warning", "occurrences"
    ).where("occurrences > 0")
