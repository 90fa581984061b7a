"""Station id normalization and URL builders."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The service's two resources: a station's document and, nested under it, the station's readings.
STATIONS_PATH = "/stations/"
OBSERVATIONS_PATH = "/observations/"


def clean_id(raw_id: Column | str) -> Column:
    """Trim Unicode whitespace from an id, preserving case. A blank id becomes null."""
    return F.nullif(F.regexp_replace(raw_id, r"(?U)^\s+|(?<!\s)\s+\z", ""), F.lit(""))


def station_url(station_id: Column | str, base_url: str = "") -> Column:
    """Build the URL of a station's document. Without `base_url`, return only the endpoint path."""
    return F.concat(F.lit(base_url.rstrip("/") + STATIONS_PATH), station_id)


def observations_url(station_id: Column | str, base_url: str = "") -> Column:
    """Build the URL of a station's readings. Without `base_url`, return only the endpoint path."""
    return F.concat(station_url(station_id, base_url), F.lit(OBSERVATIONS_PATH))


def range_query(start: Column | str, end: Column | str) -> Column:
    """Build the query string that requests readings between two ISO 8601 timestamp strings."""
    return F.format_string("?start=%s&end=%s", F.url_encode(start), F.url_encode(end))


def endpoint_resource_type(endpoint_col: str) -> Column:
    """Classify an endpoint column by resource type: 'observations' or 'station'."""
    return F.when(
        F.col(endpoint_col).endswith(OBSERVATIONS_PATH), "observations"
    ).otherwise("station")
