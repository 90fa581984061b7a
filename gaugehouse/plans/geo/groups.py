"""Station entity resolution: group stations that are colocated or have multiple ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.operators.components import connected_components
from gaugehouse.operators.merge import latest_per_key
from gaugehouse.operators.spatial import to_station_points, build_proximity_graph
from gaugehouse.operators.station_documents import filter_valid_stations
from gaugehouse.plans.ingest.stations import read_landed_stations
from gaugehouse.schemas import RESPONSE_ORDER, STATIONS
from gaugehouse.session import materialize
from gaugehouse.sources.warehouse import Warehouse


def colocated_station_groups(
    spark: SparkSession, data_dir: str, *, distance_m: int = 5_000
) -> DataFrame:
    """Group stations that are within `distance_m` of each other, directly or transitively.

    Each group is identified by its lowest key. A station that is isolated or has no valid position forms its own group.
    """
    stations = Warehouse(spark, data_dir).read(STATIONS)
    nodes, edges = build_proximity_graph(
        to_station_points(stations), "station_sk", distance_m
    )
    members = (
        stations.join(nodes, "station_sk", "left")
        .join(connected_components(edges), "node", "left")
        .select(
            "station_sk", F.coalesce("root", "node", "station_sk").alias("group_sk")
        )
    )
    group_sizes = materialize(
        members.groupBy("group_sk").agg(F.count("*").alias("group_size"))
    )
    return members.join(group_sizes, "group_sk").select(
        "station_sk", "group_sk", "group_size"
    )


def station_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each station alias to its current id, based on the ids the service returned.

    Every valid document links the requested id to the returned id. The current id of a group of linked ids is the
    one returned in the group's latest document.
    """
    id_columns = ["requested_id", "station_id"]
    documents = filter_valid_stations(
        read_landed_stations(Warehouse(spark, data_dir))
    ).select(*id_columns, *RESPONSE_ORDER)
    edges = materialize(latest_per_key(documents, id_columns, RESPONSE_ORDER))
    members = (
        edges.withColumn("node", F.explode(F.array(*id_columns)))
        .groupBy("node")
        .agg(F.max(F.struct(*RESPONSE_ORDER, "station_id")).alias("newest"))
        .join(connected_components(edges.select(id_columns)), "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    groups = members.groupBy("root").agg(
        F.max("newest")["station_id"].alias("current_id"),
        F.count("*").alias("group_size"),
    )
    return members.join(materialize(groups), "root").selectExpr(
        "node AS alias_id", "current_id", "group_size"
    )
