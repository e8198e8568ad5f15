"""Identity resolution: cluster user IDs linked by shared devices, such as household computers and kiosks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count_distinct

from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import materialize
from tallyhouse.sources.raw import load_events


def user_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster users who are linked by shared devices, directly or transitively."""
    identified_events = load_events(spark, source_dir).filter("user_id IS NOT NULL")
    edges = materialize(
        identified_events.selectExpr(
            "user_id AS member", "device_id AS group"
        ).distinct()
    )
    components = connected_components(edges.filter("group IS NOT NULL"))

    def add_cluster_id(df: DataFrame) -> DataFrame:
        return lookup_join(df, components, "member", "left").withColumn(
            "cluster_id", coalesce("component", "member")
        )

    cluster_sizes = (
        add_cluster_id(edges)
        .groupBy("cluster_id")
        .agg(
            count_distinct("member").alias("cluster_users"),
            count_distinct("group").alias("cluster_devices"),
        )
    )
    users = add_cluster_id(edges.select("member").distinct())
    return lookup_join(users, cluster_sizes, "cluster_id").selectExpr(
        "member AS user_id", "cluster_id", "cluster_users", "cluster_devices"
    )
