"""Clusters of users connected by logins that were reported under more than one owner."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.narrowing import adaptive_lookup_join
from tallyhouse.operators.skew import salted_join


def cluster_owners(login_owners: DataFrame) -> DataFrame:
    """Return the cluster id and size for each ``user_uid`` in the ``(login, user_uid)`` pairs."""
    login_owners = login_owners.select("login", "user_uid").dropna()
    # An edge from each owner to the login's minimum uid connects them all without a pairwise join.
    shared_logins = (
        login_owners.groupBy("login")
        .agg(
            F.min("user_uid").alias("first_owner"),
            F.max("user_uid").alias("last_owner"),
        )
        .filter(F.col("first_owner") != F.col("last_owner"))
    )
    salt_columns = ["user_uid", F.spark_partition_id()]
    edges = adaptive_lookup_join(
        login_owners, shared_logins.drop("last_owner"), "login", spread_by=salt_columns
    )
    non_root_nodes = connected_components(edges.select("user_uid", "first_owner"))

    sizes = non_root_nodes.groupBy("component").agg((F.count("*") + 1).alias("size"))
    members = salted_join(
        non_root_nodes, sizes, "component", spread_by=["node"]
    ).unionByName(sizes.withColumn("node", F.col("component")))
    return (
        login_owners.select("user_uid")
        .distinct()
        .join(members.withColumnRenamed("node", "user_uid"), "user_uid", "left")
        .select(
            "user_uid",
            F.coalesce("component", "user_uid").alias("cluster_id"),
            F.coalesce("size", F.lit(1)).alias("cluster_size"),
        )
    )
