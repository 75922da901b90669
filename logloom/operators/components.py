"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.draws import row_seed
from logloom.operators.joins import LookupTable
from logloom.scratch import limit_partitions, materialize


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = F.least("node", "other").alias("node"), F.greatest(
        "node", "other"
    ).alias("other")
    return edges.filter(F.col("node") != F.col("other")).select(*endpoints).distinct()


def _elect_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """Choose each node's leader: the node with the minimum hash among itself and its neighbours.

    Each hash seed is used for two iterations. In the first, a hub takes the ID of its minimum-hash
    neighbour, so in the second all its other neighbours merge into it at once.
    """
    endpoints = F.col("node"), F.col("other")
    hashed = (
        F.struct(row_seed(iteration // 2, node).alias("hash"), node.alias("id"))
        for node in endpoints
    )
    candidates = edges.select(
        F.least(*hashed).alias("best"), F.explode(F.array(*endpoints)).alias("node")
    )
    return candidates.groupBy("node").agg(F.min("best")["id"].alias("leader"))


def _follow(df: DataFrame, leaders: LookupTable) -> DataFrame:
    return (
        leaders.attach(df)
        .withColumn("node", F.coalesce("leader", "node"))
        .drop("leader")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``member, component`` for each node linked to another in the two-column ``edges``.

    A component's ID is one of its members. Each iteration merges nodes into their leaders and
    shrinks the graph by a constant factor, so even a path graph takes only a logarithmic number
    of iterations. Adjacency lists are never collected in one place.
    """
    edges = materialize(_normalize_edges(edges.toDF("node", "other")))
    nodes = edges.select(F.explode(F.array("node", "other")).alias("member")).distinct()
    members = nodes.withColumn("node", F.col("member"))
    iteration = 0
    edge_count = initial_edge_count = edges.count()
    while edge_count:
        elected = limit_partitions(_elect_leaders(edges, iteration), edge_count)
        leaders = LookupTable(materialize(elected), ["node"])
        members = _follow(members, leaders)
        if not leaders.fits_broadcast:
            members = materialize(limit_partitions(members, initial_edge_count))
        half_relabelled = (
            _follow(edges, leaders).select("other", "node").toDF("node", "other")
        )
        edges = materialize(
            limit_partitions(
                _normalize_edges(_follow(half_relabelled, leaders)), edge_count
            )
        )
        iteration = iteration + 1
        edge_count = edges.count()
    return members.withColumnRenamed("node", "component")
