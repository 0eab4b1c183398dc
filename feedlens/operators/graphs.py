"""Graph algorithms on the logs: identity resolution via shared ids and click graph PageRank."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.text import is_non_empty, matches_fully
from feedlens.operators.content import ITEM_KEYS
from feedlens.operators.interactions import DEVICE_KEYS, INTERACTION_KEYS, PAIR_KEYS
from feedlens.operators.lookups import Lookup
from feedlens.operators.skew import HotKeys, salted_join
from feedlens.workspace import (
    materialize,
    materialize_with_cleanup,
    materialize_with_metrics,
)

# Installation and handset ids, which persist across device id changes, and their placeholders.
_PERSISTENT_ID_COLUMNS = ["dhid", "imei"]
_PLACEHOLDER_ID = "0*|null"
# Checkpoint PageRank scores periodically to limit plan size and recomputation after executor loss.
_CHECKPOINT_INTERVAL = 10


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the distinct undirected edges without self-loops; return them and their count."""
    normalized = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    distinct_edges = normalized.filter(F.col("a") != F.col("b")).distinct()
    materialized, metrics = materialize_with_metrics(
        distinct_edges, "edges", count=F.count("*")
    )
    return materialized, metrics["count"]


def _choose_leaders(edges: DataFrame, seed: int) -> Lookup:
    """Assign each ``node`` a leader: the node within two hops with the lowest seeded hash.

    Using two hops lets all neighbours of a hub agree in one iteration, regardless of the hub's hash.
    """

    def priority(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node_col).alias("hash"), F.col(node_col).alias("id")
        )

    symmetric_edges = edges.select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("node", "neighbour")
    )
    min_neighbours = symmetric_edges.groupBy("node").agg(
        F.min(priority("neighbour")).alias("first")
    )
    leaders = (
        Lookup(min_neighbours, ["node"], "first-neighbours")
        .join(symmetric_edges, spread_by=["neighbour"])
        .groupBy("neighbour")
        .agg(F.min(F.least(priority("node"), "first"))["id"].alias("leader"))
    )
    return Lookup(leaders.withColumnRenamed("neighbour", "node"), ["node"], "leaders")


def _contract_edges(edges: DataFrame, leaders: Lookup) -> DataFrame:
    """Replace both endpoints of each edge with their leaders."""
    joined = edges
    for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
        nodes = edges.select(F.col(endpoint).alias("node"))
        joined = leaders.join(
            joined.withColumn("node", F.col(endpoint)), [other_endpoint], hot_in=nodes
        )
        joined = joined.withColumnRenamed("leader", f"{endpoint}_leader")
    return joined.select(F.col("a_leader").alias("a"), F.col("b_leader").alias("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to each ``node`` linked to another by an edge (``a``, ``b``).

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration merges every node
    into a leader, removing a constant fraction of the nodes on average. The iteration count is
    logarithmic in component size, even for a chain, and each iteration processes fewer edges.
    """
    edges, edge_count = _materialize_edges(edges)
    if not edge_count:
        return edges.toDF("node", "component")
    contractions = []
    while edge_count:
        leaders = _choose_leaders(edges, seed=len(contractions))
        contractions.append(leaders.rows)
        edges, edge_count = _materialize_edges(_contract_edges(edges, leaders))
    labels = contractions.pop().withColumnRenamed("leader", "component")
    for contraction in reversed(contractions):
        leader_labels = labels.withColumnRenamed("node", "leader")
        labels = salted_join(
            contraction, leader_labels, ["leader"], ["node"], "left"
        ).select("node", F.coalesce("component", "leader").alias("component"))
    return labels


def resolve_identities(log: DataFrame) -> DataFrame:
    """Group devices that are transitively linked by shared installation or handset ids into users.

    Each ``device_id`` gets a ``group_id`` (the group's minimum device id) and a ``group_size``.
    Devices that share an id are linked to the minimum device id among them rather than pairwise.
    """
    reported_ids = log.filter(is_non_empty(F.col("device_id"))).select(
        "device_id", *_PERSISTENT_ID_COLUMNS
    )
    reported_ids = materialize(reported_ids.distinct(), "reported-ids")
    ids = reported_ids.unpivot(
        "device_id", _PERSISTENT_ID_COLUMNS, "id_kind", "id"
    ).filter(~matches_fully(F.col("id"), _PLACEHOLDER_ID))
    shared_ids = (
        ids.groupBy("id_kind", "id")
        .agg(F.min("device_id").alias("a"), F.max("device_id").alias("last"))
        .filter(F.col("a") != F.col("last"))
    )
    edges = Lookup(shared_ids, ["id_kind", "id"], "shared-ids").join(
        ids, spread_by=["device_id"]
    )
    find_components = partial(
        connected_components, edges.select("a", F.col("device_id").alias("b"))
    )
    members = materialize_with_cleanup(log.sparkSession, find_components, "members")
    members = members.withColumnRenamed("node", "device_id")
    groups = members.groupBy("component").agg(
        F.min("device_id").alias("group_id"), F.count("*").alias("group_size")
    )
    device_groups = salted_join(members, groups, ["component"], spread_by=["device_id"])
    return (
        reported_ids.select("device_id")
        .distinct()
        .join(device_groups, "device_id", "left")
        .select(
            "device_id",
            F.coalesce("group_id", "device_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def map_events_to_users(events: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the latest event per interaction, replacing ``device_id`` with its ``group_id``."""
    id_mapping = groups.filter(F.col("group_id") != F.col("device_id")).select(
        "device_id", "group_id"
    )
    latest_events = events.groupBy(*INTERACTION_KEYS).agg(F.max("ts").alias("ts"))
    return (
        Lookup(id_mapping, ["device_id"], "group-ids")
        .join(latest_events, spread_by=["newsid"], how="left", hot_in=events)
        .withColumn("device_id", F.coalesce("group_id", "device_id"))
        .drop("group_id")
    )


def compute_pagerank(
    click_weights: DataFrame, steps: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute each item's ``walk_score`` using weighted PageRank on its feed's click graph.

    Runs ``steps`` iterations. The device-item graph is bipartite, so each iteration updates only
    the side that the final item scores depend on, which halves the work. Scores stay scaled by
    the feed's node count and are normalized at the end.
    """
    edges = materialize(click_weights.select(*PAIR_KEYS, "weight"), "click-graph")
    items = HotKeys(edges, ITEM_KEYS)
    devices = HotKeys(edges, DEVICE_KEYS)

    def aggregate_nodes(df: DataFrame, side: HotKeys, score: Column) -> DataFrame:
        return df.groupBy(*side.keys).agg(
            F.count("*").alias("degree"),
            score.alias("value"),
            F.try_divide(score, F.sum("weight")).alias("outflow"),
        )

    source, target = (devices, items) if steps % 2 else (items, devices)
    scores = aggregate_nodes(edges, source, F.lit(1.0))
    new_score = 1 - damping + damping * F.sum(F.col("weight") * F.col("outflow"))
    for step in range(steps):
        if step and step % _CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores, "walk-values")
        outflows = scores.select(*source.keys, "outflow")
        scores = aggregate_nodes(
            source.join(edges, outflows, spread_by=target.keys), target, new_score
        )
        source, target = target, source
    node_counts = edges.groupBy("feed").agg(
        (F.count_distinct("device_id") + F.count_distinct("newsid")).alias("nodes")
    )
    return (
        Lookup(node_counts, ["feed"], "node-counts")
        .join(scores, spread_by=["newsid"])
        .select(
            *ITEM_KEYS,
            F.col("degree").alias("clickers"),
            (F.col("value") / F.col("nodes")).alias("walk_score"),
        )
    )
