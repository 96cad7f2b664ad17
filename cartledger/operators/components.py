"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from cartledger.operators.joins import lookup
from cartledger.session import materialize


def connected_components(
    edges: DataFrame,
    label_small_graph: Callable[[DataFrame], DataFrame] | None = None,
    edge_threshold: int = 0,
) -> DataFrame:
    """Assign a ``component`` to each ``node`` of the undirected ``edges`` (``one``, ``other``).

    Each iteration merges every node into the neighbour with the smallest hash, which removes a
    constant fraction of the nodes regardless of topology. Even a long chain therefore takes only a
    logarithmic number of iterations. The label is an arbitrary member of the component.

    Once an iteration leaves at most ``edge_threshold`` edges, ``label_small_graph`` labels the rest.
    """
    edges = materialize(edges.select("one", "other"), "links")
    leader_maps, edge_count = [], 0
    while not leader_maps or edge_count > edge_threshold:
        leader_maps.append(_select_leaders(edges, seed=len(leader_maps)))
        edges = materialize(_contract_edges(edges, leader_maps[-1]), "links")
        edge_count = edges.count()
    if edge_count:
        leader_maps.append(label_small_graph(edges))

    # Later mappings are smaller, so propagate labels backwards from the last iteration.
    labels = leader_maps.pop()
    for depth, leaders in enumerate(reversed(leader_maps), start=1):
        propagated = lookup(leaders, labels.toDF("leader", "label"), "leader", "left")
        labels = propagated.select("node", coalesce("label", "leader").alias("leader"))
        if depth % 4 == 0:
            labels = materialize(labels, "labels")
    return labels.toDF("node", "component")


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = ("one", "other")
    hashed = (
        struct(xxhash64(lit(seed), col), F.col(col).alias("id")) for col in endpoints
    )
    candidates = edges.select(
        least(*hashed).alias("best"), explode(array(*endpoints)).alias("node")
    )
    return candidates.groupBy("node").agg(F.min("best")["id"].alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("one", "other"):
        edges = lookup(edges, leaders.toDF(endpoint, f"{endpoint}_leader"), endpoint)
    leader_cols = ("one_leader", "other_leader")
    return (
        edges.select(
            least(*leader_cols).alias("one"), greatest(*leader_cols).alias("other")
        )
        .filter(F.col("one") != F.col("other"))
        .distinct()
    )
