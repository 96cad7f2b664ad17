"""Centrality in a weighted, undirected graph."""

from dataclasses import dataclass
from math import ceil, sqrt
from typing import Self

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bit_xor,
    bitwise_not,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from cartledger.operators.joins import lookup, salted_join, prevent_broadcast
from cartledger.operators.ranking import with_running_total
from cartledger.session import IterationMaterializer, cached, materialize

# Minimum number of edges required for each additional salt.
EDGES_PER_SALT = 4096
# Use one edge partition (tile) per core, unless partitions would exceed this many edges.
EDGES_PER_TILE = 5_000_000


@dataclass(frozen=True)
class Graph:
    """Weighted ``edges`` (``node``, ``neighbour``, ``weight``), each listed once per direction.

    ``cliques`` (``clique``, ``node``) adds a weight of 1 between any two members of a clique
    without materializing those edges, whose number is quadratic in the clique size.
    """

    edges: DataFrame
    cliques: DataFrame | None = None

    def sized_cliques(self) -> DataFrame:
        """Return ``cliques`` with each clique's member ``count`` added."""
        return lookup(self.cliques, self.cliques.groupBy("clique").count(), "clique")


@dataclass(frozen=True)
class EdgePartitioning:
    """2D edge partitioning into ``bands`` by node and ``salts`` by neighbour, one tile per task.

    In each iteration a node's value is replicated to ``salts`` tiles and the node receives at most
    ``bands`` partial sums, regardless of degree. A high-degree node's edges span its whole band.
    """

    bands: int
    salts: int

    @classmethod
    def of(cls, edge_count: int, num_cores: int) -> Self:
        """Choose a nearly square grid to minimise shuffle volume."""
        num_tiles = max(num_cores, ceil(edge_count / EDGES_PER_TILE))
        num_salts = min(ceil(sqrt(num_tiles)), edge_count // EDGES_PER_SALT + 1)
        return cls(min(ceil(num_tiles / num_salts), num_salts), num_salts)

    def place_edges(self, edges: DataFrame) -> DataFrame:
        """Partition the edges by ``tile``."""
        salt = pmod(xxhash64("neighbour"), lit(self.salts))
        return self._dealt(edges.withColumn("salt", salt)).sortWithinPartitions(
            "tile", "node"
        )

    def place_values(self, values: DataFrame) -> DataFrame:
        """Replicate each ``node`` row to every ``tile`` partition in its band."""
        return self._dealt(
            values.withColumn("salt", explode(lit(list(range(self.salts)))))
        )

    def _dealt(self, rows: DataFrame) -> DataFrame:
        tile = pmod(xxhash64("node"), lit(self.bands)) * self.salts + col("salt")
        tiled = rows.withColumn("tile", tile.cast("int")).drop("salt")
        return tiled.repartitionById(self.bands * self.salts, "tile")


def neighbour_counts(graph: Graph) -> DataFrame:
    """Count the distinct ``neighbours`` of each ``node``.

    Nodes with identical clique memberships share a ``kind``, and clique neighbours are counted once
    per kind. The largest clique (``home``) is counted from its size alone. The other cliques are
    encoded as sparse bitsets, so their union is counted without enumerating members.
    """
    if graph.cliques is None:
        return graph.edges.groupBy("node").agg(count("*").alias("neighbours"))
    members = _assign_bitset_positions(graph)
    memberships = lookup(graph.cliques, members, "node")
    masks = memberships.groupBy("clique", "word").agg(bit_or("bit").alias("mask"))
    masks = materialize(masks, "clique-masks")
    other_cliques = memberships.filter(col("clique") != col("home.clique")).select(
        "clique", "kind", "home"
    )
    other_masks = (
        salted_join(other_cliques.distinct(), masks, "clique")
        .groupBy("kind", "home", "word")
        .agg(bit_or("mask").alias("met"))
    )

    def with_largest_clique_mask(rows: DataFrame) -> DataFrame:
        keyed = rows.withColumn("clique", col("home.clique"))
        return lookup(keyed, masks, ["clique", "word"], "left")

    other_bits = zeroifnull("met")
    largest_bits = zeroifnull("mask")
    extra_count = F.sum(
        bit_count(other_bits.bitwiseAND(bitwise_not(largest_bits)))
    ).alias("away")
    extra_counts = (
        with_largest_clique_mask(other_masks).groupBy("kind").agg(extra_count)
    )
    clique_degrees = lookup(members, extra_counts, "kind", "left").select(
        "node", (col("home.count") - 1 + zeroifnull("away")).alias("neighbours")
    )

    neighbour_bits = members.select(col("node").alias("neighbour"), "word", "bit")
    edges = lookup(graph.edges, members.drop("word", "bit"), "node", "left")
    edges = with_largest_clique_mask(lookup(edges, neighbour_bits, "neighbour", "left"))
    edges = lookup(
        edges, prevent_broadcast(other_masks.drop("home")), ["kind", "word"], "left"
    )
    non_clique_edges = edges.filter(
        other_bits.bitwiseOR(largest_bits).bitwiseAND(zeroifnull("bit")) == 0
    )
    return (
        clique_degrees.union(non_clique_edges.select("node", lit(1)))
        .groupBy("node")
        .agg(F.sum("neighbours").alias("neighbours"))
    )


def _assign_bitset_positions(graph: Graph) -> DataFrame:
    """Assign each clique member a bitset position: a ``bit`` within a 64-bit ``word``.

    Also adds ``kind``, a hash of the node's clique memberships, and ``home``, its largest clique.
    Nodes with the same ``home`` are numbered consecutively to minimise the words per clique.
    """
    signature = struct(*(bit_xor(xxhash64(lit(seed), "clique")) for seed in range(2)))
    largest_clique = F.max(struct("count", "clique"))
    members = (
        graph.sized_cliques()
        .groupBy("node")
        .agg(signature.alias("kind"), largest_clique.alias("home"))
    )
    bit_cols = {
        "word": expr("place div 64"),
        "bit": expr("shiftleft(1L, int(place % 64))"),
    }
    numbered = with_running_total(
        members, ["home", "kind", "node"], lit(1)
    ).withColumns(bit_cols)
    return materialize(numbered.select(*members.columns, *bit_cols), "clique-members")


def pagerank(graph: Graph, damping: float = 0.85, tolerance: float = 1e-9) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each non-isolated ``node``.

    With W the weights and S their totals per node, the scores are S·x where
    (S - damping·W)·x = (1 - damping) / n. That matrix is symmetric and positive definite, so the
    system is solved by conjugate gradients, in far fewer passes over the edges than power
    iteration needs. The variant of Chronopoulos and Gear (1989) takes one Spark job per pass.
    It stops when every score is guaranteed to be within a relative ``tolerance`` of the solution.
    """
    nodes = materialize(_node_stats(graph), "nodes")
    node_count, edge_count = nodes.agg(count("*"), F.sum("edges")).first()
    if node_count == 0:
        return nodes.select("node", col("strength").alias("score"))

    # Partition and cache the edges once; each iteration shuffles node values to those partitions.
    partitioning = EdgePartitioning.of(
        edge_count, nodes.sparkSession.sparkContext.defaultParallelism
    )
    with cached(partitioning.place_edges(graph.edges)) as edges:
        # Spark only uses a cached DataFrame's partitioning once the cache is populated.
        edges.count()
        partitioned_graph = Graph(edges, graph.cliques)
        solved = _solve(
            partitioned_graph, partitioning, nodes.drop("edges"), damping, tolerance
        )
    score = col("strength") * col("solution") * (1 - damping) / node_count
    return solved.select("node", score.alias("score"))


def _node_stats(graph: Graph) -> DataFrame:
    """Compute the total weight, edge count and clique count of each non-isolated ``node``."""
    weights = graph.edges.select("node", "weight", lit(True).alias("is_edge"))
    if graph.cliques is not None:
        weights = weights.union(
            graph.sized_cliques().select("node", col("count") - 1, lit(False))
        )
    return (
        weights.groupBy("node")
        .agg(
            F.sum("weight").cast("double").alias("strength"),
            count_if("is_edge").alias("edges"),
            count_if(~col("is_edge")).alias("cliques"),
        )
        .filter(col("strength") > 0)
    )


def _solve(
    graph: Graph,
    partitioning: EdgePartitioning,
    nodes: DataFrame,
    damping: float,
    tolerance: float,
) -> DataFrame:
    """Solve the system for a right-hand side of 1, where the maximum residual bounds the error."""
    initial = {
        "solution": 0.0,
        "residual": 1.0,
        "direction": 0.0,
        "direction_image": 0.0,
    }
    state = nodes.withColumns({name: lit(value) for name, value in initial.items()})
    previous_energy = float("inf")
    step = 1.0
    materializer = IterationMaterializer("pagerank")
    while True:
        state, metrics = _apply_matrix(
            graph, partitioning, state, damping, materializer
        )
        if metrics["worst_residual"] <= tolerance:
            return state
        energy = metrics["energy"]
        beta = energy / previous_energy
        step = energy / (metrics["curvature"] - beta * energy / step)
        if not step > 0:
            raise ArithmeticError(
                "PageRank needs positive weights and a damping below 1."
            )
        state = _update_solver_state(state, beta, step)
        previous_energy = energy


def _apply_matrix(
    graph: Graph,
    partitioning: EdgePartitioning,
    state: DataFrame,
    damping: float,
    materializer: IterationMaterializer,
) -> tuple[DataFrame, dict[str, float]]:
    """Apply the matrix to the scaled residual and observe the metrics needed for the next step."""
    residual = col("residual")
    scaled_residual = expr("residual / strength")
    state_with_inflows = state.unionByName(
        _inflows(graph, partitioning, state.withColumn("value", scaled_residual)),
        allowMissingColumns=True,
    )
    # Each clique total includes the node's own value, so subtract it once per clique.
    neighbour_inflow = col("inflow") - col("cliques") * scaled_residual
    observation = Observation()
    multiplied = (
        state_with_inflows.groupBy("node")
        .sum(*state_with_inflows.columns[1:])
        .toDF(*state_with_inflows.columns)
        .withColumn("image", residual - damping * neighbour_inflow)
        .observe(
            observation,
            F.sum(residual * scaled_residual).alias("energy"),
            F.sum(col("image") * scaled_residual).alias("curvature"),
            F.max(F.abs(residual)).alias("worst_residual"),
        )
    )
    return materializer.store(multiplied.drop("inflow")), observation.get


def _inflows(
    graph: Graph, partitioning: EdgePartitioning, values: DataFrame
) -> DataFrame:
    """Return the weighted ``value`` contributions to each ``node`` as unaggregated ``inflow`` rows."""
    replicated_values = partitioning.place_values(values.select("node", "value"))
    edge_inflows = graph.edges.join(
        prevent_broadcast(replicated_values), ["tile", "node"]
    ).selectExpr("neighbour AS node", "weight * value AS inflow")
    if graph.cliques is None:
        return edge_inflows
    clique_totals = (
        graph.cliques.join(values, "node")
        .groupBy("clique")
        .agg(F.sum("value").alias("pool"))
    )
    return edge_inflows.union(
        lookup(graph.cliques, clique_totals, "clique").select("node", "pool")
    )


def _update_solver_state(state: DataFrame, beta: float, step: float) -> DataFrame:
    direction = col("residual") / col("strength") + beta * col("direction")
    direction_image = col("image") + beta * col("direction_image")
    updates = {
        "solution": col("solution") + step * direction,
        "residual": col("residual") - step * direction_image,
        "direction": direction,
        "direction_image": direction_image,
    }
    return state.withColumns(updates).drop("image")
