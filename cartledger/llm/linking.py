"""Find connected components of matching group members without materializing all pairs.

Each member is first compared with its group's hub, only once even if they share several groups.
Members that match (the *core*) are connected through the hub, so a group of near duplicates of any
size costs one comparison per member. Only the *outliers* must be compared with all other members.
This runs in bounded-size tiles, each of which emits a spanning forest. The tile count is quadratic,
so *skewed hubs*, those with very many outliers, can be delegated to the caller via ``link_crowds``.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from cartledger.llm.arrays import run_start_mask
from cartledger.llm.tasks import (
    MEGABYTE,
    Columns,
    bucket_count,
    map_buckets,
    map_texts,
    stored,
)
from cartledger.operators.components import connected_components
from cartledger.operators.joins import lookup, prevent_broadcast

# Approximate member and byte limits per block. Each tile compares two blocks.
MAX_BLOCK_MEMBERS = 256
BLOCK_BYTES = MEGABYTE
BUCKET_BYTES = 4 * MEGABYTE
# A hub is skewed if its outliers fill more than this many blocks of the size above.
CROWD_BLOCKS = 4
# Once the graph is contracted to this many edges, one task labels it faster than further passes.
FEW_LINKS = 200_000

COMPARISON_KEYS = ["venue", "with_core"]
TILE_KEYS = [*COMPARISON_KEYS, "low", "high"]

# Takes items and returns a predicate that maps two arrays of item indices to a mask of matches.
type Matcher = Callable[[pa.Array], Callable[[np.ndarray, np.ndarray], np.ndarray]]
# Takes the ``hub`` and ``node`` of all members of skewed hubs and returns node pairs to connect.
type CrowdLinker = Callable[[DataFrame], DataFrame]


def cluster_matching_nodes(
    nodes: DataFrame,
    matcher: Matcher,
    block_members: int = MAX_BLOCK_MEMBERS,
    link_crowds: CrowdLinker | None = None,
) -> DataFrame:
    """Return the ``component`` of each ``node`` that matches another in one of its ``groups``.

    ``nodes`` has one row per ``node`` (long), with ``groups`` (array of longs), ``item`` (binary)
    and ``centrality``, an estimated match count used to select hubs. Matching nodes that share a
    hub but no group may also be connected. Skewed hubs also use tiled comparison unless
    ``link_crowds`` is provided.
    """
    members = nodes.select(explode("groups").alias("group"), "node", "centrality")
    hubs = members.groupBy("group").agg(
        F.max(struct("centrality", "node"))["node"].alias("hub")
    )
    spokes = (
        lookup(prevent_broadcast(members), hubs, "group")
        .filter("node <> hub")
        .groupBy("hub", "node")
        .agg(collect_list("group").alias("groups"))
    )
    items = nodes.select("node", "item")
    spokes = lookup(
        prevent_broadcast(spokes).join(items, "node"),
        items.toDF("hub", "hub_item"),
        "hub",
    )
    schema = "hub long, node long, groups array<long>, item binary, is_core boolean"
    spokes = stored(
        map_texts(spokes, partial(_match_against_hubs, matcher), schema, text="item"),
        "spokes",
    )

    links = spokes.filter("is_core").select("hub", "node")
    if link_crowds and not (skewed_hubs := _find_skewed_hubs(spokes)).isEmpty():
        links = links.union(
            link_crowds(lookup(spokes, skewed_hubs, "hub").select("hub", "node"))
        )
        spokes = lookup(spokes, skewed_hubs, "hub", "anti")
    # A retried tile may emit a different spanning forest, so materialize links before any shuffle.
    return label_components(links.union(_link_outliers(spokes, matcher, block_members)))


def label_components(links: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in ``links``, an edge list of two long columns."""
    return connected_components(
        links.toDF("one", "other"), _label_small_graph, FEW_LINKS
    )


def _find_skewed_hubs(spokes: DataFrame) -> DataFrame:
    num_blocks = F.sum(_block_fill_fraction(MAX_BLOCK_MEMBERS)).alias("blocks")
    outlier_sizes = spokes.filter("NOT is_core").groupBy("hub").agg(num_blocks)
    return stored(
        outlier_sizes.filter(F.col("blocks") > CROWD_BLOCKS).select("hub"),
        "crowded-hubs",
    )


def _block_fill_fraction(block_members: int) -> Column:
    """Return the fraction of a block a member uses: the larger of its row and byte shares."""
    return least(greatest(length("item") / BLOCK_BYTES, lit(1 / block_members)), lit(1))


def _match_against_hubs(matcher: Matcher, spokes: pa.RecordBatch) -> Columns:
    hubs = spokes["hub_item"].dictionary_encode()
    is_match = matcher(pa.concat_arrays([spokes["item"], hubs.dictionary]))
    is_core = is_match(np.arange(len(spokes)), len(spokes) + hubs.indices.to_numpy())
    return {name: spokes[name] for name in ("hub", "node", "groups", "item")} | {
        "is_core": is_core
    }


def _link_outliers(
    spokes: DataFrame, matcher: Matcher, block_members: int
) -> DataFrame:
    """Compare outliers with each other in each group, and with their hub's core only once."""
    is_core = F.col("is_core")
    with_core = F.col("with_core")
    item_bytes = length("item")
    member_cols = ("node", "item", "is_core")
    outliers = spokes.filter(~is_core).select(
        explode("groups"), lit(False), *member_cols
    )
    members = outliers.union(spokes.select("hub", lit(True), *member_cols)).toDF(
        *COMPARISON_KEYS, *member_cols
    )

    fill_fraction = _block_fill_fraction(block_members)
    group_stats = members.groupBy(*COMPARISON_KEYS).agg(
        ceil(F.sum(when(~is_core, fill_fraction))).alias("outer"),
        ceil(F.sum(when(is_core, fill_fraction).otherwise(0))).alias("inner"),
        F.sum(when(~is_core, item_bytes)).alias("outer_bytes"),
        F.sum(item_bytes).alias("all_bytes"),
        count("*").alias("members"),
    )
    outlier_blocks = F.col("outer")
    core_blocks = F.col("inner")
    has_pairs = (outlier_blocks > 0) & when(with_core, core_blocks > 0).otherwise(
        F.col("members") > 1
    )
    group_stats = stored(group_stats.filter(has_pairs), "meetings")
    (total_bytes,) = group_stats.agg(
        expr("sum(all_bytes * outer + outer_bytes * inner)")
    ).first()

    # Outlier blocks are numbered first, followed by core blocks.
    node_hash = xxhash64("node")
    block_id = when(is_core, outlier_blocks + pmod(node_hash, core_blocks)).otherwise(
        pmod(node_hash, outlier_blocks)
    )
    core_block_ids = when(
        with_core & ~is_core, sequence(outlier_blocks, outlier_blocks + core_blocks - 1)
    )
    partners = explode(core_block_ids.otherwise(sequence(lit(0), outlier_blocks - 1)))
    tiles = (
        lookup(prevent_broadcast(members), group_stats, COMPARISON_KEYS)
        .select(
            *COMPARISON_KEYS,
            "node",
            "item",
            block_id.alias("block"),
            partners.alias("partner"),
        )
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
    )
    num_buckets = bucket_count(spokes.sparkSession, total_bytes, BUCKET_BYTES)
    bucket = pmod(xxhash64(*TILE_KEYS), lit(num_buckets))
    return map_buckets(
        tiles, bucket, partial(_link_tiles, matcher), "one long, other long"
    )


def _link_tiles(matcher: Matcher, tiles: pa.RecordBatch) -> Columns:
    """Build a spanning forest of the matches within tiles, skipping already connected pairs."""
    tiles = tiles.sort_by([(name, "ascending") for name in (*TILE_KEYS, "block")])
    low, high, block = (tiles[name].to_numpy() for name in ("low", "high", "block"))
    is_tile_start = np.any(
        [run_start_mask(np.asarray(tiles[name])) for name in TILE_KEYS], axis=0
    )
    tile_end = _run_ends(is_tile_start)
    block_end = _run_ends(is_tile_start | run_start_mask(block))
    rows = np.arange(len(tiles))
    next_candidate = np.where(low == high, rows + 1, block_end)

    nodes, first_rows, node_indices = np.unique(
        tiles["node"], return_index=True, return_inverse=True
    )
    is_match = matcher(tiles["item"].take(first_rows))
    component, links = np.arange(len(nodes)), []
    while len(rows := rows[next_candidate[rows] < tile_end[rows]]):
        pairs = np.stack([node_indices[rows], node_indices[next_candidate[rows]]])
        pairs = pairs[:, component[pairs[0]] != component[pairs[1]]]
        for src, dst in pairs[:, is_match(*pairs)].T:
            if component[src] != component[dst]:
                component[component == component[dst]] = component[src]
                links.append((src, dst))
        next_candidate[rows] += 1
    src_nodes, dst_nodes = nodes[np.array(links, np.int64).reshape(-1, 2).T]
    return {"one": src_nodes, "other": dst_nodes}


def _run_ends(is_start: np.ndarray) -> np.ndarray:
    return np.append(np.flatnonzero(is_start), len(is_start))[np.cumsum(is_start)]


def _label_small_graph(links: DataFrame) -> DataFrame:
    return map_buckets(links, lit(0), _union_find, "node long, leader long")


def _union_find(links: pa.RecordBatch) -> Columns:
    """Merge each root into its smallest adjacent root and compress paths until convergence."""
    nodes, endpoints = np.unique(
        [col.to_numpy() for col in links.columns[:2]], return_inverse=True
    )
    parent = np.arange(len(nodes))
    while np.not_equal(*(roots := parent[endpoints])).any():
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return {"node": nodes, "leader": nodes[parent]}
