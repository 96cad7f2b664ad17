"""Near-duplicate detection using a multi-index Hamming join on MinHash signatures.

1. Collapse documents with identical shingle sets into one node.
2. Link nodes that share an index key and have close signatures. The connected components are
   *candidate clusters*, and every pair within the distance threshold falls inside one.
3. Verify links within each candidate cluster on the full shingle sets. The connected components of
   the verified links are the duplicate clusters.

Neither linking step materializes all pairs or loses a match; see :mod:`cartledger.llm.linking`.
When very many nodes share keys without being close, such as pages built from one template, step 2
puts them in one candidate cluster, and step 3 splits it exactly with
:mod:`cartledger.llm.rare_shingles`.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    isnull,
    monotonically_increasing_id,
    struct,
)

from cartledger.llm.documents import (
    DOC_KEY,
    wrap_rows,
    doc_key,
    select_texts,
    text_or_empty,
)
from cartledger.llm.linking import MAX_BLOCK_MEMBERS, cluster_matching_nodes
from cartledger.llm.minhash import MinHashScheme
from cartledger.llm.rare_shingles import split_by_rare_shingles
from cartledger.llm.tasks import Columns, map_texts, stored
from cartledger.operators.joins import lookup, prevent_broadcast
from cartledger.session import shuffle_partitions

SKETCH_SCHEMA = f"doc_id long, doc_key {DOC_KEY}, n_shingles long, signature binary, set_digest binary"
DEFAULT_SCHEME = MinHashScheme()


def mark_near_duplicates(
    docs: DataFrame,
    scheme: MinHashScheme = DEFAULT_SCHEME,
    block_members: int = MAX_BLOCK_MEMBERS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Shingles are word n-grams with ASCII letters lowercased; a shorter text forms a single shingle.
    ``component_id`` is the smallest id among transitively linked near duplicates, and is null only
    if all their ids are null. Rows with that id are ``kept``. Null texts and texts with no words
    are never linked.
    """
    component_id = col("keeper.doc_id")
    is_canonical = col("doc_id").eqNullSafe(component_id).alias("kept")
    clustered = _with_canonical_docs(docs, scheme, block_members)
    return clustered.select(
        "doc_id", "n_shingles", component_id.alias("component_id"), is_canonical
    )


def drop_near_duplicates(
    docs: DataFrame, scheme: MinHashScheme = DEFAULT_SCHEME
) -> DataFrame:
    """Keep one unchanged row per :func:`mark_near_duplicates` cluster, even if its id is repeated."""
    clustered = _with_canonical_docs(docs, scheme, MAX_BLOCK_MEMBERS)
    duplicate_keys = clustered.filter(col("doc_key") != col("keeper.doc_key")).select(
        "doc_key"
    )
    row_number = F.row_number().over(Window.partitionBy("doc_key").orderBy("doc_key"))
    unique_docs = (
        wrap_rows(docs, doc_key()).withColumn("place", row_number).filter("place = 1")
    )
    return unique_docs.join(
        stored(duplicate_keys, "near-copies"), "doc_key", "anti"
    ).select("row.*")


def find_candidate_clusters(
    nodes: DataFrame, scheme: MinHashScheme, block_members: int = MAX_BLOCK_MEMBERS
) -> DataFrame:
    """Return ``component`` and ``centrality`` for each ``node`` with a ``signature`` near another.

    Members of a skewed hub are merged into one component without pairwise comparison, which never
    separates a close pair.
    """
    # Each signature byte explodes into a row, so repartition or the few scan tasks get too large.
    signatures = nodes.select("node", col("signature").alias("item"))
    partitioned = signatures.repartition(shuffle_partitions(nodes.sparkSession), "node")
    chunks = partitioned.select(
        "node", explode(scheme.chunk_values(col("item"))).alias("chunk")
    )
    postings = chunks.select(
        "node", explode(scheme.index_keys(col("chunk"))).alias("key")
    )
    shared_keys = stored(
        postings.groupBy("key").count().filter("count > 1"), "shared-keys"
    )
    by_node = (
        prevent_broadcast(postings)
        .join(shared_keys, "key")
        .groupBy("node")
        .agg(collect_list("key").alias("groups"), F.sum("count").alias("centrality"))
    )
    by_node = stored(by_node.join(signatures, "node"), "indexed")
    components = cluster_matching_nodes(
        by_node,
        scheme.close_signatures,
        block_members,
        link_crowds=lambda spokes: spokes,
    )
    return components.join(by_node.select("node", "centrality"), "node")


def _verify_clusters(
    members: DataFrame, scheme: MinHashScheme, block_members: int
) -> DataFrame:
    """Return the ``component`` of each ``node`` with a near duplicate in its candidate cluster."""

    def link_skewed_hubs(spokes: DataFrame) -> DataFrame:
        skewed_members = stored(members.join(spokes, "node", "semi"), "crowds")
        subclusters = skewed_members.join(
            split_by_rare_shingles(skewed_members, scheme), "node"
        )
        subclusters = stored(
            subclusters.withColumn("groups", array("component")), "crowd-parts"
        )
        return cluster_matching_nodes(subclusters, scheme.similar_texts, block_members)

    return cluster_matching_nodes(
        members, scheme.similar_texts, block_members, link_skewed_hubs
    )


def _with_canonical_docs(
    docs: DataFrame, scheme: MinHashScheme, block_members: int
) -> DataFrame:
    """Return each row's sketch, with its canonical ``doc_id`` and ``doc_key`` in ``keeper``."""

    def sketch(batch: pa.RecordBatch) -> Columns:
        return {name: batch[name] for name in ("doc_id", "doc_key")} | scheme.sketch(
            batch["text"]
        )

    sketches = stored(
        map_texts(select_texts(docs, doc_key()), sketch, SKETCH_SCHEMA), "sketches"
    )
    doc_ref = struct(isnull("doc_id").alias("is_unnamed"), "doc_id", "doc_key")
    nonempty_docs = sketches.filter("n_shingles > 0")
    nodes = nonempty_docs.groupBy("set_digest", "signature").agg(
        F.min(doc_ref).alias("first")
    )
    nodes = stored(
        nodes.withColumn("node", monotonically_increasing_id()), "shingle-sets"
    )

    candidates = find_candidate_clusters(nodes, scheme, block_members)
    candidates = candidates.join(nodes.select("node", "first.doc_key"), "node")
    items = docs.select(doc_key(), text_or_empty().cast("binary").alias("item"))
    members = lookup(items, candidates, "doc_key").select(
        "node", array("component").alias("groups"), "item", "centrality"
    )
    clusters = _verify_clusters(
        stored(members.distinct(), "neighbourhoods"), scheme, block_members
    )

    clustered = nodes.join(clusters, "node", "left").select(
        "set_digest", "first", coalesce("component", "node").alias("component")
    )
    clustered = stored(clustered, "groups")
    canonical_docs = clustered.groupBy("component").agg(F.min("first").alias("keeper"))
    canonical_by_set = lookup(clustered, canonical_docs, "component").select(
        "set_digest", "keeper"
    )
    empty_docs = sketches.filter("n_shingles = 0").withColumn("keeper", doc_ref)
    return lookup(nonempty_docs, canonical_by_set, "set_digest").unionByName(empty_docs)
