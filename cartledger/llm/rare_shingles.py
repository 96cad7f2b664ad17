"""Split a large group of heavily overlapping texts, such as templated pages, in linear time.

Each text's shingles are ranked from most to least frequent. The overlap of two texts is bounded by
the rank of their rarest shared shingle, so near duplicates must share a high-rank shingle (the
prefix filter of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
Template shingles have the lowest ranks, so they generate no candidate pairs.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from cartledger.llm.linking import label_components
from cartledger.llm.minhash import MinHashScheme
from cartledger.llm.tasks import Columns, map_texts, stored
from cartledger.operators.joins import lookup, prevent_broadcast


def split_by_rare_shingles(nodes: DataFrame, scheme: MinHashScheme) -> DataFrame:
    """Assign a ``component`` to each candidate ``node`` so that near duplicates share a component.

    ``nodes`` has one row per ``node`` (long), with its UTF-8 text in the binary ``item`` column.
    """

    def compute_shingles(batch: pa.RecordBatch) -> Columns:
        return {"node": batch["node"], "shingles": scheme.shingle_sets(batch["item"])}

    texts = nodes.select("node", "item")
    shingle_sets = map_texts(
        texts, compute_shingles, "node long, shingles array<long>", text="item"
    )
    node_shingles = shingle_sets.selectExpr(
        "node", "bigint(size(shingles)) AS size", "explode(shingles) AS shingle"
    )
    shared_shingles = stored(
        node_shingles.groupBy("shingle").count().filter("count > 1"), "shared-shingles"
    )

    # At Jaccard similarity s, the overlap is at least s of the larger set and 2s / (1 + s) of
    # the smaller.
    numerator, denominator = scheme.similarity_ratio
    rank, size = col("rank"), col("size")
    in_probe_prefix = rank * denominator >= size * numerator
    in_index_prefix = rank * (denominator + numerator) >= 2 * size * numerator

    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "shingle")
    ranked = prevent_broadcast(node_shingles).join(shared_shingles, "shingle")
    ranked = ranked.withColumn("rank", row_number().over(frequency_window).cast("long"))
    rare_shingles = stored(
        ranked.filter(in_probe_prefix).drop("count"), "rare-shingles"
    )
    leaders = (
        rare_shingles.filter(in_index_prefix)
        .groupBy("shingle")
        .agg(F.min("node").alias("leader"))
    )
    edges = (
        lookup(rare_shingles, leaders, "shingle")
        .select("node", "leader")
        .filter("node <> leader")
    )
    return label_components(edges.distinct())
