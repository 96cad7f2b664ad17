"""Exact edit-distance self-join that uses candidate filtering to avoid a cross join."""

from itertools import accumulate, combinations, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    element_at,
    explode,
    floor,
    levenshtein,
    lit,
    log,
    posexplode,
    regexp_extract_all,
    substring,
    try_divide,
    xxhash64,
)

from cartledger.operators.joins import lookup, salted_join
from cartledger.session import materialize, shuffle_partitions

# Segments shared by more texts than this are too unselective. Affects join strategy, not results.
SEGMENT_SKEW_THRESHOLD = 256
# With this many blocks per edit, a signature retains 75% of the distinguishing information.
BLOCKS_PER_EDIT = 4


def similar_texts(
    texts: DataFrame, max_edits: int, skew_threshold: int = SEGMENT_SKEW_THRESHOLD
) -> DataFrame:
    """Return ``text``, ``other`` and ``distance`` for all pairs within ``max_edits`` edits.

    ``texts`` must be distinct. When a text is split into ``max_edits + 1`` segments, any match
    contains one of them unchanged near its original position (Li, Deng, Wang and Feng, VLDB 2011).
    Rare segments are used directly as join keys. Texts that share a skewed segment, such as a
    common prefix, are split again into blocks that are shorter where those texts vary. A match
    preserves all but at most ``max_edits`` of the blocks.
    """
    index = texts.select(
        col("text").alias("other"), explode(_segments(max_edits)).alias("key")
    )
    probes = texts.select(
        "text", explode(_candidate_segment_keys(max_edits)).alias("key")
    )
    skewed_keys = index.groupBy("key").count().filter(col("count") > skew_threshold)
    skewed_keys = materialize(skewed_keys, "crowded-segments")
    matches = _verify_candidates(
        probes.join(lookup(index, skewed_keys, "key", "anti"), "key"), max_edits
    )

    if not skewed_keys.isEmpty():
        boundaries = _compute_block_boundaries(
            lookup(index, skewed_keys, "key", "semi"), BLOCKS_PER_EDIT * max_edits
        )
        boundaries = materialize(boundaries, "block-cuts")
        candidates = salted_join(
            _build_deletion_signatures(
                lookup(probes, boundaries, "key"),
                "text",
                max_edits,
                max_shift=max_edits,
            ),
            _build_deletion_signatures(
                lookup(index, boundaries, "key"), "other", max_edits, max_shift=0
            ),
            "signature",
        )
        matches = matches.union(_verify_candidates(candidates, max_edits))
    return matches.distinct()


def _segments(max_edits: int) -> Column:
    return array(
        *(
            _segment_key(0, segment_idx, 0, max_edits)
            for segment_idx in range(max_edits + 1)
        )
    )


def _candidate_segment_keys(max_edits: int) -> Column:
    """Return the index keys to probe for matches of equal or shorter length."""
    keys = [
        _segment_key(length_diff, segment_idx, shift, max_edits)
        for length_diff in range(max_edits + 1)
        for segment_idx in range(max_edits + 1)
        for shift in range(-segment_idx, segment_idx + 1)
        if abs(length_diff - shift) <= max_edits - segment_idx
    ]
    return array_distinct(array(*keys))


def _segment_key(
    length_diff: int, segment_idx: int, shift: int, max_edits: int
) -> Column:
    length = F.length("text") - length_diff
    start, end = (
        floor(length * i / (max_edits + 1)).cast("int")
        for i in (segment_idx, segment_idx + 1)
    )
    return xxhash64(
        length, lit(segment_idx), substring("text", start + shift + 1, end - start)
    )


def _compute_block_boundaries(index: DataFrame, num_blocks: int) -> DataFrame:
    """Compute the offsets (``cuts``) that split each key's texts into equal-information blocks.

    All texts with the same ``key`` have the same length.
    """
    chars = posexplode(regexp_extract_all("other", lit("(?s)."), 0))
    text_count = col("count").cast("double")
    # Collision entropy: higher at positions where two texts are less likely to match.
    entropy = -log(F.sum(text_count * text_count) / F.sum(text_count) ** 2)
    key_window = Window.partitionBy("key")
    midpoint = (
        F.sum("information").over(key_window.orderBy("position"))
        - col("information") / 2
    )
    inner_boundaries = [
        count_if(col("share") < block / num_blocks) for block in range(1, num_blocks)
    ]
    return (
        index.select("key", chars.alias("position", "letter"))
        .groupBy("key", "position", "letter")
        .count()
        .groupBy("key", "position")
        .agg(entropy.alias("information"))
        .withColumn(
            "share", try_divide(midpoint, F.sum("information").over(key_window))
        )
        .groupBy("key")
        .agg(
            array(lit(0), *inner_boundaries, count("*"))
            .cast("array<int>")
            .alias("cuts")
        )
    )


def _build_deletion_signatures(
    df: DataFrame, text_col: str, max_edits: int, max_shift: int
) -> DataFrame:
    """Hash ``text_col`` into a ``signature`` for each combination of ``max_edits`` deleted blocks.

    Edits in a deleted block shift the text after it, by at most ``max_shift`` characters in total.
    """
    block_combinations = combinations(range(BLOCKS_PER_EDIT * max_edits), max_edits)
    shift_deltas = product(range(-max_shift, max_shift + 1), repeat=max_edits)
    shift_patterns = [
        accumulate(d, initial=0) for d in shift_deltas if sum(map(abs, d)) <= max_shift
    ]

    boundaries = col("cuts")
    deleted_blocks = col("lost")
    shifts = col("shifts")
    length = element_at(boundaries, -1)
    starts = [lit(0), *(boundaries[deleted_blocks[n] + 1] for n in range(max_edits))]
    ends = [*(boundaries[deleted_blocks[n]] for n in range(max_edits)), length]
    substrings = [
        substring(text_col, start + shifts[n] + 1, end - start)
        for n, (start, end) in enumerate(zip(starts, ends, strict=True))
    ]
    return (
        df.repartition(shuffle_partitions(df.sparkSession), text_col)
        .withColumn("shifts", explode(lit(list(map(list, shift_patterns)))))
        .filter(shifts[max_edits] == F.length(text_col) - length)
        .withColumn("lost", explode(lit(list(map(list, block_combinations)))))
        .select(
            text_col, xxhash64("key", deleted_blocks, *substrings).alias("signature")
        )
    )


def _verify_candidates(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Keep pairs within ``max_edits`` in one direction only: the longer or greater text first."""
    text, other = col("text"), col("other")
    length_diff = F.length(text) - F.length(other)
    return (
        candidates.filter((length_diff > 0) | ((length_diff == 0) & (text > other)))
        .select(text, other, levenshtein(text, other, max_edits).alias("distance"))
        .filter(col("distance") >= 0)
    )
