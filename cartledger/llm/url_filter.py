"""URL allowlist and blocklist filtering by host and path prefix.

Each URL is expanded into a few candidate rule keys: every host suffix combined with every path
prefix whose length matches a rule's. The keys are looked up in a memory-mapped digest index, so
pages are not shuffled and the cost is nearly independent of the number of rules.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    get,
    isnotnull,
    least,
    left,
    lit,
    min_by,
    octet_length,
    posexplode,
    regexp_extract,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from cartledger.llm.arrays import list_array
from cartledger.llm.digest_array import DigestIndex, publish_digests
from cartledger.llm.documents import ascii_lower, wrap_rows
from cartledger.llm.tasks import MEGABYTE, add_library_to_worker_path
from cartledger.operators.joins import lookup

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

SEGMENT_BYTES = 64 * MEGABYTE
# Largest index to copy to every executor. Larger rule sets use a join, with the same result.
MAX_ARRAY_BYTES = 4096 * MEGABYTE
# Per-entry overhead, excluding the key: a digest, two offsets and the verdict.
ENTRY_BYTES = 21


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    digest: Callable[[Column], Column] = xxhash64,
    max_array_bytes: int = MAX_ARRAY_BYTES,
) -> DataFrame:
    """Return each page's original ``row`` with its ``host``, ``path``, ``rule`` and ``verdict``.

    The host follows the first ``://`` in ``url`` and is ASCII-lowercased; the path ends at
    ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains by
    path prefix; a null or empty path matches any. The longest rule takes precedence, with ties
    going to the longer host. A rule listed as both allow and block resolves to block. Rules without
    a host or verdict are ignored, and unmatched URLs get the ``default`` verdict.
    """
    rules = _validate_rules(rules)
    index_bytes, max_labels, path_lengths = rules.agg(
        F.sum(octet_length("host") + octet_length("path") + ENTRY_BYTES),
        F.max(size(split("host", r"\."))),
        collect_set(F.length("path")),
    ).first()
    entries = rules.groupBy(concat("host", "path").alias("key")).agg(
        F.max("verdict").alias("value")
    )

    url = coalesce(col("url"), lit(""))
    rows = wrap_rows(
        pages,
        ascii_lower(regexp_extract(url, HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, HOST_AND_PATH_PATTERN, 2).alias("path"),
    ).withColumn("keys", _candidate_rule_keys(max_labels or 1, path_lengths))
    if (index_bytes or 0) <= max_array_bytes:
        matched_df = _match_by_index(
            rows, entries, digest, (index_bytes or 0) // SEGMENT_BYTES + 1
        )
    else:
        matched_df = _match_by_join(rows, entries)
    verdict = coalesce("best.value", lit(default))
    return matched_df.select(
        "row", "host", "path", col("best.key").alias("rule"), verdict.alias("verdict")
    )


def drop_blocked(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Return the rows allowed by :func:`apply_url_rules`, unchanged."""
    return (
        apply_url_rules(pages, rules, default)
        .filter(col("verdict") == ALLOW)
        .select("row.*")
    )


def _validate_rules(rules: DataFrame) -> DataFrame:
    path = coalesce(col("path"), lit(""))
    cleaned_rules = rules.select(
        ascii_lower(col("host")).alias("host"), path.alias("path"), "verdict"
    )
    cleaned_rules = cleaned_rules.filter((col("host") != "") & isnotnull("verdict"))
    is_well_formed = ~col("host").contains("/") & col("path").rlike(r"^(/|\z)")
    if invalid_rule := cleaned_rules.filter(
        ~is_well_formed | ~col("verdict").isin(ALLOW, BLOCK)
    ).first():
        raise ValueError(
            f"A rule needs a bare host, a path from '/', and allow or block: {invalid_rule}"
        )
    return cleaned_rules


def _candidate_rule_keys(max_labels: int, path_lengths: list[int]) -> Column:
    """Build all rule keys that could match ``host`` and ``path``, highest precedence first."""
    host, path = col("host"), col("path")
    lengths = F.filter(
        lit(path_lengths).cast("array<int>"), lambda n: n <= F.length(path)
    )
    suffixes = transform(
        sequence(lit(1), least(lit(max_labels), size(split(host, r"\.")))),
        lambda n: call_function("substring_index", host, lit("."), -n),
    )

    def build_ranked_key(suffix: Column, length: Column) -> Column:
        key = concat(suffix, left(path, length))
        return struct(F.length(suffix) + length, F.length(suffix), key.alias("key"))

    keys = transform(
        suffixes,
        lambda suffix: transform(lengths, lambda n: build_ranked_key(suffix, n)),
    )
    return sort_array(flatten(keys), asc=False)["key"]


def _match_by_index(
    rows: DataFrame,
    entries: DataFrame,
    digest: Callable[[Column], Column],
    num_segments: int,
) -> DataFrame:
    index_files = publish_digests(
        entries.withColumn("digest", digest(col("key"))), num_segments
    )

    @arrow_udf("array<string>")
    def lookup_verdicts(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        index = DigestIndex(index_files)
        for digests, keys in batches:
            verdicts = index.lookup(digests.values.to_numpy(), keys.values)
            yield list_array(pa.array(verdicts, pa.string()), keys.offsets.to_numpy())

    add_library_to_worker_path(rows.sparkSession)
    verdicts = lookup_verdicts(transform("keys", lambda key: digest(key)), "keys")
    candidates = arrays_zip(col("keys").alias("key"), col("value"))
    best_match = get(F.filter(candidates, lambda entry: entry["value"].isNotNull()), 0)
    return rows.withColumn("value", verdicts).withColumn("best", best_match)


def _match_by_join(rows: DataFrame, entries: DataFrame) -> DataFrame:
    candidates = (
        rows.select("keys")
        .distinct()
        .select("keys", posexplode("keys").alias("rank", "key"))
    )
    best_match = min_by(struct("key", "value"), "rank").alias("best")
    return lookup(
        rows,
        lookup(candidates, entries, "key").groupBy("keys").agg(best_match),
        "keys",
        "left",
    )
