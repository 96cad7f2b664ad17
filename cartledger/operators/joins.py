"""Joins that handle skewed keys."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    last,
    lit,
    max_by,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from cartledger.session import shuffle_partitions

# Maximum Bloom filter size in 64-bit words. Saturation only raises the false positive rate.
SIEVE_WORDS = 1 << 20


def prevent_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that the next join of ``rows`` broadcasts neither side.

    Spark's size estimates do not account for the rows added by an explode.
    """
    return rows.hint("merge")


def lookup(
    rows: DataFrame, dimension: DataFrame, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a ``dimension`` of any size with few rows per key, splitting hot keys.

    Spark broadcasts the dimension if it is small enough. Otherwise AQE splits skewed partitions,
    but not if the join shares its shuffle with an upstream or downstream aggregation or window on
    the same keys. Adding an extra join key forces separate shuffles for the join.
    """
    keys = [keys] if isinstance(keys, str) else keys
    key_hash = xxhash64(*keys)
    rows, dimension = (
        side.withColumn("lookup_key", key_hash) for side in (rows, dimension)
    )
    return rows.join(dimension, ["lookup_key", *keys], how).drop("lookup_key")


def bloom_prefilter(
    rows: DataFrame, build_df: DataFrame, keys: Sequence[str], how: str = "semi"
) -> DataFrame:
    """Keep the ``rows`` whose ``keys`` may occur in ``build_df``, without shuffling them.

    The keys are broadcast as a Bloom filter of bounded size, each as three bits of one word. False
    positives are possible, so an exact match must follow. ``how="anti"`` returns the rejected rows.
    """
    key_hash = xxhash64(*keys)
    word = pmod(key_hash, lit(SIEVE_WORDS))
    positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (40, 46, 52)
    )
    one = lit(1).cast("long")
    bits = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (call_function("shiftleft", one, position) for position in positions),
    )
    bloom_filter = build_df.groupBy(word.alias("sieve_word")).agg(
        bit_or(bits).alias("sieve_bits")
    )
    might_contain = (word == col("sieve_word")) & (
        bits.bitwiseAND(col("sieve_bits")) == bits
    )
    return rows.join(broadcast(bloom_filter), might_contain, how)


def left_join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join a ``summary`` whose input is shared with the rest of the plan, via :func:`lookup`.

    With a plain join key Spark infers a null filter on that input, which prevents exchange reuse
    and computes the input twice. It infers no such filter for a struct key.
    """
    key = struct(*keys)
    keys_not_null = reduce(and_, map(isnotnull, keys))
    rows = rows.withColumn("summary_key", when(keys_not_null, key))
    summary = summary.withColumn("summary_key", key).drop(*keys)
    return lookup(rows, summary, "summary_key", "left").drop("summary_key")


def salted_join(
    left: DataFrame, right: DataFrame, key: str, rows_per_salt: int = 256
) -> DataFrame:
    """Perform a many-to-many inner join, salting skewed keys to spread them across tasks.

    Each key's salt count scales with its row count in ``right``, so rare keys are not replicated.
    """
    salt_counts = right.groupBy(key).agg(
        ceil(count("*") / rows_per_salt).alias("salts")
    )
    # The result can be far larger than the inputs, so their small shuffles must not be coalesced.
    num_partitions = shuffle_partitions(left.sparkSession)

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        side = (
            lookup(prevent_broadcast(side), salt_counts, key)
            .withColumn("salt", salt)
            .drop("salts")
        )
        return prevent_broadcast(side.repartition(num_partitions, key, "salt"))

    all_salts = explode(sequence(lit(0), col("salts") - 1))
    hash_salt = pmod(xxhash64(*right.columns), "salts")
    return (
        add_salt(left, all_salts)
        .join(add_salt(right, hash_salt), [key, "salt"])
        .drop("salt")
    )


def asof_join(
    probes: DataFrame, events: DataFrame, keys: Sequence[str], time_col: str, value: str
) -> DataFrame:
    """Return the latest event ``value`` as of each distinct key and ``time_col`` in ``probes``.

    ``events`` must have one row per key and time, with a non-null value; exact time matches are
    included. No task sorts more than one day of a key: a probe with no same-day match falls back
    to the last value of an earlier day, from a summary with one row per key and day.
    """
    day = col(time_col).cast("date").alias("day")
    distinct_probes = (
        probes.select(*keys, time_col).distinct().withColumn("is_probe", lit(True))
    )
    timeline = events.select(*keys, time_col, value, lit(False).alias("is_probe"))
    timeline = timeline.unionByName(distinct_probes, allowMissingColumns=True).select(
        "*", day
    )

    prior_days_window = (
        Window.partitionBy(*keys)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    closing_value = max_by(value, when(~col("is_probe"), col(time_col)))
    opening_values = (
        timeline.groupBy(*keys, "day")
        .agg(closing_value.alias("closing"))
        .select(
            *keys, "day", last("closing", True).over(prior_days_window).alias("opening")
        )
    )

    same_day_window = (
        Window.partitionBy(*keys, "day")
        .orderBy(time_col, "is_probe")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn("found", last(value, True).over(same_day_window))
        .filter("is_probe")
        .join(opening_values, [*keys, "day"])
        .select(*keys, time_col, coalesce("found", "opening").alias(value))
    )
