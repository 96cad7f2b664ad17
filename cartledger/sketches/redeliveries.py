"""Detect possibly redelivered transaction IDs with a Bloom filter stored as a table.

This is a blocked Bloom filter (Putze, Sanders and Singler, 2007): all bits for an ID are in one
row. It is built with an aggregation and probed with a join, so it never has to fit on one machine.
"""

from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from cartledger.operators.batches import with_load_date
from cartledger.schemas import build_schema
from cartledger.sources.tables import BatchTable
from cartledger.sources.warehouse import Warehouse

# Each ID sets two bits in every 64-bit word of its block. At three bytes per ID, the false
# positive rate is about 1 in 10,000.
WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3", "word_4")
IDS_PER_BLOCK = 14
# Size new filters at this multiple of the current ID count, so full rebuilds get rarer over time.
CAPACITY_FACTOR = 2

BLOOM_BLOCK_SCHEMA = build_schema(
    **dict.fromkeys(["block", "blocks", "ids", *WORD_COLUMNS], "long"), load_date="date"
)


def store_bloom_filter(
    warehouse: Warehouse, history: DataFrame, load_date: date
) -> None:
    """Write a Bloom filter of the transaction IDs in ``history`` to the ``load_date`` batch.

    The filter has one row per non-empty block. If the previous filter has enough capacity, it is
    updated incrementally, reading only the history from its load date onward.
    """
    table = _get_bloom_filter_table(warehouse)
    previous_dates = [day for day in table.load_dates() if day < load_date][-1:]
    base_filter = table.read_batches(previous_dates)
    has_capacity = False
    if previous_block := base_filter.first():
        to_insert = history.filter(col("load_date") >= previous_block.load_date)
        num_ids = previous_block.ids + to_insert.count()
        num_blocks = previous_block.blocks
        has_capacity = num_ids <= num_blocks * IDS_PER_BLOCK
    if not has_capacity:
        base_filter = base_filter.limit(0)
        to_insert = history
        num_ids = history.count()
        num_blocks = CAPACITY_FACTOR * num_ids // IDS_PER_BLOCK + 1

    masks = to_insert.dropna(subset="transaction_id").select(
        _block_index(lit(num_blocks)), *_bit_masks().values()
    )
    bloom_filter = (
        base_filter.select("block", *WORD_COLUMNS)
        .union(masks)
        .groupBy("block")
        .agg(*(bit_or(word).alias(word) for word in WORD_COLUMNS))
        .withColumns({"blocks": lit(num_blocks), "ids": lit(num_ids)})
    )
    table.publish(with_load_date(bloom_filter, load_date), [load_date])


def probe_bloom_filter(warehouse: Warehouse, transactions: DataFrame) -> DataFrame:
    """Return each distinct transaction ID with a ``maybe_seen`` flag from the latest stored filter.

    False positives are possible, but false negatives are not.
    """
    bloom_filter = _get_bloom_filter_table(warehouse).read_latest_batch()
    block_count_row = bloom_filter.select("blocks").first()
    word_matches = [
        col(word).bitwiseAND(mask) == mask for word, mask in _bit_masks().items()
    ]
    return (
        transactions.select("transaction_id")
        .dropna()
        .distinct()
        .withColumn(
            "block", _block_index(lit(block_count_row[0] if block_count_row else 1))
        )
        .join(bloom_filter, "block", "left")
        .select(
            "transaction_id",
            reduce(and_, word_matches).eqNullSafe(True).alias("maybe_seen"),
        )
    )


def _get_bloom_filter_table(warehouse: Warehouse) -> BatchTable:
    return warehouse.batch_table("seen_ids", BLOOM_BLOCK_SCHEMA)


def _block_index(num_blocks: Column) -> Column:
    return pmod(xxhash64("transaction_id", lit("block")), num_blocks)


def _bit_masks() -> dict[str, Column]:
    """Return the ID's bit mask for each word. Each 6-bit slice of its hash selects one bit."""
    id_hash = xxhash64("transaction_id", lit("bits"))

    def build_bit_mask(slice_index: int) -> Column:
        position = (
            shiftrightunsigned(id_hash, 6 * slice_index).bitwiseAND(63).cast("int")
        )
        return call_function("shiftleft", lit(1).cast("long"), position)

    return {
        word: build_bit_mask(2 * i).bitwiseOR(build_bit_mask(2 * i + 1))
        for i, word in enumerate(WORD_COLUMNS)
    }
