"""Ingest deliveries into the raw tables without cleaning or deduplication."""

import logging
import threading
from collections import Counter
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    collect_set,
    count_if,
    crc32,
    lit,
    when,
)

from cartledger.functions.evaluation import evaluate_once
from cartledger.session import cached, materialize, observe_metrics
from cartledger.sources.feeds import (
    ACCEPTED,
    BLANK,
    TRANSACTIONS_FEED,
    Feed,
    inspect_transaction_lines,
)
from cartledger.sources.landing import LandingFolder
from cartledger.sources.tables import new_load_id
from cartledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FILE_GROUPS = 4096
# Both feeds may load concurrently, but the rejected files table allows only one writer at a time.
REPORTING_LOCK = threading.Lock()


@dataclass(frozen=True)
class FileLoadResult:
    """Result of a file load. ``load_dates`` are the batches that received new rows."""

    load_dates: frozenset[date]
    accepted_files: int
    refused_files: int


@dataclass(frozen=True)
class LineLoadResult:
    """Line counts by outcome for a load. The three counts sum to the number of input lines."""

    accepted: int
    refused: int
    skipped: int


def ingest_files(
    warehouse: Warehouse, feed: Feed, landing: LandingFolder, load_id: str | None = None
) -> FileLoadResult:
    """Append every valid file in ``landing`` to the feed's raw table.

    Each file is accepted or rejected as a whole. Rejected files are recorded in
    ``warehouse.refused_files``. Retries with the same ``load_id`` are idempotent.
    """
    return store_files(warehouse, feed, landing.read(), load_id or new_load_id())


def get_rejection_load_id(feed: Feed, load_id: str) -> str:
    """Return a per-feed load id for ``warehouse.refused_files``, since both feeds write to it."""
    return f"{load_id}-{feed.name}"


def store_files(
    warehouse: Warehouse, feed: Feed, files: DataFrame, load_id: str
) -> FileLoadResult:
    """Validate and store files that have already been read. Idempotent for a given ``load_id``.

    Records are written directly to the table, with metrics observed during the write. The metrics
    track which of a fixed number of hash buckets contain rejected files, and only those buckets are
    reread to get the rejection reasons.
    """
    is_accepted = col("status") == ACCEPTED
    bucket = crc32("file_path") % FILE_GROUPS
    affected_date = when(is_accepted & (array_size("records") > 0), col("load_date"))
    metric_exprs = {
        "load_dates": collect_set(affected_date),
        "accepted": count_if(is_accepted),
        "refused": count_if(~is_accepted),
        "groups": collect_set(when(~is_accepted, bucket)),
    }
    inspected = feed.inspect_files(files)
    raw_table = warehouse.raw_table_of(feed)
    metrics = observe_metrics(
        inspected,
        metric_exprs,
        lambda df: raw_table.load(feed.accepted_rows(df), load_id),
    )
    if metrics["refused"]:
        candidates = inspected.filter(bucket.isin(metrics["groups"]))
        candidates = candidates.withColumn("status", evaluate_once(col("status")))
        rejected = candidates.filter(~is_accepted).withColumn("feed", lit(feed.name))
        with REPORTING_LOCK:
            rejection_table = warehouse.refused_files
            rejection_table.load(rejected, get_rejection_load_id(feed, load_id))
        log.warning(
            "Refused %d %s files; see %s",
            metrics["refused"],
            feed.name,
            rejection_table.name,
        )
    return FileLoadResult(
        frozenset(metrics["load_dates"]), metrics["accepted"], metrics["refused"]
    )


def ingest_lines(
    warehouse: Warehouse, lines: DataFrame, load_id: str | None = None
) -> LineLoadResult:
    """Append valid JSON Lines to the raw transactions, quarantine invalid ones and skip blanks.

    ``lines`` has the columns ``line_id``, ``load_date`` and ``line_text``. Retries with the same
    ``load_id`` are idempotent.
    """
    with cached(inspect_transaction_lines(lines)) as inspected:
        status_counts = Counter(dict(inspected.groupBy("status").count().collect()))
        accepted = inspected.filter(col("status") == ACCEPTED).select(
            "record.*", "load_date"
        )
        # Write the quarantine first, so the whole load can be rerun if the append fails.
        _write_quarantine(warehouse, inspected)
        warehouse.raw_transactions.load(TRANSACTIONS_FEED.typed_rows(accepted), load_id)
    rejected_count = (
        status_counts.total() - status_counts[ACCEPTED] - status_counts[BLANK]
    )
    result = LineLoadResult(
        accepted=status_counts[ACCEPTED],
        refused=rejected_count,
        skipped=status_counts[BLANK],
    )
    log.info("Loaded %d lines: %s", status_counts.total(), result)
    return result


def quarantine_lines(warehouse: Warehouse, lines: DataFrame) -> None:
    """Write invalid lines to ``warehouse.quarantine`` without loading the valid ones."""
    _write_quarantine(warehouse, inspect_transaction_lines(lines))


def ingest_exports(
    warehouse: Warehouse,
    transactions: DataFrame,
    catalog: DataFrame,
    load_id: str | None = None,
) -> None:
    """Append both exports to the raw tables, writing nothing if either read fails.

    The smaller export (the catalog) is materialized first, and the transactions are written in a
    single job. Retries with the same ``load_id`` are idempotent.
    """
    catalog = materialize(catalog, "checked-catalog")
    warehouse.raw_transactions.load(transactions, load_id, regroup=False)
    warehouse.raw_catalog.load(catalog, load_id, regroup=False)


def _write_quarantine(warehouse: Warehouse, inspected_lines: DataFrame) -> None:
    rejected = inspected_lines.filter(~col("status").isin(ACCEPTED, BLANK))
    warehouse.quarantine.insert_missing(rejected.withColumnRenamed("status", "reason"))
