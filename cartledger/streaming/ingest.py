"""Streaming file ingestion from the landing folder."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from cartledger.plans.ingest import get_rejection_load_id, store_files
from cartledger.sources.feeds import Feed
from cartledger.sources.landing import LandingFolder
from cartledger.sources.warehouse import Warehouse
from cartledger.streaming.runner import StreamRunConfig


def ingest_on_arrival(
    warehouse: Warehouse,
    feed: Feed,
    landing: LandingFolder,
    run_config: StreamRunConfig,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append each new file in ``landing`` to the feed's raw table exactly once.

    Invalid files are recorded in ``warehouse.refused_files`` without stopping the stream. Files
    are tracked by path, so each one needs a new name and must be fully written when it appears.
    """
    raw_table = warehouse.raw_table_of(feed)
    if not raw_table.tracks_loads():
        raise ValueError(
            f"{raw_table.name} has no load_id column, so a restart could load twice."
        )

    previous_mtimes: dict[str, int | None] = {}

    def process_batch(files: DataFrame, load_id: str) -> None:
        # The streaming source skips empty and hidden files, so look for them in modified folders.
        folder_mtimes = landing.subfolders()
        modified_folders = {
            name for name, _ in folder_mtimes.items() - previous_mtimes.items()
        }
        if not all(folder_mtimes.values()):
            modified_folders |= landing.subfolders_of(files)
        rejections = warehouse.refused_files.read("load_id")
        prior_rejections = rejections.filter(
            col("load_id") != get_rejection_load_id(feed, load_id)
        )
        unscanned_files = landing.unscanned(modified_folders).join(
            prior_rejections, "file_path", "anti"
        )
        store_files(warehouse, feed, files.unionByName(unscanned_files), load_id)
        previous_mtimes.update(folder_mtimes)

    return run_config.start(landing.watch(max_files_per_trigger), process_batch)
