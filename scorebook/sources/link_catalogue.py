"""Incremental catalogue of download links from index pages, so each page is parsed only once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_xor, col, count, lit, when, xxhash64

from scorebook.operators.links import (
    extract_download_links,
    merge_download_links,
    page_links,
)
from scorebook.operators.partitioning import repartition_small_scan
from scorebook.schemas import INT, LONG, STRING, record
from scorebook.sources.batched_table import BatchedTable
from scorebook.sources.storage import read_progress_marker, write_note
from scorebook.sources.tables import table_path

DOWNLOAD_LINK_SCHEMA = record(
    file_name=STRING, href=STRING, page_id=LONG, pos=INT, offers=LONG
)


def update_link_catalogue(pages: DataFrame, folder: str) -> DataFrame:
    """Update the ``link_catalogue`` table in ``folder`` and return the download links of all pages.

    Pages are immutable and arrive in ``page_id`` order, so only those above the previous run's
    high-water mark are parsed. Their links are appended as a new batch. If a page at or below the
    mark has been added, removed or refetched, the catalogue is rebuilt from scratch.
    """
    spark = pages.sparkSession
    marker_path = f"{folder}/_link_catalogue.json"
    catalogue = BatchedTable(
        spark, table_path(folder, "link_catalogue"), DOWNLOAD_LINK_SCHEMA
    )
    marker = read_progress_marker(spark, marker_path)
    previous_high_water = marker.get("high_water")
    is_processed = (
        lit(False)
        if previous_high_water is None
        else col("page_id") <= previous_high_water
    )
    processed_fingerprint, current_fingerprint, high_water = pages.agg(
        _fingerprint(is_processed), _fingerprint(lit(True)), F.max("page_id")
    ).first()

    num_batches = marker.get("batches", 0)
    if marker and processed_fingerprint != marker["pages"]:
        write_note(spark, marker_path, {})
        num_batches, is_processed = 0, lit(False)
    if not num_batches or processed_fingerprint != current_fingerprint:
        new_pages_df = repartition_small_scan(pages.filter(~is_processed), "page_id")
        catalogue.write(num_batches, extract_download_links(page_links(new_pages_df)))
        num_batches += 1
        progress = {
            "batches": num_batches,
            "high_water": high_water,
            "pages": current_fingerprint,
        }
        write_note(spark, marker_path, progress)
    return merge_download_links(catalogue.read(before=num_batches))


def _fingerprint(condition: Column) -> Column:
    """Return the count and XOR checksum of pages matching ``condition``, without reading HTML."""
    page_hash = when(condition, xxhash64("page_id", "url", "fetched_at"))
    return array(count(page_hash), bit_xor(page_hash))
