"""Extract links from fetched index pages and determine which archives are pending download."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, lit, posexplode, struct

from scorebook.functions.markup import extract_anchor_href, anchor_text, anchors
from scorebook.functions.nested import evaluate_once
from scorebook.functions.text import last_segment
from scorebook.functions.urls import join_url, remove_dot_segments

# A download link has exactly this anchor text and a URL that ends in one of these suffixes.
DOWNLOAD_LABEL = "JSON"
DOWNLOAD_SUFFIXES = (".zip", ".json")


def page_links(pages: DataFrame) -> DataFrame:
    """Return one row per anchor, with its position on the page, text, absolute URL and file name."""
    exploded = pages.select(
        "page_id", "url", posexplode(anchors("html")).alias("index", "anchor")
    )
    parsed = exploded.select(
        "page_id",
        "url",
        (col("index") + 1).alias("pos"),
        evaluate_once(
            anchor_text=anchor_text("anchor"), target=extract_anchor_href("anchor")
        ),
    )
    with_absolute_url = parsed.withColumn("joined", join_url(col("url"), col("target")))
    resolved = with_absolute_url.select(
        "page_id",
        "pos",
        "anchor_text",
        evaluate_once(href=remove_dot_segments(col("joined"))),
    )
    return resolved.withColumn("file_name", last_segment("href"))


def extract_download_links(
    links: DataFrame,
    label: str = DOWNLOAD_LABEL,
    suffixes: tuple[str, ...] = DOWNLOAD_SUFFIXES,
) -> DataFrame:
    """Return the last download link for each file name, with the link count as ``offers``."""
    has_download_suffix = exists(
        lit(list(suffixes)), lambda suffix: col("href").endswith(suffix)
    )
    download_links = links.filter((col("anchor_text") == label) & has_download_suffix)
    return merge_download_links(download_links.withColumn("offers", lit(1)))


def merge_download_links(download_links: DataFrame) -> DataFrame:
    """Deduplicate links by file name, keeping the last link and summing the ``offers`` counts."""
    last_link = F.max(struct("page_id", "pos", "href"))
    return (
        download_links.groupBy("file_name")
        .agg(last_link.alias("last"), F.sum("offers").alias("offers"))
        .select("file_name", "last.href", "last.page_id", "last.pos", "offers")
    )


def mark_wanted(download_links: DataFrame, wanted_files: DataFrame) -> DataFrame:
    """Add a ``wanted`` flag for whether each link's file name is on the download list."""
    wanted_names = wanted_files.select(
        "file_name", lit(True).alias("wanted")
    ).distinct()
    return download_links.join(wanted_names, "file_name", "left").fillna(
        {"wanted": False}
    )


def get_pending_downloads(
    download_links: DataFrame, wanted_files: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return the links whose exact file name is on the download list and not yet in the ledger."""
    return (
        download_links.select("file_name", "href")
        .join(wanted_files.select("file_name").distinct(), "file_name", "left_semi")
        .join(ledger.select("file_name").distinct(), "file_name", "left_anti")
    )
