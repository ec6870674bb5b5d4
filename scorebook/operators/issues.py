"""Operators for match document revisions. Each correction to a match creates a new revision.

Revisions are ordered by source modification time and then by arrival, so late-arriving revisions
are sequenced correctly.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sha2, struct

from scorebook.operators.ordered import OrderedGroups
from scorebook.sources.storage import checkpoint

REVISION_ORDER = ("modified_at", "file_id")
REVISION_KEY = ("match_id", "file_id", "modified_at")


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return each match's latest revision and revision count (``issues``). Supports streaming."""
    value_cols = [name for name in revisions.columns if name not in REVISION_KEY]
    latest = F.max(struct(*REVISION_ORDER, *value_cols))
    return (
        revisions.groupBy("match_id")
        .agg(latest.alias("newest"), count("*").alias("issues"))
        .select("match_id", "newest.*", "issues")
        .select(*revisions.columns, "issues")
    )


def get_unapplied_revisions(documents: DataFrame, applied: DataFrame) -> DataFrame:
    """Return each match's latest revision key, unless it or a newer one is in ``applied``."""
    applied_revisions = applied.select(
        "match_id", struct(*REVISION_ORDER).alias("applied")
    )
    return (
        get_latest_revisions(documents.select(*REVISION_KEY))
        .join(applied_revisions, "match_id", "left")
        .filter(col("applied").isNull() | (struct(*REVISION_ORDER) > col("applied")))
        .select(*REVISION_KEY)
    )


def build_version_history(documents: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per period in which a match's document was unchanged."""
    revisions = documents.select(
        *REVISION_KEY,
        sha2("content", 256).alias("digest"),
        "info.city",
        col("info.outcome.winner").alias("outcome_winner"),
    )
    match_groups = OrderedGroups(["match_id"], REVISION_ORDER)
    # Splitting samples its input first, so checkpoint to avoid parsing the documents twice.
    partitioned = match_groups.split(checkpoint(revisions))
    with_previous_digest = match_groups.with_previous(
        partitioned, "digest", "previous_digest"
    )
    changes = with_previous_digest.filter(
        ~col("digest").eqNullSafe(col("previous_digest"))
    )
    versions = match_groups.running_sums(changes, version=lit(1))
    return match_groups.with_next(versions, "modified_at", "valid_to").select(
        "match_id",
        col("version").cast("int"),
        "file_id",
        col("modified_at").alias("valid_from"),
        "valid_to",
        "city",
        "outcome_winner",
    )
