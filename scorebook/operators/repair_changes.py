"""Apply :mod:`scorebook.operators.repair` incrementally as matches are added and deleted.

An added or deleted match can affect an existing one in two ways: as the top-ranked donor of a value
that the existing one lacks, and by shifting the match numbers in their event. Three narrow state
tables make both cheap to track: the top city donors, the top event name donors, and the *numbering*,
which holds each match's event and number. Only the affected keys are recomputed, and only changed
rows are returned.

Changed key sets are staged, so that Spark knows they are small and avoids shuffling stored tables.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sort_array, struct, when

from scorebook.functions.cricket import format_rank
from scorebook.functions.text import is_blank
from scorebook.operators.columns import blank_to_null
from scorebook.operators.joins import join_lookup
from scorebook.operators.repair import EVENT_KEY, number_matches
from scorebook.sources.storage import staged

# The only columns in which two repairs of the same match can differ.
REPAIRED_COLUMNS = ("city", "event_name", "event_match_number")


class ChangeSet(NamedTuple):
    """The changed ``keys`` of a table and their replacement ``rows``."""

    keys: DataFrame
    rows: DataFrame

    def applied_to(self, target: DataFrame) -> DataFrame:
        """Return ``target`` with the rows of the changed keys deleted and the new rows inserted."""
        return null_safe_anti_join(target, self.keys).unionByName(self.rows)


def null_safe_semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match a row of ``keys`` on all its columns, treating nulls as equal."""
    return join_lookup(df, keys, keys.columns, "left_semi")


def null_safe_anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that :func:`null_safe_semi_join` excludes."""
    return join_lookup(df, keys, keys.columns, "left_anti")


@dataclass(frozen=True)
class ImputationRule:
    """A rule for imputing ``column`` from matches with the same ``key``.

    If donor selection also depends on ``preferred`` columns, one donor is kept for each value.
    """

    column: str
    key: str
    preferred: Sequence[str] = ()

    @property
    def donor_columns(self) -> list[str]:
        """The donor columns that the repair reads."""
        return [self.key, *self.preferred, "format", "match_id", self.column]

    def first_donors(self, matches: DataFrame) -> DataFrame:
        """Return the top-ranked donor per group. These impute the same values as the full set."""
        top_donor = F.min(
            struct(format_rank().alias("rank"), "match_id", self.column, "format")
        )
        grouped = self._offers(matches).groupBy(self.key, *self.preferred)
        return (
            grouped.agg(top_donor.alias("first"))
            .select("*", "first.*")
            .select(*self.donor_columns)
        )

    def revise(
        self,
        donors: DataFrame,
        retained: DataFrame,
        added: DataFrame,
        deleted: DataFrame,
    ) -> ChangeSet:
        """Compute the changes to the stored top-ranked ``donors``.

        An added match is compared only with the stored donor. The ``retained`` matches are
        considered only for keys whose donor may have been deleted.
        """
        stale_keys = self._offers(deleted).select(self.key).distinct()
        new_donors = self._offers(added)
        before = null_safe_semi_join(
            donors, stale_keys.union(new_donors.select(self.key)).distinct()
        )
        candidates = null_safe_anti_join(before, stale_keys).unionByName(
            null_safe_semi_join(self._offers(retained), stale_keys)
        )
        after = self.first_donors(candidates.unionByName(new_donors))
        tagged = before.withColumn("side", lit(1)).unionByName(
            after.withColumn("side", lit(2))
        )
        diff = tagged.groupBy(*self.donor_columns).agg(F.sum("side").alias("sides"))
        diff = staged(diff, "donors")
        changed_keys = diff.filter("sides < 3").select(self.key)
        return ChangeSet(
            changed_keys,
            null_safe_semi_join(diff.filter("sides > 1").drop("sides"), changed_keys),
        )

    def open_at(self, matches: DataFrame, keys: DataFrame) -> DataFrame:
        """Return the matches whose ``column`` is blank and whose key is in ``keys``."""
        blank_matches = matches.filter(is_blank(self.column)).withColumn(
            "gap_key", self._key()
        )
        return null_safe_semi_join(blank_matches, keys.toDF("gap_key")).drop("gap_key")

    def _key(self) -> Column:
        return sort_array(self.key) if self.key == "teams" else col(self.key)

    def _offers(self, matches: DataFrame) -> DataFrame:
        eligible = matches.filter(col(self.key).isNotNull() & ~is_blank(self.column))
        return eligible.withColumn(self.key, self._key()).select(*self.donor_columns)


CITY_IMPUTATION = ImputationRule("city", key="venue")
EVENT_NAME_IMPUTATION = ImputationRule("event_name", key="teams", preferred=("city",))


def build_numbering_entries(imputed: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Build numbering table rows for matches that are imputed but not yet numbered."""
    return imputed.select(
        *id_cols,
        *EVENT_KEY,
        "match_id",
        col("event_match_number").alias("given_number"),
        lit(None).cast("int").alias("event_match_number"),
    )


def update_numbering(
    numbering: DataFrame, imputed: DataFrame, deleted: DataFrame
) -> ChangeSet:
    """Renumber the events that gain or lose ``imputed`` matches, or lose ``deleted`` ones.

    ``deleted`` has only the columns that identify a match, which also break ties in numbering.
    """
    id_cols = deleted.columns
    changed_ids = deleted.union(imputed.select(*id_cols))
    event_keys = (
        null_safe_semi_join(numbering, changed_ids)
        .select(*EVENT_KEY)
        .union(imputed.select(*EVENT_KEY))
    )
    affected_events = staged(event_keys.distinct(), "events")
    retained = null_safe_anti_join(
        null_safe_semi_join(numbering, affected_events), changed_ids
    ).withColumn("enters", lit(False))
    incoming = build_numbering_entries(imputed, id_cols).withColumn("enters", lit(True))
    match_number = col("event_match_number")
    event_matches = retained.unionByName(incoming).withColumns(
        {"stored_number": match_number, "event_match_number": col("given_number")}
    )
    renumbered = number_matches(staged(event_matches, "unnumbered"), id_cols)
    changed = renumbered.filter(
        col("enters") | ~match_number.eqNullSafe(col("stored_number"))
    )
    upserts = staged(changed.select(*numbering.columns), "numbers")
    return ChangeSet(changed_ids.union(upserts.select(*id_cols)), upserts)


def diff_matches(
    existing: DataFrame, imputed: DataFrame, numbering_changes: ChangeSet
) -> DataFrame:
    """Return the match rows that differ from the ``existing`` ones, each with its ``action``.

    The action is 'inserted' or 'updated' with the new values, or 'removed' with the old ones.
    """
    id_cols = numbering_changes.keys.columns
    before = null_safe_semi_join(existing, numbering_changes.keys)
    not_reimputed = null_safe_anti_join(before, imputed.select(*id_cols)).drop(
        "event_match_number"
    )
    after = (
        not_reimputed.unionByName(blank_to_null(imputed).drop("event_match_number"))
        .join(numbering_changes.rows.select(*id_cols, "event_match_number"), id_cols)
        .select(*id_cols, struct(*existing.columns).alias("new"))
    )
    old, new = col("old"), col("new")
    is_changed = struct(*(old[c] for c in REPAIRED_COLUMNS)) != struct(
        *(new[c] for c in REPAIRED_COLUMNS)
    )
    action = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "removed")
        .when(is_changed, "updated")
    )
    return (
        before.select(*id_cols, struct(*existing.columns).alias("old"))
        .join(after, id_cols, "full")
        .select(action.alias("action"), coalesce(new, old).alias("last"))
        .filter(col("action").isNotNull())
        .select("action", "last.*")
    )
