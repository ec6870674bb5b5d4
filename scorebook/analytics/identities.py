"""Entity resolution for players, whom the source data identifies only by name."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    explode,
    lag,
    lit,
    md5,
    min_by,
    mode,
    posexplode,
    regexp_substr,
    size,
    sort_array,
    struct,
    to_json,
    when,
    year,
)

from scorebook.functions.cricket import has_two_sides
from scorebook.functions.dates import earliest_date
from scorebook.functions.nested import coalesce_empty_array
from scorebook.functions.text import folded_name
from scorebook.operators.joins import join_lookup, with_group_aggregates
from scorebook.sources.storage import checkpoint, staged

_OBSERVATION_COLUMNS = ("spelling", "team", "gender", "year")
_IDENTITY_KEYS = ("name_key", "team_key", "gender")

# (column, keys) pairs, applied in order: a null column is imputed from rows with the same keys.
_IMPUTATION_RULES = (
    ("team_key", ("name_key", "gender", "year")),
    ("team_key", ("name_key",)),
    ("gender", ("name_key", "team_key")),
    ("gender", ("name_key",)),
    ("year", _IDENTITY_KEYS),
    ("year", ("name_key",)),
)


def find_name_variants(deliveries: DataFrame) -> DataFrame:
    """Return the name spellings that differ from another only in case, accents or whitespace."""
    spellings = (
        deliveries.select(
            explode(array("batter", "bowler", "non_striker")).alias("spelling")
        )
        .dropna()
        .groupBy("spelling")
        .agg(count("*").alias("uses"))
        .withColumn("name_key", folded_name("spelling"))
    )
    grouped = with_group_aggregates(
        checkpoint(spellings),
        ["name_key"],
        canonical=_most_frequent_value("spelling"),
        variants=count("*"),
    )
    return grouped.filter(col("variants") > 1).select(
        "spelling", "canonical", "uses", "variants"
    )


def assign_player_ids(appearances: DataFrame, max_gap_years: int) -> DataFrame:
    """Assign a ``player_id`` to each name spelling per team and match.

    Two appearances resolve to the same player if their names and teams match (ignoring case,
    accents and whitespace), their gender matches, and no gap longer than ``max_gap_years``
    separates them. The id is a hash of those attributes and the debut year, so it stays stable
    as new seasons are added.
    """
    appearances = staged(appearances, "appearances")
    # Resolve identities on one row per spelling, team, gender and year rather than one per match.
    observations = checkpoint(
        appearances.groupBy(struct(*_OBSERVATION_COLUMNS).alias("sighting"))
        .agg(F.sum("uses").alias("uses"))
        .select("*", "sighting.*")
        .withColumns(
            {"name_key": folded_name("spelling"), "team_key": folded_name("team")}
        )
    ).filter(col("name_key") != "")

    imputed = checkpoint(_impute_missing_attributes(observations))

    player_id = md5(to_json(struct(*_IDENTITY_KEYS, "debut")))
    careers = join_lookup(
        imputed,
        _find_career_start_years(imputed, max_gap_years),
        [*_IDENTITY_KEYS, "year"],
    )
    canonicalized = join_lookup(
        careers.drop("team"),
        _compute_group_mode(observations, "team", ["team_key"]),
        ["team_key"],
    )
    identities = canonicalized.select(
        "sighting", player_id.alias("player_id"), *_OBSERVATION_COLUMNS
    )
    return (
        appearances.select(
            struct(*_OBSERVATION_COLUMNS).alias("sighting"), "match_id", "uses"
        )
        .join(identities, "sighting")
        .select("player_id", "match_id", *_OBSERVATION_COLUMNS, "uses")
    )


def build_player_register(appearances: DataFrame) -> DataFrame:
    """Return one row per player and team, with the canonical name, spellings and active years."""
    group_keys = ("player_id", "team", "gender")
    names = (
        appearances.groupBy("player_id", "spelling")
        .agg(F.sum("uses").alias("uses"))
        .groupBy("player_id")
        .agg(
            _most_frequent_value("spelling").alias("name"),
            sort_array(collect_list("spelling")).alias("spellings"),
        )
    )
    careers = appearances.groupBy(*group_keys).agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        count_distinct("match_id").alias("matches"),
    )
    return names.join(careers, "player_id")


def extract_ball_appearances(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Count each spelling's occurrences per team and match, with the match's gender and year."""
    batting_columns = ["batter", "non_striker", "wicket_player_out"]
    names = concat(
        array(*batting_columns, "bowler"), coalesce_empty_array("wicket_fielders")
    )
    exploded = deliveries.select("*", posexplode(names).alias("index", "spelling"))
    is_batting = (col("index") < len(batting_columns)).alias("bats")
    mentions = (
        exploded.filter(col("spelling").isNotNull())
        .groupBy("match_id", "batting_team", "spelling", is_batting)
        .agg(count("*").alias("uses"))
    )
    opponents = array_remove("teams", col("batting_team"))
    team = when(col("bats"), col("batting_team")).when(
        size(opponents) == 1, opponents[0]
    )
    return (
        join_lookup(mentions, _get_match_attributes(matches), ["match_id"])
        .groupBy("match_id", "spelling", team.alias("team"), "gender", "year")
        .agg(F.sum("uses").alias("uses"))
    )


def extract_lineup_appearances(lineups: DataFrame, matches: DataFrame) -> DataFrame:
    """Like :func:`extract_ball_appearances`, for lineups. A name counts once per team and match."""
    exploded = lineups.select("match_id", explode("players").alias("spelling"), "team")
    distinct_players = exploded.filter(col("spelling").isNotNull()).distinct()
    return join_lookup(
        distinct_players, _get_match_attributes(matches), ["match_id"]
    ).select("match_id", *_OBSERVATION_COLUMNS, lit(1).cast("long").alias("uses"))


def merge_club_identities(
    appearances: DataFrame, matches: DataFrame, max_gap_years: int
) -> DataFrame:
    """Remap a club player's ``player_id`` to that of the matching international player.

    The two careers match if no other career has the same name and gender, and they are at most
    ``max_gap_years`` apart. Names shared by more careers are ambiguous and are left unchanged.
    """
    team_types = matches.groupBy("match_id").agg(F.min("team_type").alias("team_type"))
    careers = (
        join_lookup(appearances, team_types, ["match_id"])
        .groupBy("player_id", "gender")
        .agg(
            folded_name(F.min("spelling")).alias("name_key"),
            mode("team_type", deterministic=True).alias("team_type"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )

    def get_player_id(team_type: str) -> Column:
        return F.min(when(col("team_type") == team_type, col("player_id")))

    is_same_person = (count("*") == 2) & (
        F.max("first_year") - F.min("last_year") <= max_gap_years
    )
    id_mapping = careers.groupBy("name_key", "gender").agg(
        get_player_id("club").alias("player_id"),
        when(is_same_person, get_player_id("international")).alias("person"),
    )
    joined = appearances.join(
        id_mapping.select("player_id", "person").dropna(), "player_id", "left"
    )
    return joined.withColumn("player_id", coalesce("person", "player_id")).drop(
        "person"
    )


def _get_match_attributes(matches: DataFrame) -> DataFrame:
    season_year = regexp_substr("season", lit(r"\A\d{4}")).cast("int")
    return matches.groupBy("match_id").agg(
        F.min(when(has_two_sides(), col("teams"))).alias("teams"),
        F.min("gender").alias("gender"),
        coalesce(year(F.min(earliest_date("dates"))), F.min(season_year)).alias("year"),
    )


def _impute_missing_attributes(observations: DataFrame) -> DataFrame:
    """Impute the few missing teams, genders and years from observations with the same name."""
    is_complete = concat("team_key", "gender", col("year").cast("string")).isNotNull()
    incomplete = observations.filter(~is_complete)
    donors = staged(observations.join(incomplete, "name_key", "left_semi"), "namesakes")
    for column, keys in _IMPUTATION_RULES:
        incomplete = _impute_with_mode(incomplete, donors, column, keys)
    return observations.filter(is_complete).unionByName(incomplete)


def _compute_group_mode(df: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    """Return the most frequent non-null value of ``column`` per group, weighted by ``uses``."""
    return (
        df.filter(col(column).isNotNull())
        .groupBy(*keys, column)
        .agg(F.sum("uses").alias("uses"))
        .groupBy(*keys)
        .agg(_most_frequent_value(column).alias(column))
    )


def _impute_with_mode(
    df: DataFrame, donors: DataFrame, column: str, keys: Sequence[str]
) -> DataFrame:
    modes = _compute_group_mode(donors, column, keys).withColumnRenamed(column, "usual")
    joined = join_lookup(df, modes, keys)
    return joined.withColumn(column, coalesce(column, "usual")).drop("usual")


def _find_career_start_years(appearances: DataFrame, max_gap_years: int) -> DataFrame:
    """Map each active year to its career's start year. The window only sees distinct years."""
    year_window = Window.partitionBy(*_IDENTITY_KEYS).orderBy("year")
    is_same_career = col("year") - lag("year").over(year_window) <= max_gap_years
    return (
        appearances.select(*_IDENTITY_KEYS, "year")
        .distinct()
        .withColumn("starts", when(is_same_career, None).otherwise(col("year")))
        .select(
            *_IDENTITY_KEYS, "year", F.max("starts").over(year_window).alias("debut")
        )
    )


def _most_frequent_value(column: str) -> Column:
    """Return the value from the row with the highest ``uses``. Ties go to the smallest value."""
    return min_by(column, struct(-col("uses"), column))
