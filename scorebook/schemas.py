"""Explicit schemas for the match document and every table. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()
STRING_ARRAY = ArrayType(STRING)


def record(**fields: DataType) -> StructType:
    """Build a StructType of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Match formats. Their order sets the precedence for routing and for imputing missing values.
FORMATS = ("test", "odi", "t20")
MATCH_TABLES = {match_format: f"{match_format}_matches" for match_format in FORMATS}
WAREHOUSE_TABLES = (*MATCH_TABLES.values(), "deliveries")

_INFO_SCHEMA = record(
    match_type=STRING,
    season=STRING,
    venue=STRING,
    city=STRING,
    dates=STRING_ARRAY,
    teams=STRING_ARRAY,
    toss=record(winner=STRING, decision=STRING),
    # ``by`` is a map rather than a struct, because the margin uses the document's first listed unit.
    outcome=record(result=STRING, winner=STRING, by=MapType(STRING, INT)),
    event=record(name=STRING, match_number=STRING),
    balls_per_over=INT,
    match_type_number=INT,
    overs=INT,
    gender=STRING,
    officials=MapType(STRING, STRING_ARRAY),
    player_of_match=STRING_ARRAY,
    team_type=STRING,
)
_WICKET_SCHEMA = record(
    kind=STRING, player_out=STRING, fielders=ArrayType(record(name=STRING))
)
_BALL_SCHEMA = record(
    batter=STRING,
    bowler=STRING,
    non_striker=STRING,
    runs=record(batter=INT, extras=INT, total=INT),
    wickets=ArrayType(_WICKET_SCHEMA),
)
_OVER_SCHEMA = record(over=INT, deliveries=ArrayType(_BALL_SCHEMA))
_INNINGS_SCHEMA = record(team=STRING, overs=ArrayType(_OVER_SCHEMA))
DOCUMENT_SCHEMA = record(info=_INFO_SCHEMA, innings=ArrayType(_INNINGS_SCHEMA))


def _build_match_schema(match_number: DataType) -> StructType:
    return record(
        match_id=STRING,
        match_type=STRING,
        season=STRING,
        venue=STRING,
        city=STRING,
        dates=STRING_ARRAY,
        teams=STRING_ARRAY,
        toss_winner=STRING,
        toss_decision=STRING,
        outcome_result=STRING,
        outcome_winner=STRING,
        outcome_type=STRING,
        outcome_by=INT,
        event_name=STRING,
        event_match_number=match_number,
        balls_per_over=INT,
        match_type_number=INT,
        overs=INT,
        gender=STRING,
        officials=MapType(STRING, STRING_ARRAY),
        player_of_match=STRING_ARRAY,
        team_type=STRING,
    )


# Before repair, the match number is free text, such as "final".
RAW_MATCHES_SCHEMA = _build_match_schema(match_number=STRING)
MATCHES_SCHEMA = _build_match_schema(match_number=INT)

DELIVERIES_SCHEMA = record(
    match_id=STRING,
    innings=INT,
    batting_team=STRING,
    over_number=INT,
    delivery_in_over=INT,
    batter=STRING,
    bowler=STRING,
    non_striker=STRING,
    runs_batter=INT,
    runs_extras=INT,
    runs_total=INT,
    wicket_kind=STRING,
    wicket_player_out=STRING,
    wicket_fielders=STRING_ARRAY,
)

# Member number 0 is the archive's status row. It has no content, and has an error if the archive
# is invalid. A very large member is split across rows numbered by ``chunk``; only the last chunk
# has the size and checksum.
ARCHIVE_MEMBERS_SCHEMA = record(
    archive_id=LONG,
    file_name=STRING,
    fetched_at=TIMESTAMP,
    member_number=INT,
    source_path=STRING,
    chunk=INT,
    size_bytes=LONG,
    sha256=STRING,
    content=BINARY,
    error=STRING,
)

# Uniquely identifies a member across archives. Matches that share an ID are numbered in key order.
MEMBER_KEY = ("archive_id", "member_number")

TABLE_SCHEMAS = {
    "index_pages": record(page_id=LONG, url=STRING, fetched_at=TIMESTAMP, html=STRING),
    "wanted_archives": record(file_name=STRING),
    "fetch_ledger": record(file_name=STRING, finished_at=TIMESTAMP),
    "match_archives": record(
        archive_id=LONG, file_name=STRING, fetched_at=TIMESTAMP, content=BINARY
    ),
    "archive_members": ARCHIVE_MEMBERS_SCHEMA,
    "match_files": record(
        file_id=LONG, source_path=STRING, modified_at=TIMESTAMP, content=BINARY
    ),
    "csv_exports": record(export_id=LONG, table_name=STRING, content=STRING),
    "team_sheets": record(
        sheet_id=LONG, match_id=STRING, team=STRING, players=STRING_ARRAY
    ),
    "raw_matches": RAW_MATCHES_SCHEMA,
    **dict.fromkeys(MATCH_TABLES.values(), MATCHES_SCHEMA),
    "deliveries": DELIVERIES_SCHEMA,
}
