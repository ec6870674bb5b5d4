"""Ad hoc SQL over the four warehouse tables."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from scorebook.schemas import WAREHOUSE_TABLES
from scorebook.sources.tables import read_table

# Dismissals of one kind per format and batting team. Both sides are pre-aggregated per match, so
# a match that was loaded many times multiplies the counts instead of fanning out the join.
DISMISSALS_BY_TEAM_SQL = """
WITH loaded AS (
    SELECT format, match_id, count(*) AS copies
    FROM (
        SELECT 'test' AS format, match_id FROM test_matches
        UNION ALL SELECT 'odi', match_id FROM odi_matches
        UNION ALL SELECT 't20', match_id FROM t20_matches
    )
    GROUP BY format, match_id
), fallen AS (
    SELECT match_id, batting_team, bowler, count(*) AS wickets
    FROM deliveries
    WHERE wicket_kind = :kind
    GROUP BY match_id, batting_team, bowler
)
SELECT format, batting_team, sum(wickets * copies) AS dismissals, count(DISTINCT bowler) AS bowlers
FROM fallen JOIN loaded USING (match_id)
GROUP BY format, batting_team
"""


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register the four warehouse tables as temporary views with the same names."""
    for name in WAREHOUSE_TABLES:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)


def sql_over_tables(
    spark: SparkSession,
    data_dir: str,
    statement: str | None = None,
    parameters: dict[str, Any] | None = None,
) -> DataFrame:
    """Run a SQL statement over the four tables. An invalid statement raises an error.

    ``parameters`` are bound to the ``:name`` markers as values, never interpolated into the SQL.
    Without a statement, this counts each team's dismissals of one ``kind``, by default 'caught'.
    """
    if statement is None:
        statement = DISMISSALS_BY_TEAM_SQL
        parameters = {"kind": "caught", **(parameters or {})}
    register_views(spark, data_dir)
    return spark.sql(statement, args=parameters)
