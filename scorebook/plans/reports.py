"""Report: the twenty standard analyses, each returning the data behind one chart."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from scorebook.analytics import reports
from scorebook.concurrency import try_map_concurrently, once
from scorebook.operators.balls import preaggregate_balls
from scorebook.operators.statistics import histogram, kernel_density
from scorebook.schemas import INT, LONG, STRING, record
from scorebook.sources.storage import new_scratch_path, temporary_folder, write_parquet
from scorebook.sources.tables import (
    read_matches,
    read_table,
    create_status_df,
    write_table,
)

MARGIN_BINS = 20
OVERS_BINS = 15
KDE_POINTS = 200
LEADERBOARD_SIZE = 10
SHORT_LEADERBOARD_SIZE = 5
QUALIFYING_BALLS = 50

REPORT_LOG_SCHEMA = record(
    report=STRING, report_number=INT, row_count=LONG, error=STRING
)


def top_odi_batsmen(
    spark: SparkSession, data_dir: str, k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """The batters with the most runs in ODIs."""
    return reports.top_run_scorers(
        *_read_deliveries_and_table(spark, data_dir, "odi_matches"), k
    )


def top_t20_bowlers(
    spark: SparkSession, data_dir: str, k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """The bowlers with the most wickets in T20 matches, run-outs included."""
    return reports.top_wicket_takers(
        *_read_deliveries_and_table(spark, data_dir, "t20_matches"), k
    )


def test_team_win_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each listed pairing of Test teams, the percentage of its matches that had a winner."""
    return reports.compute_pairing_win_percentages(
        read_table(spark, data_dir, "test_matches")
    )


def outcome_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the matches of all formats divide among the results."""
    return reports.compute_result_shares(read_matches(spark, data_dir))


def odi_avg_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mean margin of ODI victories by runs, per season."""
    return reports.compute_mean_run_margins(read_table(spark, data_dir, "odi_matches"))


def odi_top_batsmen_trend(
    spark: SparkSession, data_dir: str, k: int = SHORT_LEADERBOARD_SIZE
) -> DataFrame:
    """Runs per season of the all-time leading ODI batters."""
    return reports.leading_batters_by_season(
        *_read_deliveries_and_table(spark, data_dir, "odi_matches"), k
    )


def test_wins_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of Tests that ended in a win, per season."""
    return reports.count_wins_by_season(read_table(spark, data_dir, "test_matches"))


def t20_toss_vs_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """T20 match counts by toss decision and result."""
    return reports.pivot_results_by(
        read_table(spark, data_dir, "t20_matches"), "toss_decision"
    )


def odi_margin_distribution(
    spark: SparkSession, data_dir: str, bins: int = MARGIN_BINS
) -> DataFrame:
    """A histogram of ODI victory margins in runs."""
    margins = reports.filter_won_by_runs(read_table(spark, data_dir, "odi_matches"))
    return histogram(margins, "outcome_by", bins)


def odi_margin_density(
    spark: SparkSession,
    data_dir: str,
    bins: int = MARGIN_BINS,
    points: int = KDE_POINTS,
) -> DataFrame:
    """The density curve over the histogram of ODI victory margins in runs."""
    margins = reports.filter_won_by_runs(read_table(spark, data_dir, "odi_matches"))
    return kernel_density(margins, "outcome_by", bins, points)


def top_venues(
    spark: SparkSession, data_dir: str, k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """The venues with the most matches over all formats."""
    return reports.get_most_common_values(read_matches(spark, data_dir), "venue", k)


def top_t20_winners(
    spark: SparkSession, data_dir: str, k: int = SHORT_LEADERBOARD_SIZE
) -> DataFrame:
    """The teams with the most T20 wins."""
    return reports.get_top_winners(read_table(spark, data_dir, "t20_matches"), k)


def odi_pom_frequency(
    spark: SparkSession, data_dir: str, k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """The players most often named player of the match in ODIs."""
    return reports.get_top_award_winners(read_table(spark, data_dir, "odi_matches"), k)


def test_overs_distribution(
    spark: SparkSession, data_dir: str, bins: int = OVERS_BINS
) -> DataFrame:
    """A histogram of the scheduled overs of Tests."""
    return histogram(read_table(spark, data_dir, "test_matches"), "overs", bins)


def test_overs_density(
    spark: SparkSession, data_dir: str, bins: int = OVERS_BINS, points: int = KDE_POINTS
) -> DataFrame:
    """The density curve over the histogram of the scheduled overs of Tests."""
    return kernel_density(
        read_table(spark, data_dir, "test_matches"), "overs", bins, points
    )


def t20_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """One point per T20 match: its match type number and its scheduled overs."""
    return read_table(spark, data_dir, "t20_matches").select(
        "match_type_number", "overs"
    )


def odi_deliveries_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of balls bowled in ODIs, per season."""
    return reports.balls_by_season(
        *_read_deliveries_and_table(spark, data_dir, "odi_matches")
    )


def test_best_economy(
    spark: SparkSession,
    data_dir: str,
    k: int = SHORT_LEADERBOARD_SIZE,
    more_balls_than: int = QUALIFYING_BALLS,
) -> DataFrame:
    """The regular Test bowlers who concede the fewest runs per ball."""
    deliveries, tests = _read_deliveries_and_table(spark, data_dir, "test_matches")
    return reports.most_economical_bowlers(deliveries, tests, k, more_balls_than)


def odi_toss_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each team won the toss in ODIs."""
    return reports.count_toss_wins(read_table(spark, data_dir, "odi_matches"))


def t20_outcome_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """T20 match counts by season and result."""
    return reports.pivot_results_by(
        read_table(spark, data_dir, "t20_matches"), "season"
    )


def top_cities(
    spark: SparkSession, data_dir: str, k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """The cities with the most matches over all formats."""
    return reports.get_most_common_values(read_matches(spark, data_dir), "city", k)


def odi_correlation_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The correlations of match type number, overs and margin among ODIs that have a margin."""
    return reports.compute_attribute_correlations(
        read_table(spark, data_dir, "odi_matches")
    )


# In the order in which they are numbered.
STANDARD_REPORTS = (
    top_odi_batsmen,
    top_t20_bowlers,
    test_team_win_percentage,
    outcome_distribution,
    odi_avg_margin,
    odi_top_batsmen_trend,
    test_wins_by_season,
    t20_toss_vs_outcome,
    odi_margin_distribution,
    top_venues,
    top_t20_winners,
    odi_pom_frequency,
    test_overs_distribution,
    t20_scatter,
    odi_deliveries_trend,
    test_best_economy,
    odi_toss_winner,
    t20_outcome_trends,
    top_cities,
    odi_correlation_heatmap,
)

# The reports that read the balls: the half of the pooled rows and the matches that each needs.
_PREAGGREGATED_REPORTS = {
    top_odi_batsmen: (
        "by_batter",
        "odi_matches",
        partial(reports.top_run_scorers, k=LEADERBOARD_SIZE),
    ),
    top_t20_bowlers: (
        "NOT by_batter",
        "t20_matches",
        partial(reports.top_wicket_takers, k=LEADERBOARD_SIZE),
    ),
    odi_top_batsmen_trend: (
        "by_batter",
        "odi_matches",
        partial(reports.leading_batters_by_season, k=SHORT_LEADERBOARD_SIZE),
    ),
    odi_deliveries_trend: ("by_batter", "odi_matches", reports.balls_by_season),
    test_best_economy: (
        "NOT by_batter",
        "test_matches",
        partial(
            reports.most_economical_bowlers,
            k=SHORT_LEADERBOARD_SIZE,
            more_balls_than=QUALIFYING_BALLS,
        ),
    ),
}


def run_all_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the twenty standard reports side by side, and save each as a table of its own name.

    The five reports about balls share one scan of them. A report that fails does not stop the
    others. Returns ``report_log``, which has each report's number of saved rows or its error.
    """
    out_dir = out_dir or new_scratch_path(spark, "reports")
    by_name = {report.__name__: report for report in STANDARD_REPORTS}

    with temporary_folder(spark, "pooled-balls") as folder:

        @once
        def pooled() -> DataFrame:
            return write_parquet(
                preaggregate_balls(read_table(spark, data_dir, "deliveries")), folder
            )

        def save(name: str) -> int:
            if (report := by_name[name]) in _PREAGGREGATED_REPORTS:
                half, table, analysis = _PREAGGREGATED_REPORTS[report]
                rows = analysis(
                    pooled().filter(half), read_table(spark, data_dir, table)
                )
            else:
                rows = report(spark, data_dir)
            return write_table(rows, out_dir, name).count()

        outcomes = try_map_concurrently(spark, by_name, save)

    lines = (
        {"report": name, "report_number": number, "row_count": rows, "error": error}
        for number, (name, rows, error) in enumerate(outcomes, start=1)
    )
    log = create_status_df(spark, lines, REPORT_LOG_SCHEMA)
    write_table(log, out_dir, "report_log")
    return log


def _read_deliveries_and_table(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "deliveries"), read_table(spark, data_dir, table)
