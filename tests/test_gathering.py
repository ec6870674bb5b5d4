"""Tests that deliveries are shuffled once, by match, into partitions of bounded size."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import input_file_name, spark_partition_id

from scorebook.catalog import JOBS
from scorebook.operators import gathering
from scorebook.sources.tables import read_table
from tests.support import ball, match, to_tuples

# With this threshold, any match with more than 40 balls counts as skewed.
LOW_SKEW_THRESHOLD_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k"
}

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def season_dir(tables):
    """Write 40 short matches and one long match, including duplicate and rescored balls."""
    wicket_fields = {"wicket_kind": "bowled", "wicket_player_out": "Ann"}
    overs_by_match = {"long": 30, **dict.fromkeys(map(str, range(40)), 2)}
    balls = [
        ball(
            match_id,
            innings,
            over,
            number,
            runs=number,
            **(wicket_fields if number == over else {}),
        )
        for match_id, overs in overs_by_match.items()
        for innings in (1, 2)
        for over in range(overs)
        for number in range(1, 7)
    ]
    rescored = [{**row, "runs_total": -1} for row in balls[::11]]
    matches = [
        match(match_id, season="2020", dates=["2020-01-01"])
        for match_id in overs_by_match
    ]
    return tables(deliveries=balls + balls[::7] + rescored, t20_matches=matches)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def shuffle_keys(spark, season_dir, monkeypatch):
    """Return a function that runs a job and lists the partition keys of each shuffle.

    Covers the plans of the job's Parquet writes, checkpoints and returned DataFrame.
    """
    plans, dataframe_cls = [], type(spark.range(0))
    original_write = DataFrameWriter.parquet
    original_checkpoint = dataframe_cls.checkpoint

    def spy_write(writer, *args, **kwargs):
        plans.append(get_executed_plan(writer._df))
        return original_write(writer, *args, **kwargs)

    def spy_checkpoint(df):
        plans.append(get_executed_plan(df))
        return original_checkpoint(df)

    def get_shuffle_keys(job_name):
        plans.append(get_executed_plan(JOBS[job_name](spark, season_dir)))
        exchanges = re.findall(r"Exchange \w+partitioning(.*)", "\n".join(plans))
        return [set(re.findall(r"(\w+)#", exchange)) for exchange in exchanges]

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    monkeypatch.setattr(dataframe_cls, "checkpoint", spy_checkpoint)
    return get_shuffle_keys


@pytest.mark.parametrize(
    ("name", "is_only_shuffle"),
    [
        ("quarantine_deliveries", True),
        ("match_scorecards", True),
        ("partnerships", True),
        ("batter_bowler_matchups", False),
        ("verify_match_results", False),
        ("bowling_careers", False),
        ("fielding_dismissals", False),
        ("approx_innings_quantiles", False),
        ("batting_careers", False),
        ("batter_form", False),
        ("team_run_milestones", False),
        ("innings_progress", True),
        ("venue_scoring", False),
        ("season_leaders", False),
        ("chase_win_probability", False),
    ],
)
def test_balls_are_shuffled_once_by_match_id(shuffle_keys, name, is_only_shuffle):
    shuffles = shuffle_keys(name)
    assert not any("over_number" in keys for keys in shuffles)
    assert shuffles == [{"match_id"}] if is_only_shuffle else {"match_id"} in shuffles


def test_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(gathering, "BALLS_PER_TASK", 1000)
    for row_count in (5000, 20_000):
        balls_df = spark.range(row_count).selectExpr(
            "string(id DIV 10) AS match_id", "id"
        )
        sizes_df = (
            gathering.deduplicate_balls(balls_df).groupBy(spark_partition_id()).count()
        )
        assert max(size for _, size in to_tuples(sizes_df)) < 1500


def test_skewed_match_is_split_across_partitions(spark, configure):
    configure(LOW_SKEW_THRESHOLD_SETTINGS)
    balls_df = spark.range(9000).selectExpr(
        "string(greatest(id, 8990)) AS match_id", "id DIV 2 AS n"
    )
    sizes = to_tuples(
        gathering.deduplicate_balls(balls_df).groupBy(spark_partition_id()).count()
    )
    assert sum(size for _, size in sizes) == balls_df.distinct().count()
    assert max(size for _, size in sizes) < 1500


def test_format_deliveries_writes_files_of_bounded_size(
    spark, tables, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    monkeypatch.setattr(gathering, "BALLS_PER_TASK", 100)
    match_ids = [str(number) for number in range(1000)]
    input_dir = tables(
        deliveries=map(ball, match_ids), odi_matches=map(match, match_ids)
    )
    sizes = to_tuples(
        JOBS["format_deliveries"](spark, input_dir).groupBy(input_file_name()).count()
    )
    assert sum(size for _, size in sizes) == 1000
    assert max(size for _, size in sizes) < 150
