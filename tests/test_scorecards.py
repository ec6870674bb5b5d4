"""Tests that scorecards shuffle deliveries only for innings that may contain duplicates."""

import random

import pytest
from pyspark.sql.functions import lit, spark_partition_id
from scorebook.operators import gathering
from scorebook.plans.dashboard import match_scorecards
from tests.support import assert_same_rows, ball, measure_cost, create_df, to_tuples

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def make_innings(match_id, overs):
    return [
        ball(match_id, 1, over, n, runs=n) for over in range(overs) for n in range(1, 7)
    ]


def test_innings_without_duplicates_are_aggregated_before_shuffle(spark, tables):
    balls = [
        row for match_index in range(20) for row in make_innings(str(match_index), 100)
    ]
    input_dir = tables(deliveries=balls + balls[:5])
    shuffled_rows, _ = measure_cost(spark, lambda: match_scorecards(spark, input_dir))
    assert shuffled_rows < len(balls) / 5


@pytest.mark.parametrize("is_sieve_full", [False, True])
def test_removes_duplicate_balls_across_partitions(spark, monkeypatch, is_sieve_full):
    if is_sieve_full:
        monkeypatch.setattr(gathering, "passes_sieve", lambda *_: lit(True))
    edge_cases = [
        ball(None),
        ball("a", over=None),
        ball("b", number=None),
        ball("c", None, over=-64),
    ]
    base_df = create_df(
        spark,
        "deliveries",
        [*edge_cases, *make_innings("plain", 70), ball("a", over=None, runs=1)],
    )
    balls_df = base_df.coalesce(1).union(create_df(spark, "deliveries", edge_cases))
    assert_same_rows(
        gathering.deduplicate_balls_locally(balls_df), to_tuples(balls_df.distinct())
    )


def test_unclustered_balls_are_repartitioned_by_match(spark):
    rows = [
        row for match_index in range(5) for row in make_innings(str(match_index), 20)
    ]
    unclustered_df = create_df(spark, "deliveries", rows).repartition(3, "over_number")
    partitions_df = gathering.deduplicate_balls_locally(unclustered_df).select(
        "match_id", spark_partition_id()
    )
    assert len(set(to_tuples(partitions_df))) == 5


def test_null_ball_number_sorts_first_within_over(spark, tables):
    balls = [
        ball(over=None, number=None, bowler="Al"),
        ball(over=2, number=-1, bowler="Bo"),
        ball(over=2, number=None, bowler="Cy"),
        ball(over=1, number=6, bowler="Di"),
    ]
    bowling_df = match_scorecards(spark, tables(deliveries=balls)).filter(
        "card = 'bowling'"
    )
    assert to_tuples(bowling_df.orderBy("place"), "player") == [
        ("Di",),
        ("Cy",),
        ("Bo",),
        ("Al",),
    ]
