from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import explode, lit
from scorebook.operators.statistics import correlation_matrix, histogram, kernel_density
from scorebook.plans import reports
from scorebook.plans.adhoc import sql_over_tables
from scorebook.plans.audits import quarantine_deliveries
from tests.support import (
    assert_same_rows,
    ball,
    match,
    run_sql,
    read_stored_rows,
    to_tuples,
)


def values(spark, *numbers):
    return spark.range(1).select(explode(lit(list(numbers))).alias("v"))


@pytest.mark.parametrize(
    ("numbers", "expected"),
    [
        ((0, 5, 10, 10, 20, None), [(0, 5, 1), (5, 10, 1), (10, 15, 2), (15, 20, 1)]),
        ((7, 7), [(6.5, 7, 0), (7, 7.5, 2)]),
        ((-(2**31), 2**31 - 1), [(-(2**31), -0.5, 1), (-0.5, 2**31 - 1, 1)]),
    ],
)
def test_histogram_bin_edges(spark, numbers, expected):
    bins_df = histogram(values(spark, *numbers), "v", len(expected))
    assert to_tuples(bins_df, "lo", "hi", "count") == expected


def test_kernel_density_for_two_values_and_constant_input(spark):
    density_df = kernel_density(values(spark, 0, 2), "v", bins=4, points=3)
    expected = [(0.0, 0.205324), (1.0, 0.232990), (2.0, 0.205324)]
    assert_same_rows(to_tuples(density_df, "x", "density"), expected, tolerance=1e-5)
    assert kernel_density(values(spark, 3, 3), "v", bins=4, points=3).isEmpty()


def test_correlation_matrix_excludes_nulls_pairwise(spark):
    df = spark.sql(
        "FROM VALUES (1, 5, 7), (2, 7, 7), (3, 4, 7), (NULL, 90, 7), (4, NULL, 7) AS t(x, y, c)"
    )
    matrix = {
        a + b: value for a, b, value in to_tuples(correlation_matrix(df, df.columns))
    }
    assert matrix["xy"] == matrix["yx"] == pytest.approx(-0.327327, abs=1e-6)
    assert (matrix["xx"], matrix["xc"], matrix["cc"]) == (1, None, None)


def test_null_batter_counts_toward_top_k_but_yields_no_rows(spark, tables):
    balls = [
        ball(batter=None, runs=9),
        ball(batter="O'Dea", runs=5),
        ball(batter="Bo", runs=1),
    ]
    input_dir = tables(
        odi_matches=[match("1"), match("1", season="2020")], deliveries=balls
    )
    trend_df = reports.odi_top_batsmen_trend(spark, input_dir, k=2)
    assert to_tuples(trend_df) == [(None, "O'Dea", 5), ("2020", "O'Dea", 5)]


def test_economy_report_requires_more_than_fifty_balls(spark, tables):
    balls = (
        [ball(bowler="X")] * 50 + [ball(bowler="Y")] * 50 + [ball(bowler="Y", runs=17)]
    )
    input_dir = tables(test_matches=[match("1")], deliveries=balls)
    assert to_tuples(reports.test_best_economy(spark, input_dir)) == [("Y", 0.3333, 51)]


def test_corrupt_deliveries_table_fails_only_dependent_reports(spark, tables):
    input_dir = tables(odi_matches=[match("1")])
    # Simulate a corrupt Parquet file.
    Path(input_dir, "deliveries.parquet").write_bytes(b"not a Parquet file")
    run_log = to_tuples(
        reports.run_all_reports(spark, input_dir), "report_number", "error"
    )
    assert [report_number for report_number, error in run_log if error] == [
        1,
        2,
        6,
        15,
        16,
    ]


def test_sql_parameters_are_bound_as_literals(spark, tables):
    # Simulate a SQL injection attempt.
    name = "x' OR '1' = '1"
    input_dir = tables(deliveries=[ball(batter=name), ball(batter="x")])
    query = "SELECT batter FROM deliveries WHERE batter = :name"
    assert to_tuples(sql_over_tables(spark, input_dir, query, {"name": name})) == [
        (name,)
    ]
    with pytest.raises(AnalysisException):
        sql_over_tables(spark, input_dir, "SELECT no_such_column FROM odi_matches")


def test_quarantine_splits_distinct_deliveries_into_clean_and_faulty(
    spark, awkward_dir, out_dir
):
    quarantine_deliveries(spark, awkward_dir, out_dir)
    clean_rows, faulty_rows = (
        read_stored_rows(out_dir, f"{kind}_deliveries") for kind in ("clean", "faulty")
    )
    expected = run_sql(awkward_dir, "SELECT DISTINCT * FROM deliveries")
    assert clean_rows and all(row["faults"] for row in faulty_rows)
    assert_same_rows(
        to_tuples(clean_rows + faulty_rows, *expected.column_names), to_tuples(expected)
    )
