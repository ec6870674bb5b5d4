"""Aggregations for charts: leaderboards, shares, crosstabs, histograms and correlations."""

import math
from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    call_function,
    col,
    count_if,
    desc,
    exp,
    explode,
    inline,
    least,
    lit,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from scorebook.functions.numbers import coalesce_zero


def count_by(df: DataFrame, key: Column | str, output_col: str = "count") -> DataFrame:
    """Count the rows for each value of ``key``, including null."""
    return df.groupBy(key).agg(F.count("*").alias(output_col))


def top_k(
    df: DataFrame, measure: str, key: str, k: int, lowest: bool = False
) -> DataFrame:
    """Return the ``k`` rows with the highest or lowest measure, in rank order.

    A null measure sorts below any other. Ties are broken by ascending key, nulls first. Each task
    keeps only its own top ``k`` rows, which avoids a full sort.
    """
    return df.orderBy(asc(measure) if lowest else desc(measure), key).limit(k)


def with_share(df: DataFrame, column: str) -> DataFrame:
    """Add each row's ``share`` of the column's total."""
    return df.withColumn("share", try_divide(column, df.select(F.sum(column)).scalar()))


def crosstab(
    df: DataFrame, group_col: str, pivot_col: str, pivot_values: Mapping[str, str]
) -> DataFrame:
    """Count rows by ``group_col``, with one column per name-to-value entry in ``pivot_values``.

    Nulls are counted as ``unknown`` and all remaining values as ``other``, so the schema does not
    depend on the data and every row is counted.
    """
    value = col(pivot_col)
    return df.groupBy(group_col).agg(
        *(
            count_if(value == pivot_value).alias(name)
            for name, pivot_value in pivot_values.items()
        ),
        count_if(value.isNull()).alias("unknown"),
        count_if(~value.isin(*pivot_values.values())).alias("other"),
    )


def histogram(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Count an integer column in equal-width bins between its minimum and maximum.

    The last bin includes its upper edge, and empty bins are kept. If all values are equal, the
    range extends 0.5 to either side. The result is empty if there are no non-null values.
    """
    # Doubling the values keeps that range, and so every bin edge comparison, in integer arithmetic.
    value_counts = _value_counts(df, column).withColumn(
        "halves", col("value").cast("long") * 2
    )
    padding = (F.min("halves") == F.max("halves")).cast("int")
    value_range = value_counts.agg(
        (F.min("halves") - padding).alias("start"),
        (F.max("halves") - F.min("halves") + 2 * padding).alias("width"),
        F.sum("count").alias("n"),
    ).filter(col("n") > 0)

    offset = (col("halves") - col("start")) * bins
    bin_index = least(call_function("div", offset, col("width")), lit(bins - 1)).cast(
        "int"
    )
    bin_counts = (
        _with_summary(value_counts, value_range)
        .groupBy(bin_index.alias("bin"))
        .sum("count")
    )

    def bin_edge(index: Column) -> Column:
        return (col("start") + index * col("width") / bins) / 2

    return (
        value_range.withColumn("bin", _explode_indices(bins))
        .join(bin_counts, "bin", "left")
        .select(
            "bin",
            bin_edge(col("bin")).alias("lo"),
            bin_edge(col("bin") + 1).alias("hi"),
            coalesce_zero("sum(count)").alias("count"),
        )
        .orderBy("bin")
    )


def kernel_density(df: DataFrame, column: str, bins: int, points: int) -> DataFrame:
    """Compute a Gaussian kernel density estimate with Scott's bandwidth on an evenly spaced grid.

    ``scaled`` is the density scaled to overlay a histogram of ``bins`` bins. The result is empty
    with fewer than two distinct values. The kernel is evaluated per distinct value, not per row.
    """
    value_counts = _value_counts(df, column)
    value = col("value").cast("double")
    count = col("count")
    mean = value_counts.select(F.sum(value * count) / F.sum(count)).scalar()
    squared_deviations = value_counts.withColumn("square", (value - mean) ** 2 * count)
    stddev = sqrt(try_divide(F.sum("square"), F.sum(count) - 1))
    summary = squared_deviations.agg(
        F.sum(count).alias("n"),
        F.min(value).alias("start"),
        (F.max(value) - F.min(value)).alias("width"),
        (stddev * F.sum(count) ** -0.2).alias("bandwidth"),
    )

    n = col("n")
    width = col("width")
    bandwidth = col("bandwidth")
    kernel = exp(-(((col("x") - value) / bandwidth) ** 2) / 2) / math.sqrt(2 * math.pi)
    kernel_sum = F.sum(count * kernel / bandwidth)
    return (
        _with_summary(value_counts, summary)
        .filter(width > 0)
        .withColumn("i", _explode_indices(points))
        .withColumn("x", col("start") + col("i") * width / (points - 1))
        .groupBy("i", "x", "n", "width")
        .agg(
            (kernel_sum / n).alias("density"),
            (kernel_sum * width / bins).alias("scaled"),
        )
        .drop("n", "width")
        .orderBy("i")
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for every ordered pair of columns, in one pass.

    Each pair uses the rows in which both are non-null, and is null if either is constant there.
    """
    cells = [
        struct(
            lit(a).alias("col_a"),
            lit(b).alias("col_b"),
            _pearson(col(min(a, b)), col(max(a, b))).alias("corr"),
        )
        for a, b in product(columns, repeat=2)
    ]
    return df.agg(array(*cells).alias("cells")).select(inline("cells"))


def _pearson(x: Column, y: Column) -> Column:
    def is_non_constant(value: Column) -> Column:
        # Compare min and max: merging partial variances can give a constant column a tiny
        # non-zero variance.
        paired_value = when(x.isNotNull() & y.isNotNull(), value)
        return F.min(paired_value) < F.max(paired_value)

    denominator = sqrt(regr_sxx(y, x) * regr_syy(y, x))
    return when(
        is_non_constant(x) & is_non_constant(y), try_divide(regr_sxy(y, x), denominator)
    )


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return count_by(df.filter(col(column).isNotNull()), col(column).alias("value"))


def _with_summary(df: DataFrame, summary: DataFrame) -> DataFrame:
    """Add the columns of a one-row summary, using a scalar subquery."""
    with_struct = df.withColumn("summary", summary.select(struct("*")).scalar())
    return with_struct.select(*df.columns, "summary.*")


def _explode_indices(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))
