"""Measure how document filters overlap, and what each removes under every filter order.

The texts are scanned once to give each document a bitmask of the filters it fails. Later stages
need only the document counts per corpus part and mask: at most 32 groups per part for five
filters. Each group is evaluated under every order to produce one array of step counts (600 entries
for five filters), and the arrays of each part are summed element-wise. All of it runs in Spark SQL.
"""

import json
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    from_json,
    get,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sha2,
    size,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from scorebook.llm.texts import sanitize_text
from scorebook.operators.joins import join_lookup
from scorebook.sources.storage import staged

# Every task receives all permutations of the filters, and six filters already have 720.
MAX_FILTERS = 6

COUNT_COLUMNS = (
    "kept",
    "removed",
    "redundant",
    "unique_fails",
    "good_lost",
    "toxic_lost",
)


def build_text_filters() -> dict[str, Column]:
    """Return the failure conditions of four common filters on the whole ``text`` column.

    A: fewer than 100 words. B: less than 80% distinct words. C: more than 10% of characters are
    uppercase A to Z. D: contains any of ``#$%&*|``. Null text is treated as empty.
    """
    text = sanitize_text("text")
    words = regexp_extract_all(text, lit(r"[^\x20\x09-\x0D]+"), 0)
    n_words, n_distinct = (
        size(arr).cast("long") for arr in (words, array_distinct(words))
    )
    n_uppercase = regexp_count(text, lit("[A-Z]")).cast("long")
    return {
        "A": n_words < 100,
        "B": 100 * n_distinct < 80 * n_words,
        "C": 100 * n_uppercase > 10 * length(text).cast("long"),
        "D": text.rlike("[#$%&*|]"),
    }


def audit_filters(
    documents: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, Column],
    copy_filter: str | None = None,
    part: Column | str = "lang",
    separator: str = "",
) -> DataFrame:
    """Return one row of counts per ``part``, ``filter_order`` and ``step``, including zero counts.

    ``filters`` maps each name to its failure condition; a null condition passes. ``copy_filter``
    names an optional deduplication filter, which fails a document if the same text appears with a
    lower ``doc_id`` anywhere in the table.

    Each row counts the documents that are ``kept`` after the step, are ``removed`` by it, fail its
    filter but were already removed (``redundant``), and fail only its filter (``unique_fails``).
    ``good_lost`` and ``toxic_lost`` count the removed documents whose ``labels`` have ``quality``
    or ``toxic`` equal to 1. ``shapley`` is the filter's removals summed over all orders.

    A null text or part is treated as empty. Every row is counted, including repeated rows, but rows
    with the same id are not duplicates of each other, and a row with a null id is never a duplicate
    and has no label. If an id has several labels, any 1 counts. Other columns are ignored, and
    empty input returns no rows.
    """
    names = [*filters, *([copy_filter] if copy_filter else [])]
    if not 1 <= len(set(names)) == len(names) <= MAX_FILTERS:
        raise ValueError(
            f"An audit takes 1 to {MAX_FILTERS} filters with different names"
        )
    bits = (
        _mask_bit(index, condition) for index, condition in enumerate(filters.values())
    )
    masks_df = documents.select(
        "doc_id",
        sanitize_text(part).alias("part"),
        reduce(Column.bitwiseOR, bits, lit(0)).alias("mask"),
        unhex(sha2(sanitize_text("text"), 256)).alias("digest"),
    )
    if copy_filter:
        masks_df = _flag_duplicates(staged(masks_df, "filter-masks"), len(filters))
    return evaluate_filter_orders(_count_by_mask(masks_df, labels), names, separator)


def evaluate_filter_orders(
    mask_counts: DataFrame, names: Sequence[str], separator: str = ""
) -> DataFrame:
    """Build the audit from ``documents``, ``good`` and ``toxic`` counts by ``part`` and ``mask``.

    Bit ``i`` of a mask is set if the documents fail the filter ``names[i]``.
    """
    indices = range(len(names))
    # Embed the permutations as a plan literal, which Spark broadcasts to the executors once.
    orders = from_json(
        lit(json.dumps(list(permutations(indices)))), "array<array<int>>"
    )
    steps = flatten(transform(orders, _compute_step_counts))
    arrays = col("arrays")
    step_totals = aggregate(
        F.slice(arrays, 2, size(arrays)), arrays[0], _add_elementwise
    )

    def sum_removed(index: Column) -> Column:
        filter_steps = F.filter("steps", lambda step: step["filter"] == index)
        return aggregate(
            filter_steps, lit(0).cast("long"), lambda acc, x: acc + x["removed"]
        )

    def get_filter_name(index: Column) -> Column:
        return get(lit(list(names)), index)

    order = get(orders, (col("index") / len(names)).cast("int"))
    return (
        mask_counts.groupBy("part")
        .agg(collect_list(steps).alias("arrays"))
        .select("part", step_totals.alias("steps"))
        .withColumn("shapley", transform(lit(list(indices)), sum_removed))
        .select("part", "shapley", posexplode("steps").alias("index", "counts"))
        .select(
            "part",
            array_join(transform(order, get_filter_name), separator).alias(
                "filter_order"
            ),
            (col("index") % len(names) + 1).alias("step"),
            *(col("counts")[name].alias(name) for name in COUNT_COLUMNS),
            get("shapley", col("counts.filter")).alias("shapley"),
            get_filter_name(col("counts.filter")).alias("filter_name"),
        )
    )


def _mask_bit(bit_index: int, is_set: Column) -> Column:
    return coalesce(is_set.cast("int"), lit(0)) * (1 << bit_index)


def _flag_duplicates(masks_df: DataFrame, bit_index: int) -> DataFrame:
    """Set the mask bit for rows whose text also appears with a lower ``doc_id``.

    The join key includes the id as well as the digest, so heavily duplicated texts cause no skew.
    """
    min_ids = masks_df.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), lit(1).alias("first")
    )
    is_duplicate = col("first").isNull() & col("doc_id").isNotNull()
    joined = join_lookup(masks_df, min_ids, ["doc_id", "digest"])
    return joined.withColumn(
        "mask", col("mask").bitwiseOR(_mask_bit(bit_index, is_duplicate))
    )


def _count_by_mask(masks_df: DataFrame, labels: DataFrame) -> DataFrame:
    is_good = col("quality") == 1
    is_toxic = col("toxic") == 1
    doc_labels = (
        labels.filter(col("doc_id").isNotNull() & (is_good | is_toxic))
        .groupBy("doc_id")
        .agg(bool_or(is_good).alias("good"), bool_or(is_toxic).alias("toxic"))
    )
    counts = (count_if(name).alias(name) for name in ("good", "toxic"))
    labeled_df = join_lookup(
        masks_df.select("doc_id", "part", "mask"), doc_labels, ["doc_id"]
    )
    return labeled_df.groupBy("part", "mask").agg(
        count("*").alias("documents"), *counts
    )


def _compute_step_counts(order: Column) -> Column:
    """Compute the counts of one (part, mask) group at each step of a filter order."""

    def count_when(condition: Column, count_col: str = "documents") -> Column:
        return when(condition, col(count_col)).otherwise(0)

    def apply_filter(state: Column, filter_index: Column) -> Column:
        bit = call_function("shiftleft", lit(1), filter_index)
        is_kept = state["alive"]
        fails = col("mask").bitwiseAND(bit) != 0
        step = struct(
            filter_index.alias("filter"),
            count_when(is_kept & ~fails).alias("kept"),
            count_when(is_kept & fails).alias("removed"),
            count_when(~is_kept & fails).alias("redundant"),
            count_when(col("mask") == bit).alias("unique_fails"),
            count_when(is_kept & fails, "good").alias("good_lost"),
            count_when(is_kept & fails, "toxic").alias("toxic_lost"),
        )
        return build_state(is_kept & ~fails, array_append(state["steps"], step))

    def build_state(is_kept: Column, steps: Column) -> Column:
        return struct(is_kept.alias("alive"), steps.alias("steps"))

    fields = ", ".join(["filter: int", *(f"{name}: long" for name in COUNT_COLUMNS)])
    initial_state = build_state(lit(True), array().cast(f"array<struct<{fields}>>"))
    return aggregate(order, initial_state, apply_filter, lambda state: state["steps"])


def _add_elementwise(left: Column, right: Column) -> Column:
    def add_counts(left_step: Column, right_step: Column) -> Column:
        sums = (
            (left_step[name] + right_step[name]).alias(name) for name in COUNT_COLUMNS
        )
        return struct(left_step["filter"].alias("filter"), *sums)

    return zip_with(left, right, add_counts)
