"""Tests for URL filtering. All URLs and their labels are synthetic."""

import random
import re

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from scorebook.llm.url_filter import (
    UrlModel,
    UrlRule,
    drop_blocked,
    fit_url_model,
    classify_urls,
)
from tests.llm.support import generate_prose, table, with_conflicting_columns
from tests.support import to_tuples

RULES = [
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
]
BLOCK_ALL_MODEL = UrlModel(weights=(0.0,), bias=3.0)


def create_pages_df(spark, urls):
    return table(spark, "pages", enumerate(urls))


def create_labelled_df(spark, rows):
    return table(spark, "pages", [(label, url) for url, label in rows]).selectExpr(
        "url", "page_id = 1 AS blocked", "0 AS label", "0 AS buckets"
    )


def test_longest_matching_rule_takes_precedence_with_model_as_fallback(spark):
    cases = [
        (
            "http://A.Example.COM/en/X?/es/#f",
            "a.example.com",
            "/en/X",
            "example.com/en/",
            "block",
        ),
        (
            "x://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/1", "notexample.com", "/en/1", "com/", "allow"),
        ("http://example.com/EN/1", "example.com", "/EN/1", "com/", "allow"),
        ("x://net/es/\nb://c", "net", "/es/\nb://c", "net/es/", "block"),
        ("http://É.com?/en/", "É.com", "", None, "block"),
        ("http://a.com:80/", "a.com:80", "/", None, "block"),
        (f"http://a.com/{'é' * 20_000}", "a.com", f"/{'é' * 20_000}", "com/", "allow"),
        *((url, "", "", None, "block") for url in (None, None, "", "example.com/en/")),
    ]
    pages_df = with_conflicting_columns(
        create_pages_df(spark, [case[0] for case in cases]), "host", "rule", "verdict"
    )
    classified_df = classify_urls(pages_df, RULES, BLOCK_ALL_MODEL)
    assert to_tuples(classified_df, "url", "host", "path", "rule", "verdict") == cases
    allowed_rows = [
        row for row, case in zip(to_tuples(pages_df), cases) if case[-1] == "allow"
    ]
    assert to_tuples(drop_blocked(pages_df, RULES, BLOCK_ALL_MODEL)) == allowed_rows


def test_model_generalizes_blocked_keywords_to_unseen_hosts(spark):
    rng = random.Random(1)
    words = [word for word in generate_prose(1, 3000).split() if len(word) > 5]

    def make_example(index):
        topic = rng.choice(
            ["casino", "pills", "bets"] if index % 2 else ["news", "garden", "wiki"]
        )
        a, b, c = rng.sample(
            [topic, *(word.strip(".,") for word in rng.sample(words, 2))], 3
        )
        return f"https://{a}-{b}.example.org/{c}/{index // 2}", index % 2

    examples = [make_example(index) for index in range(1000)]
    model = fit_url_model(
        create_labelled_df(spark, [*examples[:800], (None, 1), ("http://x/", None)])
    )
    classified_df = classify_urls(
        create_labelled_df(spark, examples[800:]).repartition(2), [], model
    )
    assert classified_df.filter("blocked = (verdict = 'block')").count() >= 190
    assert "Python" not in classified_df._jdf.queryExecution().executedPlan().toString()


def test_buckets_match_hashed_reference_ngrams(spark):
    host = "a-b.example.org"
    path = "/É_x/😀/Docs/docs"
    model = UrlModel()
    ngrams = {
        (part, normalized[start : start + length])
        for part, text in (("host", host), ("path", path.lower()))
        for normalized in [f".{re.sub('[-_/]', '.', text)}."]
        for length in (3, 4, 5)
        for start in range(len(normalized) - length + 1)
    }
    hashes_df = spark.createDataFrame(list(ngrams), "part string, gram string").select(
        F.hash("*")
    )
    ((actual,),) = to_tuples(spark.range(1).select(model.buckets(lit(host), lit(path))))
    assert sorted(actual) == sorted(
        {value % len(model.weights) for (value,) in to_tuples(hashes_df)}
    )


def test_fit_matches_dense_logistic_regression_loss(spark):
    rng = random.Random(2)
    num_buckets = 16
    ridge = 0.05
    topics = rng.choices(["bets", "pills", "news", "wiki", "shop"], k=300)
    rows = [
        (f"http://{t}/", int(rng.random() < (0.8 if "s" == t[-1] else 0.3)))
        for t in topics
    ]
    examples_df = create_labelled_df(spark, rows)
    model = fit_url_model(
        examples_df, UrlModel((0.0,) * num_buckets), steps=40, ridge=ridge
    )
    classified_df = classify_urls(examples_df, [], model)
    features_df = classified_df.select(
        model.buckets(classified_df.host, classified_df.path), "blocked"
    )
    buckets, labels = zip(*to_tuples(features_df))
    design_matrix = np.array(
        [
            [i in row_buckets for i in range(num_buckets)] + [True]
            for row_buckets in buckets
        ],
        float,
    )

    def compute_loss(weights):
        logits = design_matrix @ weights
        return (
            np.sum(np.logaddexp(0, logits) - labels * logits)
            + ridge * weights @ weights / 2
        )

    optimum = np.zeros(num_buckets + 1)
    for _ in range(20):
        probabilities = 1 / (1 + np.exp(-design_matrix @ optimum))
        hessian = design_matrix.T * (
            probabilities * (1 - probabilities)
        ) @ design_matrix + ridge * np.eye(num_buckets + 1)
        optimum += np.linalg.solve(
            hessian, design_matrix.T @ (labels - probabilities) - ridge * optimum
        )
    assert (
        compute_loss(optimum)
        <= compute_loss(np.array([*model.weights, model.bias]))
        < 1.01 * compute_loss(optimum)
    )


def test_fit_stops_on_convergence_and_warns_otherwise(spark, caplog):
    rows = [("http://bets/", 1), ("http://news/", 0)] * 40 + [("http://bets/", 0)] * 10
    examples_df = create_labelled_df(spark, rows)
    initial_model = UrlModel((0.0,) * 16)
    converged_model = fit_url_model(examples_df, initial_model, tolerance=1e-3)
    assert (
        converged_model != initial_model
        and fit_url_model(examples_df, converged_model, tolerance=1e-3)
        == converged_model
    )
    assert "not converged" not in caplog.text
    assert fit_url_model(examples_df, initial_model, steps=1) != converged_model
    assert "not converged" in caplog.text


def test_handles_empty_tables(spark):
    model = fit_url_model(create_labelled_df(spark, []), steps=1)
    assert to_tuples(
        classify_urls(create_pages_df(spark, ["http://a.org/"]), [], model), "verdict"
    ) == [("allow",)]
    assert classify_urls(create_pages_df(spark, []), RULES, model).isEmpty()
