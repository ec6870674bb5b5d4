"""Allow or block URLs using explicit rules, falling back to a character n-gram classifier.

The model is a logistic regression on hashed character n-grams of host and path. Training and
inference both use native DataFrame expressions, and inference needs neither a shuffle nor a join.
"""

import json
import logging
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    exp,
    explode,
    from_json,
    get,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    size,
    struct,
    transform,
    translate,
    when,
)

from scorebook.sources.storage import cached

log = logging.getLogger(__name__)

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_MOMENTUM = 0.9

# Added to each weight's curvature, so that the weights of rare n-grams update slowly.
_DAMPING = 40


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule as it is reported, such as ``example.com/en/``."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Check whether the rule matches this host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """One weight per hash bucket, plus a bias. An untrained model allows every URL."""

    weights: tuple[float, ...] = (0.0,) * (1 << 15)
    bias: float = 0.0
    gram_lengths: tuple[int, ...] = (3, 4, 5)

    def buckets(self, host: Column, path: Column) -> Column:
        """Return the distinct hash buckets of the host and path n-grams, hashed separately."""

        def hash_ngrams(namespace: str, text: Column, length: int) -> Column:
            padded = concat(lit("."), text, lit("."))
            ngrams = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{length}}}))."))
            return transform(
                ngrams, lambda ngram: pmod(F.hash(lit(namespace), ngram), num_buckets)
            )

        num_buckets = lit(len(self.weights))
        # Normalize separators so that a word yields the same n-grams whichever ones surround it.
        parts = {"host": host, "path": lower(path)}
        parts = {name: translate(text, "-_/", "...") for name, text in parts.items()}
        bucket_arrays = [
            hash_ngrams(*part, length)
            for part in parts.items()
            for length in self.gram_lengths
        ]
        return array_distinct(concat(*bucket_arrays))

    def block_chance(self, buckets: Column) -> Column:
        """Return the probability that a URL with these buckets should be blocked."""
        # Spark constant-folds this into one array, which is much faster than a literal per weight.
        weights = from_json(lit(json.dumps(self.weights)), "array<double>")
        logit = aggregate(
            buckets, lit(self.bias), lambda acc, bucket: acc + get(weights, bucket)
        )
        return 1 / (1 + exp(-logit))


def parse_rules(text: str) -> list[UrlRule]:
    """Rules from lines like ``block example.com/en/``. Blank lines and ``#`` lines are skipped."""
    rules = []
    for line in map(str.strip, text.splitlines()):
        if match := re.fullmatch(rf"({ALLOW}|{BLOCK})\s+([^\s/]+)(/\S*)?", line):
            rules.append(UrlRule(match[1], match[2].lower(), match[3] or "/"))
        elif line and not line.startswith("#"):
            raise ValueError(f"Not a rule: {line}")
    return rules


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, between the first ``://`` and ``/``, ``?`` or ``#``."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, group)


def fit_url_model(
    labelled_urls: DataFrame,
    initial_model: UrlModel = UrlModel(),
    steps: int = 100,
    ridge: float = 0.05,
    tolerance: float = 1e-4,
) -> UrlModel:
    """Fit a model on ``url`` and ``blocked`` by preconditioned gradient descent with momentum.

    Training stops when the next step is expected to reduce the mean log loss by at most
    ``tolerance``. If it has not converged in ``steps``, it logs a warning and returns the last model.

    Each step runs one aggregation, which returns at most one row per bucket. Other columns and
    unlabelled rows are ignored, and rows are not deduplicated. Empty input returns ``initial_model``.
    """
    url = col("url")
    num_buckets = len(initial_model.weights)
    examples = labelled_urls.filter(col("blocked").isNotNull()).select(
        initial_model.buckets(url_host(url), url_path(url)).alias("buckets"),
        col("blocked").cast("double").alias("label"),
    )
    model = initial_model
    params = [*initial_model.weights, initial_model.bias]
    velocity = [0.0] * (num_buckets + 1)
    with cached(examples):
        min_improvement = tolerance * examples.count()
        for iteration in range(steps):
            expected_improvement = 0.0
            for bucket, gradient, curvature in _compute_gradients(
                examples, model
            ).collect():
                regularized_gradient = gradient - ridge * params[bucket]
                step = 2 * regularized_gradient / (curvature + _DAMPING)
                expected_improvement += regularized_gradient * step
                velocity[bucket] = _MOMENTUM * velocity[bucket] + step
                params[bucket] += velocity[bucket]
            log.debug(
                "Step %d promises to lower the log loss by %g",
                iteration + 1,
                expected_improvement,
            )
            if expected_improvement <= min_improvement:
                return model
            # The weights are embedded in every query plan, so round them to keep plans small.
            *weights, bias = (round(value, 4) for value in params)
            model = replace(initial_model, weights=tuple(weights), bias=bias)
    log.warning("The URL model has not converged in %d steps", steps)
    return model


def _compute_gradients(examples: DataFrame, model: UrlModel) -> DataFrame:
    """Compute the log-likelihood gradient and a curvature bound for each weight.

    The bound counts a row once for each of its buckets, so all weights can be updated at once.
    The bias is treated as an extra bucket present in every row.
    """
    scored = examples.withColumn("chance", model.block_chance(col("buckets")))
    probability = col("chance")
    buckets = array_append("buckets", len(model.weights))
    contributions = scored.select(
        (col("label") - probability).alias("slope"),
        (probability * (1 - probability) * size(buckets)).alias("curvature"),
        buckets.alias("buckets"),
    )
    by_bucket = contributions.select(
        explode("buckets").alias("bucket"), "slope", "curvature"
    )
    return by_bucket.groupBy("bucket").agg(F.sum("slope"), F.sum("curvature"))


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Add the ``host``, ``path``, ``rule``, ``block_chance`` and ``verdict`` of each ``url``.

    The longest matching rule applies, with ties broken by rule order. If none matches, ``rule`` is
    null and the URL is blocked if ``block_chance`` exceeds ``threshold``. A null URL, or one without
    ``://``, has an empty host and path. Rows are classified independently, and existing columns with
    any of the five output names are overwritten.
    """
    host, path = col("host"), col("path")
    ranked_rules = sorted(rules, key=lambda rule: -len(rule.name))

    def get_best_rule_field(field: str, default: Column) -> Column:
        values = (
            when(rule.fits(host, path), getattr(rule, field)) for rule in ranked_rules
        )
        return coalesce(*values, default)

    model_verdict = when(col("block_chance") > threshold, BLOCK).otherwise(ALLOW)
    return (
        pages.withColumns({"host": url_host(col("url")), "path": url_path(col("url"))})
        .withColumn("rule", get_best_rule_field("name", lit(None).cast("string")))
        .withColumn("block_chance", model.block_chance(model.buckets(host, path)))
        .withColumn("verdict", get_best_rule_field("verdict", model_verdict))
    )


def drop_blocked(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel
) -> DataFrame:
    """Return the rows that :func:`classify_urls` allows, preserving the input columns."""
    nested_pages = pages.select("url", struct("*").alias("page"))
    return (
        classify_urls(nested_pages, rules, model)
        .filter(col("verdict") == ALLOW)
        .select("page.*")
    )
