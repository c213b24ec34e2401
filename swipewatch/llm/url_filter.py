"""URL filtering with allow/block rules, falling back to logistic regression on character n-grams.

All scoring uses column expressions. The fixed-size weight vector is a literal in the query plan, so classifying
a crawl takes a single scan of its URLs with no join or shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    exp,
    explode,
    from_json,
    greatest,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    size,
    sqrt,
    struct,
    transform,
    translate,
    when,
)

from swipewatch.functions.draws import SEED, random_long
from swipewatch.sources.scratch import materialize, scratch_scope

ALLOW, BLOCK = "allow", "block"
NGRAM_SIZES = (3, 4, 5)
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with one weight per hash bucket, followed by the intercept."""

    weights: tuple[float, ...]

    def block_probability(self, host: Column, path: Column) -> Column:
        """Return the probability that a URL should be blocked."""
        return _predict_probability(
            hashed_ngrams(host, path, len(self.weights) - 1), self.weights
        )


def extract_host(url: Column | str) -> Column:
    """Extract the host between the first ``://`` and ``/``, ``?`` or ``#``, lower-casing A-Z. Empty if absent."""
    host = regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1)
    return translate(host, ascii_uppercase, ascii_lowercase)


def extract_path(url: Column | str) -> Column:
    """Extract the path between the host and ``?`` or ``#``. Empty if the URL is null or has no ``://``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def longest_matching_rule(
    host: Column, path: Column, rules: Mapping[str, str]
) -> Column:
    """Return a struct of the longest matching ``rule`` and its ``verdict``, or null if no rule matches.

    ``rules`` maps a host and path prefix such as ``example.net/en/`` to ``allow`` or ``block``. A rule matches paths
    with that prefix on its host and all subdomains. Ties in length go to the rule that sorts first.
    """
    matches = []
    for rule in sorted(rules, key=lambda rule: (-len(rule), rule)):
        if rules[rule] not in (ALLOW, BLOCK):
            raise ValueError(
                f"the rule {rule!r} must allow or block, not {rules[rule]!r}"
            )
        domain, slash, path_prefix = rule.partition("/")
        is_match = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(
            slash + path_prefix
        )
        matches.append(
            when(
                is_match,
                struct(lit(rule).alias("rule"), lit(rules[rule]).alias("verdict")),
            )
        )
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def hashed_ngrams(host: Column, path: Column, n_buckets: int) -> Column:
    """Return the hash bucket of every character n-gram in the host and path, each wrapped in boundary markers."""

    def hash_part(part: Column, tag: str) -> Column:
        # A lookahead finds overlapping n-grams in one pass, whereas substring() would rescan the text for each.
        padded = concat(lit("^"), part, lit("$"))
        ngrams = concat(
            *(
                regexp_extract_all(padded, lit(f"(?s)(?=(.{{{n}}}))."), 1)
                for n in NGRAM_SIZES
            )
        )
        return transform(
            ngrams, lambda ngram: pmod(F.hash(lit(tag), ngram), lit(n_buckets))
        )

    return concat(hash_part(host, "host"), hash_part(path, "path"))


def fit_url_model(
    labelled: DataFrame,
    max_rows: int = 4_000,
    n_buckets: int = 8_192,
    n_steps: int = 20,
    penalty: float = 0.1,
    seed: int = SEED,
) -> UrlModel:
    """Fit a model on at most ``max_rows`` URLs from a small table of ``url`` and the boolean ``blocked``.

    Rows with nulls are ignored. URLs are deduplicated, and count as blocked if any duplicate is. With no training
    data, the model predicts 0.5 for every URL. ``penalty`` is the L2 penalty on the summed log loss.

    Each of the ``n_steps`` of accelerated gradient descent runs one aggregation. A bucket's step size is the inverse
    of a bound on the loss curvature along that coordinate, so there is no learning rate to tune.
    """
    urls = (
        labelled.select("url", "blocked")
        .dropna()
        .groupBy("url")
        .agg(F.max("blocked").alias("blocked"))
    )
    sampled_urls = urls.orderBy(random_long(seed, "url sample", "url"), "url").limit(
        max_rows
    )
    buckets = hashed_ngrams(extract_host("url"), extract_path("url"), n_buckets)
    weights = lookahead = [0.0] * (n_buckets + 1)
    with scratch_scope(labelled.sparkSession):
        # The sample is bounded, so use one partition to avoid a shuffle and keep floating-point sums deterministic.
        sample = materialize(
            sampled_urls.select(buckets.alias("buckets"), col("blocked").cast("double"))
        ).coalesce(1)
        for step in range(n_steps):
            prev_weights, weights = weights, list(lookahead)
            for bucket, gradient, curvature in _compute_gradients(
                sample, lookahead
            ).collect():
                weights[bucket] -= (gradient + penalty * lookahead[bucket]) / (
                    curvature + penalty
                )
            lookahead = [
                curr + step / (step + 3) * (curr - prev)
                for curr, prev in zip(weights, prev_weights)
            ]
    return UrlModel(tuple(weights))


def evaluate_on_unseen_hosts(
    labelled: DataFrame, n_folds: int = 4, seed: int = SEED
) -> DataFrame:
    """Return one row of ``n_hosts``, ``n_urls``, ``accuracy`` and ``majority_share`` for a held-out fold of hosts.

    The model is fitted on the remaining hosts of ``labelled`` (url, blocked), cleaned as in :func:`fit_url_model`.
    URLs on the same host share most of their n-grams, so only unseen hosts show whether the model beats the
    majority-class baseline. ``accuracy`` and ``majority_share`` are null if the fold is empty.
    """
    urls = (
        labelled.select("url", "blocked")
        .dropna()
        .groupBy("url")
        .agg(F.max("blocked").alias("blocked"))
    )
    urls = urls.withColumn("host", extract_host("url"))
    is_held_out = pmod(random_long(seed, "held-out host", "host"), lit(n_folds)) == 0
    model = fit_url_model(urls.where(~is_held_out), seed=seed)
    is_correct = (
        model.block_probability(col("host"), extract_path("url")) > 0.5
    ) == col("blocked")
    blocked_rate = avg(col("blocked").cast("int"))
    return urls.where(is_held_out).agg(
        count_distinct("host").alias("n_hosts"),
        count("*").alias("n_urls"),
        avg(is_correct.cast("int")).alias("accuracy"),
        greatest(blocked_rate, 1 - blocked_rate).alias("majority_share"),
    )


def classify_urls(
    pages: DataFrame, rules: Mapping[str, str], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Return the host, path, rule, verdict and block_probability for each row of ``pages`` (page_id, url).

    The verdict comes from :func:`longest_matching_rule`. If no rule matches, it is ``block`` when the probability
    exceeds ``threshold``. Null and malformed URLs get an empty host and path, and are scored by the intercept alone.
    URLs are not truncated, and duplicate rows are preserved.
    """
    host, path = col("host"), col("path")
    parsed = pages.select(
        "page_id", extract_host("url").alias("host"), extract_path("url").alias("path")
    )
    scored = parsed.withColumns(
        {
            "fit": longest_matching_rule(host, path, rules),
            "block_probability": model.block_probability(host, path),
        }
    )
    verdict = coalesce(
        "fit.verdict",
        when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW),
    )
    return scored.select(
        *parsed.columns, "fit.rule", verdict.alias("verdict"), "block_probability"
    )


def _predict_probability(buckets: Column, weights: Sequence[float]) -> Column:
    """Return the block probability, scaling a URL's n n-grams by 1 / sqrt(n) to avoid overconfidence on long URLs."""
    weight_array = from_json(lit(json.dumps(weights)), "array<double>")
    margin = aggregate(
        buckets,
        struct(lit(0.0).alias("total"), lit(0).alias("n")),
        lambda acc, bucket: struct(
            (acc.total + weight_array[bucket]).alias("total"), (acc.n + 1).alias("n")
        ),
        lambda acc: acc.total / sqrt(greatest(acc.n, lit(1))) + weights[-1],
    )
    return 1 / (1 + exp(-margin))


def _compute_gradients(sample: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Compute the log loss gradient and a curvature bound for each active bucket and the intercept."""
    intercept_index = len(weights) - 1
    sqrt_n = sqrt(size("buckets")).alias("root")
    errors = sample.select(
        "buckets",
        (_predict_probability(col("buckets"), weights) - col("blocked")).alias("error"),
    )
    entries = errors.select(
        "error",
        sqrt_n,
        explode(array_append("buckets", intercept_index)).alias("bucket"),
    )
    value = when(col("bucket") == intercept_index, 1.0).otherwise(1 / col("root"))
    return entries.groupBy("bucket").agg(
        F.sum(col("error") * value), F.sum(value * (col("root") + 1) / 4)
    )
