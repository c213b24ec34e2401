"""Test URL rules against known cases and evaluate the classifier on unseen hosts. All URLs are synthetic."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from swipewatch.llm import jobs
from swipewatch.llm.url_filter import UrlModel, evaluate_on_unseen_hosts, classify_urls
from swipewatch.sources.tables import create_local_table
from tests.llm.samples import prose, table, to_sorted_tuples, write_corpus

CASES = {
    "https://WWW.Example.NET/en/a?x=/de/": (
        "www.example.net",
        "/en/a",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/#top": ("example.net", "/EN/", "net/", "block"),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
    "http://net/": ("net", "/", "net/", "block"),
    "http://a.example.com/de/\nx": (
        "a.example.com",
        "/de/\nx",
        "example.com/de/",
        "block",
    ),
    "://É.org/fr/http://b.net/": ("É.org", "/fr/http://b.net/", "org/fr/", "allow"),
    "http://example.net?/en/": ("example.net", "", None),
    "http://example.net:80/en/": ("example.net:80", "/en/", None),
    "http://planet/": ("planet", "/", None),
    "http://example.com/de": ("example.com", "/de", None),
    "http://long.com/" + "é" * 200_000: ("long.com", "/" + "é" * 200_000, None),
    "example.net/en/": ("", "", None),
    "": ("", "", None),
    None: ("", "", None),
}


def test_parses_urls_and_applies_rules(spark, tmp_path):
    pages = [(n, url, None) for n, url in enumerate(CASES)] * 2
    result_df = jobs.filter_urls(spark, write_corpus(tmp_path, pages=pages))
    actual = to_sorted_tuples(result_df)
    assert actual[::2] == actual[1::2]
    for (_, *row, probability), expected in zip(
        actual[::2], CASES.values(), strict=True
    ):
        assert tuple(row) == (*expected, "block" if probability > 0.5 else "allow")[:4]
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange", "html"))


def test_model_learns_host_and_path_features(spark, tmp_path):
    def make_url(n):
        name = prose("ka", 2, n).replace(" ", "")
        return (
            f"http://{name}"
            + ["-casino.info/a", f".info/pills/{n}", f".info/casino/{n}"][n % 3]
        )

    labelled = pa.table(
        {
            "url": [*map(make_url, range(150)), None],
            "blocked": [n % 3 < 2 for n in range(151)],
        }
    )
    pq.write_table(labelled, tmp_path / "labelled.parquet")
    data_dir = write_corpus(
        tmp_path, pages=[(n, make_url(n), "") for n in range(150, 300)]
    )
    predictions = jobs.filter_urls(
        spark, data_dir, {}, str(tmp_path / "labelled.parquet")
    ).collect()
    assert (
        sum((row.verdict == "block") == (row.page_id % 3 < 2) for row in predictions)
        >= 147
    )


@pytest.mark.parametrize(
    ("path_tells", "least", "most"), [(True, 0.98, 1.0), (False, 0.25, 0.7)]
)
def test_host_holdout_distinguishes_generalization_from_memorization(
    spark, path_tells, least, most
):
    def make_url(host, page):
        name = prose("ka", 3, host).replace(" ", "")
        topic = "pills" if path_tells and host % 2 else "news"
        return f"http://{name}.info/{topic}/{page}"

    rows = [
        (make_url(host, page), host % 2 == 1)
        for host in range(200)
        for page in range(3)
    ]
    metrics_df = evaluate_on_unseen_hosts(
        create_local_table(
            spark, [*rows, *rows, (None, True)], "url string, blocked boolean"
        )
    )
    n_hosts, n_urls, accuracy, majority_share = metrics_df.first()
    assert 30 < n_hosts < 70 and n_urls == 3 * n_hosts and 0.5 <= majority_share < 0.7
    assert least <= accuracy <= most


def test_job_matches_dense_logistic_regression(spark, tmp_path):
    url_parts = [
        (f"{prose('ka', 1, n)}.{('net', 'org', 'info')[n % 3]}", f"/fr/{n}")
        for n in range(60)
    ]
    ngrams = [
        [
            (tag, f"^{text}$"[i : i + n])
            for tag, text in tagged
            for n in (3, 4, 5)
            for i in range(len(text) + 3 - n)
        ]
        for tagged in (zip(("host", "path"), parts) for parts in url_parts)
    ]
    ngrams_df = create_local_table(
        spark, set(sum(ngrams, [])), "tag string, gram string"
    )
    buckets = {
        row[:2]: row[2]
        for row in to_sorted_tuples(
            ngrams_df.selectExpr("*", "pmod(hash(tag, gram), 8192)")
        )
    }
    norms = np.sqrt(list(map(len, ngrams)))
    x = (
        np.array(
            [
                np.bincount([buckets[ngram] for ngram in url_ngrams], minlength=8_193)
                for url_ngrams in ngrams
            ]
        )
        / norms[:, None]
    )
    x[:, -1] = 1
    has_rule = np.arange(60) % 3 < 2
    blocked = np.arange(60) % 3 == 0
    weights = lookahead = np.zeros(8_193)
    for step in range(20):
        gradient = (
            x[has_rule].T @ (1 / (1 + np.exp(-x @ lookahead)) - blocked)[has_rule]
            + 0.1 * lookahead
        )
        prev_weights = weights
        weights = lookahead - gradient / (
            x[has_rule].T @ (norms[has_rule] + 1) / 4 + 0.1
        )
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    pages = [
        (n, f"http://{host}{path}", None) for n, (host, path) in enumerate(url_parts)
    ]
    actual = to_sorted_tuples(
        jobs.filter_urls(spark, write_corpus(tmp_path, pages=pages))
    )
    np.testing.assert_allclose(
        [row[-1] for row in actual], 1 / (1 + np.exp(-x @ weights))
    )


def test_allows_url_at_threshold_and_rejects_invalid_rule_verdict(spark):
    pages_df = table(spark, "pages", [(1, "http://a.b/", None)])
    zero_weight_model = UrlModel((0.0, 0.0))
    assert classify_urls(pages_df, {}, zero_weight_model).first()[-2:] == ("allow", 0.5)
    with pytest.raises(ValueError, match="allow or block"):
        classify_urls(pages_df, {"b/": "maybe"}, zero_weight_model)
