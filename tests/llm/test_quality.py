"""Test quality signals against reference SQL and known values, and host-level filtering."""

from __future__ import annotations

import random
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from payflow.llm import quality, queries
from tests.llm.corpus import generate_text
from tests.support import multiset, collect_multiset, collect_rows

DOCUMENT_WITH_SOURCE_SCHEMA = "doc_id long, text string, source string"


def test_signals_match_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.001"
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        expected = connection.sql(
            Path(quality.__file__).with_name("quality_signals.sql").read_text()
        )
        actual = collect_multiset(
            queries.quality_verdicts(spark, str(data_dir)), *expected.columns
        )
        assert actual == multiset(*expected.fetchall())


def test_signals_for_edge_case_texts(documents):
    expected = {
        None: (0, 0, 0, 0, 0, 0),
        " \t\r\n\x0b\x0c\n": (0, 0, 0, 0, 0, 0),
        "é 😀 <b>\x00": (2, 7, 2, 0, 0, 1),
        "a\na\na\r\n\n\n a": (4, 4, 0, 1, 0, 4),
        "a a a a a": (5, 5, 0, 0, 0, 1),
        "a a a a a a": (6, 6, 0, 0, 6, 1),
        "a b c d e x a b\nc d e": (11, 11, 0, 0, 10, 2),
        "w" * 3_000_000 + " w": (2, 3_000_001, 0, 0, 0, 1),
    }
    actual = collect_rows(
        quality.with_signals(documents(expected)), "text", *quality.SIGNALS
    )
    assert {text: tuple(signals) for text, *signals in actual} == expected


def test_rules_fail_only_beyond_thresholds(table):
    repeat_template = "a b c d e {} a b c d e"
    expected = {
        generate_text(1, 9): ["too_short"],
        generate_text(1, 10): [],
        repeat_template.format(generate_text(2, 40)): [],
        repeat_template.format(generate_text(2, 39)): ["repeated_words"],
        generate_text(3, 20) + "#####": [],
        generate_text(3, 20) + "######": ["symbols"],
    }
    signals_df = quality.with_signals(
        table(DOCUMENT_WITH_SOURCE_SCHEMA, [(1, text, None) for text in expected])
    )
    assert (
        dict(collect_rows(quality.with_verdicts(signals_df), "text", "failed_rules"))
        == expected
    )


def test_host_filter_drops_spam_host_but_keeps_small_sample_host(table):
    counts_by_host = {f"good{n}": (40, n % 6) for n in range(30)}
    counts_by_host |= {
        "spam": (10, 30),
        "unlucky": (1, 2),
        None: (5, 50),
        "large": (700, 35),
    }
    rows = [
        (
            doc_id,
            generate_text(doc_id, 12) if doc_id < num_passing else "too short",
            host,
        )
        for host, (num_passing, num_failing) in counts_by_host.items()
        for doc_id in range(num_passing + num_failing)
    ]
    df = table(DOCUMENT_WITH_SOURCE_SCHEMA, rows, files=3)
    expected = multiset(
        *(row for row in rows if row[1] != "too short" and row[2] != "spam")
    )
    verdicts_df = quality.with_verdicts(quality.with_signals(df))
    assert collect_multiset(verdicts_df.filter("kept"), *df.columns) == expected
    assert collect_multiset(quality.drop_rejected(df)) == expected


def test_beta_prior_fit_recovers_distribution_parameters(table):
    rng = random.Random(1)
    sizes = [rng.randint(1, 200) for _ in range(3000)]
    failure_rates = [rng.betavariate(2, 8) for _ in sizes]
    host_counts = [
        (n, sum(rng.random() < rate for _ in range(n)))
        for n, rate in zip(sizes, failure_rates)
    ]
    prior = quality.BetaPrior.fit(table("documents long, failures long", host_counts))
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 10), rel=0.1)


def test_extracts_host_from_url(table):
    urls_df = table(
        "url string", [("https://WWW.Example.org:80/a?b",), ("no url",), (None,)]
    )
    hosts_df = urls_df.select(quality.extract_host(F.col("url")))
    assert collect_multiset(hosts_df) == multiset(("example.org",), (None,), (None,))
