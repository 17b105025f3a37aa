"""Rule-based quality filtering of documents and their hosts.

Quality signals are computed for each document and checked against a few rules. Failures are
aggregated by host, each host's failure rate is shrunk towards a beta prior fitted to all hosts, and
the result is joined back to the documents. A host whose only page fails is therefore not rejected,
while a host that fails on most of thousands of pages is, including the pages that pass the rules.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payflow.llm import arrays, frames
from payflow.llm.words import WHITE_SPACE, Words
from payflow.operators.lookup import lookup_join

SIGNALS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
]
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW_WORDS = 5

# Bounds on the prior's effective sample size: from a uniform prior to near-complete pooling.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1e6


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds, and the failure rate above which a host is rejected."""

    min_words: int = 10
    max_repeat_words_percent: int = 20
    max_symbols_per_100_words: int = 25
    max_duplicate_lines_percent: int = 40
    max_mean_word_length: int = 20
    max_host_failure_rate: float = 0.5

    def base_failed(self, signals: Column) -> Column:
        """Return whether a document is too short or too repetitive."""
        violations = self._broken(signals)
        return violations["too_short"] | violations["repeated_words"]

    def failures(self, signals: Column) -> Column:
        """Return the names of the rules that a document fails."""
        names = (
            F.when(violated, name) for name, violated in self._broken(signals).items()
        )
        return F.array_compact(F.array(*names))

    def _broken(self, signals: Column) -> dict[str, Column]:
        n_words = signals["n_words"]
        n_lines = signals["n_lines"]

        def exceeds(signal: str, percent: int, total: Column) -> Column:
            return 100 * signals[signal] > percent * total

        return {
            "too_short": n_words < self.min_words,
            "repeated_words": exceeds(
                "n_repeat_words", self.max_repeat_words_percent, n_words
            ),
            "symbols": exceeds("n_symbols", self.max_symbols_per_100_words, n_words),
            "duplicate_lines": exceeds(
                "n_dup_lines", self.max_duplicate_lines_percent, n_lines
            ),
            "long_words": signals["word_chars"] > self.max_mean_word_length * n_words,
        }


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior on a host's failure rate: its mean and effective sample size in documents."""

    mean: float
    strength: float

    @classmethod
    def fit(cls, host_stats: DataFrame) -> BetaPrior:
        """Fit a beta-binomial to per-host ``documents`` and ``failures`` by the method of moments."""
        documents = F.col("documents").cast("double")
        failures = F.col("failures").cast("double")
        moments = (
            documents,
            failures,
            documents * documents,
            failures * failures / documents,
        )
        sums = host_stats.agg(F.count("*"), *map(F.sum, moments))
        n_hosts, n_docs, n_failures, sum_sq_docs, weighted_sum_sq_rates = sums.first()
        mean = n_failures / n_docs if n_hosts else 0.0
        if n_hosts < 2 or n_docs == n_hosts or mean in (0.0, 1.0):
            return cls(mean, _STRONGEST_PRIOR)
        overdispersion = (weighted_sum_sq_rates - mean * n_failures) / (
            mean * (1 - mean)
        ) - (n_hosts - 1)
        correlation = overdispersion / (n_docs - sum_sq_docs / n_docs - (n_hosts - 1))
        strength = 1 / correlation - 1 if correlation > 0 else _STRONGEST_PRIOR
        return cls(mean, min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR))

    def shrunk_rate(self, failures: Column, documents: Column) -> Column:
        """Return the posterior mean of a host's failure rate."""
        return (failures + self.mean * self.strength) / (documents + self.strength)


def with_signals(documents: DataFrame) -> DataFrame:
    """Add the ``SIGNALS`` columns. Words are delimited by ASCII whitespace.

    ``word_chars`` counts the code points in words and ``n_symbols`` the ``SYMBOLS``. ``n_lines``
    counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts words covered by a 5-gram that occurs more than once in the text. All
    signals are zero for null text.
    """
    return frames.with_struct_fields(documents, _build_signals_column())


def with_verdicts(
    signals_df: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Apply the rules to rows with ``SIGNALS``. The input is read twice, so materialize it first.

    Adds ``base_failed``, ``failed_rules``, ``host_failure_rate`` (shrunk), ``host_rejected`` and
    ``kept``, which is true if neither the document nor its host fails. Duplicate rows are each
    counted. A rate equal to the threshold passes. A row with a null host has a null rate and is
    evaluated on the document rules only.
    """
    signals = F.struct(*SIGNALS)
    flagged = signals_df.withColumns(
        {
            "base_failed": rules.base_failed(signals),
            "failed_rules": rules.failures(signals),
        }
    )
    failed = F.size("failed_rules") > 0
    with_rates = _with_host_rate(
        flagged,
        host,
        compute_host_failure_rates(flagged, host, failed),
        "host_failure_rate",
    )
    rejected = _is_host_rejected(F.col("host_failure_rate"), rules)
    return with_rates.withColumns(
        {"host_rejected": rejected, "kept": ~failed & ~rejected}
    )


def drop_rejected(
    documents: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that ``with_verdicts`` marks as ``kept``, unchanged.

    Null and empty texts fail as too short. Signals are computed twice, which is cheaper than
    materializing or shuffling the texts.
    """
    failed = F.size(frames.let(_build_signals_column(), rules.failures)) > 0
    rate_col = frames.temp_column_name()
    with_rates = _with_host_rate(
        documents, host, compute_host_failure_rates(documents, host, failed), rate_col
    )
    return (
        with_rates.filter(~_is_host_rejected(F.col(rate_col), rules))
        .drop(rate_col)
        .filter(~failed)
    )


def compute_host_failure_rates(df: DataFrame, host: str, failed: Column) -> DataFrame:
    """Return the ``documents`` and ``failures`` counts and shrunk failure ``rate`` per ``host``."""
    outcomes = df.filter(F.isnotnull(host)).select(host, failed).toDF("host", "failed")
    host_stats = outcomes.groupBy("host").agg(
        F.count("*").alias("documents"), F.count_if("failed").alias("failures")
    )
    host_stats = frames.materialize(host_stats, "hosts")
    rate = BetaPrior.fit(host_stats).shrunk_rate(F.col("failures"), F.col("documents"))
    return host_stats.withColumn("rate", rate)


def extract_host(url: Column) -> Column:
    """Return a URL's lowercase host without ``www.``, or null if it is missing or unparseable."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def _is_host_rejected(rate: Column, rules: QualityRules) -> Column:
    return F.coalesce(rate > rules.max_host_failure_rate, F.lit(False))


def _with_host_rate(
    df: DataFrame, host: str, rates: DataFrame, output_col: str
) -> DataFrame:
    packed = df.select(F.struct("*").alias("row"), F.col(host).alias("host"))
    rate_col = frames.temp_column_name()
    joined = lookup_join(
        packed, rates.select("host", F.col("rate").alias(rate_col)), "host"
    )
    return (
        joined.select("row.*", rate_col)
        .withColumn(output_col, F.col(rate_col))
        .drop(rate_col)
    )


def _build_signals_column() -> Column:
    schema = ", ".join(f"{name} long" for name in SIGNALS)
    return frames.chunked_udf(_compute_signals, schema)(frames.valid_text())


def _compute_signals(texts: pa.Array) -> pa.Array:
    data, bounds = arrays.unpack(texts)
    words = Words.as_written(texts)
    skip_mask = arrays.isin_bytes(data, WHITE_SPACE) | arrays.is_continuation_byte(data)
    lines_by_text = [
        [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    return arrays.to_struct_array(
        n_words=words.counts,
        word_chars=np.diff(bounds) - arrays.segment_counts(skip_mask, bounds),
        n_symbols=arrays.segment_counts(arrays.isin_bytes(data, SYMBOLS), bounds),
        n_dup_lines=np.array([len(lines) - len(set(lines)) for lines in lines_by_text]),
        n_repeat_words=_count_repeated_words(words),
        n_lines=np.array([len(lines) for lines in lines_by_text]),
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    shingles = words.shingles(REPEAT_WINDOW_WORDS)
    starts = arrays.concat_ranges(words.bounds[:-1], shingles.counts)[
        shingles.repeated()
    ]
    newly_covered = np.minimum(
        np.diff(starts, prepend=-REPEAT_WINDOW_WORDS), REPEAT_WINDOW_WORDS
    )
    return arrays.segment_sums(newly_covered, starts.searchsorted(words.bounds))
