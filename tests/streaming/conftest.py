"""Fixture for running a streaming job one input batch at a time, stopping after each."""

from __future__ import annotations

from collections import Counter

import pytest

from payflow.sinks import BatchLog
from tests.support import collect_multiset


@pytest.fixture
def stepwise(spark, feed, tmp_path):
    """Build ``run_batch(*rows)``, which resumes ``job(stream, sink, run)`` and returns new rows."""

    def make_runner(job, run, input_schema, output_schema, *columns):
        source = feed(input_schema)
        sink = BatchLog(str(tmp_path / "output"), output_schema)
        seen = Counter()

        def run_batch(*rows):
            source.deliver(*rows)
            job(source.stream(), sink, run).wait()
            emitted = collect_multiset(sink.read(spark), *columns) - seen
            seen.update(emitted)
            return emitted

        return run_batch

    return make_runner
