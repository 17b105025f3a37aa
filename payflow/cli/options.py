"""Shared CLI options and helpers that build topics, sinks and streaming runs from them."""

from __future__ import annotations

import re
from argparse import ArgumentTypeError, Namespace
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from payflow.sinks import BatchLog, ConsoleSink, Sink
from payflow.sources.kafka import STARTING_OFFSETS, KafkaTopic, PemCredentials
from payflow.sources.tables import read_parquet_stream
from payflow.sources.topics import FolderTopic, Topic
from payflow.streaming.run import RunningJob, StreamRun

_KAFKA_SCHEME = "kafka://"
_TIME_UNITS = {
    "ms": "milliseconds",
    "s": "seconds",
    "m": "minutes",
    "h": "hours",
    "d": "days",
}


class UsageError(ValueError):
    """Raised when individually valid options are incompatible."""


class Option:
    """A CLI flag with its help text and additional ``add_argument`` settings."""

    def __init__(self, flag: str, help_text: str, **settings: Any) -> None:
        default_suffix = " (default: %(default)s)" if "default" in settings else ""
        self.flag = flag
        self.settings = settings | {"help": help_text + default_suffix}


@dataclass(frozen=True)
class Command:
    """A CLI handler and its options. The handler supplies the command's name and help text."""

    run: Callable[[SparkSession, Namespace], None]
    options: Sequence[Option]

    @property
    def name(self) -> str:
        """The subcommand name used on the command line."""
        return self.run.__name__.replace("_", "-")


def command(
    *options: Option,
) -> Callable[[Callable[[SparkSession, Namespace], None]], Command]:
    """Declare a function as a command that takes these options."""
    return lambda handler: Command(handler, options)


def duration(text: str) -> timedelta:
    """Parse a duration such as ``500ms``, ``30s``, ``10m``, ``1h`` or ``7d``."""
    match = re.fullmatch(rf"(\d+)({'|'.join(_TIME_UNITS)})", text)
    if not match:
        raise ArgumentTypeError(
            f"{text!r} is no duration like 500ms, 30s, 10m, 1h or 7d"
        )
    return timedelta(**{_TIME_UNITS[match[2]]: int(match[1])})


def count_or_unlimited(text: str) -> int | None:
    """Parse a non-negative integer, or return None for ``unlimited``."""
    if text != "unlimited" and not text.isdecimal():
        raise ArgumentTypeError(f"{text!r} is neither a count nor unlimited")
    return None if text == "unlimited" else int(text)


def _lateness(text: str) -> timedelta | None:
    return None if text == "unlimited" else duration(text)


def _starting_point(text: str) -> str | Mapping[int, int]:
    if text in STARTING_OFFSETS:
        return text
    if not re.fullmatch(r"\d+:\d+(,\d+:\d+)*", text):
        raise ArgumentTypeError(
            f"{text!r} is none of earliest, latest or PARTITION:OFFSET,..."
        )
    return {
        int(partition): int(offset)
        for partition, offset in re.findall(r"(\d+):(\d+)", text)
    }


def folder(flag: str, help_text: str, *, required: bool = True) -> Option:
    """Build an option for a directory on the shared file system."""
    return Option(flag, help_text, required=required, metavar="FOLDER")


def topic_option(flag: str, help_text: str) -> Option:
    """Build an option for a topic address."""
    text = f"{help_text}: {_KAFKA_SCHEME}HOST:PORT,.../NAME, or a folder that stands in for a topic"
    return Option(flag, text, required=True, metavar="TOPIC")


def kafka_options(default_offsets: str) -> tuple[Option, ...]:
    """Build Kafka connection and consumer options with the job's default starting offsets."""
    return (
        Option("--consumer-group", "Kafka consumer group"),
        Option(
            "--start-at",
            "where a first run starts on Kafka: earliest, latest or PARTITION:OFFSET,...",
            type=_starting_point,
            default=default_offsets,
        ),
        Option(
            "--max-records-per-batch",
            "how much of a Kafka backlog a batch takes",
            type=int,
        ),
        Option(
            "--max-bytes-per-batch",
            "how much of a folder's backlog a batch takes",
            type=int,
        ),
        Option(
            "--pem",
            "PEM files for mutual TLS",
            nargs=3,
            metavar=("KEY", "CHAIN", "TRUSTED"),
        ),
    )


CHECKPOINT = folder("--checkpoint", "saved progress; the same folder resumes the job")
STATE_PARTITIONS = Option(
    "--state-partitions", "state stores; fixed by the first run", type=int
)
TRIGGER_INTERVAL = Option(
    "--every", "run without end, with a batch this often", type=duration
)
RUN_OPTIONS = (CHECKPOINT, STATE_PARTITIONS, TRIGGER_INTERVAL)

LATENESS = Option(
    "--lateness", "wait for stragglers, or unlimited", type=_lateness, default="0s"
)
FINISH = Option(
    "--finish", "the input is complete: release all that is open", action="store_true"
)
EVENT_TIME_OPTIONS = (LATENESS, FINISH)

TYPED = Option(
    "--typed", "the source is a folder of typed Parquet files", action="store_true"
)
OUTPUT = folder(
    "--output", "Parquet output; without it rows are printed", required=False
)
LATE_OUTPUT = folder(
    "--late", "for rows that come too late; without it they are logged", required=False
)


def is_kafka(address: str) -> bool:
    """Return whether a topic address refers to a Kafka broker rather than a directory."""
    return address.startswith(_KAFKA_SCHEME)


def topic(address: str, given: Namespace) -> Topic:
    """Build the topic for an address. Writes to Kafka are tracked in the checkpoint directory."""
    if not is_kafka(address):
        return FolderTopic(address, max_bytes_per_batch=given.max_bytes_per_batch)
    servers, _, name = address.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise UsageError(
            f"{address} is not of the form {_KAFKA_SCHEME}HOST:PORT,.../NAME"
        )
    return KafkaTopic(
        servers,
        name,
        consumer_group=given.consumer_group,
        credentials=PemCredentials.from_files(*given.pem) if given.pem else None,
        start_at=given.start_at,
        max_records_per_batch=given.max_records_per_batch,
        sent_folder=given.checkpoint and f"{given.checkpoint}/sent",
    )


def read_typed_stream(
    spark: SparkSession,
    given: Namespace,
    schema: StructType,
    decode: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Stream ``--source`` with ``schema``, decoding JSON or reading Parquet with ``--typed``."""
    if given.typed:
        return read_parquet_stream(
            spark, given.source, schema, given.max_bytes_per_batch
        )
    return decode(topic(given.source, given).read_stream(spark)).select(*schema.names)


def output(given: Namespace, schema: StructType) -> Sink:
    """Return the sink for ``--output``, defaulting to the console."""
    return BatchLog(given.output, schema) if given.output else ConsoleSink()


def late(given: Namespace, schema: StructType) -> Sink | None:
    """Return the sink for late rows, or None if ``--late`` is not set."""
    return BatchLog(given.late, schema) if given.late else None


def deliver(rows: DataFrame, given: Namespace) -> None:
    """Write a batch result as Parquet to a new ``--output`` directory, or print it."""
    if given.output:
        rows.write.parquet(given.output)
    else:
        ConsoleSink().write(rows)


def run_stream(
    spark: SparkSession, given: Namespace, start_job: Callable[[StreamRun], RunningJob]
) -> None:
    """Run a streaming job with the given options. By default, process available data and stop."""
    lateness = getattr(given, "lateness", None)
    finish = getattr(given, "finish", False)
    if finish and given.every:
        raise UsageError(
            "--finish and --every exclude each other; see the end-input command"
        )
    run = StreamRun(given.checkpoint, lateness, given.every, given.state_partitions)
    if finish:
        run.finish(spark, lambda: start_job(run))
    else:
        start_job(run).wait()
