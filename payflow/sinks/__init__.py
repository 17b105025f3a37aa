"""Output sinks. Every sink supports both batch and streaming writes."""

from payflow.sinks.base import CallbackSink, ConsoleSink, MemorySink, Sink
from payflow.sinks.day_table import Change, DayTable
from payflow.sinks.files import BatchLog, FileSink, write_once
from payflow.sinks.keyed import Fold

__all__ = [
    "BatchLog",
    "CallbackSink",
    "Change",
    "ConsoleSink",
    "DayTable",
    "FileSink",
    "Fold",
    "MemorySink",
    "Sink",
    "write_once",
]
