"""Standard-library reference implementation of the decoding rules, plus a message fuzzer."""

from __future__ import annotations

import json
import random
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal

_NUMBER_PATTERN = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")
_TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?[0-5]\d)?)"
)
_FUZZ_FRAGMENTS = [
    *"{}[]\",:\\ \t\n'0159.-+eEZTné\x01",
    "null",
    "true",
    "\\u00e9",
    '"amount":7,',
]


class FieldDecodeError(ValueError):
    """Raised when a field cannot be decoded as its expected type."""


def leading_object(text: str | None) -> dict | None:
    """Return the strict JSON object at the start of ``text``, or None. Numbers stay raw strings."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    decoder = json.JSONDecoder(
        parse_int=str, parse_float=str, parse_constant=reject_constant
    )
    try:
        value, _ = decoder.raw_decode((text or "").lstrip(" \t\r\n"))
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def scalar_to_text(value: object) -> str | None:
    """Return a JSON scalar as text, rejecting objects and arrays."""
    if isinstance(value, dict | list):
        raise FieldDecodeError
    return json.dumps(value) if isinstance(value, bool) else value


def as_amount(value: object, whole_digits: int) -> Decimal | None:
    """Parse an amount with at most ``whole_digits`` integer digits, rounding half up to cents."""
    if value is None:
        return None
    if (
        not _NUMBER_PATTERN.fullmatch(scalar_to_text(value))
        or abs(Decimal(value)) >= 10**whole_digits
    ):
        raise FieldDecodeError
    amount = Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP, Context(prec=60))
    if amount.adjusted() >= whole_digits:
        raise FieldDecodeError
    return amount


def as_instant(value: object) -> datetime | None:
    """Parse an ISO 8601 timestamp, which must include a time zone designator."""
    if value is None:
        return None
    if not _TIMESTAMP_PATTERN.fullmatch(scalar_to_text(value)):
        raise FieldDecodeError
    try:
        return datetime.fromisoformat(value)
    except ValueError as error:
        raise FieldDecodeError from error


def generate_corrupted_messages(message: str, count: int, seed: int) -> list[str]:
    """Return ``count`` copies of a message, each with one or two random mutations for fuzzing."""
    rng = random.Random(seed)

    def corrupt(text: str) -> str:
        for _ in range(rng.randint(1, 2)):
            start = rng.randrange(len(text))
            fragment = rng.choice(
                ["", rng.choice(_FUZZ_FRAGMENTS), rng.choice(_FUZZ_FRAGMENTS)]
            )
            text = text[:start] + fragment + text[start + rng.choice([0, 1, 1, 4]) :]
        return text

    return [corrupt(message) for _ in range(count)]
