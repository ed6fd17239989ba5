"""Distinguish data errors, which the data owner must fix, from cluster failures, which may be retryable."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

# Prefix of this library's error messages for unparseable values.
UNREADABLE_VALUE_MESSAGE = "Unreadable value"
# Substrings that identify data errors raised by this library or by Spark's CSV and JSON readers.
_DATA_ERROR_MARKERS = (
    UNREADABLE_VALUE_MESSAGE,
    "MALFORMED_RECORD_IN_PARSING",
    "CSV header",
    "TextParsingException",
)


class UnreadableSource(Exception):
    """Raised when an export violates its declared schema with an unparseable value or a missing column."""


@contextmanager
def naming_bad_data() -> Iterator[None]:
    """Re-raise Spark failures caused by bad data as `UnreadableSource`, with a one-line message."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        lines = str(error).splitlines()
        data_errors = [
            line[line.index(marker) :]
            for marker in _DATA_ERROR_MARKERS
            for line in lines
            if marker in line
        ]
        if not data_errors:
            raise
        raise UnreadableSource(data_errors[0].partition(" SQLSTATE")[0]) from error
