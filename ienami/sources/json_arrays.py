"""Streaming reader for JSON files whose top-level object wraps one large array."""

import gzip
import io
import json
import re
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO, TextIO

import pyarrow as pa
from pyspark.sql import DataFrame

from ienami.session import register_pickle_by_value
from ienami.sources import fetched

register_pickle_by_value(__name__)

READ_CHARACTERS = 1 << 18

# A parsed value or error this close to the end of the buffer may change once more input is read.
_BUFFER_MARGIN = 16


def decode(files_df: DataFrame, member: str) -> DataFrame:
    """Read the elements of the top-level array `member` from plain or gzipped JSON files as raw JSON strings.

    The schema is applied to each element later, so one mismatch does not invalidate the whole file. Unlike Spark's
    parser, this rejects files with trailing content.
    """
    return fetched.decode(files_df, partial(elements, member=member), pa.string())


def elements(stream: BinaryIO, path: str, member: str) -> Iterator[str]:
    """Yield each element of one file's `member` array as a raw JSON string."""
    decompressed = gzip.GzipFile(fileobj=stream) if path.endswith(".gz") else stream
    scanner = _JsonScanner(io.TextIOWrapper(decompressed, "utf-8-sig", newline=""))
    found = False
    try:
        for _ in scanner.items("{", "}"):
            key = json.loads(scanner.value())
            if not isinstance(key, str):
                raise ValueError("has a member without a name")
            scanner.take(":")
            if key == member and scanner.peek() == "[":
                found = True
                yield from (scanner.value() for _ in scanner.items("[", "]"))
            else:
                scanner.value()
        if scanner.peek():
            raise ValueError("goes on after the end of its JSON")
    except gzip.BadGzipFile as error:
        raise ValueError(error) from error
    if not found:
        raise ValueError(f"has no {member} array")


class _JsonScanner:
    """A buffered JSON scanner that delegates value parsing to the standard library decoder."""

    def __init__(self, source: TextIO):
        self._source, self._text, self._at = source, "", 0
        self._parse = json.JSONDecoder().raw_decode
        self._blanks = re.compile(r"[ \t\r\n]*")

    def peek(self) -> str:
        while True:
            self._at = self._blanks.match(self._text, self._at).end()
            if self._at < len(self._text) or not self._read_on():
                return self._text[self._at : self._at + 1]

    def take(self, *expected_tokens: str) -> str:
        if (token := self.peek()) not in expected_tokens:
            raise ValueError("is not complete JSON")
        self._at += 1
        return token

    def items(self, open_token: str, close_token: str) -> Iterator[None]:
        """Yield before each item of an array or object. The caller must consume the item."""
        self.take(open_token)
        token = self.take(close_token) if self.peek() == close_token else ","
        while token == ",":
            yield
            token = self.take(",", close_token)

    def value(self) -> str:
        self.peek()
        while True:
            try:
                _, end = self._parse(self._text, self._at)
            except json.JSONDecodeError as error:
                maybe_truncated = error.pos + _BUFFER_MARGIN > len(
                    self._text
                ) or error.msg.startswith("Unterminated")
                if maybe_truncated and self._read_on():
                    continue
                raise ValueError("is not complete JSON") from error
            if end + _BUFFER_MARGIN <= len(self._text) or not self._read_on():
                text, self._at = self._text[self._at : end], end
                return text

    def _read_on(self) -> bool:
        if chunk := self._source.read(max(READ_CHARACTERS, len(self._text) - self._at)):
            self._text, self._at = self._text[self._at :] + chunk, 0
        return bool(chunk)
