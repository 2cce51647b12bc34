"""Strict streaming parser for one JSON value. Memory use scales with the largest record, not the input size."""

import io
import json
import re
from collections.abc import Iterator
from typing import Any, BinaryIO

READ_CHARACTERS = 1 << 20
# A token ending within this many characters of the end of the buffer may be truncated.
MARGIN = 16
CLOSERS = {"{": "}", "[": "]"}
SPACE = re.compile(r"[ \t\n\r]*")


class Number(str):
    """A JSON number stored as its source text to preserve arbitrary precision."""


class JsonStream:
    """A cursor over a JSON document. Raises `ValueError` on input that is not strictly valid."""

    def __init__(self, source: BinaryIO):
        self._source = io.TextIOWrapper(source, "utf-8", "replace", newline="")
        self._decoder = json.JSONDecoder(
            parse_int=Number, parse_float=Number, parse_constant=self._refuse
        )
        self._buffer, self._at = "", 0

    def peek(self) -> str:
        """Return the next non-whitespace character without consuming it, or an empty string at EOF."""
        while (pos := SPACE.match(self._buffer, self._at).end()) == len(self._buffer):
            self._at = pos
            if not self._read_more():
                return ""
        self._at = pos
        return self._buffer[pos]

    def members(self) -> Iterator[str | None]:
        """Iterate the next object or array, yielding each key (None for arrays) with the cursor before its value."""
        closing_bracket = CLOSERS[self._take("{[")]
        if self.peek() == closing_bracket:
            self._take(closing_bracket)
            return
        while True:
            key = None
            if closing_bracket == "}":
                key = (
                    self._decode() if self.peek() == '"' else self._refuse(self.peek())
                )
                self._take(":")
            yield key
            if self._take("," + closing_bracket) == closing_bracket:
                return

    def value(self, min_depth: int = 2) -> Any:
        """Decode the next value. Beyond `min_depth` levels, containers too deeply nested to decode are left empty."""
        try:
            return self._decode()
        except RecursionError:
            is_object = self.peek() == "{"
        if min_depth:
            members = [(key, self.value(min_depth - 1)) for key in self.members()]
            return dict(members) if is_object else [value for _, value in members]
        self.skip()
        return {} if is_object else []

    def skip(self) -> None:
        """Validate and discard the next value, regardless of its size or nesting depth."""
        stack, hit_recursion_limit = [], False
        while True:
            if self.peek() in CLOSERS and (hit_recursion_limit or not stack):
                stack.append(self.members())
            else:
                try:
                    self._decode()
                except RecursionError:
                    hit_recursion_limit = True
                    continue
            while stack and next(stack[-1], stack) is stack:
                stack.pop()
            if not stack:
                return

    def _take(self, allowed_chars: str) -> str:
        char = self.peek()
        if not char or char not in allowed_chars:
            self._refuse(char)
        self._at += 1
        return char

    def _decode(self) -> Any:
        self.peek()
        while True:
            try:
                value, end = self._decoder.raw_decode(self._buffer, self._at)
            except json.JSONDecodeError as error:
                maybe_truncated = error.pos > len(
                    self._buffer
                ) - MARGIN or error.msg.startswith("Unterminated string")
                if maybe_truncated and self._read_more():
                    continue
                raise
            if end <= len(self._buffer) - MARGIN or not self._read_more():
                self._at = end
                return value

    def _read_more(self) -> bool:
        if chunk := self._source.read(
            max(READ_CHARACTERS, len(self._buffer) - self._at)
        ):
            self._buffer, self._at = self._buffer[self._at :] + chunk, 0
        return bool(chunk)

    @staticmethod
    def _refuse(token: str) -> None:
        raise ValueError(f"unexpected {token!r} in JSON")
