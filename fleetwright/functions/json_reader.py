"""An incremental fallback JSON parser for the few documents that Spark's parser rejects.

It reads one token at a time, builds only the fields in the schema and skips the rest without recursion, so
there is no limit on document size or nesting depth. Results follow the semantics of ``strict_json.parse_strict``.
"""

import json
import re
from collections.abc import Iterator
from typing import Any

from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    IntegerType,
    IntegralType,
    LongType,
    ShortType,
    StringType,
    StructType,
    VariantType,
)

_TOKEN = re.compile(
    r"""[ \t\n\r]*+ (
        [\[\]{},:] | true | false | null | \Z
        | " (?: [^"\\\x00-\x1f]++ | \\["\\/bfnrt] | \\u[0-9a-fA-F]{4} )*+ "
        | -? (?: 0 | [1-9][0-9]*+ ) (?: \.[0-9]++ )? (?: [eE][+-]?[0-9]++ )?
    )""",
    re.VERBOSE,
)
_INTEGER_PATTERN = re.compile(r"-?[0-9]{1,19}")
_CLOSING_BRACKETS = {"{": "}", "[": "]"}
_INTEGER_BIT_WIDTHS = {ByteType: 8, ShortType: 16, IntegerType: 32, LongType: 64}


def read_json(text: str, data_type: DataType) -> Any:
    """Parse ``text`` into Python values of ``data_type``, or None unless it is exactly one valid JSON value.

    Fields of the wrong type become None, duplicate keys use the last value, and variants remain raw JSON strings.
    """
    parser = _JsonParser(text)
    try:
        value = parser.value(parser.first_token(), data_type)
        return None if parser.token() else value
    except _MalformedJsonError:
        return None


class _MalformedJsonError(Exception):
    """Raised when the input is not valid JSON."""


def _require(condition: object) -> None:
    if not condition:
        raise _MalformedJsonError


class _JsonParser:
    def __init__(self, text: str):
        self._text, self._position = text, 0

    def token(self) -> str:
        """Consume and return the next token, or an empty string at the end of the input."""
        _require(match := _TOKEN.match(self._text, self._position))
        self._position = match.end()
        return match[1]

    def first_token(self, token: str | None = None) -> str:
        """Return ``token`` (by default the next token) after validating that it can start a value."""
        token = self.token() if token is None else token
        _require(token not in ("", "]", "}", ",", ":"))
        return token

    def value(self, token: str, data_type: DataType) -> Any:
        """Parse the value that starts with ``token``."""
        if token == "{" and isinstance(data_type, StructType):
            fields = {}
            for key, value_token in self._members(token):
                if (name := json.loads(key)) in data_type.names:
                    fields[name] = self.value(value_token, data_type[name].dataType)
                else:
                    self._skip(value_token)
            return fields
        if token == "[" and isinstance(data_type, ArrayType):
            return [
                self.value(value_token, data_type.elementType)
                for _, value_token in self._members(token)
            ]
        start = self._position - len(token)
        self._skip(token)
        if isinstance(data_type, VariantType):
            return self._text[start : self._position]
        if isinstance(data_type, StringType) and token[0] == '"':
            return json.loads(token).encode(errors="replace").decode()
        if isinstance(data_type, IntegralType) and _INTEGER_PATTERN.fullmatch(token):
            limit = 1 << _INTEGER_BIT_WIDTHS[type(data_type)] - 1
            return int(token) if -limit <= int(token) < limit else None
        return None

    def _members(self, open_bracket: str) -> Iterator[tuple[str | None, str]]:
        is_first = True
        while member := self._member(open_bracket, is_first):
            yield member
            is_first = False

    def _member(
        self, open_bracket: str, is_first: bool
    ) -> tuple[str | None, str] | None:
        """Return the next member's key (None in arrays) and first token, or None at the end of the container."""
        token = self.token()
        if token == _CLOSING_BRACKETS[open_bracket]:
            return None
        if not is_first:
            _require(token == ",")
            token = self.token()
        if open_bracket == "[":
            return None, self.first_token(token)
        _require(token[:1] == '"' and self.token() == ":")
        return token, self.first_token()

    def _skip(self, token: str) -> None:
        """Validate and skip the value that starts with ``token``, tracking only a stack of open brackets."""
        bracket_stack = []
        while True:
            if is_first := token in ("{", "["):
                bracket_stack.append(token)
            while bracket_stack and not (
                member := self._member(bracket_stack[-1], is_first)
            ):
                bracket_stack.pop()
                is_first = False
            if not bracket_stack:
                return
            _, token = member
