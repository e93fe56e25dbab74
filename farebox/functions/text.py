"""Text widths, literals and order. Widths count code points."""

from __future__ import annotations

from collections.abc import Iterable


def quoted(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_in(column: str, values: Iterable[str]) -> str:
    return f"{column} IN ({', '.join(map(quoted, values))})"


def sort_keys(collation: str | None, *columns: str) -> list[str]:
    """SQL to sort text by a collation, or by code point without one and wherever it sees a tie."""
    if collation is None:
        return list(columns)
    return [
        key
        for name in columns
        for key in (f"collate({name}, {quoted(collation)})", name)
    ]


def too_wide(column: str, width: int) -> str:
    """True if the text exceeds the width even without its trailing spaces."""
    return f"length(rtrim({column})) > {width}"


def trim_excess_spaces(column: str, width: int) -> str:
    """The text less the trailing spaces that lie beyond the width. Nothing else is ever cut."""
    return f"left({column}, greatest({width}, length(rtrim({column}))))"


def code_point_to_char(code_point: str) -> str:
    """The character with a code point; `chr` only knows the first 256."""
    return f"decode(unhex(lpad(hex({code_point}), 8, '0')), 'UTF-32')"


def is_valid_code_point(code_point: str) -> str:
    """False for surrogates and beyond the end of Unicode."""
    return f"({code_point} < {0xD800} OR {code_point} BETWEEN {0xE000} AND {0x10FFFF})"


FULL_NAME = "concat(lastname, ' ', firstname)"
