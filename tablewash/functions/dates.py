"""Parse mixed-format date strings inside the JVM with one regular expression per cell.

Spark's datetime patterns are unsuitable: ``yy`` maps every year to this century, and a plain cast accepts
partial dates and trailing characters. The formats are instead compiled into one regex that rewrites a matching
string as ``year-month-day``, leaving only calendar validation to Spark.
"""

import re
from collections.abc import Sequence
from functools import cache
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from tablewash.functions.cells import column

# Accepted date formats in strptime notation, in order of precedence.
DATE_FORMATS = (
    "%Y-%m-%d",
    "%Y/%m/%d",
    "%Y-%m-%dT%H:%M:%S",
    "%Y/%m/%dT%H:%M:%S",
    "%Y/%m/%d %I:%M:%S %p",
    "%m/%d/%Y",
    "%m/%d/%y",
    "%d/%m/%Y",
    "%d/%m/%y",
    "%d-%m-%Y",
    "%d-%m-%y",
    "%Y.%m.%d",
    "%Y.%m.%d %H:%M:%S",
)

# A regex replacement can vary only through captured input, so both century prefixes are appended to every
# string. A two-digit year captures its prefix with a lookahead: 19 for 69 to 99, otherwise 20.
_CENTURIES = "|1920"
_CENTURY_LOOKAHEAD = r"(?=(?:(?:69|[7-9]\d).*\||.*\|19)(\d\d))"

_TOKEN_PATTERNS = {
    "%Y": r"(\d\d\d\d)(?<!0000)",
    "%y": _CENTURY_LOOKAHEAD + r"(\d\d)",
    "%m": r"(1[0-2]|0?[1-9])",
    "%d": r"(?: (?!\d\d))?(3[01]|[12]\d|0?[1-9])",
    "%H": r"(?:2[0-3]|[01]?\d)",
    "%I": r"(?:1[0-2]|0?[1-9])",
    "%M": r"[0-5]?\d",
    "%S": r"[0-5]?\d",
    "%f": r"\d{1,6}",
    "%p": r"[AP]M",
    " ": r"\s+",
}

# The date part captured by each group in a token's pattern.
_CAPTURED_PARTS = {"%Y": "y", "%y": "yy", "%m": "m", "%d": "d"}
_NUMERIC_DIRECTIVE = "%[YymdHIMSf]"


def _tokens(fmt: str) -> list[str]:
    tokens = re.findall("%.?|.", fmt)
    directives = [token for token in tokens if token.startswith("%")]
    date_parts = sorted(
        token.lower() for token in directives if token in ("%Y", "%y", "%m", "%d")
    )
    if date_parts != ["%d", "%m", "%y"] or not _TOKEN_PATTERNS.keys() >= set(
        directives
    ):
        supported = " ".join(_TOKEN_PATTERNS).strip()
        raise ValueError(
            f"Date layout {fmt!r} needs one year, month and day, and may use only {supported}"
        )
    return tokens


def _build_alternation(layouts: list[list[str]]) -> tuple[str, str]:
    """Return a regex that tries the tokenized formats in order, and the date part of each capture group.

    Common prefixes of adjacent formats are factored out to avoid rescanning the leading fields.
    """
    patterns, parts = [], ""
    for token, group in groupby(
        layouts, key=lambda tokens: tokens[0] if tokens else ""
    ):
        suffix, suffix_parts = (
            _build_alternation([tokens[1:] for tokens in group]) if token else ("", "")
        )
        patterns.append(_TOKEN_PATTERNS.get(token, re.escape(token)) + suffix)
        parts += _CAPTURED_PARTS.get(token, "") + suffix_parts
    return patterns[0] if len(patterns) == 1 else f"(?:{'|'.join(patterns)})", parts


@cache
def _build_iso_rewrite(*layouts: str) -> tuple[str, str]:
    """Return a full-match regex and its ``year-month-day`` replacement. Groups of unmatched formats are empty."""
    pattern, parts = _build_alternation([_tokens(fmt) for fmt in layouts])
    fields = (
        "".join(f"${group}" for group, part in enumerate(parts, 1) if part == target)
        for target in "ymd"
    )
    return rf"(?is)\A{pattern}{re.escape(_CENTURIES)}\z", "-".join(fields)


def _may_need_fallback(earlier_fmt: str, later_fmt: str) -> bool:
    """Return whether a string that matches the earlier format as an invalid date might be valid in the later one.

    This is impossible if their separators differ. If all numeric fields are delimited, it is also impossible when
    the four-digit year changes position, the date fields are identical, or a day of 29 or more would be the month.
    """
    if _extract_separators(earlier_fmt) != _extract_separators(later_fmt):
        return False
    if any(
        re.search(rf"\d|{_NUMERIC_DIRECTIVE}{_NUMERIC_DIRECTIVE}", fmt)
        for fmt in (earlier_fmt, later_fmt)
    ):
        return True
    fields = [re.findall(_NUMERIC_DIRECTIVE, fmt) for fmt in (earlier_fmt, later_fmt)]
    if len(fields[0]) != len(fields[1]):
        return False
    changed = {(left, right) for left, right in zip(*fields) if left != right}
    full_year_moved = any("%Y" in pair and "%f" not in pair for pair in changed)
    return (
        any(left in _CAPTURED_PARTS for left, _ in changed)
        and not full_year_moved
        and ("%d", "%m") not in changed
    )


def _extract_separators(fmt: str) -> str:
    return (
        re.sub(rf"{_NUMERIC_DIRECTIVE}|[\d\s]", "", fmt)
        .replace("%p", "am")
        .lower()
        .replace("p", "a")
    )


def _group_formats(layouts: Sequence[str]) -> list[list[str]]:
    """Group consecutive formats that can share a regex because their first match never needs a fallback."""
    groups: list[list[str]] = []
    for fmt in layouts:
        if not groups or any(
            _may_need_fallback(earlier_fmt, fmt) for earlier_fmt in groups[-1]
        ):
            groups.append([])
        groups[-1].append(fmt)
    return groups


def parse_date(text: Column, layouts: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse with the first format that matches the entire untrimmed string and yields a valid date.

    Unparseable values become null instead of raising. A time component must be valid and is then
    discarded. Matching is case-insensitive; digits and whitespace must be ASCII.
    """

    def try_parse(format_group: list[str]) -> Column:
        pattern, replacement = _build_iso_rewrite(*format_group)
        # Any other string matches the catch-all alternative and becomes "--", which parses to null.
        return F.try_to_date(
            F.regexp_replace(
                F.concat(text, F.lit(_CENTURIES)), pattern + r"|\A.*", replacement
            )
        )

    return F.coalesce(*map(try_parse, _group_formats(layouts)))


def matched_format_number(
    text: Column, layouts: Sequence[str] = DATE_FORMATS
) -> Column:
    """Return the 1-based index of the format that :func:`parse_date` uses, or null if parsing fails."""
    matches = (parse_date(text, [fmt]).isNotNull() for fmt in layouts)
    return F.coalesce(
        *(F.when(is_match, index) for index, is_match in enumerate(matches, 1))
    )


def as_date(field: StructField, layouts: Sequence[str] = DATE_FORMATS) -> Column:
    """Convert a column to date: strings are parsed, dates and timestamps are cast, and other types become null."""
    if isinstance(field.dataType, StringType):
        return parse_date(column(field.name), layouts)
    if isinstance(field.dataType, (DateType, TimestampType, TimestampNTZType)):
        return column(field.name).cast("date")
    return F.lit(None).cast("date")
