"""Standardize column names to unique, lowercase snake_case, preserving Unicode letters.

There are two implementations: :func:`standardize_names` for the schema of a single DataFrame, and
:func:`standardize_header` for tables that store the headers of many files as arrays.
"""

import re
from collections import Counter
from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import Column
from pyspark.sql import functions as F

# The name given to a column whose header has no letter or digit.
FALLBACK_COLUMN_NAME = "invalid_col_name"


def standardize_names(raw_names: Sequence[str]) -> list[str]:
    """Return the standardized column names in input order.

    Runs of characters other than letters, numbers and underscores become one underscore, and leading and
    trailing underscores are stripped. Colliding names are all suffixed ``_0``, ``_1``, ... in
    code-point order of their raw names, skipping suffixes that would produce a name already in use.
    """
    bases = [
        re.sub(r"\W+", "_", name.lower()).strip("_") or FALLBACK_COLUMN_NAME
        for name in raw_names
    ]
    base_counts = Counter(bases)
    used_names, names = set(bases), list(bases)
    for position in sorted(range(len(bases)), key=raw_names.__getitem__):
        base = bases[position]
        if base_counts[base] > 1:
            names[position] = next(
                name
                for suffix in count()
                if (name := f"{base}_{suffix}") not in used_names
            )
            used_names.add(names[position])
    return names


def base_name(raw_name: Column) -> Column:
    """Standardize a single column name without resolving collisions. Null is treated as empty."""
    snake_case = F.btrim(
        F.regexp_replace(F.lower(raw_name), r"[^\p{L}\p{N}_]+", "_"), F.lit("_")
    )
    return _evaluate_once(
        snake_case,
        lambda name: F.when(name != "", name).otherwise(FALLBACK_COLUMN_NAME),
    )


def standardize_header(raw_names: Column) -> Column:
    """Apply the :func:`standardize_names` rules to an array column, row by row and without a shuffle."""

    def resolve_collisions(bases: Column) -> Column:
        has_collisions = F.size(F.array_distinct(bases)) < F.size(bases)
        suffixed = F.transform(
            bases,
            lambda base, position: _add_collision_suffix(
                raw_names, bases, base, position
            ),
        )
        return F.when(has_collisions, suffixed).otherwise(bases)

    return _evaluate_once(F.transform(raw_names, base_name), resolve_collisions)


def _add_collision_suffix(
    raw_names: Column, bases: Column, base: Column, position: Column
) -> Column:
    """Append an unused numeric suffix, assigned in raw-name order, if other columns share the base name."""

    def sort_key(index: Column) -> Column:
        return F.struct(
            F.coalesce(raw_names[index], F.lit("")).alias("raw"), index.alias("place")
        )

    indices = F.sequence(F.lit(0), F.size(bases) - 1)
    colliding_indices = F.filter(indices, lambda index: bases[index] == base)
    rank = F.size(
        F.filter(colliding_indices, lambda index: sort_key(index) < sort_key(position))
    )
    available_names = F.array_except(
        F.transform(indices, lambda suffix: F.concat_ws("_", base, suffix)), bases
    )
    return F.when(F.size(colliding_indices) > 1, available_names[rank]).otherwise(base)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once; inside a lambda Spark would recompute it per reference."""
    return F.transform(F.array(value), func)[0]
