"""Renaming, checking, dropping and ordering columns. These work on the schema and start no job."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tablewash.functions.cells import quoted
from tablewash.functions.names import standardize_names
from tablewash.rules import RuleError, Rules


def standardize_columns(table: DataFrame) -> DataFrame:
    """Give the columns their standardized names. Renaming is by position, so equal raw names are fine."""
    return table.toDF(*standardize_names(table.columns))


def bind_rules(rules: Rules, raw_names: Sequence[str]) -> Rules:
    """The rules with their columns in standardized spelling.

    A rule may give a column's raw name or its standardized name, exactly; the raw name is tried first.

    Raises:
        RuleError: Naming every rule column that is not among the names.
    """
    names = standardize_names(raw_names)
    by_raw_name = defaultdict(list)
    for raw_name, name in zip(raw_names, names):
        by_raw_name[raw_name].append(name)
    targets = {name: [name] for name in names} | by_raw_name
    if missing := [name for name in rules.columns if name not in targets]:
        raise RuleError(f"The rules name columns that the table lacks: {missing}")
    return rules.renamed(targets)


def select_columns(table: DataFrame, names: Sequence[str]) -> DataFrame:
    """The columns of exactly these names."""
    return table.select(*map(quoted, names))


def drop_columns(table: DataFrame, names: Sequence[str]) -> DataFrame:
    """The table without the columns of exactly these names. Names that it lacks are ignored."""
    return select_columns(table, [name for name in table.columns if name not in names])


def order_columns(table: DataFrame) -> DataFrame:
    """The table with its columns sorted by name, by code point."""
    return select_columns(table, sorted(table.columns))
