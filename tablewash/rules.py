"""Cleaning rules and job configuration, with rule file validation."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from tablewash.functions.dates import DATE_FORMATS


class RuleError(ValueError):
    """Raised when rules are malformed or do not match the table. The message lists every error found."""


@dataclass(frozen=True)
class Rules:
    """Column-level cleaning rules, applied in field order.

    Attributes:
        drop: Columns to drop. Later rules on these columns are ignored.
        dates: Columns to parse as dates; unparseable strings become null.
        required: Columns that must be non-null for a row to be kept.
        constants: Fill value per column, given as a string and cast to the column's type.
        medians: Numeric columns to impute with the lower median.
        modes: Columns to impute with the most frequent value.
        date_layouts: Date formats to try, in order, when parsing ``dates``.

    If a column has several imputation rules, the first that yields a value is used.
    """

    drop: Sequence[str] = ()
    dates: Sequence[str] = ()
    required: Sequence[str] = ()
    constants: Mapping[str, str] = field(default_factory=dict)
    medians: Sequence[str] = ()
    modes: Sequence[str] = ()
    date_layouts: Sequence[str] = DATE_FORMATS

    def __post_init__(self) -> None:
        for name in ("drop", "dates", "required", "medians", "modes", "date_layouts"):
            entries = getattr(self, name)
            if isinstance(entries, str):
                raise RuleError(
                    f"{name} must be a list, not the single text {entries!r}"
                )
            object.__setattr__(self, name, tuple(dict.fromkeys(entries)))

    @property
    def filled(self) -> list[str]:
        """The distinct columns that have an imputation rule."""
        return list(dict.fromkeys([*self.constants, *self.medians, *self.modes]))

    @property
    def columns(self) -> list[str]:
        """The distinct columns referenced by any rule."""
        return list(
            dict.fromkeys([*self.drop, *self.dates, *self.required, *self.filled])
        )

    def renamed(self, column_mapping: Mapping[str, Sequence[str]]) -> "Rules":
        """Return a copy with each column replaced by its mapped columns. Rules on unmapped columns are dropped."""

        def map_columns(names: Iterable[str]) -> list[str]:
            return [target for name in names for target in column_mapping.get(name, ())]

        return replace(
            self,
            drop=map_columns(self.drop),
            dates=map_columns(self.dates),
            required=map_columns(self.required),
            constants={
                target: value
                for name, value in self.constants.items()
                for target in map_columns([name])
            },
            medians=map_columns(self.medians),
            modes=map_columns(self.modes),
        )

    def restricted_to(self, columns: Iterable[str]) -> "Rules":
        """Return a copy containing only the rules for the given columns."""
        return self.renamed({name: [name] for name in columns})


@dataclass(frozen=True)
class JobConfig:
    """The input path, output path and cleaning rules defined in a rule file."""

    input_path: str
    output_path: str
    rules: Rules

    @classmethod
    def from_document(cls, document: Any) -> "JobConfig":
        """Validate and load a parsed rule file. Unknown keys are rejected so typos are not silently ignored."""
        if errors := list(
            _iter_validation_errors(document, _RULE_FILE_SCHEMA, "rule file")
        ):
            raise RuleError("Invalid rules: " + "; ".join(errors))
        cleaning_config = document["cleaning_config"]
        null_config = cleaning_config["null_handling_config"]
        rules = Rules(
            drop=cleaning_config["cols_to_drop"],
            dates=cleaning_config["date_cols"],
            required=null_config.get("drop_rows_if_null", ()),
            constants=null_config.get("impute_with_category", {}),
            medians=null_config.get("impute_with_median", ()),
            modes=null_config.get("impute_with_mode", ()),
            date_layouts=cleaning_config.get("date_layouts") or DATE_FORMATS,
        )
        return cls(document["data_path"], document["processed_data_path"], rules)

    def to_document(self) -> dict[str, Any]:
        """Return the config as a serializable dict in the rule file format."""
        return {
            "data_path": self.input_path,
            "processed_data_path": self.output_path,
            "cleaning_config": {
                "cols_to_drop": list(self.rules.drop),
                "date_cols": list(self.rules.dates),
                "date_layouts": list(self.rules.date_layouts),
                "null_handling_config": {
                    "drop_rows_if_null": list(self.rules.required),
                    "impute_with_category": dict(self.rules.constants),
                    "impute_with_median": list(self.rules.medians),
                    "impute_with_mode": list(self.rules.modes),
                },
            },
        }


@dataclass(frozen=True)
class _Setting:
    expected: str
    accepts: Callable[[Any], bool]
    optional: bool = False


def _all_text(values: Iterable[Any]) -> bool:
    return all(isinstance(value, str) for value in values)


_PATH = _Setting(
    "a non-blank path", lambda value: isinstance(value, str) and bool(value.strip())
)
_LIST = _Setting(
    "a list of texts", lambda value: isinstance(value, list) and _all_text(value)
)
_OPTIONAL_LIST = replace(_LIST, optional=True)
_OPTIONAL_MAP = _Setting(
    "a mapping from column names to texts",
    lambda value: isinstance(value, dict) and _all_text([*value, *value.values()]),
    optional=True,
)

# Allowed rule file keys and their validators.
_RULE_FILE_SCHEMA = {
    "data_path": _PATH,
    "processed_data_path": _PATH,
    "cleaning_config": {
        "cols_to_drop": _LIST,
        "date_cols": _LIST,
        "date_layouts": _OPTIONAL_LIST,
        "null_handling_config": {
            "drop_rows_if_null": _OPTIONAL_LIST,
            "impute_with_category": _OPTIONAL_MAP,
            "impute_with_median": _OPTIONAL_LIST,
            "impute_with_mode": _OPTIONAL_LIST,
        },
    },
}


def _iter_validation_errors(
    value: Any, schema: dict | _Setting, location: str
) -> Iterator[str]:
    if isinstance(schema, _Setting):
        if not schema.accepts(value):
            yield f"{location} must be {schema.expected}"
    elif not isinstance(value, dict):
        yield f"{location} must be a mapping"
    else:
        yield from (
            f"{location} has the unknown key {key!r}"
            for key in value
            if key not in schema
        )
        for key, subschema in schema.items():
            if key in value:
                yield from _iter_validation_errors(value[key], subschema, key)
            elif isinstance(subschema, dict) or not subschema.optional:
                yield f"{location} lacks the key {key!r}"
