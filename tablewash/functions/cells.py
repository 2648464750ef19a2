"""Column expression helpers shared by all operators."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StructField

_FULL_PRECISION_JSON = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def quoted(name: str) -> str:
    """Quote an identifier so that its dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with this literal name."""
    return F.col(quoted(name))


def is_floating(data_type: DataType) -> bool:
    """Return whether the type is floating-point, and so can hold NaN, infinity and negative zero."""
    return isinstance(data_type, (FloatType, DoubleType))


def nan_to_null(field: StructField) -> Column:
    """Return the column with NaN replaced by null."""
    value = column(field.name)
    return F.when(~F.isnan(value), value) if is_floating(field.dataType) else value


def finite_or_null(value: Column) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    number = value.cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def total(value: Column | str) -> Column:
    """Sum over a group, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def count_true(conditions: Sequence[Column]) -> Column:
    """Count the conditions that are true in each row. Conditions must not be null."""
    if len(conditions) <= 1:
        return conditions[0].cast("int") if conditions else F.lit(0)
    mid = len(conditions) // 2
    return count_true(conditions[:mid]) + count_true(conditions[mid:])


def text_shape(text: Column) -> Column:
    """Mask every ASCII digit as ``9`` and every ASCII letter as ``a``."""
    return F.regexp_replace(F.regexp_replace(text, "[0-9]", "9"), "[A-Za-z]", "a")


def row_digest(fields: Sequence[StructField]) -> Column:
    """Compute a 32-byte SHA-256 row hash over the given columns.

    Flat rows share a digest when ``distinct`` would treat them as duplicates: nulls are equal, NaN equals NaN,
    and an empty string differs from null. This lets a job identify a wide row without storing it.
    """
    values = [
        (
            column(field.name) + 0.0
            if is_floating(field.dataType)
            else column(field.name)
        ).alias(str(index))
        for index, field in enumerate(fields)
    ]
    return F.unhex(F.sha2(F.to_json(F.struct(*values), _FULL_PRECISION_JSON), 256))


def unpivot_columns(
    names: Sequence[str], build_fields: Callable[[str], Mapping[str, Column]]
) -> Column:
    """Generate one row per column, with ``column_name`` and the fields returned by ``build_fields(name)``.

    In ``select`` it unpivots a wide row into one row per cell. In ``agg`` the fields are aggregates,
    and a single pass over the table yields a row of statistics for every column.
    """
    if not names:
        raise ValueError("At least one column is needed")
    fields_by_column = {name: build_fields(name) for name in names}
    values = [
        value
        for name, fields in fields_by_column.items()
        for value in (F.lit(name), *fields.values())
    ]
    return F.stack(F.lit(len(fields_by_column)), *values).alias(
        "column_name", *fields_by_column[names[0]]
    )
