"""Filter low-quality documents by detecting outliers within each language and source.

Typical word lengths and symbol ratios differ between German prose and a code forum, so the
thresholds are not constants. They are interquartile range (IQR) fences computed per group from
mergeable quantile sketches: each task sketches its own rows, and only the sketches are shuffled.
They are merged in two stages, so even the largest source does not send them all to one task.
Unlike a percentile cutoff, an IQR fence rejects nothing in a group that has no outliers.

All logic uses Spark SQL expressions; there are no Python UDFs.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.functions.cells import column, safe_divide
from tablewash.llm.documents import evaluate_once, unique_column_name
from tablewash.llm.words import has_word, split_words
from tablewash.operators.sketches import sketch_quantiles
from tablewash.operators.skew import lookup_join, null_safe_join
from tablewash.sources.scratch import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8


@dataclass(frozen=True)
class Signal:
    """A quality signal, defined as the ratio of two counts from :func:`text_counts`.

    Attributes:
        resolution: Lower bound on a group's IQR. Without it, a single symbol would be an outlier
            in any group where three quarters of the documents have none.
        two_sided: Whether to flag low outliers as well as high ones.
    """

    part: str
    whole: str
    resolution: float
    two_sided: bool = False


SIGNALS = {
    "word_length": Signal("word_chars", "n_words", 0.7, two_sided=True),
    "symbols": Signal("n_symbols", "n_words", 0.04),
    "capitals": Signal("n_capitals", "word_chars", 0.08),
    "non_letters": Signal("n_non_letters", "word_chars", 0.1),
    "duplicate_lines": Signal("n_dup_lines", "n_lines", 0.17),
    "repeated_words": Signal("n_repeat_words", "n_words", 0.09),
}


def text_counts(text: Column) -> Column:
    """Return a struct of counts over the full text. All counts are 0 for null input.

    Fields:
        n_words: Number of words.
        word_chars: Code points in words.
        n_symbols: Occurrences of the characters ``#*$%&|<>``.
        n_dup_lines: Non-blank lines that duplicate an earlier line.
        n_repeat_words: Words covered by 8-word windows that occur more than once.
        n_lines: Non-blank lines.
        n_capitals: Uppercase letters.
        n_non_letters: Characters in words that are neither letters nor marks.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))

    def build_counts(words: Column, lines: Column) -> Column:
        count_exprs = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\p{M}\x20\x09-\x0D]")),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in count_exprs.items())
        )

    lines = F.filter(F.split(text, "\n"), has_word)
    return evaluate_once(
        split_words(text),
        lambda words: evaluate_once(
            lines, lambda non_blank: build_counts(words, non_blank)
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate windows.

    Windows are sorted so that duplicates are adjacent. The sort is skipped if all windows are distinct.
    """

    def count_repeats(windows: Column) -> Column:
        indexed = F.transform(
            windows,
            lambda window, start: F.struct(
                window.alias("window"), start.alias("start")
            ),
        )
        n_covered = evaluate_once(
            evaluate_once(F.sort_array(indexed), find_duplicate_starts),
            count_covered_words,
        )
        return F.when(
            F.size(F.array_distinct(windows)) < F.size(windows), n_covered
        ).otherwise(0)

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                F.get(sorted_windows, i - 1)["window"],
                F.get(sorted_windows, i + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(starts, lambda start, i: start - F.get(starts, i - 1))
        return F.aggregate(
            gaps, F.lit(0), lambda acc, gap: acc + F.least(gap, F.lit(REPEAT_WINDOW))
        )

    starts = F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1)
    windows = F.transform(
        starts, lambda start: F.array_join(F.slice(words, start, REPEAT_WINDOW), " ")
    )
    return F.when(
        F.size(words) > REPEAT_WINDOW, evaluate_once(windows, count_repeats)
    ).otherwise(0)


def evaluate_quality(
    docs: DataFrame,
    *,
    by: Sequence[str] = ("lang", "source"),
    signals: Mapping[str, Signal] = SIGNALS,
    fence: float = 3.0,
    min_group_docs: int = 50,
    text_column: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Compute quality metrics for each document and flag whether to keep it.

    A document fails the base rules if it has under 20 words or over 30% of them in repeated windows.
    Thresholds are computed from, and applied to, the remaining documents: each signal must lie within
    ``fence`` IQRs of its group's quartiles. The bounds are inclusive.

    Args:
        by: Grouping columns, coarsest first. Null is treated as its own group.
        min_group_docs: Minimum group size. Smaller groups fall back to the thresholds of their parent
            group, and ultimately to those of the whole corpus.
        keep: Input columns to return; defaults to all. They are materialized with the counts, so the
            counts are computed once and no shuffle is needed to join them back to the texts.

    Returns:
        Every input row, with the counts from :func:`text_counts`, ``base_failed``, ``out_of_range`` (the
        names of the outlier signals) and ``kept``. These overwrite columns of the same name. Null and
        empty texts fail the base rules, and long texts are not truncated. Duplicate rows are counted
        separately and get the same result. Empty input produces an empty DataFrame.
    """
    evaluated = _apply_quality_rules(
        docs,
        by,
        signals,
        fence,
        min_group_docs,
        text_column,
        docs.columns if keep is None else keep,
    )
    added_names = [
        *evaluated.schema["counts"].dataType.names,
        "base_failed",
        "out_of_range",
        "kept",
    ]
    input_columns = [
        F.col("row")[name].alias(name)
        for name in evaluated.schema["row"].dataType.names
        if name.lower() not in added_names
    ]
    return evaluated.select(
        *input_columns, "counts.*", "base_failed", "out_of_range", "kept"
    )


def drop_low_quality(
    docs: DataFrame,
    *,
    by: Sequence[str] = ("lang", "source"),
    text_column: str = "text",
    **options: object,
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, unchanged."""
    struct_name = unique_column_name(docs, "document")
    packed = docs.withColumn(struct_name, F.struct(*map(column, docs.columns)))
    evaluated = evaluate_quality(
        packed, by=by, text_column=text_column, keep=[struct_name], **options
    )
    return evaluated.filter("kept").select(f"{struct_name}.*")


def _apply_quality_rules(
    docs: DataFrame,
    by: Sequence[str],
    signals: Mapping[str, Signal],
    fence: float,
    min_group_docs: int,
    text_column: str,
    keep: Sequence[str],
) -> DataFrame:
    levels = [F.lit("corpus"), *(column(name).cast("string") for name in by)]
    group_columns = {f"group_{depth}": value for depth, value in enumerate(levels)}
    metrics = docs.select(
        F.struct(*map(column, keep)).alias("row"),
        *(value.alias(name) for name, value in group_columns.items()),
        text_counts(column(text_column)).alias("counts"),
    )
    counts = F.col("counts")
    keys = list(group_columns)
    too_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )
    base_failed = (counts["n_words"] < MIN_WORDS) | too_repetitive
    metrics = materialize(metrics, "measures").withColumn("base_failed", base_failed)

    values = {
        name: safe_divide(counts[signal.part], counts[signal.whole])
        for name, signal in signals.items()
    }
    quartiles = _group_quartiles(
        metrics.filter(~F.col("base_failed")), keys, values, min_group_docs
    )
    outliers = [
        F.when(
            _is_outlier(
                values[name], F.col("quartiles")[f"signal_{name}"], signal, fence
            ),
            F.lit(name),
        )
        for name, signal in signals.items()
    ]
    return (
        lookup_join(metrics, quartiles, keys, "left")
        .withColumn("out_of_range", F.array_compact(F.array(*outliers)))
        .withColumn("kept", ~F.col("base_failed") & (F.size("out_of_range") == 0))
    )


def _group_quartiles(
    df: DataFrame, keys: list[str], values: Mapping[str, Column], min_docs: int
) -> DataFrame:
    """Compute each value's ``quartiles`` per leaf group, falling back to the nearest ancestor with enough rows."""
    levels = [keys[: depth + 1] for depth in range(len(keys))]
    rollup_keys = {
        key: F.when(F.col("depth") > i, F.col(key)) for i, key in enumerate(keys)
    }
    depths = F.explode(F.lit([len(level) for level in levels])).alias("depth")
    signal_columns = {f"signal_{name}": value for name, value in values.items()}
    exploded = (
        df.withColumns(signal_columns).select("*", depths).withColumns(rollup_keys)
    )
    by_signal = F.map_from_entries(F.collect_list(F.struct("column_name", "quantiles")))
    summaries = (
        sketch_quantiles(exploded, ["depth", *keys], list(signal_columns), [0.25, 0.75])
        .groupBy("depth", *keys)
        .agg(F.max("n").alias("docs"), by_signal.alias("quartiles"))
    )
    summaries = materialize(summaries, "quartiles")

    resolved = summaries.filter(F.col("depth") == 1).select(keys[0], "quartiles")
    for level in levels[1:]:
        groups = summaries.filter(F.col("depth") == len(level))
        inherited = resolved.withColumnRenamed("quartiles", "inherited")
        quartiles = F.when(F.col("docs") >= min_docs, F.col("quartiles")).otherwise(
            F.col("inherited")
        )
        resolved = null_safe_join(groups, inherited, level[:-1]).select(
            *level, quartiles.alias("quartiles")
        )
    return materialize(resolved, "limits")


def _is_outlier(
    value: Column, quartiles: Column, signal: Signal, fence: float
) -> Column:
    margin = fence * F.greatest(quartiles[1] - quartiles[0], F.lit(signal.resolution))
    too_high = value > quartiles[1] + margin
    return too_high | (value < quartiles[0] - margin) if signal.two_sided else too_high
