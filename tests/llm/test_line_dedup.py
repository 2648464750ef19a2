import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewash.llm.edit_distance import (
    bigram_sketches,
    is_within_distance,
    may_be_within_distance,
)
from tablewash.llm.line_dedup import remove_repeated_lines
from tests.helpers import assert_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    create_documents_df,
    assign_random_ids,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[-1] + 1))
    return row[-1]


def brute_force_line_dedup(rows, max_edits, min_chars, min_near_chars):
    def is_near_duplicate(left, right):
        max_distance = min(
            max_edits, min(len(left), len(right)) * max_edits // min_near_chars
        )
        return abs(len(left) - len(right)) <= max_distance >= edit_distance(left, right)

    seen = set()
    for doc_id, text in sorted(rows):
        lines = text.split("\n") if text else []
        output_lines = []
        exact_count = 0
        near_count = 0
        for line in lines:
            if (
                len(line) < min_chars and not any(map(str.isalnum, line))
            ) or not split_words(line):
                output_lines.append(line)
                continue
            if line in seen:
                exact_count += 1
            elif any(is_near_duplicate(line, seen_line) for seen_line in seen):
                near_count += 1
            else:
                output_lines.append(line)
            seen.add(line)
        yield doc_id, text and "\n".join(output_lines), len(
            lines
        ), exact_count, near_count


def apply_char_edits(rng, line, num_edits):
    for _ in range(num_edits):
        index = rng.randrange(len(line) + 1)
        line = (
            line[:index]
            + rng.choice(["", "a", "é", "🙂"])
            + line[index + rng.randrange(2) :]
        )
    return line


@settings(max_examples=1_500, deadline=None)
@given(st.text("abé", max_size=14), st.text("abé", max_size=14), st.integers(0, 6))
def test_banded_distance_and_prefilter_agree_with_full_edit_distance(
    left, right, max_distance
):
    assert is_within_distance(left, right, max_distance) == (
        edit_distance(left, right) <= max_distance
    )
    sketches = bigram_sketches([left, right])
    assert may_be_within_distance(
        sketches[:1], sketches[1:], edit_distance(left, right)
    )


@pytest.mark.parametrize(
    "max_edits, tile_lines, fan_out",
    [(3, 1_024, 100), (3, 2, 100), (1, 3, 3), (0, 1_024, 100)],
)
def test_matches_brute_force(
    spark, as_if_large, configure, monkeypatch, max_edits, tile_lines, fan_out
):
    monkeypatch.setattr("tablewash.llm.tally.FAN_OUT", fan_out)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    rng = random.Random(tile_lines + max_edits)
    base_lines = [
        "".join(rng.choices("abc dé", k=length))
        for length in (5, 9, 12, 13, 14, 15, 25, 40)
    ]
    base_lines += ["ab" * 9, " " * 15]
    lines = [
        apply_char_edits(rng, rng.choice(base_lines), rng.randrange(6))
        for _ in range(360)
    ]
    rows = assign_random_ids(
        ["\n".join(lines[i : i + 4]) for i in range(0, len(lines), 4)] + EDGE_CASE_TEXTS
    )
    options = {"max_edits": max_edits, "min_chars": 6, "min_near_chars": 12}
    result = remove_repeated_lines(
        create_documents_df(spark, rows),
        **options,
        block_bytes=1_500,
        tile_lines=tile_lines,
    )
    assert_rows(result, brute_force_line_dedup(rows, **options))


def test_removes_duplicate_alphanumeric_lines_of_any_length(spark):
    text = "Menu\n7\né\n}\n\n});\n------------"
    result = remove_repeated_lines(create_documents_df(spark, [(1, text), (2, text)]))
    assert_rows(result, [(1, text, 7, 0, 0), (2, "}\n\n});", 7, 4, 0)])


def test_edit_threshold_scales_with_shorter_line_length(spark):
    # These lines are synthetic and the misspellings are intentional.
    original = (
        "Read more\nShare this\nSign up for our news\nAll rights belong to the owner"
    )
    within_threshold = (
        "Share this!\nSign up for our mews!\nAll lights belong to the ownrs"
    )
    beyond_threshold = "Read mores\nShore that\nSign op fir our new"
    result = remove_repeated_lines(
        create_documents_df(
            spark, [(1, original), (2, within_threshold), (3, beyond_threshold)]
        )
    )
    assert_rows(
        result,
        [(1, original, 4, 0, 0), (2, "", 3, 0, 3), (3, beyond_threshold, 3, 0, 0)],
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rng = random.Random(0)
    line = generate_text(rng, 10)
    long_line = generate_text(rng, 100_000)
    rows = [(1, f"{line}\n}}\n{line}!")] * 2 + [(None, f"{line}\n}}"), (None, None)]
    rows += [(2, long_line), (3, f"<{long_line}>")]
    expected = [(1, f"{line}\n}}", 3, 0, 1)] * 2 + [
        (None, "}", 2, 1, 0),
        (None, None, 0, 0, 0),
    ]
    expected += [(2, long_line, 1, 0, 0), (3, "", 1, 0, 1)]
    result = remove_repeated_lines(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    assert_rows(
        result,
        [
            (*row[:2], *["mine"] * len(CONFLICTING_COLUMN_NAMES), *row[2:])
            for row in expected
        ],
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "short")]])
def test_handles_input_without_candidate_pairs(spark, rows):
    assert_rows(
        remove_repeated_lines(create_documents_df(spark, rows)),
        brute_force_line_dedup(rows, 3, 10, 30),
    )
