"""Tests for line deduplication against a brute-force comparison with all earlier lines."""

import random
from collections import defaultdict
from os.path import commonprefix

import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, id_order, random_text, read_table_rows
from topicloom.llm import queries
from topicloom.llm.line_dedup import remove_repeated_lines


def is_within_one_edit(first, second):
    prefix_length = len(commonprefix([first, second]))
    first = first[prefix_length:]
    second = second[prefix_length:]
    return first[1:] == second[1:] or first[1:] == second or first == second[1:]


def edit_distance(first, second):
    costs = list(range(len(second) + 1))
    for i, char_a in enumerate(first, start=1):
        prev_costs, costs = costs, [i]
        for j, char_b in enumerate(second):
            costs.append(
                min(
                    prev_costs[j] + (char_a != char_b),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return costs[-1]


def brute_force(rows, min_length):
    """Return each row's id, deduplicated text, line count, and exact and near-duplicate indices."""
    seen, results = defaultdict(set), {}
    for doc_id, text in sorted(set(rows), key=lambda row: id_order(row[0])):
        lines, exact, near = (text or "").split("\n"), [], []
        for line_index, line in enumerate(line.strip(" \t\r") for line in lines):
            candidate_lengths = (
                range(len(line) - 1, len(line) + 2) if len(line) >= min_length else []
            )
            if line and line in seen[len(line)]:
                exact.append(line_index)
            elif line and any(
                is_within_one_edit(line, other)
                for n in candidate_lengths
                for other in seen[n]
            ):
                near.append(line_index)
            seen[len(line)].add(line)
        deduplicated_text = "\n".join(
            line for n, line in enumerate(lines) if n not in exact + near
        )
        results[doc_id, text] = doc_id, deduplicated_text, len(lines), exact, near
    return [results[row] for row in rows]


def assert_matches_brute_force(spark, rows, min_length=20):
    actual = remove_repeated_lines(documents(spark, rows), min_length)
    assert_same_rows(actual, brute_force(rows, min_length))


def test_detects_single_edit_at_every_position(spark):
    rng, rows = random.Random(3), []
    for position in range(42):
        for replacement, num_deleted in (("🌋", 1), ("é", 0), ("", 1), ("##", 1)):
            line = random_text(rng, 20).replace(" ", "_")[:41]
            rows += [
                line,
                line[:position] + replacement + line[position + num_deleted :],
            ]
    assert_matches_brute_force(spark, list(enumerate(rows)))


def test_short_lines_with_many_near_duplicates(spark):
    rng = random.Random(4)

    def make_text():
        lines = ("".join(rng.choices("ab", k=rng.randrange(14))) for _ in range(6))
        return "\n".join(lines)

    assert_matches_brute_force(
        spark, [(rng.randrange(10**12), make_text()) for _ in range(50)], min_length=1
    )


def test_edge_case_rows_and_very_long_lines(spark):
    rng = random.Random(5)
    notice = "All rights reserved, in the year 2024."
    long_line = random_text(rng, 30_000)
    rows = [
        (5, f"{notice}\r\n\r\n  {notice}\t\nTo.\nSo.\nTo.\n"),
        (-1, f"{long_line}\n\n"),
        (6, long_line[:123_456] + "#" + long_line[123_457:]),
        (7, "#" + long_line[1:-1] + "#"),
        (None, f"Its own line.\n{notice}"),
        (8, None),
        (9, ""),
        *[(10, f"A row that is given twice.\n{notice}")] * 2,
        (10, "Another text under that id."),
        *((100 + year, notice.replace("4", chr(0x4E00 + year))) for year in range(60)),
    ]
    assert_matches_brute_force(spark, rows)


def test_min_length_line_matches_shorter_earlier_line(spark):
    lines = ["a" * 19, "a" * 9 + "#" + "a" * 10, "a" * 18 + "#", "b" * 20, "b" * 19]
    actual = remove_repeated_lines(documents(spark, [(1, "\n".join(lines))])).first()
    assert (actual.exact_repeats, actual.near_repeats) == ([], [1])


@pytest.mark.parametrize("max_edits", [2, 3])
def test_larger_edit_distance_thresholds(spark, max_edits):
    rng = random.Random(6)
    random_lines = (
        "".join(rng.choices("abé🌋", k=rng.randint(1, 13))) for _ in range(200)
    )
    lines = list(dict.fromkeys(random_lines))
    expected = [
        n
        for n, line in enumerate(lines)
        if len(line) >= 4
        and any(edit_distance(line, other) <= max_edits for other in lines[:n])
    ]
    actual = remove_repeated_lines(
        documents(spark, [(1, "\n".join(lines))]), 4, max_edits=max_edits
    )
    assert actual.first().near_repeats == expected and len(expected) > 30


def test_empty_input(spark):
    assert_matches_brute_force(spark, [])


def test_sample_table_matches_brute_force_without_python_udfs(
    spark, tiny_tables, python_free
):
    rows = brute_force(read_table_rows(tiny_tables, "documents", "doc_id", "text"), 20)
    expected = [
        (i, line_count, len(exact), len(near), text)
        for i, text, line_count, exact, near in rows
    ]
    assert_same_rows(queries.repeated_lines(spark, tiny_tables), expected)
