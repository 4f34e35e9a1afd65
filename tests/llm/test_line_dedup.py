"""Test the suffix array against a naive sort, and line deduplication against brute force."""

import os
import random
from collections import Counter

import pytest

from tests.helpers import collect_dicts, collect_sorted_tuples
from tests.llm.corpora import (
    documents,
    make_df,
    load_sample_texts,
    with_conflicting_columns,
)
from wearily.llm import queries
from wearily.llm.line_dedup import dedup_lines
from wearily.llm.suffix_array import rank_suffixes, build_suffix_array


def reference_dedup(texts, min_lines=3, min_chars=50):
    """Return each deduplicated text and its removed line numbers by checking every run of lines."""
    seen, results = set(), []
    for text in texts:
        lines = text.split("\n")
        line_numbers = [n for n, line in enumerate(lines) if line.strip(" \t\r\v\f")]
        duplicates = set()
        for start in range(len(line_numbers)):
            for end in range(start + 1, len(line_numbers) + 1):
                run = tuple(lines[n] for n in line_numbers[start:end])
                if run in seen and (
                    len(run) >= min_lines or sum(map(len, run)) >= min_chars
                ):
                    duplicates.update(range(start, end))
                seen.add(run)
        removed = {line_numbers[i] for i in duplicates}
        removed.update(
            n
            for i in duplicates
            if i - 1 in duplicates
            for n in range(line_numbers[i - 1], line_numbers[i])
        )
        deduped_text = "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        )
        results.append((deduped_text, sorted(removed)))
    return results


def collect_sorted_by_id(deduped_df):
    return [
        row[1:]
        for row in collect_sorted_tuples(deduped_df, "doc_id", "text", "removed_lines")
    ]


def test_suffix_array_and_lcp_match_naive_sort(spark):
    rng = random.Random(0)
    shared = rng.choices(range(3), k=23)
    segments = [
        [0] * 21,
        [*shared, 0],
        [1, *shared, 2],
        shared,
        shared,
        [2],
        [0, 1] * 8,
    ]
    # Each sequence holds up to two segments, separated by a one-position gap.
    starts = [
        0 if n % 2 == 0 else len(segments[n - 1]) + 1 for n in range(len(segments))
    ]
    rows = [
        (n // 2, starts[n] + i, symbol, len(segment) - i, len(segment))
        for n, segment in enumerate(segments)
        for i, symbol in enumerate(segment)
    ]
    schema = (
        "sequence bigint, pos int, symbol bigint, remaining int, stretch_length int"
    )
    suffix_array_df = build_suffix_array(rank_suffixes(make_df(spark, rows, schema)))

    suffix_counts = Counter(
        tuple(segment[i:]) for segment in segments for i in range(len(segment))
    )
    sorted_suffixes = sorted(suffix_counts)
    assert collect_sorted_tuples(
        suffix_array_df, "index", "remaining", "copies", "lcp"
    ) == [
        (
            index,
            len(suffix),
            suffix_counts[suffix],
            len(os.path.commonprefix([previous, suffix])),
        )
        for index, (previous, suffix) in enumerate(
            zip([(), *sorted_suffixes], sorted_suffixes)
        )
    ]


@pytest.mark.parametrize("min_lines, min_chars", [(3, 50), (1, 50), (5, 7)])
def test_random_lines_match_reference(spark, min_lines, min_chars):
    rng = random.Random(min_lines)
    common_lines = ["a", "b", "cc", "ddd", "", " ", "long " * 10, "half " * 5]

    def random_line():
        return rng.choice(common_lines) if rng.random() < 0.85 else str(rng.random())

    texts = [
        "\n".join(random_line() for _ in range(rng.randint(1, 14))) for _ in range(50)
    ]
    deduped_df = dedup_lines(documents(spark, texts), min_lines, min_chars)
    assert collect_sorted_by_id(deduped_df) == reference_dedup(
        texts, min_lines, min_chars
    )


def test_sample_data_matches_reference(spark, data_dir):
    texts = [text for _, text in sorted(load_sample_texts(spark, data_dir).items())]
    assert collect_sorted_by_id(
        queries.deduplicated_lines(spark, data_dir)
    ) == reference_dedup(texts)


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(f"line {n}" for n in range(20_000))
    texts = [None, "", "\n\n\n\n", "a\nb\nc", long_text, f"new\n{long_text}", "a\nb\nx"]
    docs = documents(
        spark, texts, [(3, "a\nb\nc"), (None, "a\n\nb\nc\nd"), (None, None)]
    )
    deduped_df = dedup_lines(
        with_conflicting_columns(
            docs, "key", "row", "lines", "removed", "removed_lines"
        )
    )
    assert collect_sorted_tuples(
        deduped_df, "doc_id", "text", "removed_lines", "key"
    ) == [
        (None, None, [], "clash"),
        (None, "d", [0, 1, 2, 3], "clash"),
        (0, None, [], "clash"),
        (1, "", [], "clash"),
        (2, "\n\n\n\n", [], "clash"),
        (3, "a\nb\nc", [], "clash"),
        (3, "a\nb\nc", [], "clash"),
        (4, long_text, [], "clash"),
        (5, "new", list(range(1, 20_001)), "clash"),
        (6, "a\nb\nx", [], "clash"),
    ]


def test_handles_empty_input(spark):
    assert collect_dicts(dedup_lines(documents(spark, []))) == []
