"""Test substring deduplication against a sliding-window lookup, and maximal repeats against brute force."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from rankmill.llm import queries, suffix_array
from rankmill.llm.repeats import (
    RepeatOptions,
    remove_repeats,
    find_repeat_groups,
    find_repeated_spans,
)
from tests.llm.support import (
    assert_documents_equal,
    assert_rows_equal,
    get_data_dir,
    create_documents_df,
    replace_random_words,
    make_edge_case_rows,
    prose,
    read_sample_rows,
)
from tests.support.tables import collect_tuples


def compute_expected_repeat_removal(rows, min_length=50):
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, data in sorted(row for row in encoded_rows if row[0] is not None):
        for start in range(len(data) - min_length + 1):
            first_doc_by_window.setdefault(data[start : start + min_length], doc_id)
    for doc_id, data in encoded_rows:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (
                doc_id is not None
                and first_doc_by_window[data[start : start + min_length]] < doc_id
            ):
                removal_mask[start : start + min_length] = b"\1" * min_length
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", removal_mask)
        ]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def make_repeated_substring_rows():
    passage = prose(20, 60)
    digits = "".join(map(str, range(100, 130)))
    rows = [
        (1000 + n, f"{prose(n + 30, n % 9)} {passage[n % 7 :]} {prose(n + 130, n % 5)}")
        for n in range(40)
    ]
    rows += [
        (2000 + n, replace_random_words(prose(21, 150), n, n % 4)) for n in range(20)
    ]
    rows += [
        (3000, digits),
        (3001, f"<{digits[:49]}>"),
        (3002, f"<{digits[5:55]}>"),
        (3003, digits[:50] + digits[:50]),
    ]
    rows += [
        (3004, digits[30:60]),
        (3005, digits[60:]),
        (3006, "a" * 70),
        (3007, "ab" * 40),
        (3008, prose(22, 30) * 2),
    ]
    return [
        *rows,
        (3009, "\0" * 60),
        (3010, "\0" * 55 + "x" + "\0" * 49),
        (60, prose(10, 120_000)[300_000:300_900]),
    ]


@pytest.mark.parametrize(
    "options",
    [
        RepeatOptions(),
        RepeatOptions(block_bytes=40_000, crowded_votes=3),
        RepeatOptions(min_length=21),
    ],
)
def test_removes_exactly_the_substrings_seen_in_earlier_documents(spark, options):
    rows = make_edge_case_rows() + make_repeated_substring_rows()
    assert_rows_equal(
        find_repeated_spans(create_documents_df(spark, rows), options),
        compute_expected_repeat_removal(rows, options.min_length),
    )


def test_spans_match_reference_on_binary_alphabet(spark):
    rng = random.Random(1)
    rows = [
        (n, "".join(rng.choices("a\0", [9, 1], k=rng.randrange(200))))
        for n in range(150)
    ]
    assert_rows_equal(
        find_repeated_spans(create_documents_df(spark, rows)),
        compute_expected_repeat_removal(rows),
    )


def test_repeat_groups_list_every_occurrence(spark):
    texts = {
        doc_id: text.encode() for doc_id, text in make_repeated_substring_rows()[:60]
    }
    groups = defaultdict(list)
    for group_id, *occurrence in collect_tuples(
        find_repeat_groups(
            create_documents_df(spark, make_repeated_substring_rows()[:60])
        )
    ):
        groups[group_id].append(occurrence)
    assert max(map(len, groups.values())) == 40
    for occurrences in groups.values():
        first_doc_id, doc_id, start, length = occurrences[0]
        pattern = re.compile(
            b"(?=%s)" % re.escape(texts[doc_id][start : start + length])
        )
        expected = [
            (other_id, match.start())
            for other_id, text in texts.items()
            for match in pattern.finditer(text)
        ]
        assert length >= 50 and first_doc_id == min(expected)[0]
        assert (
            sorted((doc_id, start) for _, doc_id, start, _ in occurrences) == expected
        )


@pytest.mark.parametrize("seed", range(20))
def test_interval_scan_finds_maximal_repeats(seed):
    rng = random.Random(seed)
    strings = sorted(
        {bytes(rng.choices(b"\0ab", k=rng.randint(3, 12))) for _ in range(8)}
    )
    has_duplicate = [rng.random() < 0.3 for _ in strings]
    occurrences_by_substring = defaultdict(list)
    for string_index, string in enumerate(strings):
        for start in range(len(string)):
            for end in range(start + 3, len(string) + 1):
                for copy_index in range(1 + has_duplicate[string_index]):
                    context = (
                        string[:start][-1:] or (string_index, copy_index),
                        string[end : end + 1] or (string_index, copy_index),
                    )
                    occurrences_by_substring[string[start:end]].append(
                        ((string_index, start), *context)
                    )
    expected = [
        (len(substring), sorted(set(positions)))
        for substring, (positions, left_contexts, right_contexts) in (
            (substring, zip(*occurrences))
            for substring, occurrences in occurrences_by_substring.items()
        )
        if len(set(left_contexts)) > 1 and len(set(right_contexts)) > 1
    ]

    matrix = np.array([list(string.ljust(12, b"\0")) for string in strings], np.uint8)
    suffixes = suffix_array.build_suffix_array(
        matrix, np.array([*map(len, strings)]), np.array(has_duplicate), 3
    )
    repeats = suffix_array.find_maximal_repeats(suffixes, 3)
    positions_by_repeat = defaultdict(list)
    for repeat_id, length, string_index, offset in zip(
        repeats.repeat, repeats.length, repeats.string, repeats.offset
    ):
        positions_by_repeat[repeat_id, length].append((string_index, offset))
    assert sorted(
        (length, sorted(positions))
        for (_, length), positions in positions_by_repeat.items()
    ) == sorted(expected)


def test_removal_preserves_utf8_boundaries_and_all_columns(spark):
    shared = "0123456789" * 6
    # In UTF-8, the characters before the repeat share their last byte, and those after it share their first.
    rows = [
        (1, f"é{shared}é"),
        (2, f"a©{shared}èz"),
        (3, None),
        (4, ""),
        (None, shared),
    ]
    expected = [rows[0], (2, "a©èz"), *rows[2:]]
    assert_documents_equal(remove_repeats(create_documents_df(spark, rows)), expected)


def test_empty_input(spark):
    assert find_repeated_spans(create_documents_df(spark, [])).count() == 0


def test_query_scans_input_once_and_matches_reference(spark):
    result_df = queries.repeated_passages(spark, get_data_dir())
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(cleaned_bytes),
            len(spans),
            hashlib.sha256(cleaned_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, cleaned_bytes in compute_expected_repeat_removal(
            read_sample_rows("documents", "doc_id", "text")
        )
    ]
    assert_rows_equal(result_df, expected)
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )
    assert final_plan.count("FileScan") == 1
