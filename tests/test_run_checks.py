"""Test run output validation against a reference that parses each run's files line by line."""

import math
import re
from collections import Counter, defaultdict
from itertools import pairwise, zip_longest

import pytest

from rankmill.plans import run_checks
from tests.support.tables import assert_same_rows


def parse_bigint(text):
    return (
        int(text)
        if re.fullmatch(r" *[+-]?[0-9]+ *", text) and -(2**63) <= int(text) < 2**63
        else None
    )


def number(text):
    is_decimal = re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text
    )
    return float(text) if is_decimal and math.isfinite(float(text)) else None


def exceeds_tolerance(actual, expected):
    return abs(actual - expected) > 1e-10 + 1e-4 * abs(expected)


def get_first_matching_condition(**conditions):
    return next((name for name, applies in conditions.items() if applies), None)


def classify_line_error(file_name, line):
    fields = line.split("\t")
    if len(fields) != (2 if file_name.startswith("ranks") else 5):
        return "field_count"
    position, article_id, value = (
        [1, *fields] if len(fields) == 2 else [parse_bigint(fields[1]), *fields[2:4]]
    )
    return get_first_matching_condition(
        bad_position=position is None or position < 0,
        bad_id=position and parse_bigint(article_id) is None,
        bad_value=position and number(value) is None,
    )


def get_nonblank_lines(lines):
    return {line_id: line for line_id, line in lines.items() if line.strip()}


def parse_rank_entries(lines):
    valid_rows = {
        line_id: line.split("\t")
        for line_id, line in get_nonblank_lines(lines).items()
        if not classify_line_error("ranks", line)
    }
    return [
        (line_id, parse_bigint(article_id), number(value))
        for line_id, (article_id, value) in valid_rows.items()
    ]


def compare_ranks(run):
    """Return (article ID, expected rank, actual ranks, mismatch count) for each article."""
    expected = {
        article_id: value
        for _, article_id, value in parse_rank_entries(run["ranks.truth"])
    }
    actual = defaultdict(list)
    for _, article_id, value in parse_rank_entries(run["ranks.txt"]):
        actual[article_id].append(value)
    mismatches = Counter(
        key
        for key in expected
        for value in actual[key]
        if exceeds_tolerance(value, expected[key])
    )
    return [
        (key, expected.get(key), actual[key], mismatches[key])
        for key in {*expected, *actual}
    ]


def count_rank_lines(run):
    valid_count = len(parse_rank_entries(run["ranks.txt"]))
    return valid_count, len(get_nonblank_lines(run["ranks.txt"])) - valid_count


def expected_differences(run):
    for article_id, expected, actual, mismatches in compare_ranks(run):
        if kind := get_first_matching_condition(
            missing=not actual,
            extra=expected is None,
            wrong=mismatches,
            duplicate=actual[1:],
        ):
            yield article_id, expected, actual[-1] if actual else None, len(
                actual
            ), kind


def expected_values(run):
    (valid_count, malformed_count), comparisons = count_rank_lines(run), compare_ranks(
        run
    )
    flags = [
        (len(actual) > 1, not actual, expected is None, mismatches)
        for _, expected, actual, mismatches in comparisons
    ]
    error_counts = [malformed_count, *map(sum, zip((0, 0, 0, 0), *flags))]
    yield valid_count, *error_counts, valid_count > 0 and not any(error_counts)


def expected_order(run):
    (valid_count, malformed_count), entries = count_rank_lines(run), parse_rank_entries(
        run["ranks.txt"]
    )
    rank_sum = math.fsum(value for *_, value in entries)
    inversions = [
        line_id
        for (*_, prev), (line_id, _, curr) in pairwise(entries)
        if curr > prev and exceeds_tolerance(curr, prev)
    ]
    passed = (
        valid_count > 0
        and not malformed_count
        and not inversions
        and abs(rank_sum - 1) <= 1e-6
    )
    yield valid_count, malformed_count, rank_sum, len(inversions), min(
        inversions, default=None
    ), passed


def group_hits_by_query(lines):
    rows = [line.split("\t") for line in lines.values() if line.count("\t") == 4]
    hits = {row[0]: [] for row in rows if parse_bigint(row[1]) is not None}
    for query, position, article_id, score, title in rows:
        hit = parse_bigint(position), parse_bigint(article_id), number(score), title
        if None not in hit and hit[0] > 0:
            hits[query] = sorted([*hits[query], hit])
    return hits


def expected_verdicts(run):
    actual_by_query = group_hits_by_query(run["search.txt"])
    for query, expected_hits in group_hits_by_query(run["search.truth"]).items():
        actual_hits = actual_by_query.get(query, [])
        scores, titles = (
            {hit[1]: hit[field] for hit in expected_hits} for field in (2, 3)
        )
        pairs = list(zip(actual_hits, expected_hits))
        id_mismatches = [
            (actual, expected) for actual, expected in pairs if actual[1] != expected[1]
        ]
        verdict = get_first_matching_condition(
            no_answer=query not in actual_by_query,
            bad_positions=any(
                hit[0] != position for position, hit in enumerate(actual_hits, 1)
            ),
            wrong_count=len(actual_hits) != len(expected_hits),
            wrong_score=any(
                exceeds_tolerance(actual[2], expected[2]) for actual, expected in pairs
            ),
            wrong_article=any(
                exceeds_tolerance(scores.get(actual[1], math.inf), expected[2])
                for actual, expected in id_mismatches
            ),
            wrong_title=any(hit[3] != titles.get(hit[1]) for hit in actual_hits),
        )
        yield query, len(expected_hits), len(actual_hits), verdict or "pass"


def expected_graph(run):
    expected, actual = (
        list(run[file_name].values()) for file_name in ("graph.truth", "graph.txt")
    )
    differences = [
        line_no
        for line_no, (left, right) in enumerate(zip_longest(expected, actual), 1)
        if left != right
    ]
    missing = Counter(expected) - Counter(actual)
    extra = Counter(actual) - Counter(expected)
    yield len(expected), len(actual), missing.total(), extra.total(), min(
        differences, default=None
    ), not differences


def expected_counts(run):
    def extract_counts(prefix, lines):
        return [
            int(match[1])
            for line in lines
            if (match := re.fullmatch(prefix + "([0-9]{1,18})", line))
        ] or [None]

    log_lines = run["run.log"].values()
    trace_length = len(run["convergence.txt"])
    stats = [
        line for line in log_lines if re.match("GRAPH (NODES|EDGES|DANGLING): ", line)
    ]
    (expected,) = extract_counts(
        "",
        [line.strip() for line in get_nonblank_lines(run["iterations.truth"]).values()][
            :1
        ],
    )
    reported = extract_counts("PAGERANK ITERATIONS: ", log_lines)[-1]
    converged = (
        reported == trace_length
        and expected is not None
        and abs(reported - expected) <= 1
    )
    yield stats == list(
        run["stats.truth"].values()
    ), expected, reported, trace_length, converged


def expected_malformed(run):
    for file_name in ("ranks.truth", "ranks.txt", "search.truth", "search.txt"):
        for line_no, (line_id, line) in enumerate(
            get_nonblank_lines(run[file_name]).items(), 1
        ):
            if reason := classify_line_error(file_name, line):
                yield line_id, file_name, line_no, reason


def expected_scorecard(run):
    ((stats_ok, *_, converged),), verdicts = expected_counts(run), [
        row[-1] for row in expected_verdicts(run)
    ]
    graph_ok, values_ok, order_ok = (
        next(check(run))[-1]
        for check in (expected_graph, expected_values, expected_order)
    )
    points = [
        5 * graph_ok,
        5 * stats_ok,
        10 * values_ok,
        5 * order_ok,
        5 * (converged and bool(run["ranks.txt"])),
    ]
    search_points = 15 * verdicts.count("pass") // max(len(verdicts), 1)
    yield *points, len(verdicts), verdicts.count("pass"), search_points, sum(
        points
    ) + search_points, sum(points) + search_points == 45


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (run_checks.rank_differences, expected_differences),
        (run_checks.check_rank_values, expected_values),
        (run_checks.check_rank_order, expected_order),
        (run_checks.check_search_results, expected_verdicts),
        (run_checks.check_graph_records, expected_graph),
        (run_checks.check_run_counts, expected_counts),
        (run_checks.malformed_output_lines, expected_malformed),
        (run_checks.score_runs, expected_scorecard),
    ],
)
def test_run_check_matches_reference(spark, tables, as_if_large, query, expected):
    runs = defaultdict(lambda: defaultdict(dict))
    for line_id, run_id, file_name, line in tables.rows("run_lines"):
        runs[run_id][file_name][line_id] = line
    expected_rows = [
        (run_id, *row) for run_id, run in runs.items() for row in expected(run)
    ]
    assert_same_rows(
        query(spark, tables.path).selectExpr("run_id", "* EXCEPT (run_id)"),
        expected_rows,
        absolute=1e-15,
    )
