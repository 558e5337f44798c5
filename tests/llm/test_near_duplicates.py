"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rankmill.llm import queries
from rankmill.llm.near_duplicates import (
    JoinOptions,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_texts,
)
from rankmill.llm.segments import Segmented
from rankmill.llm.shingles import hash_shingles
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


def get_shingles(text, width=5):
    words = (text or "").encode().lower().split()
    return {
        b" ".join(words[start : start + width])
        for start in range(max(len(words) - width, 0) + bool(words))
    }


def compute_expected_clusters(rows, width=5, threshold_percent=75):
    shingle_sets = [(doc_id, get_shingles(text, width)) for doc_id, text in rows]
    clusters = {doc_id: {doc_id} for doc_id, _ in rows}
    for (id_a, set_a), (id_b, set_b) in combinations(
        [row for row in shingle_sets if row[0] is not None and row[1]], 2
    ):
        if (
            100 * min(len(set_a), len(set_b))
            < threshold_percent * max(len(set_a), len(set_b))
            or id_b in clusters[id_a]
        ):
            continue
        overlap = len(set_a & set_b)
        if 100 * overlap >= threshold_percent * (len(set_a) + len(set_b) - overlap):
            merged_cluster = clusters[id_a] | clusters[id_b]
            clusters |= dict.fromkeys(merged_cluster, merged_cluster)
    return [
        (doc_id, len(shingles), min(clusters[doc_id]))
        for doc_id, shingles in shingle_sets
    ]


def make_near_duplicate_rows():
    words = prose(40, 700).split()
    passage = prose(41, 80)
    texts = [replace_random_words(prose(42, 140), n, n % 7) for n in range(150)]
    texts += [" ".join(words[start : start + 70]) for start in range(0, 600, 9)]
    texts += [f"{passage} {prose(n, n % 30)}" for n in range(500, 560)]
    texts += [
        prose(43, size + 4)
        for size in (1, 2, 3, 4, 6, 8, 24, 32, 43, 96, 128, 129, 172)
    ]
    texts += [
        "Same Few words",
        "same  few\nWORDS",
        "same few wordS too",
        "É a b c d",
        "é a b c d",
    ] + [passage] * 30
    random.Random(0).shuffle(texts)
    return [
        *enumerate(texts, 1000),
        (60, replace_random_words(prose(10, 120_000), 0, 500)),
        (None, passage),
    ]


@pytest.mark.parametrize(
    "options", [JoinOptions(), JoinOptions(block_bytes=200_000, tile_bytes=6_000)]
)
def test_clusters_match_brute_force(spark, options):
    rows = make_edge_case_rows() + make_near_duplicate_rows()
    assert_rows_equal(
        find_near_duplicate_groups(create_documents_df(spark, rows), options),
        compute_expected_clusters(rows),
    )


def test_similarity_join_finds_all_similar_pairs_of_distinct_texts(spark):
    rows = [*make_near_duplicate_rows(), (7, None), (8, None)]
    min_id_by_text = {
        text: doc_id
        for doc_id, text in sorted(
            (row for row in rows if None not in row), reverse=True
        )
    }
    shingle_sets = sorted(
        (doc_id, get_shingles(text)) for text, doc_id in min_id_by_text.items()
    )
    overlaps = [
        (id_a, id_b, len(a & b), len(a) + len(b))
        for (id_a, a), (id_b, b) in combinations(shingle_sets, 2)
    ]
    members_df, pairs_df = find_similar_texts(
        create_documents_df(spark, rows), JoinOptions(tile_bytes=50_000)
    )
    assert_rows_equal(
        members_df,
        [
            (doc_id, doc_id and min_id_by_text.get(text, doc_id))
            for doc_id, text in rows
        ],
    )
    assert_rows_equal(
        pairs_df,
        [
            (*ids, overlap / (total_size - overlap))
            for *ids, overlap, total_size in overlaps
            if 4 * overlap >= 3 * (total_size - overlap)
        ],
    )


def test_clusters_small_vocabulary_with_custom_threshold(spark, as_if_large):
    rng = random.Random(2)
    vocabulary = prose(44, 30).split()
    rows = [
        (n, " ".join(rng.sample(vocabulary, rng.randint(1, 9)))) for n in range(300)
    ]
    options = JoinOptions(width=1, percent=60, tile_bytes=10_000)
    assert_rows_equal(
        find_near_duplicate_groups(create_documents_df(spark, rows), options),
        compute_expected_clusters(rows, 1, 60),
    )


def test_matches_shingle_sets_within_single_segment(spark):
    words = [f"w{n}" for n in range(400)]
    words_by_hash = [
        words[index] for index in np.argsort(hash_shingles(pa.array(words), 1).elements)
    ]
    rows = [
        (1, " ".join(words_by_hash[:7])),
        (2, " ".join(words_by_hash[1:8])),
        (3, " ".join(words_by_hash[6:13])),
    ]
    assert Segmented.of(
        hash_shingles(pa.array([text for _, text in rows]), 1), 75
    ).size.tolist() == [7, 7, 7]
    clusters_df = find_near_duplicate_groups(
        create_documents_df(spark, rows), JoinOptions(width=1, tile_bytes=300)
    )
    assert_rows_equal(clusters_df, [(1, 7, 1), (2, 7, 1), (3, 7, 3)])


def test_keeps_one_document_per_cluster(spark):
    text = prose(45, 100)
    rows = [
        (3, text),
        (5, None),
        (6, None),
        (None, text),
        (8, prose(46, 100)),
        (4, replace_random_words(text, 0, 1)),
        (7, text),
    ]
    assert_documents_equal(
        drop_near_duplicates(create_documents_df(spark, rows)), rows[:5]
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).count() == 0


def test_components_query_matches_brute_force(spark):
    expected = compute_expected_clusters(
        read_sample_rows("documents", "doc_id", "text")
    )
    assert_rows_equal(
        queries.near_duplicate_components(spark, get_data_dir()), expected
    )
