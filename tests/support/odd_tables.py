"""Small synthetic tables that cover the edge cases the jobs must handle, including malformed records."""

import hashlib
import random
from datetime import datetime, timedelta
from itertools import batched, product

from tests.support.brute_force import FIRST_PAGE_ID as PAGE
from tests.support.tables import make_article_line

WORDS = [
    "".join(parts)
    for parts in product(
        ["ba", "ko", "mi", "su"], ["len", "rat", "vo", "dim", "pur", "x"]
    )
]
IDS = [0, -3, 2**53 + 1, 2**63 - 1, -(2**63), *range(10, 75)]
HUB, TARGET, WANTED, NO_ARTICLE = 10, 40, 999, 404
START_TIME = datetime(2025, 3, 9)

EDGE_CASE_LINES = [
    "",
    " \t\u3000\x1f",
    "not json",
    '{"id":200,"title":"cut off',
    '{"id":201}{"id":202}',
    '{"id":203},{"id":204}',
    '{"id":205} trailing',
    '{"id":206}] x',
    '{"id":207}} x',
    '{"id":208,}',
    "{'id':209}",
    '{"id":0210}',
    '{"id":211,"x":NaN}',
    '{"id":212,"title":"raw\ttab"}',
    '\u00a0{"id":213}',
    '[{"id":214}]',
    "215",
    "null",
    "{}",
    '{"ID":216}',
    '{"page":{"id":217}}',
    '{"id":"218"}',
    '{"id":219.0}',
    '{"id":2e2}',
    '{"id":true}',
    '{"id":null}',
    '{"id":9223372036854775808}',
    '{"id":220,"id":"last one counts"}',
    '\t {"id":"first","id":100,"links":[1],"links":[10,11],"x":{"a":1,"a":2}} ',
    '{"id":101,"title":7,"text":["balen"],"links":{"0":10}}',
    '{"id":102,"title":null,"text":null,"links":null}',
    '{"id":103,"links":["10",10.0,true,null,[10],1e1,11,11,103,999,218,99999999999999999999]}',
    '{"id":104,"title":" Odd\\u00a0\\t white\\u001fspace\\n","text":"Don\'t rock\'n\'roll b2k caf\\u00e9s I a"}',
    '{"\\u0069d":105,"text":"\\u212aORAT \\u0130stanbul \\ud83d\\ude00 korat korat korat","links":"[10]"}',
    '{"id":106,"title":"The of","text":"the of and","links":[2000000001,2000000002,2000000003]}',
    make_article_line(
        PAGE + 3, "kovo kovo", [TARGET, 12], "An article with a reserved id"
    ),
    make_article_line(11, "balen, the first version", [12]),
    make_article_line(107, "a plain copy", [11]),
    make_article_line(107, "a plain copy", [11]),
    make_article_line(108, "balen " * 3000 + "lastword", IDS, "A long list"),
]


def make_edge_case_tables():
    """Return the rows of every table, keyed by table name."""
    rng = random.Random(7)
    lines, manifests = _make_corpus(rng)
    queries = [" ".join(_sample_words(rng, rng.randint(1, 3))) for _ in range(30)]
    queries += [
        "",
        " \u2003",
        "the of",
        "zebra",
        "balen zebra",
        " BALEN\t",
        "balen",
        "balen",
    ]
    queries += ["barat\tbalen", "balem"]
    queries += [
        "korat korat",
        "balen balen balen",
        "lastword",
        "lastword korat",
        "don't",
        "bale",
        "balenn",
        "kova",
    ]
    return {
        "article_lines": lines,
        "release_manifests": manifests,
        "stored_ranks": [
            (article_id, rng.choice([0.01, 0.010000001, rng.random()]))
            for article_id in [*IDS[:-5], 555]
        ],
        "article_edits": _make_edits(rng),
        "query_lines": [(3 * i, query) for i, query in enumerate(queries)],
        "search_requests": _make_requests(rng, queries),
        "run_lines": _make_runs(),
        "candidate_lines": _make_candidates(),
        "whatif_trials": [
            (1, 1, TARGET, 5),
            (2, 1, TARGET, None),
            (3, 2, TARGET, 1),
            (4, 3, TARGET, 5),
            (5, 1, NO_ARTICLE, 5),
            (6, 99, TARGET, 5),
            (7, 1, PAGE, 2**63 - 1),
        ],
        "page_reviews": [
            (
                review_id,
                rng.choice([*IDS, None, 555]),
                rng.choice([True, False, False, None]),
            )
            for review_id in range(90)
        ],
        "relevance_grades": [
            (
                grade_id,
                rng.choice([*queries[20:40], None]),
                rng.choice([*IDS, None, 555]),
                grade,
            )
            for grade_id, grade in enumerate(rng.choices([-1, 0, 1, 2, 3, None], k=500))
        ],
    }


def _sample_words(rng, count):
    return rng.choices(WORDS, [1 / rank for rank in range(1, len(WORDS) + 1)], k=count)


def _sample_links(rng):
    return rng.choices([*IDS, WANTED, *[HUB] * 8], k=rng.choice([0, 4, 6, 8, 12]))


def _make_corpus(rng):
    texts = [
        make_article_line(
            article_id,
            " the ".join(_sample_words(rng, 9)),
            _sample_links(rng),
            " ".join(_sample_words(rng, 2)),
        )
        for article_id in IDS
    ]
    texts += [
        make_article_line(article_id, "sux mix", range(20, 28), "Balen barat balen")
        for article_id in (300, 301)
    ]
    texts += [make_article_line(305, "sux mix", range(20, 30), "Balen balen balen")]
    chunks = {
        (1 + i // 2, f"c{i % 2}.jsonl"): chunk
        for i, chunk in enumerate(batched(texts, 4))
    }
    chunks[None, "extra.jsonl"] = EDGE_CASE_LINES
    lines = [
        (*chunk_key, text) for chunk_key, texts in chunks.items() for text in texts
    ]

    def make_entries(release_id, **overrides):
        valid_entries = [
            {
                "file": name,
                "sha256": hashlib.sha256("\n".join([*texts, ""]).encode()).hexdigest(),
                "records": 4,
            }
            for (chunk_release_id, name), texts in chunks.items()
            if chunk_release_id == release_id
        ]
        return [
            {
                **valid_entries[0],
                "sha256": valid_entries[0]["sha256"].upper(),
                **overrides,
            },
            *valid_entries[1:],
        ]

    manifests = {
        1: (2, make_entries(1)),
        2: (None, make_entries(2, file="", name="c0.jsonl", records=5)),
        3: (2, make_entries(3, sha256="0" * 64)),
        4: (2, make_entries(4, sha256=None)),
        5: (2, make_entries(5, file="C0.jsonl")),
        6: (3, make_entries(6)),
        7: (4, make_entries(7) + make_entries(7, records=None)),
        8: (None, [*make_entries(8), None]),
        9: (None, None),
        20: (0, []),
        21: (2, make_entries(1)),
    }
    return (
        [(5 * i - 20, *line) for i, line in enumerate(lines)],
        [
            (release_id, 2, None, None, None, None, *manifest)
            for release_id, manifest in manifests.items()
        ],
    )


def _make_edits(rng):
    edits = [
        (
            edit_id,
            rng.choice([*IDS[20:], WANTED, 500, 501, None, *[25] * 8]),
            rng.choice(
                [
                    None,
                    *(START_TIME + timedelta(minutes=50 * step) for step in range(6)),
                ]
            ),
            rng.choice([True, False, False, False, None]),
            rng.choice([None, "  New\ttitle "]),
            rng.choice([None, " ".join(["fresh", *_sample_words(rng, 5)])]),
            rng.choice(
                [
                    None,
                    [*_sample_links(rng), None, 13, 13, 500],
                    [*_sample_links(rng), 25],
                ]
            ),
            START_TIME + timedelta(hours=rng.randrange(100)),
        )
        for edit_id in range(90)
    ]
    return edits + edits[::7]


def _make_requests(rng, queries):
    timestamps = [
        None,
        *(
            START_TIME + timedelta(minutes=minutes)
            for minutes in [*range(0, 2000, 30), *range(7, 300, 11)]
        ),
    ]
    requests = [
        (
            request_id,
            rng.choice(timestamps),
            rng.choice([None, 1, 1, 1, 2, 3, 4]),
            rng.choice([None, *queries, *["balen"] * 20]),
            rng.choice([200] * 8 + [500, None]),
            rng.choice(
                [
                    None,
                    -1.0,
                    0.0,
                    200.0,
                    float("nan"),
                    float("inf"),
                    *[rng.expovariate(0.015)] * 20,
                ]
            ),
            START_TIME + timedelta(hours=rng.randrange(100)),
        )
        for request_id in range(400)
    ]
    return requests + requests[::9]


def _make_runs():
    ranks = ["1\t5.0e-01", "2\t0.25", "3\t.25"]
    hits = ["q\t1\t1\t2.0\tOne", "q\t2\t2\t1.0\tTwo", "q\t3\t3\t1.00001\tThree"]
    stats = ["GRAPH NODES: 3", "GRAPH EDGES: 1", "GRAPH DANGLING: 2"]
    graph = ["1\t1\t2", "2\t0\t", "3\t0\t"]
    valid_run = {
        **dict.fromkeys(["ranks.truth", "ranks.txt"], ranks),
        **dict.fromkeys(["search.truth", "search.txt"], [*hits, "none\t0\t\t\t"]),
        **dict.fromkeys(["graph.truth", "graph.txt"], graph),
        "stats.truth": stats,
        "run.log": [
            "starting",
            *stats,
            "PAGERANK ITERATIONS: 9",
            "PAGERANK ITERATIONS: 2",
            "PAGERANK ITERATIONS: x",
        ],
        "iterations.truth": ["", " 3 ", "7"],
        "convergence.txt": ["1\t1e-3", ""],
    }
    overrides = [
        {},
        {
            "ranks.txt": [" +1 \t 0.50004", "", "3\t0.24998", "2\t0.24999"],
            "graph.txt": graph[::-1],
        },
        {
            "ranks.txt": ["2\t0.25", "1\t0.5001", "1\t0.5", "9\t0"],
            "graph.txt": [*graph, ""],
            "run.log": stats[::-1],
        },
        {
            "ranks.txt": [
                "1",
                "1\t2\t",
                "x\t1",
                "1.0\t1",
                "1\tNaN",
                "1\t1e999",
                "1\t1f",
                f"{2**63}\t1",
            ],
            "graph.txt": [],
        },
        {
            "ranks.truth": ["1\t0.1", "bad", *ranks],
            "graph.txt": [graph[0]] * 3,
            "iterations.truth": ["-2", "2"],
        },
        {
            "search.txt": [
                hits[0],
                "q\t2\t3\t1.00001\tThree",
                "q\t3\t2\t1.0\tTwo",
                "none\t-1\t\t\terror",
            ]
        },
        {"search.txt": [*hits[:2], hits[1], "other\t1\t1\t1\t"], "convergence.txt": []},
        {
            "search.txt": [
                *hits[:2],
                "q\t3\tx\t1\t",
                "q\t4\t4\t\t",
                "q\tfive\t\t\t",
                "q\t1",
                "none\t0\tx\ty\t",
            ]
        },
        {"search.txt": ["q\t1\t1\t2.1\tOne", *hits[1:]], "stats.truth": [*stats, ""]},
        {
            "search.txt": ["q\t1\t2\t2.0\tTwo", *hits[1:]],
            "ranks.txt": [*ranks, ranks[2]],
        },
        {"search.txt": ["q\t1\t8\t2.0\tOne", *hits[1:]], "ranks.truth": []},
        {"search.txt": ['q\t1\t1\t2.0\t"One', *hits[1:]], "ranks.txt": []},
    ]
    runs = [
        *({**valid_run, **override} for override in overrides),
        {"notes.txt": ["nothing else"]},
    ]
    lines = [
        (run_id, name, line)
        for run_id, files in enumerate(runs)
        for name, texts in files.items()
        for line in texts
    ]
    return [(2 * i, *line) for i, line in enumerate(lines)]


def _make_candidates():
    max_length_line = make_article_line(
        PAGE, "x" * (9999 - len(make_article_line(PAGE)))
    )
    submissions = {
        1: [
            make_article_line(PAGE + offset, "balen zebra", [TARGET, TARGET, WANTED])
            for offset in range(10)
        ],
        2: [
            "",
            make_article_line(PAGE + 1, "korat", [PAGE + 3, HUB]),
            f'{{"id":{PAGE + 3}}}',
        ],
        3: [
            make_article_line(PAGE),
            " ",
            make_article_line(PAGE),
            make_article_line(PAGE + 10),
            make_article_line(PAGE + 10),
        ],
        4: [" ", ""],
        5: [make_article_line(PAGE + offset) for offset in range(11)],
        6: [
            "[]",
            '{"id":2000000000.0,"links":null,"title":null,"text":5}',
            '{"id":"1","links":[1,true]}',
        ],
        7: [
            max_length_line.replace("x", "\N{GRINNING FACE}", 20).replace(
                "te\N{GRINNING FACE}t", "text"
            )
        ],
        8: [max_length_line + " ", "x" * 10_000, "{} x", "{}"],
    }
    lines = [
        (submission_id, line)
        for submission_id, texts in submissions.items()
        for line in texts
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]
