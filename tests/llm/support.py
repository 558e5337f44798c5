"""Small corpora and helpers for testing the training-data operators. All texts are synthetic."""

import os
import random
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.support.tables import collect_tuples

SYLLABLES = "an ber ché do el fu gra hin ïo ju ka lo mü ne or pa qui ru sa ti uv vo wa xe yo zé".split()

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "block others kept start key label digest score spans words hashes text_hash n_words hit_words ids payload host "
    "rule row_id component_id toxic a.b"
).split()

# Edge cases for tokenization and normalization: unusual whitespace, control characters, special tokens, combining marks.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "It's  THEY'RE we'll 'tis don't's ''s x'S 12345 3.14,15 a1b2",
    "trailing space \n\n  and\tmore  ",
    "no\u00a0break\u00a0  wide\u3000 \u2028line \u0085next \x1c\x1d file\x00nul\x00",
    "a \n<|endoftext|> b<|endoftext|><|startoftext|>c <|ENDOFTEXT|> <|endoftext| <",
    "ΟΔΟΣ ΟΔΟΣ. İstanbul \u212a e\u0301 \u0301 x=\u0338 ǅ ẞ ﬁ",
    "日本語 の テキスト。😀😀 👩‍👩‍👧 ½ ² ٣ \U00010570\U0001e4d0",
    "a" * 3000,
    "!" * 300 + " " * 70 + "ab" * 200,
]


def prose(seed, words):
    """Generate pseudo-random text with the given number of words, deterministic for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    )


def replace_random_words(text, seed, num_edits):
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_rows():
    """Build ``(doc_id, text)`` rows with edge-case texts, a long text, a duplicate row, and extreme, null and duplicate IDs."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS, 100),
        *((doc_id, prose(doc_id, 30 * doc_id)) for doc_id in range(1, 6)),
    ]
    rows += [
        (2**63 - 1, prose(6, 40)),
        (-(2**63), prose(7, 40)),
        (None, prose(8, 40)),
        (None, None),
    ]
    return [*rows, (1, prose(1, 30)), (2, prose(9, 25)), (50, prose(10, 120_000))]


def create_df(spark, rows, **types):
    """Create a DataFrame from tuples with the given Arrow column types."""
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(types, row)) for row in rows], pa.schema(types))
    )


def add_conflicting_columns(df):
    """Add columns that the operators must not confuse with their internal columns of the same name."""
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def create_documents_df(spark, rows):
    """Create a DataFrame of ``(doc_id, text)`` plus the conflicting columns."""
    return add_conflicting_columns(
        create_df(spark, rows, doc_id=pa.int64(), text=pa.string()).coalesce(2)
    )


def assert_rows_equal(actual, expected):
    """Assert that a DataFrame matches the expected tuples, ignoring order but counting duplicates."""
    actual, expected = Counter(map(repr, collect_tuples(actual))), Counter(
        repr(tuple(row)) for row in expected
    )
    unexpected, missing = (
        [row[:200] for row in rows][:5]
        for rows in (actual - expected, expected - actual)
    )
    assert not unexpected and not missing


def assert_documents_equal(actual, expected):
    """Assert that a DataFrame has the expected ``(doc_id, text)`` rows and preserves all conflicting columns."""
    assert actual.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    assert_rows_equal(
        actual, [(*row, *["extra"] * len(CONFLICTING_COLUMN_NAMES)) for row in expected]
    )


def load_reference_tokenizer(name):
    """Load a tokenizer file with the ``tokenizers`` library."""
    return Tokenizer.from_file(str(Path(_get_env_dir_or_skip("TOKENIZER_DIR"), name)))


def get_data_dir(scale="sf0.01"):
    """Return the sample data directory for the given scale factor."""
    return str(Path(_get_env_dir_or_skip("TEST_DATA_DIR"), scale))


def read_sample_rows(table, *columns, scale="sf0.01"):
    """Read the given columns of a sample table as tuples."""
    return collect_tuples(
        pq.read_table(f"{get_data_dir(scale)}/{table}.parquet", columns=list(columns))
    )


def stated(sql):
    """Run a DuckDB query against the sample tables and return its rows."""
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "benchmark"):
            connection.read_parquet(f"{get_data_dir()}/{table}.parquet").create_view(
                table
            )
        return connection.sql(sql).fetchall()


def _get_env_dir_or_skip(env_var):
    return os.environ.get(env_var) or pytest.skip(f"{env_var} is not set")
