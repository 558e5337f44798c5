"""Whitespace normalization and tokenization. Articles and queries use the same tokenizer."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    btrim,
    coalesce,
    get,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from rankmill.functions import ColumnOrName
from rankmill.functions.arrays import bind

# Tokenizer settings: the token pattern, the minimum token length, and the stopwords excluded from the index.
TOKEN_PATTERN = "[a-z]+(?:'[a-z]+)?"
MIN_TOKEN_LENGTH = 2
STOPWORDS = (
    "a an and are as at be by for from in is it of on or that the to was with".split()
)

# Unicode White_Space plus U+001C to U+001F; the highest code point is U+3000.
WHITE_SPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)


def trim_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is empty or contains only whitespace."""
    return ~regexp_like(text, lit(f"[^{WHITE_SPACE}]"))


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Trim the text and collapse each whitespace run to a single space, so it is safe in a TSV field."""
    return trim(regexp_replace(text, f"[{WHITE_SPACE}]+", " "))


def tokens(text: ColumnOrName) -> Column:
    """Tokenize the text, preserving order and duplicates. Null input returns an empty array."""
    words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(TOKEN_PATTERN), 0)
    return F.filter(
        words,
        lambda word: (octet_length(word) >= MIN_TOKEN_LENGTH) & ~word.isin(STOPWORDS),
    )


def terms(text: ColumnOrName) -> Column:
    """Return the distinct tokens in ascending order."""
    return sort_array(array_distinct(tokens(text)))


def query_key(text: ColumnOrName) -> Column:
    """Join the terms with spaces, aliased as ``query_key``. Queries with the same key have the same results."""
    return array_join(terms(text), " ").alias("query_key")


def split_query_key(key: ColumnOrName) -> Column:
    """Split a ``query_key`` into its terms."""
    return array_remove(split(key, " "), "")


def term_counts(text: ColumnOrName) -> Column:
    """Return ``(term, tf)`` pairs by run-length encoding each row's sorted tokens, which avoids a shuffle."""

    def run_length_encode(words: Column) -> Column:
        def build_term_count(ends: Column, end: Column, run_index: Column) -> Column:
            run_length = end - coalesce(get(ends, run_index - 1), lit(0))
            return struct(
                words[end - 1].alias("term"), run_length.cast("bigint").alias("tf")
            )

        run_ends = transform(
            words, lambda word, i: when(~word.eqNullSafe(get(words, i + 1)), i + 1)
        )
        return bind(
            array_compact(run_ends),
            lambda ends: transform(ends, lambda end, i: build_term_count(ends, end, i)),
        )

    return bind(sort_array(tokens(text)), run_length_encode)
