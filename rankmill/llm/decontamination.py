"""Finding and removing benchmark passages in training documents, with built-in functions only.

Texts are normalised to words: A to Z are lower-cased, and every other ASCII character that is no letter or digit
separates. A window is ``width`` consecutive words of a benchmark item, or the whole item if it is shorter.

Texts of any length are scanned whole. Null and empty texts have no words, so they neither hit nor are hit. An item
without an id hits words but is not listed, and a repeated item counts once.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    element_at,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from rankmill.functions.arrays import bind
from rankmill.operators.skew import join_skewed
from rankmill.runtime.scratch import materialize, materialize_with_metrics

WINDOW_WORDS = 10

# A benchmark whose windows need more memory than this is joined by a shuffle.
MAX_BROADCAST_BYTES = 256 * 2**20
_BYTES_PER_ENTRY = 80

_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
_SEPARATOR_RANGES = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def find_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """``(doc_id, text_hash, n_words, hit_words, item_ids)`` for every document, against ``(item_id, text)``.

    ``hit_words`` numbers, from 1, the words inside an occurrence of a window; ``item_ids`` are the items that have
    such a window, as sorted strings. Rows that agree in id (null too) and text give one row. Other columns are
    ignored.
    """
    windows, measured = materialize_with_metrics(
        _build_benchmark_ngrams(benchmark, width),
        lengths=collect_set("length"),
        size=F.sum(octet_length(concat_ws("", "phrase", "item_id")) + _BYTES_PER_ENTRY),
    )
    lengths = sorted(measured["lengths"] or [width])
    places = _explode_word_positions(
        documents.select(
            "doc_id", xxhash64("text").alias("text_hash"), _split_words("text")
        )
    )
    if (measured["size"] or 0) <= max_broadcast_bytes:
        probed = _probe_hash_set(places, windows, lengths)
    else:
        probed = _join_ngrams(places, windows, lengths)
    hit = col("key").isNotNull()
    covered = when(hit, sequence(col("start") + 1, col("start") + col("length")))
    # A document's first place stays even without a hit, so that every document has a row.
    return (
        probed.filter(hit | (col("start") == 0))
        .groupBy("doc_id", "text_hash", "n_words")
        .agg(
            sort_array(array_distinct(flatten(collect_set(covered)))).alias(
                "hit_words"
            ),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )


def drop_contaminated_documents(
    documents: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS
) -> DataFrame:
    """The rows that hold no window of the benchmark, with all their columns; repeated rows stay repeated."""
    hits = _find_contaminated(documents, benchmark, width).select("doc_id", "text_hash")
    return documents.join(hits, _document_join_condition(documents, hits), "left_anti")


def remove_contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS
) -> DataFrame:
    """All rows and columns, with each hit word and the separators that follow it cut out of ``text``."""
    hits = _find_contaminated(documents, benchmark, width)
    text = documents["text"]
    pieces = regexp_extract_all(
        text, lit(f"[^{_SEPARATOR_RANGES}]+[{_SEPARATOR_RANGES}]*"), 0
    )
    clean_words = array_except(sequence(lit(1), hits["n_words"]), hits["hit_words"])
    rest = bind(
        pieces,
        lambda piece: transform(clean_words, lambda number: element_at(piece, number)),
    )
    shortened = concat_ws("", regexp_extract(text, f"^[{_SEPARATOR_RANGES}]*", 0), rest)
    cleaned = when(hits["n_words"].isNull(), text).otherwise(shortened).alias("text")
    joined = documents.join(hits, _document_join_condition(documents, hits), "left")
    return joined.select(
        *(
            cleaned if name == "text" else documents[f"`{name}`"]
            for name in documents.columns
        )
    )


def _find_contaminated(
    documents: DataFrame, benchmark: DataFrame, width: int
) -> DataFrame:
    return materialize(
        find_overlap(documents, benchmark, width).filter(size("hit_words") > 0)
    )


def _document_join_condition(documents: DataFrame, hits: DataFrame) -> Column:
    return documents["doc_id"].eqNullSafe(hits["doc_id"]) & (
        xxhash64(documents["text"]) == hits["text_hash"]
    )


def _split_words(text: str) -> Column:
    before = string.ascii_uppercase + _SEPARATORS
    after = string.ascii_lowercase + " " * len(_SEPARATORS)
    return array_remove(
        split(translate(coalesce(text, lit("")), before, after), " "), ""
    ).alias("words")


def _explode_word_positions(texts: DataFrame) -> DataFrame:
    """A row for every word, at ``start`` from 0, and one for a text without words. Rows share their text's arrays."""
    hashes = transform("words", lambda word: xxhash64(word))
    hashed = texts.withColumns({"hashes": hashes, "n_words": size("words")})
    return hashed.withColumn(
        "start", explode(sequence(lit(0), greatest(col("n_words") - 1, lit(0))))
    )


def _ngram_hash(length: int) -> Column:
    """The hash of ``length`` words from ``start``, or of as many as there are."""
    return xxhash64(*(get("hashes", col("start") + step) for step in range(length)))


def _ngram_text() -> Column:
    return concat_ws(" ", F.slice("words", col("start") + 1, col("length")))


def _build_benchmark_ngrams(benchmark: DataFrame, width: int) -> DataFrame:
    places = _explode_word_positions(
        benchmark.select(col("item_id").cast("string"), _split_words("text"))
    )
    sized = places.withColumn("length", least("n_words", lit(width)))
    fitting = sized.filter("start + length BETWEEN 1 AND n_words")
    return fitting.select(
        _ngram_hash(width).alias("key"),
        "length",
        _ngram_text().alias("phrase"),
        "item_id",
    ).distinct()


def _probe_hash_set(
    places: DataFrame, windows: DataFrame, lengths: Sequence[int]
) -> DataFrame:
    """Look every place up by hash while the documents are scanned; only a hit has its words compared."""
    probes = places.withColumn("probe", explode(array(*map(_ngram_hash, lengths))))
    return probes.join(
        broadcast(windows),
        (col("probe") == col("key")) & (_ngram_text() == col("phrase")),
        "left",
    )


def _join_ngrams(
    places: DataFrame, windows: DataFrame, lengths: Sequence[int]
) -> DataFrame:
    sized = places.withColumn("length", explode(lit(list(lengths))))
    phrases = sized.select(
        "doc_id", "text_hash", "n_words", "start", _ngram_text().alias("phrase")
    )
    return join_skewed(phrases, windows, "phrase", "left")
