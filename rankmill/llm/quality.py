"""Rule-based text quality filtering, with thresholds compiled into a single expression of built-in functions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    inline_outer,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from rankmill.functions.arrays import array_sum, bind

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
BULLET_LINE_PATTERN = r"^\s*[-*•‣▪]\s"
REPEAT_WINDOW = 8

# The most common function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that it for was on are as with be by at this from have not or "
    "der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch "
    "de la le et les un une du en que qui dans pour pas est sur au par avec ce "
    "el y los del se las por con no una su para es al lo como"
).split()

# Ratios that rules can check in addition to the raw counts, as (numerator, denominator).
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
    "capital_line_share": ("n_capital_lines", "n_lines"),
}


@dataclass(frozen=True)
class QualityRule:
    """Inclusive lower and upper bounds on a count or ratio."""

    measure: str
    least: float | None = None
    most: float | None = None


# The thresholds follow those published for the Gopher corpus (Rae et al., 2021), but allow shorter texts.
DEFAULT_RULES = (
    QualityRule("n_words", least=20),
    QualityRule("mean_word_length", least=3, most=10),
    QualityRule("symbols_per_word", most=0.1),
    QualityRule("stop_word_share", least=0.02),
    QualityRule("repeat_word_share", most=0.3),
    QualityRule("duplicate_line_share", most=0.3),
    QualityRule("bullet_line_share", most=0.9),
    QualityRule("ellipsis_line_share", most=0.3),
    QualityRule("capital_line_share", most=0.5),
)


def assess_documents(
    documents: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id`` and the fields of ``assess_text`` for every row, without a shuffle.

    Rows are evaluated independently, so duplicate rows and null ids are preserved. Other columns are ignored.
    """
    return documents.select(
        "doc_id", inline_outer(array(assess_text(col("text"), rules, stop_words)))
    )


def assess_text(
    text: Column,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> Column:
    """Return a struct of counts over the full text, ``failed_rules`` (measure names, in rule order) and ``kept``.

    Words are separated by ASCII whitespace, and blank lines are ignored. Null is treated as an empty string, whose
    counts and ratios are all 0.
    """
    text = coalesce(text, lit(""))
    words_and_lines = struct(
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )

    def assess(parsed: Column) -> Column:
        counts = _compute_text_counts(
            text, parsed["words"], parsed["lines"], stop_words
        )
        counts_struct = struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )
        return bind(
            counts_struct,
            lambda values: _evaluate_rules(
                {name: values[name] for name in counts}, rules
            ),
        )

    return bind(words_and_lines, assess)


def _compute_text_counts(
    text: Column, words: Column, lines: Column, stop_words: Sequence[str]
) -> dict[str, Column]:
    stop_word_variants = sorted(
        {
            form
            for word in stop_words
            for form in (word, word.capitalize(), word.upper())
        }
    )
    return {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_stop_words": size(
            F.filter(words, lambda word: word.isin(stop_word_variants))
        ),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": size(
            F.filter(lines, lambda line: line.rlike(BULLET_LINE_PATTERN))
        ),
        "n_ellipsis_lines": size(
            F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
        ),
        "n_capital_lines": size(
            F.filter(lines, lambda line: ~line.rlike(r"\p{Ll}") & line.rlike(r"\p{Lu}"))
        ),
    }


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams of ``REPEAT_WINDOW`` words that occur more than once in the text."""
    starts = sequence(lit(1), size(words) - (REPEAT_WINDOW - 1))

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_entry = get(sorted_entries, index - 1)
            next_entry = get(sorted_entries, index + 1)
            return (entry["window"] == prev_entry["window"]) | (
                entry["window"] == next_entry["window"]
            )

        return sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        def count_words_before_next(start: Column, index: Column) -> Column:
            return F.least(get(duplicate_starts, index + 1) - start, lit(REPEAT_WINDOW))

        return array_sum(transform(duplicate_starts, count_words_before_next), "int")

    def count_from_ngrams(ngrams: Column) -> Column:
        entries = transform(
            ngrams,
            lambda ngram, start: struct(ngram.alias("window"), start.alias("start")),
        )
        # Most texts have no duplicate n-grams, so check with a hash set first to avoid the sort.
        has_duplicates = size(array_distinct(ngrams)) < size(ngrams)
        return when(
            has_duplicates,
            bind(bind(sort_array(entries), find_duplicate_starts), count_covered_words),
        ).otherwise(0)

    ngrams = transform(
        starts, lambda start: concat_ws(" ", F.slice(words, start, REPEAT_WINDOW))
    )
    return when(size(words) > REPEAT_WINDOW, bind(ngrams, count_from_ngrams)).otherwise(
        0
    )


def _evaluate_rules(counts: dict[str, Column], rules: Sequence[QualityRule]) -> Column:
    ratios = {
        name: counts[num] / greatest(counts[denom], lit(1))
        for name, (num, denom) in RATIOS.items()
    }
    measures = counts | ratios
    if unknown := {rule.measure for rule in rules} - measures.keys():
        raise ValueError(f"no such measures: {sorted(unknown)}")

    def get_failed_measure(rule: QualityRule) -> Column:
        value = measures[rule.measure]
        return when((value < lit(rule.least)) | (value > lit(rule.most)), rule.measure)

    failed_rules = array_compact(
        array(*map(get_failed_measure, rules)).cast("array<string>")
    )
    fields = {**counts, "failed_rules": failed_rules, "kept": size(failed_rules) == 0}
    return struct(*(value.alias(name) for name, value in fields.items()))
