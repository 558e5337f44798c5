"""Toxic span detection and document scoring with a conditional random field (CRF) trained on labelled documents.

Labels are document-level, so token tags are derived by weak supervision: a token in a toxic document is tagged toxic if
its word, or a prefix of it, occurs almost exclusively in toxic documents. The ``crf`` is trained on those tags. Its
marginals sum to a document's expected toxic token count, which a logistic regression calibrates into the score.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count_if,
    lit,
    octet_length,
    when,
    xxhash64,
)

from rankmill.llm import crf
from rankmill.llm.batches import (
    Texts,
    get_value_lengths,
    build_list_array,
    mix64,
    lengths_to_parent_indices,
    run_start_mask,
    slice_by_size,
)
from rankmill.llm.tables import select_id_and_text
from rankmill.runtime.scratch import materialize_with_metrics

TOXICITY_THRESHOLD = 0.7

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7f\p{L}\p{M}\p{N}]"

# A word's features are its prefixes of these byte lengths, followed by the full word.
_PREFIX_BYTES = (3, 4, 5, 6, 7, 8, 10, 12)

# A feature's evidence is the log-likelihood ratio of its documents being toxic at this rate versus the sample's
# base rate. Evidence above the first threshold marks a word as toxic; evidence below the second clears the mark.
_MARKER_RATE = 0.9
_MARKING_EVIDENCE, _CLEARING_EVIDENCE = 9.0, -4.0

# Toxic token rates below this are treated as noise.
_NOISE_RATE = 0.001

_ASSESSMENT_SCHEMA = (
    "STRUCT<score: DOUBLE, spans: ARRAY<STRUCT<start: BIGINT, end: BIGINT>>>"
)


@dataclass(frozen=True)
class SampleLimits:
    """Limits on the training sample. Whole texts are sampled by id hash, up to each class's byte budget.

    Texts larger than a tenth of that budget are excluded.
    """

    documents_per_class: int = 4_000
    toxic_bytes: int = 2 * 2**20
    clean_bytes: int = 5 * 2**20


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and the logistic regression coefficients for the output of ``_build_document_features``."""

    tagger: crf.LinearChainCrf
    curve: np.ndarray


def train(
    documents: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> ToxicityModel:
    """Fit a model on a bounded sample of the documents that have a label ``(doc_id, toxic)``.

    Null ids and labels are skipped, and conflicting labels resolve to toxic. If either class has no examples,
    every text scores near the fraction of toxic labels, or 0.5 if there are no labels.
    """
    doc_labels = (
        labels.filter(col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")))
    )
    doc_labels, class_counts = materialize_with_metrics(
        doc_labels.toDF("doc_id", "toxic").join(
            documents.select("doc_id"), "doc_id", "left_semi"
        ),
        clean=count_if(~col("toxic")),
        toxic=count_if("toxic"),
    )
    sort_keys = [xxhash64("doc_id"), "doc_id"]
    toxic, clean = (
        doc_labels.filter(condition)
        .orderBy(*sort_keys)
        .limit(limits.documents_per_class)
        for condition in ("toxic", "!toxic")
    )
    text_bytes = coalesce(octet_length("text"), lit(0))
    byte_budget = when(col("toxic"), limits.toxic_bytes).otherwise(limits.clean_bytes)
    candidates = (
        select_id_and_text(documents)
        .join(broadcast(toxic.union(clean)), "doc_id")
        .filter(text_bytes <= byte_budget / 10)
    )
    cumulative_bytes = F.sum(text_bytes).over(
        Window.partitionBy("toxic").orderBy(*sort_keys, "text")
    )
    sample = (
        candidates.distinct()
        .withColumn("fits", cumulative_bytes <= byte_budget)
        .filter("fits")
        .toArrow()
    )
    sample = sample.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return fit(
        sample["text"],
        sample["toxic"].to_numpy(),
        np.array([class_counts["clean"], class_counts["toxic"]]),
    )


def fit(
    texts: pa.Array | pa.ChunkedArray, is_toxic: np.ndarray, class_counts: np.ndarray
) -> ToxicityModel:
    """Fit a model on sampled texts; ``class_counts`` holds the clean and toxic document counts before sampling."""
    sequences = _tokenize(texts)[-1]
    pa.default_memory_pool().release_unused()
    tagger = crf.fit(sequences, _derive_token_tags(sequences, is_toxic))
    labels = is_toxic.astype(np.int64)
    sample_weights = (class_counts / np.maximum(np.bincount(labels, minlength=2), 1))[
        labels
    ]
    return ToxicityModel(
        tagger,
        _fit_logistic_regression(
            _build_document_features(tagger.marginals(sequences), sequences),
            labels,
            sample_weights,
        ),
    )


def assess_text(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """Return a struct of the text's ``score``, from 0 to 1, and toxic ``spans`` as ``[start, end)`` character offsets.

    The result depends only on the text, which is never truncated. A null text is scored as empty.
    """
    broadcast_weights = spark.sparkContext.broadcast(model.tagger.weights)
    bias = model.tagger.bias
    coupling = model.tagger.coupling
    coefficients = model.curve

    def assess_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        worker_model = ToxicityModel(
            crf.LinearChainCrf(broadcast_weights.value, bias, coupling), coefficients
        )
        for batch in batches:
            yield from (
                assess_batch(worker_model, batch_slice)
                for batch_slice in slice_by_size(batch, get_value_lengths(batch))
            )

    return arrow_udf(assess_batches, _ASSESSMENT_SCHEMA)(text.cast("string"))


def score_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``(doc_id, score, spans)`` for every row, without a shuffle; see ``assess_text``.

    Duplicate rows and null ids are preserved, and other columns are ignored.
    """
    assessment = assess_text(documents.sparkSession, model, col("text"))
    return documents.select("doc_id", assessment.alias("assessed")).select(
        "doc_id", "assessed.*"
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, keeping all columns."""
    return documents.filter(
        assess_text(documents.sparkSession, model, col("text"))["score"] < threshold
    )


def assess_batch(model: ToxicityModel, column: pa.Array) -> pa.StructArray:
    """Compute the scores and toxic spans for a batch of texts; see ``assess_text``."""
    texts, starts, ends, sequences = _tokenize(column)
    marginals = model.tagger.marginals(sequences)
    # Round off floating-point noise, which depends on the other texts in the batch.
    scores = _logistic(
        _build_document_features(marginals, sequences) @ model.curve
    ).round(9)
    is_toxic = marginals >= 0.5
    continues_span = is_toxic & np.roll(is_toxic, 1) & sequences.follows()
    span_starts = starts[is_toxic & ~continues_span]
    span_ends = ends[is_toxic & ~np.roll(continues_span, -1)]
    continuation_bytes = np.flatnonzero(texts.among(bytes(range(0x80, 0xC0))))
    text_starts, char_starts, char_ends = (
        byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)
        for byte_offsets in (
            texts.offsets[texts.text_at(span_starts)],
            span_starts,
            span_ends,
        )
    )
    spans = pa.StructArray.from_arrays(
        [char_starts - text_starts, char_ends - text_starts], ["start", "end"]
    )
    return pa.StructArray.from_arrays(
        [scores, build_list_array(texts.count_per_text(span_starts), spans)],
        ["score", "spans"],
    )


def _tokenize(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[Texts, np.ndarray, np.ndarray, crf.TokenSequences]:
    """Return the texts with single-byte separators, their alphanumeric tokens' offsets, and the token sequences."""
    texts = Texts.of(
        pc.replace_substring_regex(column, _NON_ASCII_SEPARATOR_PATTERN, " ")
    )
    starts, ends = texts.words(_SEPARATORS)
    tokens = texts.spans(starts, ends).view(pa.large_string()).dictionary_encode()
    words = Texts.of(pc.utf8_lower(tokens.dictionary))
    word_starts = words.offsets[:-1]
    word_lengths = np.diff(words.offsets)
    features = np.zeros((len(word_starts), 1 + len(_PREFIX_BYTES)), np.uint64)
    features[:, -1] = words.hashes(word_starts, word_starts + word_lengths)
    for feature_index, prefix_length in enumerate(_PREFIX_BYTES):
        eligible = np.flatnonzero(word_lengths >= prefix_length)
        features[eligible, feature_index] = words.hashes(
            word_starts[eligible],
            word_starts[eligible] + prefix_length,
            seed=prefix_length,
        )
    word_ids = tokens.indices.to_numpy().astype(np.int64)
    return (
        texts,
        starts,
        ends,
        crf.TokenSequences(texts.count_per_text(starts), word_ids, features),
    )


def _derive_token_tags(
    sequences: crf.TokenSequences, is_toxic: np.ndarray
) -> np.ndarray:
    """Tag each token in a toxic document if its most specific feature with decisive evidence indicates toxicity."""
    doc_indices = lengths_to_parent_indices(sequences.lengths)
    word_ids = sequences.word
    # Deduplicate tokens by trigram context; otherwise copies of one toxic text would mark all its words as toxic.
    unique_indices = _first_in_context(sequences.features[word_ids, -1])
    base_rate = (np.count_nonzero(is_toxic[doc_indices[unique_indices]]) + 1) / (
        len(unique_indices) + 2
    )
    doc_log_ratios = np.where(
        is_toxic,
        np.log(_MARKER_RATE / base_rate),
        np.log((1 - _MARKER_RATE) / (1 - base_rate)),
    )
    is_marked = np.zeros(len(sequences.features), bool)
    for hashes in sequences.features.T if base_rate < _MARKER_RATE else ():
        unique_hashes, feature_ids = np.unique(hashes, return_inverse=True)
        pairs = np.sort(
            feature_ids[word_ids[unique_indices]] << 32 | doc_indices[unique_indices]
        )
        pairs = pairs[run_start_mask(pairs)]
        evidence = (
            np.bincount(
                pairs >> 32, doc_log_ratios[pairs & 0xFFFFFFFF], len(unique_hashes)
            )
            * (unique_hashes != 0)
        )[feature_ids]
        is_marked = (is_marked | (evidence > _MARKING_EVIDENCE)) & (
            evidence > _CLEARING_EVIDENCE
        )
    return is_marked[word_ids] & is_toxic[doc_indices]


def _first_in_context(word_hashes: np.ndarray) -> np.ndarray:
    """Return the token index of the first occurrence of each (previous, current, next) word trigram."""
    context_hashes = mix64(mix64(np.roll(word_hashes, 1)) + word_hashes) + np.roll(
        word_hashes, -1
    )
    return np.sort(np.unique(context_hashes, return_index=True)[1])


def _build_document_features(
    marginals: np.ndarray, sequences: crf.TokenSequences
) -> np.ndarray:
    """Build per-document features: an intercept and the log-scaled expected count and rate of toxic tokens."""
    expected_counts = np.bincount(
        lengths_to_parent_indices(sequences.lengths), marginals, len(sequences.lengths)
    )
    rates = expected_counts / np.maximum(sequences.lengths, 1)
    return np.column_stack(
        [np.ones(len(rates)), np.log1p(expected_counts), np.log1p(rates / _NOISE_RATE)]
    )


def _logistic(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit a weighted logistic regression with a standard normal prior, using Newton's method."""
    coefficients = np.zeros(features.shape[1])
    for _ in range(30):
        predicted = _logistic(features @ coefficients)
        hessian = features.T * (
            sample_weights * predicted * (1 - predicted)
        ) @ features + np.eye(len(coefficients))
        coefficients += np.linalg.solve(
            hessian, features.T @ (sample_weights * (labels - predicted)) - coefficients
        )
    return coefficients
