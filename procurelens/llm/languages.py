"""Language identification that models each text as a mixture of languages.

Each language is a distribution over hashed byte n-grams. A text is split into short segments, each assumed to be
monolingual, and expectation-maximisation (EM) estimates the language proportions from the segment likelihoods. A
language is added to the mixture only if it improves the likelihood by more than a penalty, as in Lui, Lau and
Baldwin, "Automatic Detection and Language Identification of Multilingual Documents" (2014). A uniform background
component accounts for text in languages the model was not trained on.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, expr, lit, make_valid_utf8, struct

from procurelens.llm.arrays import (
    counts_to_bounds,
    split_text_batches,
    make_text_udf,
    to_lists,
    to_utf8_bytes,
)

UNDETERMINED = "und"
# Upper bound on languages * buckets, because the model is collected to the driver and broadcast.
MAX_MODEL_CELLS = 1 << 25

_NGRAM_ORDERS = (2, 4)
_SEGMENT_BYTES = 32
_SMOOTHING_WEIGHT = 0.05
_EM_ITERATIONS = 8
_LETTER_TRANSLATION = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
_PREDICTION_SCHEMA = "struct<lang: string, score: double, mixture: array<struct<lang: string, share: double>>>"


class LanguageModel(NamedTuple):
    """Log-likelihood ratios per language and n-gram bucket, relative to a uniform distribution."""

    languages: list[str]
    log_odds: np.ndarray


def train_language_model(docs: DataFrame, bucket_bits: int = 17) -> LanguageModel:
    """Train a model by counting the n-grams of each full `text` per `lang`, hashed into `2 ** bucket_bits` buckets.

    Rows with a null in either column or with no words are ignored. If none remain, the model has no languages.
    """
    labelled = docs.select("lang", make_valid_utf8("text").alias("text")).dropna()
    if docs.select("lang").dropna().distinct().count() << bucket_bits > MAX_MODEL_CELLS:
        raise ValueError(
            "too many languages for a model of bounded size; lower bucket_bits"
        )
    partials = labelled.mapInArrow(
        partial(_count_ngrams, bits=bucket_bits), "lang string, bucket long, count long"
    )
    totals = partials.groupBy("lang", "bucket").agg(F.sum("count").alias("count"))
    rows = (
        totals.groupBy("lang")
        .agg(expr("collect_list(struct(int(bucket) AS bucket, count)) AS cells"))
        .toArrow()
    )

    rows = rows.sort_by("lang")
    log_odds = np.full(
        (len(rows), 1 << bucket_bits), np.log(_SMOOTHING_WEIGHT), np.float32
    )
    for odds, cells in zip(log_odds, rows["cells"]):
        buckets, counts = (column.to_numpy() for column in cells.values.flatten())
        odds[buckets] = np.log(
            _SMOOTHING_WEIGHT
            + (1 - _SMOOTHING_WEIGHT) * len(odds) * counts / counts.sum()
        )
    log_odds[:, _blank_buckets(bucket_bits)] = 0
    return LanguageModel(rows["lang"].to_pylist(), log_odds)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    max_components: int | None = None,
    penalty: float = 2.0,
) -> DataFrame:
    """Add or replace the `language` struct column, classifying each row independently from its full `text`.

    The struct holds the `mixture` of any number of languages with their shares, the dominant `lang`, and its share
    as the `score`. The background component's share is excluded, so text in an unknown language scores 0. Ties go
    to the language that sorts first. Null text and text without letters get `und` with score 0, as does every text
    if the model has no languages. `penalty` is the log-likelihood gain a language must add beyond the BIC term.
    If set, `max_components` limits the number of mixture components.
    """
    return docs.withColumn(
        "language", _predict_language(docs, model, max_components, penalty)
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.3,
    max_components: int | None = None,
    penalty: float = 2.0,
) -> DataFrame:
    """Return the rows, unchanged, in which the combined share of known languages exceeds `min_score`.

    The default keeps any mixture of known languages, and drops `und` and text that is at least 70% unknown.
    """
    shares = _predict_language(docs, model, max_components, penalty)["mixture"]["share"]
    return docs.filter(
        aggregate(shares, lit(0.0), lambda acc, share: acc + share) > min_score
    )


def _predict_language(
    docs: DataFrame, model: LanguageModel, max_components: int | None, penalty: float
) -> Column:
    if not model.languages:
        return struct(lit(UNDETERMINED), lit(0.0), array()).cast(_PREDICTION_SCHEMA)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))
    predict_udf = make_text_udf(
        lambda texts: _predict_batch(
            texts, LanguageModel(*broadcast_model.value), max_components, penalty
        ),
        _PREDICTION_SCHEMA,
    )
    return predict_udf(make_valid_utf8("text"))


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], bits: int
) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: np.zeros(1 << bits, np.int64))
    for batch in split_text_batches(batches):
        for lang in batch["lang"].unique():
            for buckets in _hash_ngrams(
                _segment_texts(batch["text"].filter(pc.equal(batch["lang"], lang)))[0],
                bits,
            ):
                totals[lang.as_py()] += np.bincount(buckets, minlength=1 << bits)
    for lang, counts in totals.items():
        counts[_blank_buckets(bits)] = 0
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(nonzero)),
                "bucket": nonzero,
                "count": counts[nonzero],
            }
        )


def _predict_batch(
    texts: pa.Array, model: LanguageModel, max_components: int | None, penalty: float
) -> pa.Array:
    text_bytes, segment_counts = _segment_texts(texts)
    log_likelihoods = _segment_log_likelihoods(text_bytes, model.log_odds)
    likelihoods = np.exp(np.maximum(log_likelihoods - log_likelihoods.max(axis=0), -30))
    has_letter = (
        pc.match_substring_regex(texts, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    shares = (
        _select_mixture(likelihoods, segment_counts, max_components, penalty)[:-1]
        * has_letter
    )

    fallback_ids = np.add.reduceat(
        log_likelihoods[:-1], counts_to_bounds(segment_counts)[:-1], axis=1
    ).argmax(axis=0)
    dominant_ids = np.where(shares.any(axis=0), shares.argmax(axis=0), fallback_ids)
    labels = pa.array([*model.languages, UNDETERMINED])
    rows, lang_ids = np.nonzero(shares.T)
    mixture = to_lists(
        counts_to_bounds((shares > 0).sum(axis=0)),
        lang=labels.take(lang_ids),
        share=shares[lang_ids, rows],
    )
    columns = [
        labels.take(np.where(has_letter, dominant_ids, len(labels) - 1)),
        shares.max(axis=0),
        mixture,
    ]
    return pa.StructArray.from_arrays(columns, ["lang", "score", "mixture"])


def _select_mixture(
    likelihoods: np.ndarray,
    segment_counts: np.ndarray,
    max_components: int | None,
    penalty: float,
) -> np.ndarray:
    """Return each text's component shares under the top-k mixture with the best penalised log-likelihood."""
    ranking = np.argsort(
        -_fit_mixture_weights(likelihoods, segment_counts)[0], axis=0, kind="stable"
    )[:max_components]
    ranked = np.take_along_axis(
        likelihoods, np.repeat(ranking, segment_counts, axis=1), axis=0
    )
    best_shares = np.zeros(ranking.shape)
    best_score = np.full(len(segment_counts), -np.inf)
    component_penalty = penalty + np.log(segment_counts) / 2
    for k in range(1, len(ranking) + 1):
        # Likelihoods are at most 1, so skip texts where the penalty alone rules out beating the best score.
        can_improve = best_score < -k * component_penalty
        if not can_improve.any():
            continue
        shares, log_likelihood = _fit_mixture_weights(
            ranked[:k].compress(can_improve.repeat(segment_counts), axis=1),
            segment_counts[can_improve],
        )
        score = log_likelihood - k * component_penalty[can_improve]
        best_shares[:k, can_improve] = np.where(
            score > best_score[can_improve], shares, best_shares[:k, can_improve]
        )
        best_score[can_improve] = np.maximum(score, best_score[can_improve])
    selected_shares = np.zeros((len(likelihoods), len(segment_counts)))
    np.put_along_axis(selected_shares, ranking, best_shares.round(4), axis=0)
    return selected_shares


def _fit_mixture_weights(
    likelihoods: np.ndarray, segment_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run vectorised EM over all texts and return each text's component shares and log-likelihood."""
    offsets = counts_to_bounds(segment_counts)[:-1]
    shares = np.full((len(likelihoods), len(segment_counts)), 1 / len(likelihoods))
    for _ in range(_EM_ITERATIONS if len(likelihoods) > 1 else 1):
        joint = likelihoods * np.repeat(shares, segment_counts, axis=1)
        marginal = joint.sum(axis=0)
        shares = np.add.reduceat(joint / marginal, offsets, axis=1) / segment_counts
    return shares, np.add.reduceat(np.log(marginal), offsets)


def _segment_log_likelihoods(text_bytes: bytes, log_odds: np.ndarray) -> np.ndarray:
    """Compute each segment's log-likelihood per language, relative to the uniform background (the last component)."""
    log_likelihoods = np.zeros((len(log_odds) + 1, len(text_bytes) // _SEGMENT_BYTES))
    # Overlapping n-grams cover each byte several times; scale them so each byte counts once.
    weights = np.full(_SEGMENT_BYTES, 1 / sum(_NGRAM_ORDERS), np.float32)
    for buckets in _hash_ngrams(text_bytes, log_odds.shape[1].bit_length() - 1):
        for lang_id, odds in enumerate(log_odds):
            log_likelihoods[lang_id] += (
                odds.take(buckets).reshape(-1, _SEGMENT_BYTES) @ weights
            )
    return log_likelihoods


def _segment_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the texts as lowercase letters and spaces, each padded to whole segments, and their segment counts."""
    encoded_texts = to_utf8_bytes(pc.utf8_lower(texts))
    segment_counts = [
        (len(text) + max(_NGRAM_ORDERS)) // _SEGMENT_BYTES + 1 for text in encoded_texts
    ]
    padded = b"".join(
        (b" " + text).ljust(count * _SEGMENT_BYTES)
        for text, count in zip(encoded_texts, segment_counts)
    )
    return padded.translate(_LETTER_TRANSLATION), np.array(segment_counts)


def _hash_ngrams(text_bytes: bytes, bits: int) -> Iterator[np.ndarray]:
    """Yield one array per n-gram order, holding the hash bucket of the n-gram at each byte offset."""
    four_bytes = np.ndarray(
        len(text_bytes), "<u4", text_bytes + b"   ", strides=(1,)
    ).copy()
    for order in _NGRAM_ORDERS:
        ngrams = four_bytes & np.uint32((1 << 8 * order) - 1)
        ngrams *= np.uint32(0x9E3779B1)
        yield (ngrams >> np.uint32(32 - bits)).astype(np.intp)


def _blank_buckets(bits: int) -> np.ndarray:
    """Return the buckets of whitespace-only n-grams, which carry no language signal."""
    return np.concatenate(list(_hash_ngrams(b" ", bits)))
