"""Language identification for monolingual and multilingual documents.

Training counts byte n-grams per language across all labelled documents in Spark. Each document is
modelled as a mixture in which every short segment comes from one language. Expectation-maximisation
(EM) estimates the proportions, and a language is added only if it improves the log-likelihood by
more than a penalty (based on Lui, Lau and Baldwin, "Automatic detection and language identification
of multilingual documents", 2014).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitetally.llm.arrays import (
    lengths_to_bounds,
    sliding_uint64,
    fold_texts,
    bounds_to_segment_ids,
    concat_ranges,
    split_batch_by_bytes,
)
from sitetally.llm.corpus import Batches

UNDETERMINED = "und"

_NGRAM_ORDERS = (2, 3, 4)
_BUCKET_BITS = 16
_NO_NGRAM_BUCKET = 2**_BUCKET_BITS
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SEGMENT_BYTES = 32
_BLOCK_SIZE = 2**16
_BATCH_BYTES = 2**20
_POOLED_SHARE = 0.02
_TOLERANCE = 1e-3
_MIN_LOG_LIKELIHOOD = -200.0
_NON_LETTERS = regex.compile(r"[^\p{L}\p{M}]")
_LETTERS_ONLY = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else 0x20 for byte in range(256)
)
_PREDICTION_SCHEMA = (
    "struct<lang_pred: string, score: double, proportions: map<string, double>>"
)


def _segment_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts, replace non-letters with spaces and pad to whole segments.

    Returns the concatenated bytes and each text's bounds, measured in segments.
    """
    folded_texts = list(
        fold_texts(texts, lambda run: _NON_LETTERS.sub(" ", run.lower()))
    )
    segment_counts = [
        (len(text) + max(_NGRAM_ORDERS)) // _SEGMENT_BYTES + 1 for text in folded_texts
    ]
    padded = b"".join(
        (b" " + text).ljust(n * _SEGMENT_BYTES)
        for text, n in zip(folded_texts, segment_counts)
    )
    return np.frombuffer(padded.translate(_LETTERS_ONLY), np.uint8), lengths_to_bounds(
        segment_counts
    )


def _has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text.decode(errors="replace")))


def _ngram_buckets(data: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each block's n-gram hash buckets, indexed by n-gram order and start position."""
    windows = sliding_uint64(data)
    for block_start in range(0, len(data), _BLOCK_SIZE):
        block = np.ascontiguousarray(windows[block_start : block_start + _BLOCK_SIZE])
        ngrams = np.stack(
            [block & np.uint64(256**order - 1) for order in _NGRAM_ORDERS]
        )
        buckets = (ngrams * _HASH_MULTIPLIER >> np.uint64(64 - _BUCKET_BITS)).view(
            np.int64
        )
        # Ignore spaces followed by another space or the end of the data: they carry no signal.
        buckets[:, np.flatnonzero(block & np.uint64(0xDFFF) == 0x20)] = _NO_NGRAM_BUCKET
        yield buckets


def _count_ngrams(batches: Batches) -> Batches:
    """Count n-grams per language, pre-aggregating within the partition before the shuffle."""
    counts_by_language = defaultdict(lambda: np.zeros(_NO_NGRAM_BUCKET + 1, np.int64))
    for batch in batches:
        for chunk in split_batch_by_bytes(batch, "text", _BATCH_BYTES):
            texts_by_language = defaultdict(list)
            for language, text in zip(
                chunk["lang"].to_pylist(), chunk["text"].to_pylist()
            ):
                texts_by_language[language].append(text)
            for language, texts in texts_by_language.items():
                for buckets in _ngram_buckets(_segment_texts(texts)[0]):
                    counts_by_language[language] += np.bincount(
                        buckets.ravel(), minlength=_NO_NGRAM_BUCKET + 1
                    )
    for language, counts in counts_by_language.items():
        bucket_ids = np.flatnonzero(counts[:_NO_NGRAM_BUCKET])
        columns = {
            "lang": pa.repeat(language, len(bucket_ids)),
            "bucket": bucket_ids,
            "grams": counts[bucket_ids],
        }
        yield pa.RecordBatch.from_pydict(columns)


@dataclass(frozen=True)
class _SegmentLikelihoods:
    """Per-segment language likelihoods for a batch of texts.

    Attributes:
        likelihoods: One row per language, relative to each segment's most likely language.
        weights: Fraction of each segment that is text rather than padding or repeated spaces.
        familiarity: Probability that a segment is in a known language rather than random n-grams.
    """

    likelihoods: np.ndarray
    weights: np.ndarray
    familiarity: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: list[bytes], log_probabilities: np.ndarray
    ) -> _SegmentLikelihoods:
        data, bounds = _segment_texts(texts)
        scores, weights = [], []
        for buckets in _ngram_buckets(data):
            position_scores = (
                table.take(buckets).sum(axis=0) for table in log_probabilities
            )
            scores.append(
                [row.reshape(-1, _SEGMENT_BYTES).sum(axis=1) for row in position_scores]
            )
            weights.append(
                (buckets[0] != _NO_NGRAM_BUCKET)
                .reshape(-1, _SEGMENT_BYTES)
                .mean(axis=1)
            )
        # Each byte appears in n n-grams of order n, so rescale to count it only once.
        log_likelihoods = np.concatenate(scores, axis=1, dtype=np.float64) / sum(
            _NGRAM_ORDERS
        )
        log_ratios = np.maximum(
            log_likelihoods - log_likelihoods.max(axis=0), _MIN_LOG_LIKELIHOOD
        )
        weights = np.concatenate(weights)
        random_baseline = (
            -np.log(_NO_NGRAM_BUCKET)
            * weights
            * _SEGMENT_BYTES
            * len(_NGRAM_ORDERS)
            / sum(_NGRAM_ORDERS)
        )
        known_language_prob = (
            1 + np.tanh((log_likelihoods.max(axis=0) - random_baseline) / 2)
        ) / 2
        return cls(np.exp(log_ratios), weights + 1e-9, known_language_prob, bounds)

    def total(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.bounds[:-1])

    def expected_shares(
        self, proportions: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Run one EM step for the selected texts and return their updated language proportions."""
        lengths = np.diff(self.bounds)[text_indices]
        segments = concat_ranges(self.bounds[text_indices], lengths)
        joint = self.likelihoods[:, segments] * np.repeat(
            proportions[:, text_indices], lengths, axis=1
        )
        joint *= self.weights[segments] / joint.sum(axis=0)
        expected_counts = np.add.reduceat(
            joint, lengths_to_bounds(lengths)[:-1], axis=1
        )
        return expected_counts / expected_counts.sum(axis=0)

    def fit(self, language_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run EM over each text's allowed languages and return proportions and log-likelihoods."""
        proportions = language_mask / language_mask.sum(axis=0)
        unconverged = np.flatnonzero(language_mask.sum(axis=0) > 1)
        while len(unconverged):
            new_proportions = self.expected_shares(proportions, unconverged)
            delta = np.abs(new_proportions - proportions[:, unconverged]).max(axis=0)
            proportions[:, unconverged] = new_proportions
            unconverged = unconverged[delta > _TOLERANCE]
        mixture_likelihoods = (
            self.likelihoods * proportions[:, bounds_to_segment_ids(self.bounds)]
        ).sum(axis=0)
        return proportions, self.total(np.log(mixture_likelihoods))


def _select_mixtures(
    segments: _SegmentLikelihoods, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Select each text's languages by penalised likelihood and return proportions and scores."""
    num_languages = len(segments.likelihoods)
    text_indices = np.arange(len(segments.bounds) - 1)
    full_mixture, max_log_likelihood = segments.fit(
        np.ones((num_languages, len(text_indices)))
    )
    ranks = np.argsort(np.argsort(-full_mixture, axis=0, kind="stable"), axis=0)
    text_weights = segments.total(segments.weights)
    language_cost = penalty * np.log1p(text_weights * _SEGMENT_BYTES)

    best_mixture, best_objective = segments.fit(ranks < 1)
    for num_extra in range(1, num_languages):
        if (max_log_likelihood - num_extra * language_cost <= best_objective).all():
            break
        proportions, log_likelihood = segments.fit(ranks <= num_extra)
        objective = log_likelihood - num_extra * language_cost
        best_mixture = np.where(objective > best_objective, proportions, best_mixture)
        best_objective = np.maximum(objective, best_objective)

    # Smooth with a uniform prior weighted as one segment to avoid overconfidence on short texts.
    smoothed = segments.expected_shares(
        best_mixture * text_weights + 1 / num_languages, text_indices
    )
    known_fraction = (
        segments.total(segments.weights * segments.familiarity) / text_weights
    )
    return (
        best_mixture,
        smoothed[best_mixture.argmax(axis=0), text_indices] * known_fraction,
    )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model with ordered `languages` and one row of n-gram log probabilities for each."""

    languages: tuple[str, ...]
    log_probabilities: Broadcast

    def detect(self, text: Column | str, penalty: float = 4.0) -> Column:
        """Return a struct of the primary language `lang_pred`, its `score` and all `proportions`.

        The score, from 0 to 1, is the expected fraction of the text in the primary language.
        Predictions depend only on the text, which is never truncated. The result is `und` with
        score 0 if the text is null or has no letters, or if the model has no languages. Ties are
        broken by the order of `languages`.

        Args:
            penalty: Cost of each additional language in nats, scaled by the log of the text length.
        """

        def predict(texts: list[bytes]) -> Iterator[tuple]:
            segments = _SegmentLikelihoods.of(texts, self.log_probabilities.value)
            proportions, scores = _select_mixtures(segments, penalty)
            for mixture, score in zip(proportions.T.tolist(), scores.tolist()):
                detected = [
                    (lang, weight)
                    for lang, weight in zip(self.languages, mixture)
                    if weight
                ]
                yield self.languages[mixture.index(max(mixture))], score, detected

        def detect(column: pa.Array) -> pa.Array:
            results = []
            for chunk in split_batch_by_bytes(
                pa.record_batch([column], ["text"]), "text", _BATCH_BYTES
            ):
                texts = chunk["text"].to_pylist()
                valid_mask = [
                    bool(self.languages) and _has_letter(doc) for doc in texts
                ]
                predictions = predict(
                    [doc for doc, is_valid in zip(texts, valid_mask) if is_valid]
                )
                results += [
                    next(predictions) if is_valid else (UNDETERMINED, 0.0, [])
                    for is_valid in valid_mask
                ]
            proportions_type = pa.map_(pa.string(), pa.float64())
            fields = {
                "lang_pred": pa.string(),
                "score": pa.float64(),
                "proportions": proportions_type,
            }
            return pa.array(results, pa.struct(fields))

        return F.arrow_udf(detect, _PREDICTION_SCHEMA)(
            F.coalesce(text, F.lit("")).cast("binary")
        )


def train_language_model(
    labelled: DataFrame,
    max_languages: int = 256,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Train a model from the n-gram counts of rows with a non-null text and language.

    Rows are not deduplicated, and other columns are ignored. With no usable rows, the model has no
    languages. The model takes 256 kB per language, regardless of corpus size.

    Raises:
        ValueError: If there are more than `max_languages` distinct labels.
    """
    training_df = labelled.select(
        F.col(lang_col).cast("string").alias("lang"),
        F.col(text_col).cast("string").cast("binary").alias("text"),
    ).dropna()
    counts_df = (
        training_df.mapInArrow(_count_ngrams, "lang string, bucket long, grams long")
        .groupBy("lang", "bucket")
        .agg(F.sum("grams").alias("grams"))
    )
    num_labels = (
        labelled.select(lang_col).dropna().distinct().limit(max_languages + 1).count()
    )
    if num_labels > max_languages:
        raise ValueError(
            f"The column {lang_col} holds more than {max_languages} languages"
        )
    table = counts_df.toArrow()

    languages = sorted(pc.unique(table["lang"]).to_pylist())
    language_indices = pc.index_in(
        table["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts = np.zeros((len(languages), _NO_NGRAM_BUCKET))
    counts[language_indices, table["bucket"].to_numpy()] = table["grams"].to_numpy()
    probs = counts / counts.sum(axis=1, keepdims=True)
    pooled_probs = (probs.sum(axis=0) + 1 / _NO_NGRAM_BUCKET) / (len(languages) + 1)
    log_probs = np.log(
        (1 - _POOLED_SHARE) * probs + _POOLED_SHARE * pooled_probs
    ).astype(np.float32)
    padded_log_probs = np.pad(log_probs, [(0, 0), (0, 1)])
    return LanguageModel(
        tuple(languages),
        training_df.sparkSession.sparkContext.broadcast(padded_log_probs),
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows whose primary language score is positive and at least `min_score`.

    This drops texts that are null, have no letters, or have no dominant known language. If the
    model has no languages, only the first two checks apply. All columns are preserved.
    """
    if not model.languages:
        return docs.filter(F.col(text_col).rlike(r"\p{L}"))
    score = model.detect(text_col)["score"]
    return docs.filter(score >= min_score if min_score > 0 else score > 0)
