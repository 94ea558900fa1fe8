"""Document- and sentence-level toxicity classification, trained on document labels only.

Each document is a bag of sentences (multiple-instance learning). A logistic model scores each
sentence from hashed word and stem features, and a noisy-OR combines the scores: a document is
clean only if every sentence is. A sentence with no model features scores exactly 0, so length alone
never raises a score. A per-document leak term accounts for toxicity that no feature explains.

Frequently repeated words produce additional term-frequency features. This lets the model learn that
some words are toxic on any occurrence, and others only when they are frequent in a document.
"""

import warnings
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, explode, log, when

from techtide.functions.columns import prevent_inlining
from techtide.llm.batches import change_mask, text_udf
from techtide.llm.characters import CharacterBatch, hash_to_bucket, extend_hash
from techtide.llm.documents import utf8
from techtide.llm.sampling import stratified_sample
from techtide.llm.steps import checkpoint_step
from techtide.operators.ordering import first_per_key
from techtide.sources.scratch import temporary_folder

THRESHOLD = 0.5

_SENTENCE_ENDS = np.array([ord(mark) for mark in ".!?\n。！？"], np.uint32)
_STEM_LENGTHS = range(3, 9)
# Term-frequency levels: a repeated feature that occurs at least once per N words yields an extra
# feature for each such N. The level is stored in the lowest bits of the feature hash.
_REPEATED_EVERY = (512, 128, 32)
_LEVEL_BITS = 2
# Intercept of the sentence model: the log-odds before any feature weights are added.
_SENTENCE_BIAS = -4.0
# G-test critical value at a significance level of 0.01.
_G_TEST_CRITICAL_VALUE = 6.63
_TOLERANCE = 1e-3
_WARN_AFTER_STEPS = 5000


class _Sentences:
    """Sentence spans and hashed word and stem features for a batch of texts."""

    def __init__(self, texts: list[bytes]):
        characters = CharacterBatch(texts)
        starts, stops = characters.words
        terminators = np.flatnonzero(
            np.isin(characters.raw, _SENTENCE_ENDS, kind="sort")
        )
        is_first = change_mask(np.searchsorted(terminators, starts))
        sentence_idx = np.cumsum(is_first) - 1
        self.text = characters.text_at(starts[is_first])
        offsets = characters.text_starts[self.text]
        self.starts = starts[is_first] - offsets
        self.stops = stops[np.roll(is_first, -1)] - offsets
        self._words_of_text = np.diff(np.searchsorted(starts, characters.text_starts))
        sentences = [sentence_idx]
        hashes = [extend_hash(characters.hashes(starts, stops), 1)]
        for length in _STEM_LENGTHS:
            has_stem = stops - starts > length
            starts = starts[has_stem]
            stops = stops[has_stem]
            sentence_idx = sentence_idx[has_stem]
            sentences.append(sentence_idx)
            hashes.append(characters.hashes(starts, starts + length))
        self._sentence = np.concatenate(sentences)
        self._features = (
            hash_to_bucket(np.concatenate(hashes), 32 - _LEVEL_BITS) << _LEVEL_BITS
        )

    def cues(
        self, selection: np.ndarray | slice = slice(None)
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sentence indices and their features, including term-frequency features."""
        sentence_idx = self._sentence[selection]
        features = self._features[selection]
        doc = self.text[sentence_idx]
        _, group, sizes = np.unique(
            doc << 32 | features, return_inverse=True, return_counts=True
        )
        freq = sizes[group]
        doc_length = self._words_of_text[doc]
        level_masks = [
            freq > 0,
            *((freq > 1) & (freq * n >= doc_length) for n in _REPEATED_EVERY),
        ]
        level, indices = np.nonzero(level_masks)
        return sentence_idx[indices], features[indices] | level

    def find(self, vocab: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (sentence index, feature index) pairs for the sorted ``vocab``."""
        prefilter = np.zeros(1 << 16, bool)
        prefilter[vocab >> 16] = True
        rows, features = self.cues(prefilter.take(self._features >> 16))
        cols = np.searchsorted(vocab, features)
        matched = vocab.take(cols, mode="clip") == features
        return np.divmod(
            np.unique(rows[matched] * len(vocab) + cols[matched]), len(vocab) or 1
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes (``cues``), their ``weights``, and the noisy-OR ``leak`` hazard."""

    cues: np.ndarray
    weights: np.ndarray
    leak: float

    def judge(
        self, texts: list[bytes]
    ) -> list[tuple[float, list[tuple[int, int, float]]]]:
        """Return each text's score and the (start, stop, score) of each of its toxic sentences."""
        sentences = _Sentences(texts)
        sentence_idx, feature_idx = sentences.find(self.cues)
        hazards = _hazard(
            np.bincount(sentence_idx, self.weights[feature_idx], len(sentences.text))
        )
        scores = -np.expm1(-hazards)
        toxic_spans: list[list] = [[] for _ in texts]
        for index in np.flatnonzero(scores >= THRESHOLD):
            span = sentences.starts[index], sentences.stops[index], scores[index]
            toxic_spans[sentences.text[index]].append(span)
        totals = self.leak + np.bincount(sentences.text, hazards, len(texts))
        return list(zip(-np.expm1(-totals), toxic_spans, strict=True))


def _hazard(weight_sums: np.ndarray) -> np.ndarray:
    """Return the hazard, -log P(clean), of each sentence. Hazards are additive under noisy-OR."""
    return np.logaddexp(0, _SENTENCE_BIAS + weight_sums) - np.logaddexp(
        0, _SENTENCE_BIAS
    )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    sample_size: int = 10_000,
    penalty: float = 2.0,
) -> ToxicityModel:
    """Train on up to ``sample_size`` documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    The sample is stratified evenly by label, then reweighted to the true class proportions. Null
    labels, null ids and labels with no matching document are ignored. An id with multiple labels is
    toxic if any is positive, and texts are deduplicated. Each feature is regularized by ``penalty``
    divided by its G statistic, which suppresses spurious features. With no toxic examples, the
    model classifies every text as clean.
    """
    label = F.max(col("toxic").cast("int") > 0).alias("label")
    labeled = (
        labels.groupBy("doc_id")
        .agg(label)
        .join(documents.select("doc_id"), "doc_id", "semi")
    )
    selected, class_counts = stratified_sample(labeled, "doc_id", sample_size)
    texts = documents.select("doc_id", utf8().alias("text")).join(
        broadcast(selected), "doc_id"
    )
    deduplicated = (
        first_per_key(texts, ["doc_id"], ["text"]).select("text", "label").distinct()
    )
    with temporary_folder(documents.sparkSession, "toxicity") as folder:
        sample = checkpoint_step(deduplicated, folder)
        counts = dict(sample.groupBy("label").count().collect())
        if True not in counts:
            return ToxicityModel(np.empty(0, np.uint32), np.empty(0), 0.0)
        vocab, g_stats = _select_candidate_features(
            sample, counts[True], counts.get(False, 0)
        )
        matrix = _TrainingMatrix(sample, vocab)
    class_weights = {
        label: class_counts[label] / count for label, count in counts.items()
    }
    weights, leak = matrix.fit(
        class_weights.get(False, 0) / class_weights[True], penalty / g_stats
    )
    return ToxicityModel(vocab[weights > 0], weights[weights > 0], leak)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` and ``offending`` columns to the documents.

    ``predicted`` is 1 if the score is at least 0.5. ``offending`` lists the sentences that meet the
    same threshold, with zero-based ``start`` and ``stop`` character offsets. Null and empty texts
    are scored from the leak term alone. Each row is scored independently on its full text, so ids,
    duplicates and other columns have no effect. Empty input produces an empty result.
    """
    return documents.withColumn(
        "score", prevent_inlining(_verdict(documents, model))
    ).withColumns(
        {
            "score": col("score.score"),
            "predicted": (col("score.score") >= THRESHOLD).cast("int"),
            "offending": col("score.offending"),
        }
    )


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Keep the rows that :func:`score_toxicity` classifies as clean, with all columns unchanged."""
    return documents.where(_verdict(documents, model)["score"] < THRESHOLD)


def _verdict(documents: DataFrame, model: ToxicityModel) -> Column:
    schema = (
        "score double, offending array<struct<start: long, stop: long, score: double>>"
    )
    return text_udf(documents.sparkSession, model.judge, schema)(utf8())


def _select_candidate_features(
    sample: DataFrame, n_toxic: int, n_clean: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features significantly overrepresented in toxic texts, and their G statistics."""

    def extract_distinct_features(texts: list[bytes]) -> list[np.ndarray]:
        sentences = _Sentences(texts)
        indices, hashes = sentences.cues()
        text_idx, hashes = np.divmod(
            np.unique(sentences.text[indices] << 32 | hashes), 1 << 32
        )
        return np.split(hashes, np.searchsorted(text_idx, np.arange(1, len(texts))))

    def compute_g_term(observed: Column, prior: float) -> Column:
        return when(
            observed > 0, observed * log(observed / F.count("*") / prior)
        ).otherwise(0)

    features = text_udf(sample.sparkSession, extract_distinct_features, "array<long>")(
        "text"
    )
    n_pos = count_if("label")
    prior = n_toxic / (n_toxic + n_clean)
    g_stat = 2 * (
        compute_g_term(n_pos, prior) + compute_g_term(F.count("*") - n_pos, 1 - prior)
    )
    selected = (
        sample.select("label", explode(features).alias("feature"))
        .groupBy("feature")
        .agg(
            when((n_pos > 1) & (n_pos > prior * F.count("*")), g_stat).alias("strength")
        )
        .where(col("strength") > _G_TEST_CRITICAL_VALUE)
        .toArrow()
        .sort_by("feature")
    )
    return (
        selected["feature"].to_numpy().astype(np.uint32),
        selected["strength"].to_numpy(),
    )


class _TrainingMatrix:
    """Sparse sentence-feature matrix of the training sample, omitting sentences with no matches."""

    def __init__(self, sample: DataFrame, vocab: np.ndarray):
        def encode_features(texts: list[bytes]) -> list[bytes]:
            sentences = _Sentences(texts)
            sentence_idx, feature_idx = sentences.find(vocab)
            offsets = np.searchsorted(
                sentences.text[sentence_idx], np.arange(1, len(texts))
            )
            # The lowest bit flags the first feature of each sentence.
            packed = (2 * feature_idx + change_mask(sentence_idx)).astype(np.int32)
            return [chunk.tobytes() for chunk in np.split(packed, offsets)]

        encoded = text_udf(sample.sparkSession, encode_features, "binary")("text")
        labels, packed = zip(
            *sorted(sample.select("label", encoded).collect()), strict=True
        )
        self._toxic = np.array(labels)
        self._cue_count = len(vocab)
        self._cue, is_first = np.divmod(np.frombuffer(b"".join(packed), np.int32), 2)
        self._sentence = np.cumsum(is_first) - 1
        self._bag = np.repeat(np.arange(len(labels)), [len(p) // 4 for p in packed])[
            is_first > 0
        ]

    def fit(
        self, clean_weight: float, penalties: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Minimize log loss plus an elastic net penalty over non-negative weights to convergence.

        Uses resilient propagation (Rprop): each parameter has its own step size, which grows while
        the gradient keeps its sign and halves when the sign flips. The last parameter is the leak.
        """
        params = np.append(np.ones(self._cue_count), 0.05)
        lower_bounds = np.append(np.zeros(self._cue_count), 1e-6)
        step_sizes = 0.1 * params
        prev_sign = np.zeros_like(params)
        for _ in range(_WARN_AFTER_STEPS):
            grad_sign = np.sign(
                self._gradient(params[:-1], params[-1], clean_weight, penalties)
            )
            grad_sign[(params <= lower_bounds) & (grad_sign > 0)] = 0
            if np.all(step_sizes[grad_sign != 0] < _TOLERANCE):
                break
            sign_product = grad_sign * prev_sign
            step_factor = np.select([sign_product > 0, sign_product < 0], [1.2, 0.5], 1)
            step_sizes = np.minimum(step_sizes * step_factor, 0.5)
            prev_sign = np.where(sign_product < 0, 0, grad_sign)
            params = np.maximum(params - prev_sign * step_sizes, lower_bounds)
        else:
            warnings.warn(
                "The toxicity model has not converged.", RuntimeWarning, stacklevel=3
            )
        return params[:-1], float(params[-1])

    def _gradient(
        self,
        weights: np.ndarray,
        leak: float,
        clean_weight: float,
        penalties: np.ndarray,
    ) -> np.ndarray:
        weight_sums = np.bincount(self._sentence, weights[self._cue], len(self._bag))
        totals = leak + np.bincount(self._bag, _hazard(weight_sums), len(self._toxic))
        grad_totals = np.where(
            self._toxic, np.exp(-totals) / np.expm1(-totals), clean_weight
        )
        grad_sums = grad_totals[self._bag] / (1 + np.exp(-_SENTENCE_BIAS - weight_sums))
        grad_weights = np.bincount(self._cue, grad_sums[self._sentence], len(weights))
        # A pseudocount of one clean document keeps the leak finite.
        return np.append(
            grad_weights + penalties * (1 + weights), grad_totals.sum() + 1
        )
