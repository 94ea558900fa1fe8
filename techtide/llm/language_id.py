"""Language identification using averaged hashed subword embeddings and a linear softmax.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016). Executors
convert a bounded sample into bags of subwords, and stochastic gradient descent fits the weights.
Temperature scaling on held-out examples calibrates the scores so they can be read as probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from techtide.functions.columns import prevent_inlining
from techtide.llm.batches import text_udf
from techtide.llm.characters import CharacterBatch, hash_to_bucket, extend_hash
from techtide.llm.documents import utf8
from techtide.llm.sampling import stratified_sample

UNDETERMINED = "und"

_MAX_SUBWORD_LENGTH = 4
_BUCKET_BITS = 16
_CHARACTERS_PER_CHUNK = 1 << 11
# Augment each full text with excerpts of these character lengths so the model handles short texts.
_EXCERPT_LENGTHS = (8, 16, 32, 96)
# Every nth text per language is held out from training for calibration.
_CALIBRATION_STEP = 5
_TEMPERATURES = np.geomspace(0.1, 10, 81)


@dataclass(frozen=True)
class LanguageModel:
    """One embedding per subword bucket, and a calibrated linear output layer over ``languages``."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray

    def identify(self, texts: list[bytes]) -> list[tuple[str, float]]:
        """Return the most likely language and its probability for each text."""
        characters = CharacterBatch(texts)
        return [
            (
                self._likeliest(subwords)
                if has_letter and self.languages
                else (UNDETERMINED, 0.0)
            )
            for subwords, has_letter in zip(
                _subword_buckets(characters), characters.has_letter()
            )
        ]

    def _likeliest(self, subwords: np.ndarray) -> tuple[str, float]:
        total = np.zeros(len(self.output))
        for start in range(0, subwords.shape[1], _CHARACTERS_PER_CHUNK):
            buckets = subwords[:, start : start + _CHARACTERS_PER_CHUNK].ravel()
            total += np.ones(len(buckets), np.float32) @ self.embeddings.take(
                buckets, axis=0
            )
        probabilities = _softmax(
            total / max(np.count_nonzero(subwords), 1) @ self.output
        )
        return self.languages[probabilities.argmax()], float(probabilities.max())


class _Example(NamedTuple):
    language: int
    buckets: np.ndarray
    shares: np.ndarray


def train_language_model(
    documents: DataFrame,
    *,
    sample_size: int = 2000,
    dimensions: int = 16,
    epochs: int = 3,
    learning_rate: float = 0.5,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier on the ``text`` and ``lang`` of at most ``sample_size`` documents.

    The sample is stratified evenly by language, so increase it to about 500 per language if there
    are many. Unlabelled rows and empty texts are ignored, and duplicates count once. The learning
    rate decays linearly to zero over the ``epochs``. If there is no training data, the returned
    model has no languages.
    """
    labelled = documents.select(col("lang").alias("label"), utf8().alias("text"))
    sample, labels = stratified_sample(
        labelled.where("length(text) > 0"), "text", sample_size
    )
    languages = tuple(labels)
    return_type = "array<struct<buckets: binary, shares: binary>>"
    bags = text_udf(documents.sparkSession, _training_bags, return_type)("text")
    rows = sample.select("label", xxhash64("text"), bags).collect()
    training, calibration = [], []
    label_counts = dict.fromkeys(languages, 0)
    for label, _, text_bags in sorted(rows, key=lambda row: row[:2]):
        label_counts[label] += 1
        (training if label_counts[label] % _CALIBRATION_STEP else calibration).extend(
            _Example(
                languages.index(label),
                np.frombuffer(ids, "u2"),
                np.frombuffer(freqs, "f4"),
            )
            for ids, freqs in text_bags
        )
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((1 << _BUCKET_BITS, dimensions), np.float32)
    output = rng.normal(0, dimensions**-0.5, (dimensions, len(languages))).astype(
        np.float32
    )
    order = [index for _ in range(epochs) for index in rng.permutation(len(training))]
    for step, index in enumerate(order):
        _sgd_step(
            embeddings, output, training[index], learning_rate * (1 - step / len(order))
        )
    temperature = _fit_temperature(embeddings, output, calibration)
    return LanguageModel(languages, embeddings, output / temperature)


def identify_languages(
    documents: DataFrame, model: LanguageModel, *, min_score: float = 0.8
) -> DataFrame:
    """Add the predicted language ``lang_pred``, its probability ``score``, and a ``rejected`` flag.

    A prediction is rejected if its calibrated score is below ``min_score``, e.g. for unknown or
    mixed languages. Texts that are null or have no letters get ``und`` with score 0, as do all
    texts if the model has no languages. Ties are broken alphabetically. Each row is classified on
    its full text alone, regardless of ids, duplicates and other columns. Empty input gives an
    empty result.
    """
    spark = documents.sparkSession
    # Safe to broadcast: the bucket count fixes the model size at a few megabytes.
    bc_model = spark.sparkContext.broadcast(model)
    predict = text_udf(
        spark, lambda texts: bc_model.value.identify(texts), "name string, score double"
    )
    return documents.withColumn(
        "lang_pred", prevent_inlining(predict(utf8()))
    ).withColumns(
        {
            "lang_pred": col("lang_pred.name"),
            "score": col("lang_pred.score"),
            "rejected": col("lang_pred.score") < min_score,
        }
    )


def _subword_buckets(characters: CharacterBatch) -> Iterator[np.ndarray]:
    """Return each text's subword buckets by length and position, with 0 for no subword.

    A subword may start or end with a word boundary but never crosses one. Bucket 0 is padding and
    is never trained, so it does not contribute to the embedding sum.
    """
    size = len(characters.folded)
    padded = np.pad(characters.folded, (0, _MAX_SUBWORD_LENGTH))
    in_word = padded != 0
    buckets = np.empty((_MAX_SUBWORD_LENGTH, size), np.uint16)
    hashes = np.ones(size, np.uint32)
    valid = in_word[:size]
    for offset in range(_MAX_SUBWORD_LENGTH):
        hashes = extend_hash(hashes, padded[offset : offset + size])
        if offset == 1:
            valid = valid | in_word[1 : 1 + size]
        elif offset > 1:
            valid = valid & in_word[offset - 1 : offset - 1 + size]
        buckets[offset] = hash_to_bucket(hashes, _BUCKET_BITS) * valid
    return (
        buckets[:, start - 1 : stop - 1]
        for start, stop in pairwise(characters.text_starts)
    )


def _training_bags(texts: list[bytes]) -> list[list[tuple[bytes, bytes]]]:
    """Return bucket ids and relative frequencies for each full text and its sampled excerpts."""
    result = []
    for text, subwords in zip(
        texts, _subword_buckets(CharacterBatch(texts)), strict=True
    ):
        starts = np.random.default_rng(crc32(text)).integers(
            subwords.shape[1], size=len(_EXCERPT_LENGTHS)
        )
        excerpts = [
            subwords[:, start : start + n] for start, n in zip(starts, _EXCERPT_LENGTHS)
        ]
        bags = [
            np.unique_counts(span[span != 0])
            for span in [subwords, *excerpts]
            if span.any()
        ]
        result.append(
            [(ids.tobytes(), (n / n.sum()).astype("f4").tobytes()) for ids, n in bags]
        )
    return result


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)


def _sgd_step(
    embeddings: np.ndarray, output: np.ndarray, example: _Example, lr: float
) -> None:
    """Apply one in-place SGD update for an example's cross-entropy loss.

    Each layer's step is normalised by its input magnitude, so long and short texts count equally.
    """
    language, buckets, freqs = example
    vectors = embeddings.take(buckets, axis=0)
    average = freqs @ vectors
    error = _softmax(average @ output)
    error[language] -= 1
    embeddings[buckets] = vectors - np.outer(
        freqs, lr / (freqs @ freqs) * (output @ error)
    )
    output -= np.outer(average, lr / (len(output) + average @ average) * error)


def _fit_temperature(
    embeddings: np.ndarray, output: np.ndarray, examples: list[_Example]
) -> float:
    """Grid-search the softmax temperature that maximises the log-likelihood of ``examples``."""
    if not examples:
        return 1.0
    logits = (
        np.array([freqs @ embeddings[ids] for _, ids, freqs in examples], float)
        @ output
    )
    label_index = np.arange(len(examples)), [example.language for example in examples]
    return max(
        _TEMPERATURES,
        key=lambda t: np.log(_softmax(logits / t)[label_index] + 1e-12).sum(),
    )
