"""Language identification with a small byte-level convolutional neural network.

The network consists of a byte embedding, convolution filters of several widths, global max pooling and a softmax
output layer. It is trained in numpy on a bounded sample of labelled text. At inference time, tasks split each text
into fixed-length windows, classify them in batches, and average the probabilities over the whole text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemart.llm.tables import join_by_size, filter_docs_with_id, store, select_texts
from tracemart.llm.text_arrays import (
    TextBlock,
    run_ids,
    positions_in_runs,
    iter_block_slices,
)

UNDETERMINED = "und"

WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 4)
FILTERS_PER_WIDTH = 16
EMBEDDING_SIZE = 8

# Padding token for positions past the end of a text. Ids 0-255 are the byte values.
_PAD_TOKEN = 256

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)

# All filters share one weight matrix. Narrower filters are masked to zero beyond their width.
_FILTER_MASK = np.repeat(np.arange(_MAX_FILTER_WIDTH), EMBEDDING_SIZE)[
    :, None
] < np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)

_BATCH_WINDOWS = 64


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return token ids with one window per column, padded past ``ends`` and extended to fit the widest filter."""
    positions = starts + np.arange(WINDOW_BYTES + _MAX_FILTER_WIDTH - 1)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.intp(_PAD_TOKEN)
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageNetwork:
    """The language labels and weights of the classifier."""

    languages: tuple[str, ...]
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls, languages: Sequence[str], rng: np.random.Generator
    ) -> "LanguageNetwork":
        def init_normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        n_inputs, n_features = _FILTER_MASK.shape
        return cls(
            languages=tuple(languages),
            embedding=init_normal(0.5, _PAD_TOKEN + 1, EMBEDDING_SIZE),
            filters=init_normal(n_inputs**-0.5, n_inputs, n_features) * _FILTER_MASK,
            filter_bias=init_normal(0, n_features),
            output=init_normal(n_features**-0.5, n_features, len(languages)),
            output_bias=init_normal(0, len(languages)),
        )

    @property
    def weights(self) -> list[np.ndarray]:
        return [
            self.embedding,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def _responses(self, windows: np.ndarray) -> np.ndarray:
        """Return the convolution outputs with shape (position, window, filter)."""
        patches = self.embedding.take(
            sliding_window_view(windows, _MAX_FILTER_WIDTH, axis=0), axis=0
        )
        return (patches.reshape(-1, len(self.filters)) @ self.filters).reshape(
            WINDOW_BYTES, windows.shape[1], -1
        )

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        return features, _softmax(features @ self.output + self.output_bias)

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[float, list[np.ndarray]]:
        """Return the mean cross-entropy loss of the batch and its gradient for each array in :attr:`weights`."""
        responses = self._responses(windows)
        window_indices = np.arange(len(labels))
        features, probabilities = self._classify(responses.max(axis=0))
        d_logits = (
            probabilities - (labels[:, None] == np.arange(len(self.languages)))
        ) / len(labels)
        d_pooled = (d_logits @ self.output.T) * (features > 0)

        # Max pooling backpropagates only through each filter's argmax patch.
        argmax_tokens = windows[
            responses.argmax(axis=0)[..., None] + np.arange(_MAX_FILTER_WIDTH),
            window_indices[:, None, None],
        ]
        patches = self.embedding[argmax_tokens].reshape(*d_pooled.shape, -1)
        d_filters = np.einsum("wfi,wf->if", patches, d_pooled) * _FILTER_MASK
        d_patches = (d_pooled[..., None] * self.filters.T).reshape(-1, EMBEDDING_SIZE)
        d_embedding = np.stack(
            [
                np.bincount(argmax_tokens.ravel(), grad, _PAD_TOKEN + 1)
                for grad in d_patches.T
            ],
            axis=1,
        )
        loss = -np.log(probabilities[window_indices, labels] + 1e-30).mean()
        return loss, [
            d_embedding,
            d_filters,
            d_pooled.sum(axis=0),
            features.T @ d_logits,
            d_logits.sum(axis=0),
        ]

    def probabilities(self, block: TextBlock) -> np.ndarray:
        """Return (text, language) probabilities, averaged over each text's windows and weighted by byte length."""
        data = np.frombuffer(block.data, np.uint8)
        text_lengths = np.diff(block.offsets)
        window_counts = -(-text_lengths // WINDOW_BYTES)
        text_ids = run_ids(window_counts)
        starts = block.offsets[text_ids] + WINDOW_BYTES * positions_in_runs(
            window_counts
        )
        ends = block.offsets[text_ids + 1]
        window_weights = (
            np.minimum(ends - starts, WINDOW_BYTES) / text_lengths[text_ids]
        )
        totals = np.zeros((block.size, len(self.languages)))
        for batch_start in range(0, len(text_ids), _BATCH_WINDOWS):
            batch = slice(batch_start, batch_start + _BATCH_WINDOWS)
            pooled = self._responses(
                _extract_windows(data, starts[batch], ends[batch])
            ).max(axis=0)
            np.add.at(
                totals,
                text_ids[batch],
                self._classify(pooled)[1] * window_weights[batch, None],
            )
        return totals


def _fit(
    excerpts: TextBlock, labels: Sequence[str], steps: int, seed: int
) -> LanguageNetwork:
    """Train with Adam on class-balanced random windows. Some windows are truncated to simulate short texts."""
    rng = np.random.default_rng(seed)
    languages, class_ids, class_counts = np.unique(
        np.array(labels, object), return_inverse=True, return_counts=True
    )
    network = LanguageNetwork.untrained(languages.tolist(), rng)
    if len(languages) < 2:
        return network
    data = np.frombuffer(excerpts.data, np.uint8)
    batches = rng.choice(
        excerpts.size,
        (steps, _BATCH_WINDOWS),
        p=1 / class_counts[class_ids] / len(languages),
    )
    moments = [
        (np.zeros_like(weight), np.zeros_like(weight)) for weight in network.weights
    ]
    for step, batch_indices in enumerate(batches, 1):
        excerpt_starts = excerpts.offsets[batch_indices]
        excerpt_ends = excerpts.offsets[batch_indices + 1]
        lengths = np.minimum(
            rng.integers(8, 2 * WINDOW_BYTES, len(batch_indices)),
            excerpt_ends - excerpt_starts,
        )
        starts = rng.integers(excerpt_starts, excerpt_ends - lengths, endpoint=True)
        _, gradients = network.gradients(
            _extract_windows(data, starts, starts + lengths), class_ids[batch_indices]
        )
        learning_rate = (
            0.02 * (1 - (step - 1) / steps) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        )
        for weight, gradient, (first_moment, second_moment) in zip(
            network.weights, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weight -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def train(
    labelled: DataFrame,
    max_documents: int = 16_000,
    excerpt_bytes: int = 1024,
    steps: int = 600,
    seed: int = 0,
) -> LanguageNetwork:
    """Train a network on documents that have a ``lang`` label and contain at least one letter.

    Samples at most ``max_documents``, with an equal quota per language, and takes an excerpt of up to
    ``excerpt_bytes`` from a random offset in each. If no documents qualify, the network has no languages.
    """
    labelled = labelled.where(F.col("doc_id").isNotNull() & F.col("lang").isNotNull())
    labelled = labelled.select(
        "doc_id", F.col("text").cast("string"), F.col("lang").cast("string")
    )
    language_counts = store(
        labelled.groupBy("lang").agg(F.count("*").alias("documents"))
    )
    sample_key = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.col("documents")).alias(
        "turn"
    )
    n_offsets = F.greatest(F.octet_length("text") - excerpt_bytes, F.lit(0)) + 1
    start = F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id"), n_offsets).cast("int") + 1
    sample = (
        join_by_size(labelled, language_counts, "lang", "inner")
        .where(
            (sample_key < max_documents / max(language_counts.row_count, 1))
            & _has_letter(F.col("text"))
        )
        .select(
            sample_key,
            "lang",
            F.substring(F.col("text").cast("binary"), start, excerpt_bytes).alias(
                "excerpt"
            ),
        )
        .orderBy("turn", "lang", "excerpt")
        .limit(max_documents)
        .toArrow()
    )
    excerpts = pa.array(sample["excerpt"].to_pylist(), pa.large_binary())
    return _fit(TextBlock.of(excerpts), sample["lang"].to_pylist(), steps, seed)


def predict_language(network: LanguageNetwork, text: Column) -> Column:
    """Return a struct column with the most likely language (``lang_pred``) and its probability (``score``).

    The result is ``und`` with score 0 if the text is null or has no letters, or if the network has no languages.
    Ties go to the first language in code point order.
    """
    if not network.languages:
        return F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        probs = np.zeros((len(texts), len(network.languages)))
        for block_slice in iter_block_slices(texts):
            probs[block_slice] = network.probabilities(TextBlock.of(texts[block_slice]))
        scores = np.minimum(probs.max(axis=1), 1)
        labels = pa.array([UNDETERMINED, *network.languages]).take(
            np.where(scores > 0, probs.argmax(axis=1) + 1, 0)
        )
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )

    return predict(F.when(_has_letter(text), text))


def identify_languages(docs: DataFrame, network: LanguageNetwork) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` per document, using only its text. See :func:`predict_language`."""
    return (
        select_texts(docs)
        .select("doc_id", predict_language(network, F.col("text")).alias("best"))
        .select("doc_id", "best.*")
    )


def filter_by_language(
    docs: DataFrame,
    network: LanguageNetwork,
    min_score: float = 0.4,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep documents predicted to be in one of ``languages`` (default: any) with a score of at least ``min_score``.

    Rows are returned unchanged. Texts without letters are always dropped. If the network has no languages,
    all other texts are kept.
    """
    text = F.col("text").cast("string")
    if not network.languages:
        return filter_docs_with_id(docs).where(_has_letter(text))
    prediction = predict_language(network, text)
    allowed = list(network.languages if languages is None else languages)
    return filter_docs_with_id(docs).where(
        prediction["lang_pred"].isin(allowed) & (prediction["score"] >= min_score)
    )
