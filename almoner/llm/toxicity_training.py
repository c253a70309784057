"""Train the window model in NumPy on a bounded sample of labelled texts.

Labels apply to whole texts, and a text's score is the maximum over its windows. Each sweep
therefore selects every text's highest-scoring window under the current weights, then runs gradient
descent on the logistic loss of those windows.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from almoner.llm.kernels import gru
from almoner.llm.kernels.window_model import (
    FEATURE_BITS,
    HashedFeatures,
    WindowModel,
    TokenizedTexts,
    segment_argmax,
    hash_uint64,
)

# A feature gets a nonzero initial weight if the lower confidence bound of its toxic-to-clean
# frequency ratio exceeds this threshold.
_MIN_EVIDENCE_RATIO = 2
_EVIDENCE_SCALE = 0.1


@dataclass(frozen=True)
class TrainingSettings:
    """Per-class sample limits, network dimensions and training hyperparameters."""

    max_examples: int = 5000
    max_bytes: int = 12 << 20
    window_words: int = 32
    stride: int = 24
    word_width: int = 4
    gram_width: int = 4
    hidden_width: int = 8
    sweeps: int = 4
    steps_per_sweep: int = 60
    batch_texts: int = 96
    network_rate: float = 0.02
    vector_rate: float = 0.2
    seed: int = 0


def fit(
    texts: pa.Array, is_toxic: np.ndarray, settings: TrainingSettings
) -> WindowModel:
    """Train a model on the texts. If either class is missing, it predicts the smoothed base rate."""
    rng = np.random.default_rng(settings.seed)
    model = _init_model(settings, rng)
    if is_toxic.all() or not is_toxic.any():
        model.network["output_bias"][:] = np.log(
            (is_toxic.sum() + 0.5) / ((~is_toxic).sum() + 1)
        )
        return model

    tokenized = TokenizedTexts.of(texts)
    features = HashedFeatures.of(tokenized.spellings)
    unique_indices = _deduplicate_by_minhash(tokenized, features, is_toxic)
    clean_indices = unique_indices[~is_toxic[unique_indices]]
    toxic_indices = unique_indices[is_toxic[unique_indices]]
    _warm_start_from_counts(model, tokenized, features, clean_indices, toxic_indices)

    windows, bounds = tokenized.windows(model.window_words, model.stride)
    optimiser = _Adam(model.network, settings.network_rate)
    for _ in range(settings.sweeps):
        top_window_indices = segment_argmax(
            model.window_logits(model.embed(features), windows), bounds
        )
        for _ in range(settings.steps_per_sweep):
            n_toxic = settings.batch_texts // 4
            batch = np.append(
                rng.choice(toxic_indices, n_toxic),
                rng.choice(clean_indices, 3 * n_toxic),
            )
            batch_windows = windows[top_window_indices[batch]]
            # Apply word dropout to some clean windows: unseen words look like padding, which the
            # model must not learn to associate with toxicity.
            dropout_mask = rng.random(batch_windows[-n_toxic:].shape) < 2 * rng.random(
                (n_toxic, 1)
            )
            batch_windows[-n_toxic:][dropout_mask] = tokenized.tokens[-1]
            optimiser.step(
                _train_step(model, features, batch_windows, is_toxic[batch], settings)
            )
    return model


class _Adam:
    def __init__(self, parameters: gru.Parameters, learning_rate: float):
        self._parameters = parameters
        self._rate = learning_rate
        self._steps = 0
        self._means = dict.fromkeys(parameters, 0.0)
        self._squares = dict.fromkeys(parameters, 0.0)

    def step(self, gradients: gru.Parameters) -> None:
        self._steps += 1
        step_size = self._rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient**2 - self._squares[name])
            self._parameters[name] -= (
                step_size * self._means[name] / (self._squares[name] ** 0.5 + 1e-4)
            )


def _init_model(settings: TrainingSettings, rng: np.random.Generator) -> WindowModel:
    embedding_dims = (settings.word_width, settings.gram_width)
    return WindowModel(
        *(np.zeros((1 << FEATURE_BITS, dim), np.float32) for dim in embedding_dims),
        gru.init_parameters(sum(embedding_dims), settings.hidden_width, rng),
        settings.window_words,
        settings.stride,
    )


def _deduplicate_by_minhash(
    tokenized: TokenizedTexts, features: HashedFeatures, is_toxic: np.ndarray
) -> np.ndarray:
    """Return the index of one text per label and MinHash.

    Near-duplicates would otherwise make their incidental words look predictive.
    """
    hashes = features.whole[tokenized.tokens].astype(np.uint64)
    trigram_hashes = hash_uint64(
        hashes << 40 | np.roll(hashes, -1) << 20 | np.roll(hashes, -2)
    )
    minhashes = [
        (
            trigram_hashes[start : end - 2].min()
            if end - start > 2
            else hashes[start:end].sum()
        )
        for start, end in pairwise(tokenized.bounds)
    ]
    return np.unique(np.array(minhashes, np.uint64) ^ is_toxic, return_index=True)[1]


def _warm_start_from_counts(
    model: WindowModel,
    tokenized: TokenizedTexts,
    features: HashedFeatures,
    clean_indices: np.ndarray,
    toxic_indices: np.ndarray,
) -> None:
    """Initialize weights from feature counts so that the first sweep selects the right windows.

    Random initialization would need many sweeps to do so. The first component of each embedding is
    set to the evidence that its feature indicates toxicity, and the first hidden unit of each
    direction is initialized to propagate it.
    """
    clean_counts, toxic_counts = (
        _count_features(tokenized, features, indices)
        for indices in (clean_indices, toxic_indices)
    )
    expected_counts = (
        (clean_counts + 0.5) * (toxic_counts.sum() + 1) / (clean_counts.sum() + 1)
    )
    # The square root of a Poisson count has a standard deviation of about 0.5.
    lower_bound = np.maximum(toxic_counts**0.5 - 1, 0) ** 2
    evidence = np.log(
        np.maximum(lower_bound / expected_counts / _MIN_EVIDENCE_RATIO, 1)
    )
    model.word_vectors[:, 0], model.gram_vectors[:, 0] = _EVIDENCE_SCALE * evidence

    hidden_size = len(model.network["output"]) // 2
    for direction in ("ahead", "back"):
        model.network[f"{direction}_input"][
            2 * hidden_size, [0, model.word_vectors.shape[1]]
        ] = 1
        model.network[f"{direction}_bias"][hidden_size] = -2
    model.network["attention"][::hidden_size] = 4
    model.network["output"][::hidden_size] = 5
    model.network["output_bias"][:] = -3


def _count_features(
    tokenized: TokenizedTexts, features: HashedFeatures, text_indices: np.ndarray
) -> np.ndarray:
    """Count occurrences of each hashed word and n-gram, counting a word once per text."""
    doc_freq = np.zeros(len(features.whole))
    for i in text_indices:
        doc_freq[tokenized.tokens[tokenized.bounds[i] : tokenized.bounds[i + 1]]] += 1
    byte_weights = np.repeat(doc_freq, np.diff(features.bounds))
    ngram_counts = sum(
        np.bincount(hashes, byte_weights, 1 << FEATURE_BITS)
        for hashes in features.grams
    )
    return np.array(
        [np.bincount(features.whole, doc_freq, 1 << FEATURE_BITS), ngram_counts]
    )


def _train_step(
    model: WindowModel,
    features: HashedFeatures,
    windows: np.ndarray,
    is_toxic: np.ndarray,
    settings: TrainingSettings,
) -> gru.Parameters:
    """Apply an SGD update to the batch's embeddings and return the network gradients.

    With plain SGD an embedding grows in proportion to how often it helps, so rare features keep
    small weights.
    """
    unique_tokens, token_indices = np.unique(windows.T, return_inverse=True)
    batch_features = features.take(unique_tokens)
    inputs = model.embed(batch_features)[token_indices].swapaxes(1, 2)
    logits, backward = gru.forward(model.network, inputs, learning=True)
    gradients, d_inputs = backward((gru.sigmoid(logits) - is_toxic) / len(windows))

    updates = np.zeros((len(unique_tokens), d_inputs.shape[1]), np.float32)
    np.add.at(updates, token_indices, -settings.vector_rate * d_inputs.swapaxes(1, 2))
    updates[np.diff(batch_features.bounds) == 1] = 0
    word_updates, ngram_updates = np.split(updates, [settings.word_width], axis=1)
    np.add.at(model.word_vectors, batch_features.whole, word_updates)
    for ngram_hashes in batch_features.grams:
        np.add.at(
            model.gram_vectors,
            ngram_hashes,
            np.repeat(ngram_updates, np.diff(batch_features.bounds), axis=0),
        )
    return gradients
