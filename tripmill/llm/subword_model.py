"""fastText-style classifier: averaged word and n-gram embeddings fed to a linear softmax (Joulin et al., 2017)."""

import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripmill.llm import arrays
from tripmill.llm.words import SPACE, TokenizedTexts

BUCKET_BITS = 22
NGRAM_SIZES = range(3, 7)

_WORK_BUFFER_BYTES = 1 << 16
_PUNCTUATION_AS_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)

# Adam decay rates for the first and second moments of the gradients.
_ADAM_BETAS = 0.9, 0.99
_INITIAL_LEARNING_RATE = 0.05
_REGULARIZATION = 0.1

# Added to the class counts so that a model with no training examples defaults to class 0.
_PRIOR_PSEUDOCOUNTS = 1, 1e-3


class SubwordBags(NamedTuple):
    """Sparse counts of in-vocabulary subwords, sorted by text, plus the total subword count of each text."""

    text: np.ndarray
    subword: np.ndarray
    count: np.ndarray
    totals: np.ndarray


def hash_subwords(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash buckets of all subwords in chunks, each paired with its per-text offsets.

    A word's subwords are the lowercased word and its byte n-grams, with spaces as word boundary markers. A misspelled
    word therefore shares most of its subwords with the correct spelling.
    """
    data, offsets = arrays.flatten_to_bytes(pc.utf8_lower(texts))
    words = TokenizedTexts(
        arrays.to_binary_array(data.tobytes().translate(_PUNCTUATION_AS_SPACE), offsets)
    )
    yield (words.hashes() >> 64 - BUCKET_BITS).view(np.int64), words.offsets

    data = np.pad(words.data, (1, NGRAM_SIZES[-1]), constant_values=SPACE)
    for start in range(0, len(words.data), _WORK_BUFFER_BYTES):
        count = min(_WORK_BUFFER_BYTES, len(words.data) - start)
        chunk = data[start : start + count + NGRAM_SIZES[-1]]
        prefixes = arrays.pack_uint64_prefixes(chunk).copy()
        in_word = chunk != SPACE
        is_valid = np.ones(count, bool)
        for size in NGRAM_SIZES:
            is_valid &= in_word[size - 2 :][:count]
            positions = np.flatnonzero(is_valid)
            hashes = (
                prefixes.take(positions) << 64 - 8 * size | np.uint64(size)
            ).byteswap() * arrays.GOLDEN_RATIO_64
            yield (hashes >> 64 - BUCKET_BITS).view(np.int64), np.searchsorted(
                positions, words.byte_offsets - start
            )


class Vocabulary:
    """The sorted hash buckets that have an embedding. Out-of-vocabulary buckets map to the zero vector."""

    def __init__(self, buckets: np.ndarray):
        self._buckets = buckets
        self._known = np.zeros(1 << BUCKET_BITS, bool)
        self._known[buckets] = True

    def bags(self, texts: pa.Array) -> SubwordBags:
        totals = np.zeros(len(texts), np.int64)
        entries = []
        for buckets, offsets in hash_subwords(texts):
            totals += np.diff(offsets)
            known_idx = np.flatnonzero(self._known.take(buckets))
            entries.append(
                arrays.find_segment_indices(offsets, known_idx) << 32
                | np.searchsorted(self._buckets, buckets[known_idx])
            )
        pairs, counts = np.unique(np.concatenate(entries), return_counts=True)
        return SubwordBags(pairs >> 32, pairs & 0xFFFFFFFF, counts, totals)


class SubwordModel(NamedTuple):
    """Binary classifier with one ``embeddings`` row per sorted bucket and a linear layer (``output``, ``bias``)."""

    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, bags: SubwordBags) -> np.ndarray:
        """Return class probabilities per text. The output layer is linear, so it is applied before mean pooling."""
        return _softmax(
            _mean_logits(bags, _term_frequencies(bags), self.embeddings @ self.output)
            + self.bias
        )

    @classmethod
    def fit(
        cls,
        buckets: np.ndarray,
        feature_scores: np.ndarray,
        bags: SubwordBags,
        labels: np.ndarray,
        embedding_dim: int,
        epochs: int,
        seed: int,
    ) -> "SubwordModel":
        """Jointly train the embeddings and the output layer by minimizing cross-entropy with Adam.

        A few discriminative words barely affect the mean embedding of a long text, so embedding updates are scaled by
        the median text length. Subwords with lower ``feature_scores`` are regularized more strongly.
        """
        rng = np.random.default_rng(seed)
        term_freqs = _term_frequencies(bags)
        scale = (feature_scores[:, None] / feature_scores.max(initial=1e-9)) ** 2 * (
            np.median(bags.totals) if len(labels) else 1
        )
        embeddings = rng.normal(0, 0.01, (len(buckets), embedding_dim))
        output = rng.normal(0, embedding_dim**-0.5, (embedding_dim, 2))
        bias = np.log(np.bincount(labels, minlength=2) + _PRIOR_PSEUDOCOUNTS)

        def compute_gradients() -> list[np.ndarray]:
            errors = (
                _softmax(
                    _mean_logits(bags, term_freqs, scale * embeddings @ output) + bias
                )
                - np.eye(2)[labels]
            )
            subword_grads = scale * _sparse_dense_matmul(
                bags.subword, term_freqs, errors, bags.text, len(buckets)
            )
            return [
                subword_grads @ output.T + _REGULARIZATION * embeddings,
                embeddings.T @ subword_grads + _REGULARIZATION * output,
                errors.sum(axis=0),
            ]

        if 0 < labels.sum() < len(labels):
            _optimize_adam([embeddings, output, bias], compute_gradients, epochs)
        return cls(buckets, scale * embeddings, output, bias)


def _optimize_adam(
    weights: list[np.ndarray], gradient_fn: Callable[[], list[np.ndarray]], epochs: int
) -> None:
    """Update the weights in place using Adam with linear learning rate decay."""
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for epoch in range(1, epochs + 1):
        for weight, gradient, m, v in zip(
            weights, gradient_fn(), first_moments, second_moments
        ):
            m += (1 - _ADAM_BETAS[0]) * (gradient - m)
            v += (1 - _ADAM_BETAS[1]) * (gradient**2 - v)
            direction = (
                m
                / (1 - _ADAM_BETAS[0] ** epoch)
                / (np.sqrt(v / (1 - _ADAM_BETAS[1] ** epoch)) + 1e-9)
            )
            weight -= _INITIAL_LEARNING_RATE * (1 - epoch / (epochs + 1)) * direction


def _term_frequencies(bags: SubwordBags) -> np.ndarray:
    return bags.count / bags.totals[bags.text]


def _sparse_dense_matmul(
    row_idx: np.ndarray,
    values: np.ndarray,
    dense: np.ndarray,
    col_idx: np.ndarray,
    num_rows: int,
) -> np.ndarray:
    """Multiply a sparse COO matrix, with ``values`` at (``row_idx``, ``col_idx``), by the matrix ``dense``."""
    return np.column_stack(
        [
            np.bincount(row_idx, values * column.take(col_idx), num_rows)
            for column in dense.T.copy()
        ]
    )


def _mean_logits(
    bags: SubwordBags, term_freqs: np.ndarray, subword_logits: np.ndarray
) -> np.ndarray:
    return _sparse_dense_matmul(
        bags.text, term_freqs, subword_logits, bags.subword, len(bags.totals)
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
