"""A maximum-entropy language model with hashed features and a hierarchical softmax.

Words are grouped by frequency into a 16-ary Huffman tree of classes. A word's probability is the product of one small
softmax per ancestor class. The logits of each softmax are the log unigram priors of its children plus one row of
weights per context feature: bigram, trigram and skip-gram. Rows are indexed by a joint hash of the feature and the
class (Goodman, "Classes for fast maximum entropy training", 2001; Mikolov et al., "Strategies for training large scale
neural network language models", 2011).
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from casemart.llm.words import GOLDEN_GAMMA, Words, mix64

CLASS_SIZE = 16
SMOOTHING = 0.1
END_OF_TEXT = 0

# Number of tokens per softmax batch, small enough for the batch to stay in the CPU cache.
_TOKENS_PER_PASS = 1 << 13


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased word hashes, with `END_OF_TEXT` appended to each text, and the per-text offsets."""
    words = Words(texts, lower_ascii=True)
    tokens = np.insert(words.hashes.view(np.int64), words.offsets[1:], END_OF_TEXT)
    return tokens, words.offsets + np.arange(len(texts) + 1)


@dataclass(frozen=True)
class WordClasses:
    """A vocabulary of the most frequent `tokens`, their `counts`, and the class tree built over them.

    Nodes are numbered in this order: vocabulary tokens, one out-of-vocabulary node, then the classes, with the root
    last. Each node is the child at index `place` of its `parent` class. `log_shares` has one row of log priors per
    class.
    """

    tokens: np.ndarray
    counts: np.ndarray
    total: int
    distinct: int
    parent: np.ndarray
    place: np.ndarray
    log_shares: np.ndarray

    @classmethod
    def of(
        cls, tokens: np.ndarray, counts: np.ndarray, total: int, distinct: int
    ) -> "WordClasses":
        """Build the class tree for a corpus with the given `total` and `distinct` token counts."""
        masses = [
            *(counts + SMOOTHING).tolist(),
            _unlisted_mass(counts, total, distinct),
        ]
        heap = [(mass, node) for node, mass in enumerate(masses)]
        heapq.heapify(heap)
        n_classes = -(-len(tokens) // (CLASS_SIZE - 1))
        parent, child_index = np.zeros((2, len(masses) + n_classes), np.int64)
        priors = np.full((n_classes, CLASS_SIZE), 1e-12)
        for class_index in range(n_classes):
            # Only the first class, which holds the rarest nodes, may have fewer than CLASS_SIZE children.
            size = (len(heap) - 2) % (CLASS_SIZE - 1) + 2
            child_masses, children = map(
                list, zip(*(heapq.heappop(heap) for _ in range(size)), strict=True)
            )
            parent[children], child_index[children] = len(masses) + class_index, range(
                size
            )
            priors[class_index, :size] = np.divide(child_masses, sum(child_masses))
            heapq.heappush(heap, (sum(child_masses), len(masses) + class_index))
        return cls(
            tokens,
            counts,
            total,
            distinct,
            parent,
            child_index,
            np.log(priors).astype(np.float32),
        )

    @property
    def unlisted(self) -> int:
        """The node shared by all out-of-vocabulary tokens."""
        return len(self.tokens)

    @property
    def unlisted_mass(self) -> float:
        return _unlisted_mass(self.counts, self.total, self.distinct)

    @property
    def total_mass(self) -> float:
        """The sum of all smoothed token counts, including one extra entry for unseen tokens."""
        return self.total + SMOOTHING * (self.distinct + 1)

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.tokens)

    def nodes(self, tokens: np.ndarray) -> np.ndarray:
        indices = self._index.get_indexer(tokens)
        return np.where(indices < 0, self.unlisted, indices)


def log_probabilities(
    classes: WordClasses, weights: np.ndarray, tokens: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the natural log probability of each token's node, given the preceding tokens in its text."""
    log_probs = np.zeros(len(tokens))
    for token_indices, _, target_indices, probabilities in _iter_softmax_batches(
        classes, weights, tokens, offsets
    ):
        log_probs[token_indices] += np.log(probabilities.ravel()[target_indices])
    return log_probs


def add_gradient(
    accumulator: np.ndarray,
    classes: WordClasses,
    weights: np.ndarray,
    tokens: np.ndarray,
    offsets: np.ndarray,
) -> None:
    """Add the log-likelihood gradient to `accumulator`, whose extra column counts the uses of each weight row."""
    # The scatter-add dominates the runtime, so view the columns as complex numbers to update two per pass.
    column_pairs = accumulator[:, :CLASS_SIZE].view(np.complex64).T
    usage_counts = accumulator[:, CLASS_SIZE]
    for _, rows, target_indices, errors in _iter_softmax_batches(
        classes, weights, tokens, offsets
    ):
        errors.ravel()[target_indices] -= 1
        for feature_rows in rows:
            np.add.at(usage_counts, feature_rows, np.float32(1))
            for totals, values in zip(
                column_pairs, errors.view(np.complex64).T, strict=True
            ):
                np.subtract.at(totals, feature_rows, values)


def _unlisted_mass(counts: np.ndarray, total: int, distinct: int) -> float:
    return total - int(counts.sum()) + SMOOTHING * (distinct - len(counts) + 1)


def _hash_context_features(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash the bigram, trigram and skip-gram context of each token, left-padding each text with `END_OF_TEXT`.

    Contexts use tokens rather than their nodes, so out-of-vocabulary words also get their own features.
    """
    lagged = [tokens.astype(np.uint64)]
    for _ in range(2):
        lagged.append(np.roll(lagged[-1], 1))
        lagged[-1][offsets[:-1]] = END_OF_TEXT
    _, lag1, lag2 = lagged
    return mix64(
        np.array([lag1 << 2 | 1, (lag2 * GOLDEN_GAMMA + lag1) << 2 | 2, lag2 << 2 | 3])
    )


def _iter_softmax_batches(
    classes: WordClasses, weights: np.ndarray, tokens: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of the softmaxes on the path from each token to the root class.

    Each batch contains the token indices, the weight row index of each feature, the flat index of each target child,
    and the probabilities of all children.
    """
    features = _hash_context_features(tokens, offsets)
    root = len(classes.parent) - 1
    ones = np.ones(CLASS_SIZE, np.float32)
    leaves = classes.nodes(tokens)
    shift = 65 - len(weights).bit_length()
    for start in range(0, len(leaves), _TOKENS_PER_PASS):
        nodes = leaves[start : start + _TOKENS_PER_PASS]
        indices = np.arange(start, start + len(nodes))
        while len(active := np.flatnonzero(nodes != root)):
            indices, children = indices[active], nodes[active]
            nodes = classes.parent[children]
            rows = (
                (features.take(indices, axis=1) + nodes.view(np.uint64)) * GOLDEN_GAMMA
                >> shift
            ).view(np.int64)
            scores = classes.log_shares.take(nodes - classes.unlisted - 1, axis=0)
            for feature_rows in rows:
                scores += weights.take(feature_rows, axis=0)
            np.exp(scores, out=scores)
            scores /= (scores @ ones)[:, None]
            yield indices, rows, np.arange(len(indices)) * CLASS_SIZE + classes.place[
                children
            ], scores
