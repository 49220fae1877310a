"""Maximum-entropy next-token model with feature hashing and a hierarchical softmax.

The vocabulary is recursively split into classes of equal frequency until each leaf holds a single
token (Goodman, "Classes for Fast Maximum Entropy Training", 2001). A token's probability is the
product of one small softmax per class on its path from the root. Each branch's logit is its log
frequency plus one hashed weight per context. With all weights at zero, this reduces to the unigram
model. Token probabilities sum to one for any weights.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

from barmill.llm.batches import sizes_to_offsets, concat_ranges

BRANCHING_FACTOR = 8
# Each context is a tuple of token lags: a bigram, a trigram and a skip bigram.
CONTEXTS = ((1,), (1, 2), (2,))
_BATCH_TOKENS = 2**12
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Each weight's learning rate is 1 / (prior precision + accumulated curvature).
_PRIOR_PRECISION = 8.0
_TYPICAL_CURVATURE = 0.1
_MAX_CURVATURE = 0.25


@dataclass(frozen=True)
class Model:
    """The class tree and hashed weights of a hierarchical softmax model.

    A token's path spans steps ``path_bounds[token]:path_bounds[token + 1]``. Each step follows
    ``branches[step]`` from ``classes[step]``. ``priors[class, branch]`` holds log frequencies,
    ``weights[context, slot, branch]`` holds the learned weights, and ``visits[context, slot]``
    counts the branch decisions each slot has been trained on.
    """

    contexts: Sequence[Sequence[int]]
    path_bounds: np.ndarray
    classes: np.ndarray
    branches: np.ndarray
    priors: np.ndarray
    weights: np.ndarray
    visits: np.ndarray

    @classmethod
    def unigram(
        cls,
        frequencies: np.ndarray,
        hash_bits: int,
        contexts: Sequence[Sequence[int]] = CONTEXTS,
    ) -> Self:
        """Create an untrained model that groups tokens with adjacent IDs into classes."""
        path_bounds, classes, branches = _build_token_paths(frequencies)
        branch_counts = np.zeros((classes.max() + 1, BRANCHING_FACTOR))
        np.add.at(
            branch_counts,
            (classes, branches),
            np.repeat(frequencies, np.diff(path_bounds)),
        )
        with np.errstate(divide="ignore"):
            priors = np.log(
                branch_counts / np.maximum(branch_counts.sum(axis=1, keepdims=True), 1)
            )
        visits = np.zeros((len(contexts), 2**hash_bits), np.float32)
        weights = np.zeros((*visits.shape, BRANCHING_FACTOR), np.float32)
        return cls(
            contexts,
            path_bounds,
            classes,
            branches,
            np.float32(priors),
            weights,
            visits,
        )

    def log_probabilities(
        self,
        tokens: np.ndarray,
        positions: np.ndarray,
        context_ids: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the natural log probability of each token in the concatenated texts.

        ``positions`` holds each token's zero-based index in its text. ``context_ids`` replace the
        tokens in context features and can distinguish words that are predicted as the same token.
        """
        log_probs = np.zeros(len(tokens))
        for batch, path_starts, target_indices, logits, _ in self._choices(
            tokens, positions, context_ids
        ):
            step_log_probs = logits.ravel()[target_indices] - np.log(
                np.exp(logits).sum(axis=0)
            )
            log_probs[batch] = np.add.reduceat(
                step_log_probs, path_starts, dtype=np.float64
            )
        return log_probs

    def learn(
        self,
        tokens: np.ndarray,
        positions: np.ndarray,
        context_ids: np.ndarray | None = None,
    ) -> None:
        """Update the model in place by mini-batch gradient ascent on the log likelihood."""
        for _, _, target_indices, logits, slots_by_context in self._choices(
            tokens, positions, context_ids
        ):
            gradient = np.exp(logits)
            gradient *= -1 / gradient.sum(axis=0)
            gradient.ravel()[target_indices] += 1
            # Scatter-add is the bottleneck. A complex view updates two weights per operation.
            gradient_pairs = gradient.T.copy().view(np.complex64).T.copy()
            for weights, visits, slots in zip(
                self.weights, self.visits, slots_by_context
            ):
                previous_visits = visits[slots]
                batch_visits = _count_slot_occurrences(slots, len(visits))
                visits[slots] = previous_visits + batch_visits
                # All contexts update at once, so assume worst-case curvature for this batch.
                curvature = (
                    _TYPICAL_CURVATURE * previous_visits
                    + len(slots_by_context) * _MAX_CURVATURE * batch_visits
                )
                deltas = gradient_pairs * np.complex64(
                    1 / (_PRIOR_PRECISION + curvature)
                )
                flat_indices = (
                    len(gradient_pairs) * slots
                    + np.arange(len(gradient_pairs))[:, None]
                )
                np.add.at(
                    weights.view(np.complex64).ravel(),
                    flat_indices.ravel(),
                    deltas.ravel(),
                )

    def _choices(
        self, tokens: np.ndarray, positions: np.ndarray, context_ids: np.ndarray | None
    ) -> Iterator[tuple]:
        """Yield each batch's slice, path start offsets, flat target indices, logits and slots.

        Logits are indexed ``[branch, step]`` and shifted so that each step's maximum is zero.
        """
        context_ids = tokens if context_ids is None else context_ids
        context_hashes = [
            _hash_context(context_ids, positions, context) for context in self.contexts
        ]
        shift = np.uint64(65 - self.visits.shape[1].bit_length())
        for start in range(0, len(tokens), _BATCH_TOKENS):
            batch = slice(start, start + _BATCH_TOKENS)
            starts = self.path_bounds[tokens[batch]]
            depths = self.path_bounds[tokens[batch] + 1] - starts
            steps = concat_ranges(starts, depths)
            classes = self.classes.take(steps).astype(np.int64)
            keys = (
                hashes[batch].repeat(depths) + classes.view(np.uint64)
                for hashes in context_hashes
            )
            slots_by_context = [
                ((key * _HASH_MULTIPLIER) >> shift).view(np.int64) for key in keys
            ]
            raw_logits = self.priors.take(classes, axis=0)
            for weights, slots in zip(self.weights, slots_by_context):
                raw_logits += weights.take(slots, axis=0)
            logits = raw_logits.T.copy()
            logits -= logits.max(axis=0)
            target_indices = self.branches.take(steps).astype(np.int64) * len(
                raw_logits
            ) + np.arange(len(raw_logits))
            yield batch, sizes_to_offsets(depths)[
                :-1
            ], target_indices, logits, slots_by_context


def _build_token_paths(
    frequencies: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the offsets of each token's root-to-leaf path, and each step's class and branch.

    A class's first and last tokens are at least half its mass apart, so every split separates them.
    """
    tokens = np.arange(len(frequencies))
    groups = np.zeros(len(frequencies), np.int64)
    levels, n_classes = [], 0
    while len(tokens):
        token_counts = frequencies[tokens]
        group_sizes = np.bincount(groups)
        cumulative_counts = sizes_to_offsets(token_counts)
        group_bounds = cumulative_counts[sizes_to_offsets(group_sizes)]
        midpoints = (
            cumulative_counts[:-1] - group_bounds[groups] + token_counts / 2
        ) / np.diff(group_bounds)[groups]
        quantile_bins = (midpoints * BRANCHING_FACTOR).astype(np.int64)
        branches = np.where(
            group_sizes[groups] <= BRANCHING_FACTOR,
            concat_ranges(0, group_sizes),
            quantile_bins,
        )
        levels.append(
            (np.int32(tokens), np.int32(n_classes + groups), np.int8(branches))
        )
        n_classes += len(group_sizes)
        children = groups * BRANCHING_FACTOR + branches
        needs_split = np.bincount(children)[children] > 1
        tokens = tokens[needs_split]
        groups = np.unique_inverse(children[needs_split]).inverse_indices
    step_tokens, classes, branches = map(np.concatenate, zip(*levels))
    order = np.argsort(step_tokens, kind="stable")
    return sizes_to_offsets(np.bincount(step_tokens)), classes[order], branches[order]


def _hash_context(
    tokens: np.ndarray, positions: np.ndarray, context: Sequence[int]
) -> np.ndarray:
    """Hash each token's context, using a padding token for positions before the start of a text."""
    hashes = np.zeros(len(tokens), np.uint64)
    for lag in context:
        hashes += np.where(positions >= lag, np.roll(tokens, lag) + 2, 1).astype(
            np.uint64
        )
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
    return hashes


def _count_slot_occurrences(slots: np.ndarray, n_slots: int) -> np.ndarray:
    """Return the occurrence count of each entry in ``slots`` without scanning the whole table."""
    index_by_slot = np.empty(n_slots, np.int32)
    index_by_slot[slots] = np.arange(len(slots), dtype=np.int32)
    representative_indices = index_by_slot[slots].astype(np.int64)
    return np.bincount(representative_indices)[representative_indices].astype(
        np.float32
    )
