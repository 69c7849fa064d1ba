"""A small causal self-attention language model in NumPy: one layer with one head and a residual connection.

The output is a hierarchical softmax (Morin and Bengio, 2005): each token is identified by a class and a path
through that class's binary tree. For the class and at every internal node (fork), the network predicts an offset
to the prior logit, so every token's probability depends on the context. The probabilities sum to one, at a cost
logarithmic in the vocabulary size. Logits and the loss are in bits.
"""

import functools
import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import numpy as np
from numpy.random import Generator

from beatbook.llm import ragged

_TOKENS_PER_BATCH = 2048
_LEARNING_RATE = 0.25
_INITIAL_SQUARES = 1e-6

# Scores are independent of batching, so scoring uses larger batches to make fewer calls.
_TOKENS_PER_SCORING_BATCH = 8192

# Masked attention scores are skipped in runs of this length; skipping them individually costs more than it saves.
_SCORES_PER_RUN = 8

# NumPy vectorizes `exp` on more processors than `exp2`, so logits are converted to nats before exponentiation.
_NATS_PER_BIT = math.log(2)
_LARGEST_EXPONENT = 40 * _NATS_PER_BIT


@dataclass(frozen=True)
class Architecture:
    """Model dimensions. Each window after the first starts with the last `overlap` tokens of the previous window.

    `n_classes` only affects the shape of the softmax hierarchy: all tokens remain distinguishable for any value.
    """

    width: int = 32
    window: int = 64
    overlap: int = 16
    n_classes: int = 32


class _Layers(NamedTuple):
    embedding: np.ndarray
    position: np.ndarray
    query_key: (
        np.ndarray
    )  # With a single head, the query and key projections can be fused into their product.
    value: np.ndarray
    output: np.ndarray
    fork: np.ndarray


class _SoftmaxPaths(NamedTuple):
    """The path from the root of each token's class tree to its leaf, stored as ragged rows."""

    offsets: np.ndarray
    forks: np.ndarray
    sides: np.ndarray  # -1 or 1
    usual_logits: (
        np.ndarray
    )  # Prior log-odds of the branch taken, from the corpus counts.


class _BranchDecisions(NamedTuple):
    """The branches on the paths to an array of targets, with the predicted odds against each branch."""

    rows: np.ndarray
    forks: np.ndarray
    sides: np.ndarray
    odds_against: np.ndarray


class _Block(NamedTuple):
    """A contiguous range of positions in selected windows, and its row range in the flattened batch."""

    windows: np.ndarray | slice
    positions: slice
    rows: slice

    def own(self, values: np.ndarray) -> np.ndarray:
        """Return a view of this block's rows with shape (windows, positions, features)."""
        return values[self.rows].reshape(
            -1, self.positions.stop - self.positions.start, values.shape[1]
        )

    @property
    def visible(self) -> tuple:
        """The index of the inputs that the block can attend to."""
        return self.windows, slice(self.positions.stop)


class _Batch(NamedTuple):
    """Input windows, their blocks, the block rows to score, and each scored row's target and text index."""

    inputs: np.ndarray
    blocks: list[_Block]
    scored: np.ndarray  # Sorted by target class.
    targets: np.ndarray
    texts: np.ndarray


class _Activations(NamedTuple):
    embedded: np.ndarray
    asking: (
        np.ndarray
    )  # Inputs to the query projection: the embeddings at the blocks' rows.
    queries: np.ndarray
    attention: list[
        np.ndarray
    ]  # Unnormalized weights, one array per block. Multiply by `scales` to normalize.
    scales: np.ndarray
    attended: np.ndarray
    hidden: np.ndarray  # One row per scored position.
    class_odds: np.ndarray  # One row per class, so that NumPy sums along the long axis.


@dataclass(frozen=True)
class AttentionModel:
    """An attention model with all weights stacked in one matrix. `squares` is AdaGrad's sum of squared gradients."""

    architecture: Architecture
    token_class: np.ndarray
    paths: _SoftmaxPaths
    class_priors: np.ndarray
    weights: np.ndarray
    squares: np.ndarray

    @classmethod
    def untrained(
        cls, counts: np.ndarray, vocab: Sequence[str], architecture: Architecture
    ) -> Self:
        """Initialize as an add-one smoothed unigram model. Classes are equal-mass ranges of the sorted vocabulary."""
        smoothed = counts + 1.0
        sorted_ids = np.array(sorted(range(len(vocab)), key=vocab.__getitem__))
        mass_before = (
            np.cumsum(smoothed[sorted_ids]) - smoothed[sorted_ids]
        ) / smoothed.sum()
        token_class = np.empty(len(counts), np.intp)
        _, token_class[sorted_ids] = np.unique(
            np.floor(mass_before * architecture.n_classes), return_inverse=True
        )
        class_mass = np.bincount(token_class, smoothed)
        paths = _build_softmax_paths(smoothed, token_class, sorted_ids)

        # A class of n tokens has n - 1 internal nodes, so classes and nodes together need one row per token.
        n_rows = 2 * len(counts) + architecture.window + 2 * architecture.width
        weights = (
            np.random.default_rng(0)
            .normal(0, 0.1, (n_rows, architecture.width))
            .astype(np.float32)
        )
        weights[-len(counts) :] = 0
        priors = (class_mass / class_mass.sum()).astype(np.float32)
        return cls(
            architecture,
            token_class,
            paths,
            priors,
            weights,
            np.full_like(weights, _INITIAL_SQUARES),
        )

    def copy(self) -> Self:
        """Return a copy that can be trained without modifying this model."""
        return replace(self, weights=self.weights.copy(), squares=self.squares.copy())

    def log10_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each text, counting every token once. Texts must end with the EOS id."""
        totals = np.zeros(len(offsets) - 1)
        layers = self._layers()
        for batch in self._batches(ids, offsets, n_tokens=_TOKENS_PER_SCORING_BATCH):
            *_, hidden, odds = self._forward(layers, batch)
            classes = self.token_class[batch.targets]
            branches = self._turns(layers, hidden, batch.targets)
            logp = np.log(
                odds.take(_flat_class_indices(classes))
                * self.class_priors[classes]
                / (self.class_priors @ odds)
            )
            logp = logp - np.bincount(
                branches.rows, np.log(1 + branches.odds_against), len(logp)
            )
            np.add.at(totals, batch.texts, logp)
        return totals / math.log(10)

    def train(self, ids: np.ndarray, offsets: np.ndarray, rng: Generator) -> None:
        """Train in place for one epoch with AdaGrad, using batches of shuffled windows."""
        layers = self._layers()
        learning_rates = _learning_rates(layers)
        for batch in self._batches(ids, offsets, rng):
            rows, gradient = self._gradient(layers, batch)
            sum_squares = self.squares.take(rows, axis=0)
            weights = self.weights.take(rows, axis=0)
            sum_squares += gradient * gradient
            _put_rows(self.squares, rows, sum_squares)
            gradient *= learning_rates.take(rows)[:, None]
            gradient /= np.sqrt(sum_squares, out=sum_squares)
            weights -= gradient
            _put_rows(self.weights, rows, weights)

    def _layers(self) -> _Layers:
        window = self.architecture.window
        width = self.architecture.width
        sizes = len(self.token_class), window, width, width, len(self.class_priors)
        return _Layers(*np.split(self.weights, np.cumsum(sizes)))

    def _batches(
        self,
        ids: np.ndarray,
        offsets: np.ndarray,
        rng: Generator | None = None,
        n_tokens: int = _TOKENS_PER_BATCH,
    ) -> Iterator[_Batch]:
        """Yield batches of overlapping windows. The causal mask hides tokens past a text's end from scored rows."""
        window = self.architecture.window
        overlap = self.architecture.overlap
        stride = window - overlap
        n_windows = np.maximum(1, -((overlap - np.diff(offsets)) // stride))
        texts = np.repeat(np.arange(len(n_windows)), n_windows)
        window_idx = ragged.concat_ranges(0, n_windows)
        if rng:
            permutation = rng.permutation(len(texts))
            texts = texts[permutation]
            window_idx = window_idx[permutation]
        starts = offsets[texts] + window_idx * stride
        ends = offsets[texts + 1]

        # The input for a text's first token is the EOS id that ends the previous text.
        padded = np.pad(ids, (1, window), constant_values=ids[-1])
        class_sort_keys = self.token_class.astype(
            np.min_scalar_type(len(self.class_priors))
        )
        batch_size = max(1, n_tokens // window)
        for batch_start in range(0, len(texts), batch_size):
            span = slice(batch_start, batch_start + batch_size)
            idx = starts[span, None] + np.arange(window)
            blocks, flat_idx = _build_blocks(window_idx[span] == 0, window, overlap)
            scored = np.flatnonzero((idx < ends[span, None]).take(flat_idx))
            targets = ids.take(idx.take(flat_idx.take(scored))).astype(np.intp)
            order = class_sort_keys.take(targets).argsort(kind="stable")
            scored = scored.take(order)
            targets = targets.take(order)
            yield _Batch(
                padded.take(idx),
                blocks,
                scored,
                targets,
                texts[span].take(flat_idx.take(scored) // window),
            )

    def _forward(self, layers: _Layers, batch: _Batch) -> _Activations:
        embedded = layers.embedding.take(batch.inputs, axis=0)
        embedded += layers.position
        query_inputs = np.empty(
            (batch.blocks[-1].rows.stop, self.architecture.width), embedded.dtype
        )
        for block in batch.blocks:
            block.own(query_inputs)[:] = embedded[block.windows, block.positions]
        queries = query_inputs @ (layers.query_key * _NATS_PER_BIT)

        attention = []
        attended = np.empty_like(query_inputs)
        row_sums = np.empty_like(query_inputs[:, :1])
        for block in batch.blocks:
            kv_inputs = embedded[block.visible]
            exp_scores = _causal_exp(block.own(queries) @ kv_inputs.mT)
            np.matmul(exp_scores, kv_inputs, out=block.own(attended))
            np.matmul(
                _flatten_rows(exp_scores),
                np.ones((exp_scores.shape[2], 1), exp_scores.dtype),
                out=row_sums[block.rows],
            )
            attention.append(exp_scores)
        scales = np.repeat(1 / row_sums, self.architecture.width, axis=1)
        attended *= scales

        hidden = attended @ layers.value
        hidden += query_inputs
        hidden = hidden.take(batch.scored, axis=0)
        class_odds = _clipped_exp((layers.output * _NATS_PER_BIT) @ hidden.T)
        return _Activations(
            embedded,
            query_inputs,
            queries,
            attention,
            scales,
            attended,
            hidden,
            class_odds,
        )

    def _turns(
        self, layers: _Layers, hidden: np.ndarray, targets: np.ndarray
    ) -> _BranchDecisions:
        starts = self.paths.offsets.take(targets)
        offsets = ragged.offsets_of(self.paths.offsets.take(targets + 1) - starts)
        rows = ragged.row_numbers(offsets)
        branch_idx = (starts - offsets[:-1]).take(rows) + np.arange(len(rows))
        nodes = self.paths.forks.take(branch_idx)
        signs = self.paths.sides.take(branch_idx)
        learned_logits = np.einsum(
            "tw,tw->t", hidden.take(rows, axis=0), layers.fork.take(nodes, axis=0)
        )
        logits = self.paths.usual_logits.take(branch_idx) + signs * learned_logits
        return _BranchDecisions(
            rows, nodes, signs, _clipped_exp(logits * -_NATS_PER_BIT)
        )

    def _gradient(
        self, layers: _Layers, batch: _Batch
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the weight rows used by a batch and the gradient of its mean loss for those rows."""
        embedded, query_inputs, queries, attention, scales, attended, hidden, errors = (
            self._forward(layers, batch)
        )
        loss_scale = np.float32(1 / _TOKENS_PER_BATCH)
        classes = self.token_class.take(batch.targets)
        priors = self.class_priors
        # A logit's gradient is its error times its class prior. It is cheaper to apply the prior to the weights.
        errors *= loss_scale / (priors @ errors)
        errors.ravel()[_flat_class_indices(classes)] -= loss_scale / priors.take(
            classes
        )
        branches = self._turns(layers, hidden, batch.targets)
        branch_errors = (
            -loss_scale
            * branches.sides
            * branches.odds_against
            / (1 + branches.odds_against)
        )
        nodes, d_nodes, d_scored = _tree_node_gradients(
            layers.fork, hidden, classes, branches, branch_errors
        )
        d_scored += errors.T @ (priors[:, None] * layers.output)
        d_output = priors[:, None] * (errors @ hidden)

        d_hidden = np.zeros_like(query_inputs)
        _put_rows(d_hidden, batch.scored, d_scored)
        d_value = attended.T @ d_hidden
        d_attended = d_hidden @ layers.value.T
        d_attended *= scales
        expected_grad = np.einsum("tw,tw->t", d_attended, attended)[:, None]
        d_embedded = np.zeros_like(embedded)
        d_queries = np.empty_like(queries)
        for block, exp_scores in zip(batch.blocks, attention):
            kv_inputs = embedded[block.visible]
            d_scores = block.own(d_attended) @ kv_inputs.mT
            d_scores -= block.own(expected_grad)
            d_scores *= exp_scores
            np.matmul(d_scores, kv_inputs, out=block.own(d_queries))
            d_kv_inputs = exp_scores.mT @ block.own(d_attended)
            d_kv_inputs += d_scores.mT @ block.own(queries)
            d_embedded[block.visible] += d_kv_inputs
        d_query_inputs = d_queries @ (layers.query_key.T * _NATS_PER_BIT)
        d_query_inputs += d_hidden
        for block in batch.blocks:
            d_embedded[block.windows, block.positions] += block.own(d_query_inputs)

        tokens, inverse = _unique_with_inverse(batch.inputs.ravel().astype(np.intp))
        gradients = _Layers(
            embedding=_group_sums(inverse, _flatten_rows(d_embedded), len(tokens)),
            position=d_embedded.sum(axis=0),
            query_key=query_inputs.T @ d_queries * _NATS_PER_BIT,
            value=d_value,
            output=d_output,
            fork=d_nodes,
        )
        node_offset = len(self.weights) - len(layers.fork)
        rows = np.concatenate(
            [tokens, np.arange(len(layers.embedding), node_offset), node_offset + nodes]
        )
        return rows, np.concatenate(gradients, dtype=self.weights.dtype)


def _learning_rates(layers: _Layers) -> np.ndarray:
    """Return per-row rates. Projection updates accumulate across the width and would saturate attention undamped."""
    damping = 1 / math.sqrt(len(layers.query_key))
    multipliers = _Layers(
        embedding=1, position=1, query_key=damping, value=damping, output=1, fork=1
    )
    return np.repeat(
        _LEARNING_RATE * np.array(multipliers, np.float32), list(map(len, layers))
    )


def _build_softmax_paths(
    mass: np.ndarray, token_class: np.ndarray, sorted_ids: np.ndarray
) -> _SoftmaxPaths:
    """Build each class's tree by repeatedly bisecting its vocabulary range by mass until every leaf is one token."""
    edges = np.append(0, np.cumsum(mass[sorted_ids]))
    midpoints = (edges[:-1] + edges[1:]) / 2
    classes = token_class[sorted_ids]
    low, high = (np.searchsorted(classes, classes, side) for side in ("left", "right"))
    positions, levels = np.arange(len(mass)), []
    while len(positions):
        positions, low, high = (
            values[high - low > 1] for values in (positions, low, high)
        )
        splits = np.searchsorted(midpoints, (edges[low] + edges[high]) / 2).clip(
            low + 1, high - 1
        )
        signs = np.where(positions < splits, -1, 1)
        logits = signs * np.log2(
            (edges[high] - edges[splits]) / (edges[splits] - edges[low])
        )
        levels.append(
            (
                sorted_ids[positions],
                splits,
                signs.astype(np.float32),
                logits.astype(np.float32),
            )
        )
        low, high = np.where(signs < 0, low, splits), np.where(signs < 0, splits, high)
    tokens, splits, signs, logits = map(np.concatenate, zip(*levels))
    _, nodes = np.unique(splits, return_inverse=True)
    offsets = ragged.offsets_of(np.bincount(tokens, minlength=len(mass)))
    order = np.argsort(tokens, kind="stable")
    return _SoftmaxPaths(offsets, nodes[order], signs[order], logits[order])


def _build_blocks(
    is_first_window: np.ndarray, window: int, overlap: int
) -> tuple[list[_Block], np.ndarray]:
    """Return the blocks and each row's flat index. Overlap positions get rows only in a text's first window."""
    regions = [(slice(None), slice(overlap, window))]
    if overlap and is_first_window.any():
        regions.append((np.flatnonzero(is_first_window), slice(0, overlap)))
    grid = np.arange(len(is_first_window) * window).reshape(-1, window)
    flat_idx = [grid[region].ravel() for region in regions]
    row_bounds = itertools.pairwise(itertools.accumulate(map(len, flat_idx), initial=0))
    return [
        _Block(*region, slice(*bounds)) for region, bounds in zip(regions, row_bounds)
    ], np.concatenate(flat_idx)


def _causal_exp(scores: np.ndarray) -> np.ndarray:
    """Apply `_clipped_exp` to attention scores under a causal mask, zeroing the entries for future positions."""
    run_idx, mask, inverse = _causal_runs(*scores.shape[1:])
    runs = scores.reshape(len(scores), len(inverse), -1)
    exp_scores = _clipped_exp(runs.take(run_idx, axis=1))
    exp_scores *= mask
    # Use mode="clip" because `take` buffers its output in the default mode.
    return exp_scores.take(inverse, axis=1, out=runs, mode="clip").reshape(scores.shape)


@functools.cache
def _causal_runs(
    n_positions: int, n_inputs: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the score runs needed by a window's last `n_positions`, their mask, and every run's index into them.

    All fully masked runs share a single representative.
    """
    mask = np.tri(n_positions, n_inputs, n_inputs - n_positions, np.float32)
    mask = mask.reshape(-1, math.gcd(n_inputs, _SCORES_PER_RUN))
    run_keys = np.where(mask.any(axis=1), np.arange(len(mask)), len(mask))
    _, run_idx, inverse = np.unique(run_keys, return_index=True, return_inverse=True)
    return run_idx, mask[run_idx], inverse


def _tree_node_gradients(
    node_weights: np.ndarray,
    hidden: np.ndarray,
    classes: np.ndarray,
    branches: _BranchDecisions,
    errors: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the visited tree nodes, their gradients and the gradient for `hidden`. Rows must be sorted by class.

    Targets only visit their own class's nodes, so each class has a small error matrix and both gradients are matmuls.
    """
    nodes, inverse = _unique_with_inverse(branches.forks)
    node_classes = np.empty_like(nodes)
    node_classes[inverse] = classes.take(branches.rows)
    n_rows = np.bincount(classes)
    n_nodes = np.bincount(node_classes, minlength=len(n_rows))
    row_offsets, node_offsets, error_offsets = map(
        ragged.offsets_of, (n_rows, n_nodes, n_nodes.take(classes))
    )
    flat_errors = np.zeros(error_offsets[-1], hidden.dtype)
    flat_errors[
        (error_offsets[:-1] - node_offsets.take(classes)).take(branches.rows) + inverse
    ] = errors

    weights = node_weights.take(nodes, axis=0)
    d_nodes = np.empty_like(weights)
    d_hidden = np.empty_like(hidden)
    class_bounds = zip(
        row_offsets.tolist(),
        node_offsets.tolist(),
        error_offsets.take(row_offsets).tolist(),
    )
    for (row_start, node_start, error_start), (
        row_end,
        node_end,
        error_end,
    ) in itertools.pairwise(class_bounds):
        class_errors = flat_errors[error_start:error_end].reshape(
            row_end - row_start, node_end - node_start
        )
        class_errors.dot(weights[node_start:node_end], d_hidden[row_start:row_end])
        class_errors.T.dot(hidden[row_start:row_end], d_nodes[node_start:node_end])
    return nodes, d_nodes, d_hidden


def _flat_class_indices(classes: np.ndarray) -> np.ndarray:
    """Return the flat index of each position's class in a matrix of shape (classes, positions)."""
    return classes * len(classes) + np.arange(len(classes))


def _unique_with_inverse(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``np.unique(rows, return_inverse=True)`` for row indices without sorting."""
    is_present = np.zeros(int(rows.max(initial=0)) + 1, bool)
    is_present[rows] = True
    unique_rows = np.flatnonzero(is_present)
    ranks = np.empty(len(is_present), np.intp)
    ranks[unique_rows] = np.arange(len(unique_rows))
    return unique_rows, ranks.take(rows)


def _group_sums(groups: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    """Sum the rows of `values` by group. Even-width rows are viewed as complex numbers to add two values at once."""
    packed = (
        values
        if values.shape[1] % 2
        else values.view(np.result_type(values, np.complex64))
    )
    flat_idx = np.arange(n_groups * packed.shape[1]).reshape(n_groups, -1)
    sums = np.zeros(flat_idx.size, packed.dtype)
    np.add.at(sums, flat_idx.take(groups, axis=0).ravel(), packed.ravel())
    return sums.view(values.dtype).reshape(n_groups, -1)


def _put_rows(matrix: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Assign ``matrix[rows] = values``, copying each row as a single item. The dtypes must match."""
    row_dtype = np.dtype((np.void, matrix.shape[1] * matrix.itemsize))
    matrix.view(row_dtype).put(rows, values.view(row_dtype))


def _flatten_rows(values: np.ndarray) -> np.ndarray:
    return values.reshape(-1, values.shape[-1])


def _clipped_exp(values: np.ndarray) -> np.ndarray:
    """Exponentiate in place, clipping the inputs so that a softmax neither overflows nor divides by zero."""
    return np.exp(
        values.clip(-_LARGEST_EXPONENT, _LARGEST_EXPONENT, out=values), out=values
    )
