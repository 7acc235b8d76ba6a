"""A PAQ-style context-mixing byte model (Mahoney, 2005), vectorized over many bytes at once.

A byte is coded as eight binary decisions. For each, several *predictors* look up how often a 0 and a 1 followed their
context. A *mixer* sums their log-odds, using weights that a *gate* selects based on each predictor's confidence, and
an adaptive probability map refines the sum. The mixer and map are trained online by gradient descent on coding cost.

The first predictor has few contexts (the low nine bits plus a flag in the top bit), so its counts fit in a small table.
Later contexts extend the second predictor's, so all are counted within the group of events that share that context.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from cotejo.llm.arrays import distinct, mix64, is_run_start, sigmoid

N_PREDICTORS = 4
N_GATE_CONTEXTS = 4
TABLE_SHAPE = 1 << 10, 256

# A cell stores its zero and one counts quantized to a byte each: exact up to 16, then in steps of 12%.
_COUNT_LEVELS = np.append(np.arange(16), 16 * 1.12 ** np.arange(240))
_PSEUDO_COUNT = 0.3
# Total-count thresholds between confidence levels, and the initial weight of a predictor at each level.
_CONFIDENCE_THRESHOLDS = (0, 2, 10, 60)
_CONFIDENCE_WEIGHTS = np.array([0, 0.35, 0.6, 0.8, 0.9])
_N_GATES = N_GATE_CONTEXTS * len(_CONFIDENCE_WEIGHTS) ** N_PREDICTORS

_MAP_BINS = 16
_MAX_LOGIT = 16
_MIXER_RATE, _MAP_RATE = 0.05, 0.02

_DEPTHS = np.arange(8)
_BITS = (np.arange(256)[:, None] >> (7 - _DEPTHS) & 1).astype(np.float32)
_PARTIAL_BYTES = (np.arange(256)[:, None] + 256) >> (8 - _DEPTHS)


class Events(NamedTuple):
    """Bytes to encode, each with one context per predictor, a gate context (``situations``) and its source row."""

    values: np.ndarray
    contexts: np.ndarray
    situations: np.ndarray
    rows: np.ndarray


def _table_rows(events: Events) -> np.ndarray:
    return (events.contexts[0] >> 63 << 9 | events.contexts[0] & 0x1FF).astype(np.intp)


def _quantize_counts(counts: np.ndarray) -> np.ndarray:
    return np.searchsorted((_COUNT_LEVELS[1:] + _COUNT_LEVELS[:-1]) / 2, counts).astype(
        np.uint16
    )


def count_bytes(counts: np.ndarray, events: Events, weights: np.ndarray) -> None:
    """Count the bytes that follow each context of the first predictor, updating ``counts`` in place."""
    np.add.at(counts.reshape(-1), _table_rows(events) * 256 + events.values, weights)


def build_table(counts: np.ndarray) -> np.ndarray:
    """Build the first predictor's lookup table, with one cell per context and partial byte."""
    table = np.zeros(TABLE_SHAPE, np.uint16)
    while (width := counts.shape[1] // 2) > 0:
        codes = _quantize_counts(counts)
        table[:, width : 2 * width] = codes[:, 0::2] << 8 | codes[:, 1::2]
        counts = counts[:, 0::2] + counts[:, 1::2]
    return table


def count_cells(events: Events, weights: np.ndarray) -> np.ndarray:
    """Compute the cell for each higher-order predictor, byte and bit. Requires all events sharing a second context."""
    cells = np.empty((N_PREDICTORS - 1, len(weights), 8), np.uint16)
    base_hash = mix64(events.contexts[1])
    for predictor_cells, contexts in zip(cells, events.contexts[1:]):
        nodes, _, inverse = distinct(mix64(base_hash + contexts) << 8 | events.values)
        counts = np.bincount(inverse, weights)
        ancestors = np.arange(len(nodes))
        levels = np.empty((len(nodes), 8), np.uint16)
        for depth in reversed(_DEPTHS):
            is_start = is_run_start(nodes >> 1)
            codes = _quantize_counts(counts)
            parents = np.cumsum(is_start) - 1
            ancestors = parents.take(ancestors)
            levels[:, depth] = np.bincount(
                parents, np.where(nodes & 1, codes, codes << 8)
            ).take(ancestors)
            nodes = nodes[is_start] >> 1
            counts = np.bincount(parents, counts)
        predictor_cells[:] = levels.take(inverse, axis=0)
    return cells


def _build_cell_lookups(
    zeros_left_out: int, ones_left_out: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables of the log-odds and confidence level for every possible cell value."""
    zeros = (_COUNT_LEVELS[:, None] - zeros_left_out).clip(min=0)
    ones = (_COUNT_LEVELS - ones_left_out).clip(min=0)
    log_odds = np.log((ones + _PSEUDO_COUNT) / (zeros + _PSEUDO_COUNT))
    return (
        log_odds.astype(np.float32).ravel(),
        np.searchsorted(_CONFIDENCE_THRESHOLDS, zeros + ones).astype(np.uint8).ravel(),
    )


def initial_parameters() -> np.ndarray:
    """Return mixer weights that back off from the last predictor to the first, followed by an identity map."""
    confidence = _CONFIDENCE_WEIGHTS[
        np.indices((N_GATE_CONTEXTS, *[len(_CONFIDENCE_WEIGHTS)] * N_PREDICTORS))[1:]
    ].reshape(N_PREDICTORS, -1)
    weights = (
        confidence
        * np.cumprod(np.vstack([np.ones(_N_GATES), 1 - confidence[:0:-1]]), axis=0)[
            ::-1
        ]
    )
    weights /= weights.sum(axis=0).clip(min=0.5)
    return np.append(weights, np.zeros(256 * _MAP_BINS)).astype(np.float32)


class ContextMixer:
    """Predicts bits using the first predictor's table and a copy of the mixer and map ``parameters``."""

    def __init__(self, table: np.ndarray, parameters: np.ndarray):
        self._cells = table.reshape(-1)
        self.parameters = parameters.astype(np.float32)
        self._weights = self.parameters[: N_PREDICTORS * _N_GATES].reshape(
            N_PREDICTORS, _N_GATES
        )
        self._map = self.parameters[N_PREDICTORS * _N_GATES :]
        self._log_odds, self._grades = map(
            np.concatenate,
            zip(
                _build_cell_lookups(0, 0),
                _build_cell_lookups(1, 0),
                _build_cell_lookups(0, 1),
            ),
        )
        self.experience = np.zeros(len(parameters))
        self._gradient_power = np.ones(len(parameters))

    def _look_up(
        self, events: Events, higher_order_cells: np.ndarray | int
    ) -> np.ndarray:
        """Return the cell value for each predictor, byte and bit."""
        cells = np.empty((N_PREDICTORS, len(events.values), 8), np.intp)
        cells[0] = self._cells.take(
            _table_rows(events)[:, None] * 256
            + _PARTIAL_BYTES.take(events.values, axis=0)
        )
        cells[1:] = higher_order_cells
        return cells.reshape(N_PREDICTORS, -1)

    def _predict(self, events: Events, cells: np.ndarray) -> tuple[np.ndarray, ...]:
        inputs, gates = self._log_odds.take(cells), np.repeat(
            events.situations, 8
        ).astype(np.int16)
        for confidence_levels in self._grades.take(cells):
            gates = gates * len(_CONFIDENCE_WEIGHTS) + confidence_levels
        gates = gates.astype(np.intp)
        mixed = sum(
            weights.take(gates) * logits
            for weights, logits in zip(self._weights, inputs)
        )
        mixed = mixed.clip(-_MAX_LOGIT, _MAX_LOGIT)
        logit_bins = (mixed + _MAP_BINS / 2).clip(0, _MAP_BINS - 1).astype(np.intp)
        bins = (
            _PARTIAL_BYTES.take(events.values, axis=0).ravel() * _MAP_BINS + logit_bins
        )
        return inputs, gates, mixed, bins, mixed + self._map.take(bins)

    def cost(
        self, events: Events, higher_order_cells: np.ndarray | int = 0
    ) -> np.ndarray:
        """Return each byte's coding cost in bits, using ``higher_order_cells`` from :func:`count_cells` if given."""
        logits = self._predict(events, self._look_up(events, higher_order_cells))[
            -1
        ].reshape(-1, 8)
        nats = np.log1p(np.exp(logits * (1 - 2 * _BITS).take(events.values, axis=0)))
        return sum(nats.T.astype(np.float64)) / np.log(2)

    def learn(
        self, events: Events, higher_order_cells: np.ndarray, weights: np.ndarray
    ) -> None:
        """Take one AdaGrad step on bytes already included in the counts, using ``weights`` as sample weights.

        Each bit is predicted from leave-one-out counts, so the mixer learns how reliable they are on unseen text.
        """
        bits, weights = _BITS.take(events.values, axis=0).ravel(), np.repeat(
            weights.astype(np.float64), 8
        )
        leave_one_out_cells = self._look_up(events, higher_order_cells) + (
            (bits.astype(np.intp) + 1) << 16
        )
        inputs, gates, mixed, bins, refined = self._predict(events, leave_one_out_cells)
        mixer_error, map_error = (
            weights * (sigmoid(logits) - bits) for logits in (mixed, refined)
        )
        mixer_gradients = (
            np.bincount(gates, mixer_error * logits, _N_GATES) for logits in inputs
        )
        gradient = np.concatenate(
            [*mixer_gradients, np.bincount(bins, map_error, len(self._map))]
        )
        self._gradient_power += gradient**2
        step = gradient / np.sqrt(self._gradient_power)
        self._weights -= _MIXER_RATE * step[: self._weights.size].reshape(
            self._weights.shape
        )
        self._map -= _MAP_RATE * step[self._weights.size :]
        self.experience += np.abs(gradient)
