"""Restore obfuscated words, such as ``1d10t``, ``i d i o t`` or ``idiooot``, using a noisy channel model.

Each suspicious span is expanded into a lattice of candidate decodings. The channel model assigns a cost to each
edit, a character 4-gram model trained on the corpus scores the result, and the Viterbi algorithm finds the
lowest-cost path. Costs are negative natural log probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cotejo.llm.arrays import lengths_to_offsets, true_runs
from cotejo.llm.batches import Batches, accumulate, split_batches

# Maps each leetspeak character to the letters it can replace. An asterisk masks a vowel.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
    "¢": "c",
    "€": "e",
}
# Characters inserted between the letters of a word: visible separators, the soft hyphen and zero-width characters.
SEPARATORS = " -._~*·\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}\N{ZERO WIDTH NON-JOINER}\N{ZERO WIDTH JOINER}"
_EMPHASIS = "!*"

_LOOKALIKE_COST = 1.5
_INNER_SYMBOL_COST = 6.0
_OUTER_SYMBOL_COST = 4.0
_SPACING_COST = 1.0
_UNMARKED_BREAK_COST = 3.0
_DOUBLING_COST = 4.0
_ELONGATION_COST = 2.0

_N_SYMBOLS = 32
_N_STATES = _N_SYMBOLS**3
_BOUNDARY = 0
_BMP_SIZE = 1 << 16
_SPAN_CACHE_SIZE = 1 << 17


def _symbol(character: str) -> int:
    """Map a character to its symbol id: a word boundary, a to z, or one of five buckets for all other letters."""
    if not character.isalpha():
        return _BOUNDARY
    return (
        ord(character) - ord("a") + 1
        if "a" <= character <= "z"
        else 27 + ord(character) % 5
    )


_SYMBOLS = np.array([_symbol(chr(code)) for code in range(_BMP_SIZE)], np.uint8)
_IS_LOOKALIKE = np.isin(np.arange(_BMP_SIZE), list(map(ord, LOOKALIKES)))
_IS_SEPARATOR = np.isin(np.arange(_BMP_SIZE), list(map(ord, SEPARATORS)))


def _lowercase(texts: pa.Array) -> list[str]:
    return pc.utf8_lower(texts).fill_null("").to_pylist()


def _code_points(texts: list[str]) -> np.ndarray:
    """Return the texts' code points, with newlines around each text and non-BMP characters clamped to a non-letter."""
    codes = np.frombuffer("\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32)
    return np.minimum(codes, _BMP_SIZE - 1).astype(np.intp)


def count_character_grams(counts: np.ndarray, batches: Batches) -> None:
    for batch in split_batches(batches):
        symbols = np.pad(
            _SYMBOLS[_code_points(_lowercase(batch["text"]))], (2, 0)
        ).astype(np.int32)
        bigrams = symbols[:-1] * _N_SYMBOLS + symbols[1:]
        counts += np.bincount(
            bigrams[:-2] * _N_SYMBOLS**2 + bigrams[2:], minlength=counts.size
        ).reshape(counts.shape)


def character_costs(counts: np.ndarray) -> np.ndarray:
    """Compute 4-gram costs with Witten-Bell interpolation. The context resets at each word boundary."""
    counts = counts.astype(np.float64)
    counts[:, :, _BOUNDARY, _BOUNDARY] = 0
    probabilities = np.full(_N_SYMBOLS, 1 / _N_SYMBOLS)
    for order in range(1, 5):
        ngram_counts = counts.sum(axis=tuple(range(4 - order)))
        n_distinct = np.count_nonzero(ngram_counts, axis=-1, keepdims=True).clip(min=1)
        smoothed = (ngram_counts + n_distinct * probabilities) / (
            ngram_counts.sum(axis=-1, keepdims=True) + n_distinct
        )
        if order > 2:
            crosses_boundary = (np.indices(ngram_counts.shape[1:-1]) == _BOUNDARY).any(
                axis=0
            )
            smoothed[:, crosses_boundary] = probabilities[crosses_boundary]
        probabilities = smoothed
    return -np.log(probabilities).astype(np.float32).ravel()


def fit_character_model(texts: DataFrame) -> np.ndarray:
    """Count character 4-grams across all texts and return their :func:`character_costs`."""
    return character_costs(
        accumulate(
            texts.select("text"), count_character_grams, (_N_SYMBOLS,) * 4, np.int64
        )
    )


def _find_suspicious_spans(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find words with a lookalike next to a letter, a tripled letter, an inner separator or spaced-out letters."""

    def lag(mask: np.ndarray, offset: int = 1) -> np.ndarray:
        return np.roll(mask, offset)

    def lead(mask: np.ndarray, offset: int = 1) -> np.ndarray:
        return np.roll(mask, -offset)

    is_letter = _SYMBOLS[codes] != _BOUNDARY
    is_lookalike = _IS_LOOKALIKE[codes]
    is_separator = _IS_SEPARATOR[codes]
    is_word_char = is_letter | is_lookalike
    is_isolated = is_word_char & ~lag(is_word_char) & ~lead(is_word_char)
    between_isolated = is_separator & lag(is_isolated) & lead(is_isolated)
    is_inner_sep = between_isolated & (
        lag(between_isolated, 2) | lead(between_isolated, 2)
    )
    is_inner_sep |= (
        is_separator & (codes != ord(" ")) & lag(is_word_char) & lead(is_word_char)
    )
    is_repeat = codes == lag(codes)
    is_suspicious = lead(is_letter) & (
        is_lookalike | is_inner_sep | (is_repeat & lead(is_repeat))
    )
    is_suspicious |= (
        lag(is_letter)
        & (is_lookalike | is_inner_sep)
        & ~np.isin(codes, list(map(ord, _EMPHASIS)), kind="sort")
    )
    starts, ends = true_runs(is_word_char | is_inner_sep)
    span_ids = np.unique(np.searchsorted(ends, np.flatnonzero(is_suspicious), "right"))
    return starts[span_ids], ends[span_ids]


def _literal_cost(character: str, run_length: int, is_inner: bool) -> float:
    """Return the cost of leaving a non-letter run unchanged. Emphasis and runs of 3+ cost nothing at a word's edge."""
    if character not in LOOKALIKES:
        return _UNMARKED_BREAK_COST * (character == " ")
    if is_inner:
        return _INNER_SYMBOL_COST
    return _OUTER_SYMBOL_COST * (character not in _EMPHASIS and run_length < 3)


def candidate_decodings(
    character: str, run_length: int, is_inner: bool
) -> Iterator[tuple[str, float]]:
    """Yield each candidate decoding of a run of one character, with its channel cost."""
    if character.isalpha():
        letters, cost = character, 0.0
    else:
        letters = LOOKALIKES.get(character, "")
        cost = _LOOKALIKE_COST
        yield character * run_length, _literal_cost(character, run_length, is_inner)
        if is_inner and character in SEPARATORS:
            yield "", _SPACING_COST
    for letter in letters:
        for length in range(1, min(run_length, 3) + 1):
            yield letter * length, cost + (length < run_length) * (
                _DOUBLING_COST if run_length == 2 else _ELONGATION_COST
            )


class Deobfuscator:
    """Viterbi decoder that restores obfuscated text using the given :func:`character_costs`."""

    def __init__(self, costs: np.ndarray):
        self._costs = memoryview(costs)
        self._decoded: dict[str, str] = {}

    def advance(self, state: int, text: str) -> tuple[int, float]:
        """Return the model state after consuming ``text``, and the cost incurred. State 0 is the start of a word."""
        cost = 0.0
        for symbol in map(_symbol, text):
            if ngram := state * _N_SYMBOLS + symbol:
                cost += self._costs[ngram]
                state = ngram % _N_STATES if symbol != _BOUNDARY else 0
        return state, cost

    def decode(self, span: str) -> str:
        """Return the lowest-cost decoding of a span."""
        runs = [(character, len(list(run))) for character, run in groupby(span)]
        paths: dict[int, tuple[float, tuple]] = {0: (0.0, ())}
        for i, (character, run_length) in enumerate(runs):
            next_paths: dict[int, tuple[float, tuple]] = {}
            for decoding, channel_cost in candidate_decodings(
                character, run_length, 0 < i < len(runs) - 1
            ):
                for state, (cost, path) in paths.items():
                    next_state, model_cost = self.advance(state, decoding)
                    total_cost = cost + channel_cost + model_cost
                    if (
                        next_state not in next_paths
                        or total_cost < next_paths[next_state][0]
                    ):
                        next_paths[next_state] = total_cost, (decoding, path)
            paths = next_paths
        path = paths[
            min(paths, key=lambda state: paths[state][0] + self.advance(state, " ")[1])
        ][1]
        parts = []
        while path:
            decoding, path = path
            parts.append(decoding)
        return "".join(reversed(parts))

    def restore(self, texts: pa.Array) -> pa.Array:
        """Lowercase the texts and decode their suspicious spans. Nulls become empty strings."""
        if len(self._decoded) > _SPAN_CACHE_SIZE:
            self._decoded.clear()
        restored = _lowercase(texts)
        starts, ends = _find_suspicious_spans(_code_points(restored))
        text_starts = 1 + lengths_to_offsets([len(text) + 1 for text in restored])
        rows = np.searchsorted(text_starts, starts, "right") - 1
        spans = np.column_stack(
            [rows, starts - text_starts[rows], ends - text_starts[rows]]
        ).tolist()
        for row, row_spans in groupby(spans, key=lambda span: span[0]):
            text, parts, prev_end = restored[row], [], 0
            for _, start, end in row_spans:
                if (span := text[start:end]) not in self._decoded:
                    self._decoded[span] = self.decode(span)
                parts += [text[prev_end:start], self._decoded[span]]
                prev_end = end
            restored[row] = "".join(parts) + text[prev_end:]
        return pa.array(restored, pa.string())
