"""Deterministic finite-state transducers that process input chunks in parallel.

Each chunk is summarised as a state map from entry state to exit state and the sum of the chunk's
outputs. Map composition is associative, so a parallel prefix scan finds every chunk's actual entry
state and cumulative output in a logarithmic number of steps
(Ladner and Fischer, 1980; Mytkowicz, Musuvathi and Schulte, 2014).
"""

from collections.abc import Callable, Hashable
from typing import NamedTuple

import numpy as np

# Prime, so chunks of periodic text start at every phase and all phases are discovered in a few iterations.
CHUNK = 251
_LOOK_BACK = 24
_SYMBOL_BITS = 9
_EMPTY_SLOT = -1

# Before each block, the table is reset if it exceeds _MAX_TRANSITIONS. This bounds memory without changing the output.
_CHUNKS_PER_BLOCK = 20_000
_MAX_TRANSITIONS = 1_000_000


class Transducer:
    """Transition table for ``(state, symbol) -> (state, output)``, with symbols below 512 and initial state 0.

    Transitions are compiled lazily on first use, because a vocabulary allows far more states than
    any language reaches. They are cached in a hash table with linear probing.
    """

    def __init__(
        self, start: Hashable, rule: Callable[[Hashable, int], tuple[Hashable, int]]
    ):
        self._rule = rule
        self._start_afresh(start)

    def trim(self, state_id: int) -> int:
        """Clear the transition cache if it exceeds the size limit. Return the state's id, which may have changed."""
        state = self._states[state_id]
        if self._size > _MAX_TRANSITIONS:
            self._start_afresh(self._states[0])
        return self._number(state)

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply one transition to each state and return the next states and outputs."""
        keys = states << _SYMBOL_BITS | symbols
        entries = self._table.take(self._home(keys), axis=0)
        misses = np.flatnonzero(entries[:, 0] != keys)
        if len(misses):
            entries[misses] = self._find(keys[misses])
        return entries[:, 1] >> 32, entries[:, 1] & 0xFFFFFFFF

    def run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each column of `chunks` from its entry state and return the final states and summed outputs."""
        totals = np.zeros(len(states), np.int64)
        for symbols in chunks:
            states, outputs = self.step(states, symbols)
            totals += outputs
        return states, totals

    def _find(self, keys: np.ndarray) -> np.ndarray:
        entries = self._table.take(self._slots(keys), axis=0)
        is_missing = entries[:, 0] == _EMPTY_SLOT
        if is_missing.any():
            new_keys, inverse = np.unique(keys[is_missing], return_inverse=True)
            compiled = np.column_stack(
                [new_keys, [self._compile(key) for key in new_keys.tolist()]]
            )
            self._insert(compiled)
            entries[is_missing] = compiled[inverse]
        return entries

    def _compile(self, key: int) -> int:
        source_id, symbol = divmod(key, 1 << _SYMBOL_BITS)
        next_state, output = self._rule(self._states[source_id], symbol)
        return self._number(next_state) << 32 | output

    def _number(self, state: Hashable) -> int:
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id

    def _start_afresh(self, start: Hashable) -> None:
        self._states, self._numbers = [start], {start: 0}
        self._allocate(bits=10)

    def _allocate(self, bits: int) -> None:
        self._table, self._bits, self._size = (
            np.full((1 << bits, 2), _EMPTY_SLOT, np.int64),
            bits,
            0,
        )

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            >> np.uint64(64 - self._bits)
        ).view(np.int64)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot, or the empty slot where it would be inserted."""
        slots = self._home(keys)
        pending = np.arange(len(keys))
        while len(pending):
            stored_keys = self._table[slots[pending], 0]
            pending = pending[
                (stored_keys != keys[pending]) & (stored_keys != _EMPTY_SLOT)
            ]
            slots[pending] = (slots[pending] + 1) % len(self._table)
        return slots

    def _insert(self, entries: np.ndarray) -> None:
        if 2 * (self._size + len(entries)) > len(self._table):
            entries = np.concatenate(
                [self._table[self._table[:, 0] != _EMPTY_SLOT], entries]
            )
            # State ids follow discovery order, so this sort keeps common transitions in their home slots.
            entries = entries[np.argsort(-entries[:, 0])]
            self._allocate((2 * len(entries)).bit_length())
        self._size += len(entries)
        while len(entries):
            keys = entries[:, 0].copy()
            slots = self._slots(keys)
            self._table[slots] = entries
            entries = entries[self._table[slots, 0] != keys]


class StateMaps(NamedTuple):
    """State maps with one column per chunk and one row per candidate entry state. Unused cells have entry -1."""

    entries: np.ndarray
    exits: (
        np.ndarray
    )  # The chunk's exit state, as a row index into the next chunk's column.
    outputs: np.ndarray


def to_chunks(symbols: np.ndarray) -> np.ndarray:
    """Reshape the symbols to one chunk per column, padding the last chunk with the final symbol."""
    return np.ascontiguousarray(
        np.pad(symbols, (0, -len(symbols) % CHUNK), "edge").reshape(-1, CHUNK).T
    )


def state_maps(transducer: Transducer, chunks: np.ndarray, start: int) -> StateMaps:
    """Build each chunk's state map, covering every exit state of the previous map.

    The first entry state is guessed from the end of the previous chunk. Each later iteration adds the
    exit states that the next map does not cover yet, until none remain.
    """
    n_chunks = chunks.shape[1]
    guessed_states, _ = transducer.run(
        np.zeros(n_chunks - 1, np.int64), chunks[-_LOOK_BACK:, :-1]
    )
    entries, exits, outputs = [], [], []
    entry_states = np.concatenate([[start], guessed_states])
    while len(active := np.flatnonzero(entry_states >= 0)):
        entries.append(entry_states)
        prev_exits = np.full(n_chunks + 1, -1)
        output = np.zeros(n_chunks, np.int64)
        prev_exits[active + 1], output[active] = transducer.run(
            entry_states[active], chunks.take(active, axis=1)
        )
        matches = np.array(entries) == prev_exits[:-1]
        entry_states = np.where(matches.any(axis=0), -1, prev_exits[:-1])
        exits.append(
            np.roll(
                np.where(entry_states >= 0, len(entries), matches.argmax(axis=0)), -1
            )
        )
        outputs.append(output)
    return StateMaps(np.array(entries), np.array(exits), np.array(outputs))


def prefix_scan(maps: StateMaps) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's actual entry state and the cumulative output at its end."""
    exits = maps.exits.copy()
    outputs = maps.outputs.copy()
    n_chunks, stride = exits.shape[1], 1
    while stride < n_chunks:
        left_exits = exits[:, :-stride]
        outputs[:, stride:] = outputs[:, :-stride] + np.take_along_axis(
            outputs[:, stride:], left_exits, axis=0
        )
        exits[:, stride:] = np.take_along_axis(exits[:, stride:], left_exits, axis=0)
        stride *= 2
    return (
        maps.entries[np.concatenate([[0], exits[0, :-1]]), np.arange(n_chunks)],
        outputs[0],
    )


def running_totals(transducer: Transducer, chunks: np.ndarray) -> np.ndarray:
    """Return the cumulative output at the end of each chunk. Blocks overlap by one chunk to carry state forward."""
    states, totals = np.zeros((2, chunks.shape[1]), np.int64)
    for offset in range(0, chunks.shape[1], _CHUNKS_PER_BLOCK):
        block = slice(offset, offset + _CHUNKS_PER_BLOCK + 1)
        states[block], totals[block] = prefix_scan(
            state_maps(transducer, chunks[:, block], transducer.trim(states[offset]))
        )
        totals[block] += totals[offset - 1] if offset else 0
    return totals


def transduce(transducer: Transducer, symbols: np.ndarray) -> np.ndarray:
    """Return the output for each symbol. Intended for small transducers whose outputs fit in a byte."""
    chunks = to_chunks(symbols)
    states, _ = prefix_scan(state_maps(transducer, chunks, start=0))
    outputs = np.empty(chunks.shape, np.uint8)
    for position, step_symbols in enumerate(chunks):
        states, outputs[position] = transducer.step(states, step_symbols)
    return outputs.T.ravel()[: len(symbols)]
