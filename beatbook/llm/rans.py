"""Static range asymmetric numeral system (rANS) coding (Duda, 2013) with interleaved lanes (Giesen, 2014).

Symbol i of a block is assigned to lane i modulo the lane count. All lanes advance in lockstep and share
one stream of 32-bit words. A checkpoint stores every lane's state and the stream position, so each
segment between two checkpoints can be decoded and verified against its CRC-32 independently.
"""

import functools
import zlib
from typing import NamedTuple

import numpy as np

PRECISION = 20

_MAX_LANES = 2048
_STEPS_PER_CHECKPOINT = 256
_LOWEST_STATE = np.uint64(1 << 31)
_WORD, _STATE = np.dtype("<u4"), np.dtype("<u8")


class CorruptBlockError(ValueError):
    """Raised when a block is truncated or fails checksum verification."""


class Checkpoint(NamedTuple):
    """The decoder state at the start of a segment, and the checksum of that segment's symbols."""

    position: int
    states: bytes
    crc32: int


class Block(NamedTuple):
    """A block of encoded symbols that can be decoded with only the frequency table."""

    n_symbols: int
    checkpoints: list[Checkpoint]
    payload: bytes


def checksum(symbols: np.ndarray) -> int:
    """Return the CRC-32 of the symbols serialized as little-endian unsigned 32-bit integers."""
    return zlib.crc32(symbols.astype(_WORD))


def scale_counts(counts: np.ndarray) -> np.ndarray:
    """Scale counts to frequencies that sum to ``2 ** PRECISION``. Every nonzero count maps to at least 1."""
    is_present = counts > 0
    remaining_slots = (1 << PRECISION) - np.count_nonzero(is_present)
    if remaining_slots < 0:
        raise ValueError(f"A frequency table holds at most {1 << PRECISION} symbols.")
    if not is_present.any():
        return np.zeros(len(counts), np.int64)
    return is_present + np.diff(
        np.rint(np.cumsum(counts) / counts.sum() * remaining_slots).astype(np.int64),
        prepend=0,
    )


class Coder:
    """An rANS block encoder and decoder with a fixed frequency table."""

    def __init__(self, frequencies: np.ndarray):
        self._frequencies = frequencies.astype(np.uint64)
        self._starts = np.cumsum(self._frequencies) - self._frequencies

    @functools.cached_property
    def _symbol_at(self) -> np.ndarray:
        symbols = np.arange(
            len(self._frequencies), dtype=np.min_scalar_type(len(self._frequencies))
        )
        return np.repeat(symbols, self._frequencies.astype(np.int64))

    def encode(self, symbols: np.ndarray) -> Block:
        """Encode the symbols in reverse order so that they decode in their original order."""
        n_lanes = min(_MAX_LANES, len(symbols) // _STEPS_PER_CHECKPOINT + 1)
        states = np.full(n_lanes, _LOWEST_STATE, _STATE)
        segment_size = n_lanes * _STEPS_PER_CHECKPOINT
        words, n_words, snapshots = [np.empty(0, _WORD)], 0, []
        for offset in reversed(range(0, len(symbols), n_lanes)):
            batch = symbols[offset : offset + n_lanes].astype(np.intp)
            active = states[: len(batch)]
            frequency = self._frequencies[batch]
            if not frequency.all():
                raise ValueError("A symbol is missing from the frequency table.")
            renorm_lanes = np.flatnonzero(
                active >> np.uint64(63 - PRECISION) >= frequency
            )
            words.append(active[renorm_lanes].astype(_WORD))
            n_words += len(renorm_lanes)
            active[renorm_lanes] >>= np.uint64(32)
            active += (
                active // frequency * (np.uint64(1 << PRECISION) - frequency)
                + self._starts[batch]
            )
            if offset % segment_size == 0:
                snapshots.append(
                    (
                        n_words,
                        states.tobytes(),
                        checksum(symbols[offset : offset + segment_size]),
                    )
                )
        checkpoints = [
            Checkpoint(n_words - n_remaining, *rest)
            for n_remaining, *rest in reversed(snapshots)
        ]
        return Block(len(symbols), checkpoints, np.concatenate(words[::-1]).tobytes())

    def decode(
        self, block: Block, start: int = 0, end: int | None = None
    ) -> np.ndarray:
        """Return the symbols in ``[start, end)``, decoding and verifying only the segments that contain them."""
        end = block.n_symbols if end is None else min(end, block.n_symbols)
        if start >= end:
            return self._symbol_at[:0]
        segment_size = (
            len(block.checkpoints[0].states) // _STATE.itemsize * _STEPS_PER_CHECKPOINT
        )
        words = np.frombuffer(
            block.payload, _WORD, len(block.payload) // _WORD.itemsize
        )
        segments = [
            self._decode_stretch(
                words,
                block.checkpoints[i // segment_size],
                min(segment_size, block.n_symbols - i),
            )
            for i in range(start - start % segment_size, end, segment_size)
        ]
        return np.concatenate(segments)[start % segment_size :][: end - start]

    def _decode_stretch(
        self, words: np.ndarray, checkpoint: Checkpoint, n_symbols: int
    ) -> np.ndarray:
        states = np.frombuffer(checkpoint.states, _STATE).copy()
        position = checkpoint.position
        symbols = np.empty(n_symbols, self._symbol_at.dtype)
        for offset in range(0, n_symbols, len(states)):
            active = states[: n_symbols - offset]
            slots = active & np.uint64((1 << PRECISION) - 1)
            batch = symbols[offset : offset + len(active)] = self._symbol_at[
                slots.view(np.int64)
            ].astype(np.intp)
            active[:] = (
                self._frequencies[batch] * (active >> np.uint64(PRECISION))
                + slots
                - self._starts[batch]
            )
            renorm_lanes = np.flatnonzero(active < _LOWEST_STATE)
            if position + len(renorm_lanes) > len(words):
                raise CorruptBlockError("A block ends before its last symbol.")
            active[renorm_lanes] = (
                active[renorm_lanes] << np.uint64(32)
                | words[position : position + len(renorm_lanes)]
            )
            position += len(renorm_lanes)
        if checksum(symbols) != checkpoint.crc32:
            raise CorruptBlockError("A block does not match its checksum.")
        return symbols
