"""Exact token counting with a byte-level BPE tokenizer compiled into two deterministic transducers.

The first reads character classes and marks where the pre-tokenizer pattern splits the text into
pieces. The second reads the bytes of those pieces. Its state holds the pending bytes whose tokens are not
yet final, and each transition outputs the number of tokens it finalizes. Token IDs are never materialized.
"""

import functools
import json
import re
import sys
from enum import IntEnum, auto
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from tokenizers import Tokenizer

from beatbook.llm.columns import text_of
from beatbook.llm.subwords import is_plain_byte_level
from beatbook.llm.tasks import map_column
from beatbook.llm.transducers import (
    CHUNK,
    Transducer,
    running_totals,
    to_chunks,
    transduce,
)

# Sentinel bytes that never occur in UTF-8: one pads a text to a chunk boundary, the other replaces a special token.
_FILLER, _SPECIAL = b"\xfe", b"\xff"
_END_OF_PIECE = 256
_STARTS_HERE, _STARTED_BEFORE = 1, 2


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` columns computed from ``text``, replacing any columns with those names.

    Counts match the ``tokenizers`` library with no special tokens inserted; a special token that appears
    in the text counts as one. Null and empty texts count as 0. Every row is counted independently and in
    full, including duplicates, with no shuffle. Empty input returns no rows.
    """
    counter = docs.sparkSession.sparkContext.broadcast(TokenCounter(tokenizer_file))
    n_tokens = map_column(
        docs.sparkSession, text_of(), lambda texts: counter.value.count(texts), "long"
    )
    return docs.withColumns(
        {"n_bytes": octet_length(text_of()).cast("long"), "n_tokens": n_tokens}
    )


class TokenCounter:
    """A token counter backed by two transducers. Broadcast it: they are initialized lazily, once per worker."""

    def __init__(self, tokenizer_file: str):
        self._json = Path(tokenizer_file).read_text(encoding="utf-8")
        spec = json.loads(self._json)
        unsupported = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            not is_plain_byte_level(spec)
            or spec["model"]["type"] != "BPE"
            or any(map(spec["model"].get, unsupported))
        ):
            raise ValueError(
                f"{tokenizer_file} is not a plain byte-level BPE tokenizer."
            )
        special_tokens = sorted(
            (token["content"].encode() for token in spec["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._specials = re.compile(
            b"|".join(map(re.escape, special_tokens or [_SPECIAL]))
        )

    def count(self, texts: pa.StringArray) -> np.ndarray:
        """Return the number of tokens in each text."""
        masked = (
            self._specials.sub(_SPECIAL, text)
            for text in texts.cast(pa.large_binary()).to_pylist()
        )
        padded = [text + _FILLER * (CHUNK - len(text) % CHUNK) for text in masked]
        cumulative_counts = running_totals(
            self._merger, to_chunks(self._marked_bytes(b"".join(padded)))
        )
        last_chunk_indices = np.cumsum([len(text) // CHUNK for text in padded]) - 1
        return np.diff(cumulative_counts[last_chunk_indices], prepend=0)

    def _marked_bytes(self, data: bytes) -> np.ndarray:
        """Return the byte values, with `_END_OF_PIECE` added to the last byte of each piece."""
        flags = transduce(self._splitter, self._classes.of(data))
        starts = flags & _STARTS_HERE > 0
        starts[:-1] |= flags[1:] & _STARTED_BEFORE > 0
        symbols = np.frombuffer(data, np.uint8)
        byte_starts = np.zeros(len(symbols), bool)
        byte_starts[symbols & 0xC0 != 0x80] = starts
        return symbols + np.append(byte_starts[1:], True) * np.uint16(_END_OF_PIECE)

    @functools.cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._json)

    @functools.cached_property
    def _classes(self) -> "_CharacterClasses":
        return _CharacterClasses(self._tokenizer)

    @functools.cached_property
    def _splitter(self) -> Transducer:
        return Transducer(_CharClass.EDGE, _split_rule)

    @functools.cached_property
    def _merger(self) -> Transducer:
        return Transducer("", _MergeRule(self._tokenizer))


class _CharClass(IntEnum):
    """Character classes for the splitter. Characters in contractions use their ASCII codes as symbols instead."""

    EDGE = auto()
    LETTER = auto()
    DIGIT = auto()
    OTHER = auto()
    SPACE = auto()
    OTHER_SPACE = auto()


_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_WHITESPACE_CLASSES = (_CharClass.SPACE, _CharClass.OTHER_SPACE)


class _CharacterClasses:
    """A lookup from characters to splitter symbols, filled by querying the tokenizer to match its Unicode version."""

    def __init__(self, tokenizer: Tokenizer):
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._symbols = np.zeros(sys.maxunicode + 1, np.uint8)
        self._symbols[ord(" ")] = _CharClass.SPACE
        self._symbols[self._code_points(_FILLER + _SPECIAL)] = _CharClass.EDGE
        for code in "".join(_CONTRACTIONS).encode():
            self._symbols[code] = code

    def of(self, data: bytes) -> np.ndarray:
        codes = self._code_points(data)
        symbols = self._symbols[codes]
        if symbols.all():
            return symbols
        for code in np.unique(codes[symbols == 0]).tolist():
            examples = {
                "a": _CharClass.LETTER,
                "1": _CharClass.DIGIT,
                "!": _CharClass.OTHER,
            }
            matches = (
                char_class
                for char, char_class in examples.items()
                if len(self._split(char + chr(code))) == 1
            )
            self._symbols[code] = next(matches, _CharClass.OTHER_SPACE)
        return self._symbols[codes]

    @staticmethod
    def _code_points(data: bytes) -> np.ndarray:
        return np.array([data.decode(errors="surrogateescape")]).view(np.uint32)


def _split_rule(state: _CharClass | str, symbol: int) -> tuple[_CharClass | str, int]:
    """Apply one splitter transition. The state is the current run's character class or a contraction prefix."""
    char = chr(symbol)
    char_class = (
        _CharClass.OTHER
        if char == "'"
        else _CharClass.LETTER if char.isalpha() else _CharClass(symbol)
    )
    flags = 0
    if isinstance(state, str):
        if state + char in _CONTRACTIONS:
            return _CharClass.EDGE, 0
        if any(contraction.startswith(state + char) for contraction in _CONTRACTIONS):
            return state + char, 0
        state, flags = (
            (_CharClass.OTHER, 0)
            if state == "'"
            else (_CharClass.LETTER, _STARTED_BEFORE)
        )

    if char_class is _CharClass.EDGE:
        return char_class, flags | _STARTS_HERE
    if char_class is state or (
        char_class in _WHITESPACE_CLASSES and state in _WHITESPACE_CLASSES
    ):
        return char_class, flags
    if state is _CharClass.SPACE:
        return char_class, _STARTED_BEFORE
    if state is _CharClass.OTHER_SPACE:
        flags = _STARTED_BEFORE
    return char if char == "'" else char_class, flags | _STARTS_HERE


class _MergeRule:
    """The BPE transition function. The state is the pending bytes, encoded in the vocabulary's byte-level alphabet.

    At any boundary in a piece's final tokenization, the preceding tokens match those of the prefix tokenized
    on its own. The token covering the next byte must start at a position where the remaining pending bytes
    form a token prefix. A boundary is therefore final if the prefixes ending at all such positions share it.
    """

    def __init__(self, tokenizer: Tokenizer):
        vocabulary = tokenizer.get_vocab(with_added_tokens=False)
        self._growing = {
            token[:length] for token in vocabulary for length in range(1, len(token))
        }
        # Byte-level vocabularies map visible Latin-1 bytes to themselves and the rest to code points from U+0100.
        remapped = [
            code
            for code in range(256)
            if not chr(code).isprintable() or chr(code) == " "
        ]
        self._alphabet = [
            chr(256 + remapped.index(code) if code in remapped else code)
            for code in range(256)
        ]
        tokenize = tokenizer.model.tokenize

        @functools.lru_cache(1 << 16)
        def compute_boundary_mask(text: str) -> int:
            """Return a bit mask with a bit set at each token's end offset."""
            mask = 0
            for token in reversed(tokenize(text)):
                mask = (mask | 1) << len(token.value)
            return mask

        self._boundaries = compute_boundary_mask

    def __call__(self, pending: str, symbol: int) -> tuple[str, int]:
        ends_piece, byte = divmod(symbol, _END_OF_PIECE)
        if byte >= _FILLER[0]:
            return "", int(byte == _SPECIAL[0])
        text = pending + self._alphabet[byte]
        final_boundaries = self._boundaries(text)
        if not ends_piece:
            for position in range(len(text)):
                if final_boundaries and text[position:] in self._growing:
                    final_boundaries &= self._boundaries(text[:position])
        return (
            text[max(final_boundaries.bit_length() - 1, 0) :],
            final_boundaries.bit_count(),
        )
