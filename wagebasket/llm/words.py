"""Vectorised tokenisation, word hashing and n-gram hashing for batches of texts, using NumPy."""

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash

SPACE = ord(" ")


def _build_translation_table(separators: str, lower_case: bool) -> bytes:
    table = bytes(SPACE if chr(byte) in separators else byte for byte in range(256))
    return table.lower() if lower_case else table


# Byte translation tables for text normalisation. Lower-casing and separators are ASCII-only.
_NOT_ALPHANUMERIC = "".join(chr(byte) for byte in range(128) if not chr(byte).isalnum())
VERBATIM = _build_translation_table(string.whitespace, lower_case=False)
LOWER_CASE = _build_translation_table(string.whitespace, lower_case=True)
ALPHANUMERIC = _build_translation_table(_NOT_ALPHANUMERIC, lower_case=True)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB

_LOW_BYTES = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)
_LONG_WORD = 32


class Words:
    """A tokenised batch of texts, with words indexed consecutively across the batch.

    `data` holds the normalised texts, each surrounded by spaces. Text `t` starts at byte offset
    `text_starts[t]` and contains words `bounds[t]:bounds[t + 1]`. Word `i` is
    `data[starts[i]:ends[i]]`.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes):
        self.originals: list[bytes] = texts.cast(pa.large_binary()).to_pylist()
        # The padding lets the last word be read eight bytes at a time.
        self.data = b" ".join([b"", *self.originals, b" " * 7]).translate(
            translation_table
        )
        in_word = np.frombuffer(self.data, np.uint8) != SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in self.originals)])
        self.bounds = np.searchsorted(self.starts, self.text_starts)

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.originals)), self.counts())

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first `prefix_bytes` bytes."""
        lengths = (self.ends - self.starts).clip(max=prefix_bytes)
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = lengths.astype(np.uint64) * _GOLDEN
        pending = slice(None)
        for offset in range(0, _LONG_WORD, 8):
            masks = _LOW_BYTES[np.minimum(lengths[pending] - offset, 8)]
            blocks = uint64_view[self.starts[pending] + offset] & masks
            hashes[pending] = mix_hashes(hashes[pending] ^ blocks)
            pending = np.flatnonzero(lengths > offset + 8)
        for i, start in zip(pending, self.starts[pending]):
            hashes[i] = xxhash.xxh3_64_intdigest(self.data[start : start + lengths[i]])
        return hashes


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_1
    values ^= values >> 27
    values *= _MIX_2
    values ^= values >> 31
    return values


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hashes into one order-dependent hash."""
    return mix_hashes(first * _GOLDEN + second)


def sliding_reduce(
    values: np.ndarray, width: int, combine: Callable = chain
) -> np.ndarray:
    """Reduce each sliding window of `width` values with `combine`.

    Windows are built by repeatedly combining shorter windows, which may overlap.
    """
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping spans and return them in ascending order.

    Adjacent spans stay separate because they may belong to different texts.
    """
    starts, stops = np.sort(starts), np.sort(stops)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] >= stops[:-1]
    return starts[is_gap[:-1]], stops[is_gap[1:]]
