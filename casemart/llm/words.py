"""Vectorized word tokenization of text batches into NumPy arrays, with word and n-gram hashing.

Words are delimited by ASCII whitespace: the space and the control characters from tab to carriage return.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from casemart.llm.batches import offsets_to_parent_indices

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_SHORT_SPAN_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every output bit depends on every input bit."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span. Short spans are hashed in vectorized passes, eight bytes at a time."""
    lengths = ends - starts
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = lengths.astype(np.uint64) * GOLDEN_GAMMA
    pending = slice(None)
    for offset in range(0, _SHORT_SPAN_BYTES, 8):
        excess_bits = (np.maximum(offset + 8 - lengths[pending], 0) * 8).view(np.uint64)
        hashes[pending] = mix64(
            hashes[pending] ^ (uint64_view[starts[pending] + offset] << excess_bits)
        )
        pending = np.flatnonzero(lengths > offset + 8)
    view = memoryview(padded)
    spans = zip(starts[pending].tolist(), ends[pending].tolist(), strict=True)
    hashes[pending] = np.fromiter(
        (xxhash.xxh3_64_intdigest(view[start:end]) for start, end in spans), np.uint64
    )
    return hashes


def window_hashes(hashes: np.ndarray, width: int, variant: int = 0) -> np.ndarray:
    """Hash the sliding window of `width` values starting at each position, zero-padding past the end.

    Each pass combines two windows into one of up to twice the width. Variants 0 and 1 are independent hashes.
    """
    windows = np.concatenate([hashes, np.zeros(width - 1, np.uint64)])
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        combined = windows[:-step] * _MULTIPLIERS[variant]
        combined += windows[step:]
        combined ^= combined >> (29 + 4 * variant)
        windows = combined
        current_width = current_width + step
    return windows


def range_coverage_mask(
    length: int, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of size `length` marking the positions covered by any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return np.cumsum(deltas[:length]) > 0


class Words:
    """A batch of texts tokenized into words, in order. A null text has no words.

    `data` holds the UTF-8 bytes of all texts, each followed by a line feed, with boundaries in `text_offsets`. `starts`
    and `ends` are the byte offsets of each word. Text `i` has the words in the range `offsets[i]:offsets[i + 1]`.
    """

    def __init__(self, texts: pa.Array, lower_ascii: bool = False):
        texts = texts.cast(pa.string()).fill_null("")
        terminated = pc.binary_join_element_wise(
            pc.ascii_lower(texts) if lower_ascii else texts, "", "\n"
        )
        _, offsets, data = terminated.buffers()
        self.text_offsets = np.frombuffer(offsets, np.int32, len(texts) + 1).astype(
            np.int64
        )
        self.data = np.frombuffer(data, np.uint8, self.text_offsets[-1])
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return offsets_to_parent_indices(self.offsets)

    @cached_property
    def positions(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return np.arange(len(self)) - np.repeat(self.offsets[:-1], self.counts)

    def begins_window(self, width: int) -> np.ndarray:
        """Return a mask of the words that start a full window of `width` words within one text."""
        return self.positions + width <= np.repeat(self.counts, self.counts)

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values for each text."""
        return np.diff(
            np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[self.offsets]
        )
