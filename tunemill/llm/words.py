"""Vectorised word tokenisation for batches of texts."""

from __future__ import annotations

import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tunemill.llm.batches import sizes_to_offsets, expand_segment_indices

SPACE = ord(" ")


def _build_translation_table(word_byte_pattern: bytes) -> bytes:
    """Build a translation table that maps every non-word byte to a space."""
    all_bytes = (bytes([value]) for value in range(256))
    return b"".join(
        byte if re.match(word_byte_pattern, byte) else b" " for byte in all_bytes
    )


# Translation tables that define word characters. All except NON_SPACE_CASED lowercase A-Z.
# Every table treats non-ASCII characters as word characters.
NON_SPACE_CASED = _build_translation_table(rb"[^\x20\x09-\x0D]")
NON_SPACE = NON_SPACE_CASED.lower()
ALPHANUMERIC = _build_translation_table(rb"[0-9A-Za-z\x80-\xFF]").lower()
ALPHABETIC = _build_translation_table(rb"[A-Za-z\x80-\xFF]").lower()

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def eight_byte_windows(data: np.ndarray, byte_order: str) -> np.ndarray:
    """Return the uint64 starting at each byte offset, zero-padding the end of ``data``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


class Words:
    """The words of a batch of non-null texts, tokenised in order using a translation table.

    ``data`` holds the UTF-8 bytes of every word followed by one space. Word ``w`` begins at byte
    ``starts[w]``, and text ``t`` at word ``offsets[t]``.
    """

    def __init__(self, texts: pa.Array, alphabet: bytes = NON_SPACE):
        padded_texts = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        byte_offsets = sizes_to_offsets(pc.binary_length(padded_texts).to_numpy())
        translated = padded_texts.buffers()[2].to_pybytes().translate(alphabet)
        text_bytes = np.frombuffer(translated, np.uint8, byte_offsets[-1])
        is_word_byte = text_bytes != SPACE
        is_terminator = np.roll(is_word_byte, 1) & ~is_word_byte
        self.data = text_bytes[is_word_byte | is_terminator]
        self.starts = np.concatenate([[0], np.flatnonzero(self.data == SPACE) + 1])
        self.offsets = np.searchsorted(np.flatnonzero(is_terminator), byte_offsets)
        self.counts = np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(self.offsets[-1])

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word."""
        lengths = np.diff(self.starts) - 1
        chunk_counts = (lengths + 7) // 8
        word_idx, chunk_idx = expand_segment_indices(chunk_counts)
        remaining_bytes = lengths[word_idx] - 8 * chunk_idx
        chunks = eight_byte_windows(self.data, "<")[
            self.starts[word_idx] + 8 * chunk_idx
        ]
        chunks &= _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        chunk_hashes = _mix64(chunks + remaining_bytes.view(np.uint64) * _GOLDEN_RATIO)
        prefix_sums = np.cumsum(chunk_hashes)[np.cumsum(chunk_counts) - 1]
        return _mix64(np.diff(prefix_sums, prepend=np.uint64(0)))

    def shingles(self, width: int) -> np.ndarray:
        """Return a 64-bit hash of the ``width``-word shingle starting at each word.

        Shingles are truncated at the end of their text.
        """
        combined = self.hashes.copy()
        for step in range(1, width):
            term = self.hashes[step:] * pow(_GOLDEN_RATIO, step, 1 << 64)
            np.add(
                combined[:-step],
                term,
                out=combined[:-step],
                where=self.remaining[:-step] > step,
            )
        return _mix64(combined).view(np.int64)

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct shingle hashes of each text and their offsets.

        A non-empty text with fewer than ``width`` words produces a single shingle.
        """
        is_shingle_start = self.remaining >= width
        is_shingle_start[self.offsets[:-1][self.counts > 0]] = True
        hashes = self.shingles(width)[is_shingle_start]
        offsets = sizes_to_offsets(np.maximum(self.counts - width + 1, self.counts > 0))
        for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            hashes[start:stop].sort()
        is_first = hashes != np.roll(hashes, 1)
        is_first[offsets[:-1][self.counts > 0]] = True
        return hashes[is_first], offsets - np.searchsorted(
            np.flatnonzero(~is_first), offsets
        )

    def coded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their indices and the vocabulary."""
        buffers = pa.py_buffer(self.starts.astype(np.int32)), pa.py_buffer(self.data)
        encoded = pa.StringArray.from_buffers(
            len(self.starts) - 1, *buffers
        ).dictionary_encode()
        return encoded.indices.to_numpy(), pc.ascii_rtrim(encoded.dictionary, " ")

    def phrases(self, start_indices: np.ndarray, stop_indices: np.ndarray) -> pa.Array:
        """Join the words in each half-open index range with single spaces."""
        data = self.data.tobytes()
        spans = zip(
            self.starts[start_indices].tolist(), self.starts[stop_indices].tolist()
        )
        return pa.array([data[start:stop][:-1] for start, stop in spans], pa.string())
