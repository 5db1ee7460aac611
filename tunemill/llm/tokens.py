"""Tokenize documents into chunks of token ids using a ``tokenizers`` JSON file."""

from __future__ import annotations

import re
import struct
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tunemill.llm.batches import (
    broadcast_object,
    lists,
    map_text_batches,
    sizes_to_offsets,
    expand_segment_indices,
)
from tunemill.llm.words import NON_SPACE_CASED, Words

ID_BYTES = 4

# Size limits for each worker's cache of encoded words.
MAX_CACHED_WORDS = 700_000
MAX_CACHED_WORD_BYTES = 32

# Exclude 0xCC and 0xCD: they start combining accents, some of which only compose with lowercase.
_PLAIN_WORD = re.compile(
    rb"([A-Za-z\x80-\xCB\xCE-\xFF]+)((?<=[A-Za-z])[.,;:!?#*$%&]+)?"
)

# Synthetic text that detects whether a tokenizer is sensitive to case, whitespace or word context.
_PROBE_TEXT = "The Quick,  red FOX.\nIt's 12.5% (naïve) Éclair!!\tThe end; the\r\nEnd? x$ y& a*b c# d:"


def _packed(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _CachingEncoder(dict):
    """Encodes texts as little-endian 32-bit token ids, using the dict as a per-word cache.

    Some tokenizers ignore case and whitespace and never merge letters with punctuation. For those,
    a text's ids are the concatenated ids of its words, so most words are encoded only once.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        per_word_ids = b"".join(self[word] for word in _PROBE_TEXT.encode().split())
        self.by_word = per_word_ids == self._whole(_PROBE_TEXT)

    def _whole(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, word: bytes) -> bytes:
        if match := _PLAIN_WORD.fullmatch(word):
            letters = match[1].lower()
            punctuation = match[2] or b""
            if letters != word:
                return self[letters] + self[punctuation]
        ids = self._whole(word.decode())
        if len(self) < MAX_CACHED_WORDS and len(word) <= MAX_CACHED_WORD_BYTES:
            self[word] = ids
        return ids

    def encode(self, texts: pa.Array) -> pa.Array:
        if not self.by_word:
            return pa.array(map(self._whole, texts.to_pylist()), pa.binary())
        words = Words(texts, NON_SPACE_CASED)
        codes, vocab = words.coded()
        vocab_bytes = vocab.cast(pa.binary()).to_numpy(zero_copy_only=False)
        ids = pa.array([self[word] for word in vocab_bytes], pa.binary())
        return pc.binary_join(lists(ids.take(codes), words.offsets), b"")


def tokenize_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, max_tokens: int
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and split into chunks if over ``max_tokens``.

    Returns one row per chunk: ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token
    offset in the document), ``length`` and ``ids`` (little-endian 32-bit integers). Null or empty
    text yields one chunk containing only ``end_id``. Rows with a null or duplicate ``doc_id`` are
    preserved. The tokenizer file only needs to exist on the driver.
    """
    tokenizer = Tokenizer.from_str(Path(tokenizer_file).read_text(encoding="utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encoder = broadcast_object(docs.sparkSession, _CachingEncoder(tokenizer))

    def tokenize_batch(batch: pa.RecordBatch) -> dict:
        encoded = encoder.value.encode(batch["text"])
        with_eos = pc.binary_join_element_wise(encoded, _packed([end_id]), b"")
        token_counts = pc.binary_length(with_eos).to_numpy() // ID_BYTES
        doc_idx, chunk_idx = expand_segment_indices(-(-token_counts // max_tokens))
        chunk_lengths = np.minimum(
            token_counts[doc_idx] - chunk_idx * max_tokens, max_tokens
        )
        offsets = pa.py_buffer(
            sizes_to_offsets(chunk_lengths * ID_BYTES).astype(np.int32)
        )
        ids = pa.Array.from_buffers(
            pa.binary(), len(chunk_idx), [None, offsets, with_eos.buffers()[2]]
        )
        return {
            "doc_id": batch["doc_id"].take(doc_idx),
            "piece": chunk_idx.astype(np.int32),
            "start": chunk_idx * max_tokens,
            "length": chunk_lengths,
            "ids": ids,
        }

    texts = docs.select("doc_id", "text")
    schema = (
        f"doc_id {texts.dtypes[0][1]}, piece int, start long, length long, ids binary"
    )
    return map_text_batches(texts, tokenize_batch, schema)
