"""A word unigram model with add-one smoothing, used as a baseline for other language models."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.llm.additive import EncodedUnits, count_units
from tunemill.llm.words import Words
from tunemill.sources.scratch import materialize_with_metrics

# Appended to every text. Words are never empty, so it cannot collide with one.
END_TOKEN = ""


def _append_end_tokens(words: Words) -> EncodedUnits:
    codes, vocab = words.coded()
    return EncodedUnits(
        np.insert(codes, words.offsets[1:], len(vocab)),
        pa.concat_arrays([vocab, pa.array([END_TOKEN])]),
        words.offsets + np.arange(len(words.offsets)),
    )


@dataclass(frozen=True)
class UnigramModel:
    """Per-token training ``counts``, their ``total`` and the vocabulary size (``kinds``)."""

    counts: DataFrame
    total: int
    kinds: int

    def splitter(self) -> Callable[[Words], EncodedUnits]:
        """Return a tokenizer that emits each text's words followed by one end token."""
        return _append_end_tokens

    def values(self, units: DataFrame) -> DataFrame:
        """Return each token's contribution to ``n_tokens``, ``n_known`` and ``unigram_log10``."""
        count = F.zeroifnull("count")
        return units.join(self.counts, "unit", "left").select(
            "unit",
            F.lit(1.0).alias("n_tokens"),
            (count > 0).cast("double").alias("n_known"),
            F.log10((count + 1) / (self.total + self.kinds + 1)).alias("unigram_log10"),
        )


def train_unigrams(docs: DataFrame) -> UnigramModel:
    """Count the tokens in ``text`` without deduplicating rows. Null text counts as one end token."""
    counts, metrics = materialize_with_metrics(
        count_units(docs, _append_end_tokens, "string"), total=F.sum("count")
    )
    return UnigramModel(counts, metrics["total"] or 0, metrics["rows"])
