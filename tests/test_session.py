"""Test the default Spark settings applied by the library."""

from __future__ import annotations

import pyarrow as pa

from tests.comparing import collect_rows
from tunemill.session import apply_runtime_defaults

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_arrow_batch_size_is_limited_without_truncating_rows(spark):
    def get_text_lengths(batches):
        for batch in batches:
            lengths = [len(text) for text in batch["text"].to_pylist()]
            yield pa.record_batch({"lengths": [lengths]})

    texts = spark.range(0, 200, 1, 1).selectExpr(
        "repeat('x', if(id = 0, 9000000, 100000)) AS text"
    )
    batches = [
        lengths
        for (lengths,) in collect_rows(
            texts.mapInArrow(get_text_lengths, "lengths array<long>")
        )
    ]
    assert [length for batch in batches for length in batch] == [9_000_000] + [
        100_000
    ] * 199
    assert max(sum(batch[:-1]) for batch in batches) <= 8 << 20


def test_runtime_defaults_do_not_override_user_settings(spark, settings):
    settings({ARROW_BATCH_BYTES_KEY: "32m"})
    assert apply_runtime_defaults(spark).conf.get(ARROW_BATCH_BYTES_KEY) == "32m"
