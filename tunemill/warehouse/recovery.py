"""Reprocess quarantined plays once their track and artist exist in the dimensions."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tunemill.operators.groups import first_per_key, union_all
from tunemill.operators.joins import join_aggregate
from tunemill.sources.scratch import materialize
from tunemill.sources.stored import VersionedTable
from tunemill.warehouse.facts import (
    PLAY_DEDUP_KEY,
    append_plays,
    plays_per_day,
    get_candidate_duplicate_keys,
    with_surrogate_keys,
)
from tunemill.warehouse.model import TABLES
from tunemill.warehouse.store import Warehouse

log = logging.getLogger(__name__)

SURROGATE_KEYS = ("user_key", "track_key", "artist_key")


def _get_recoverable_plays(warehouse: Warehouse, quarantined: DataFrame) -> DataFrame:
    """Return the deduplicated plays whose ids now all resolve, with their ``outcome``."""
    deduplicated = first_per_key(quarantined, ["stream_id"], ["listened_at"])
    resolved = materialize(with_surrogate_keys(warehouse, deduplicated, "inner"))
    facts = get_candidate_duplicate_keys(
        warehouse.table("fact_streams").settle(), resolved, plays_per_day(resolved)
    )
    existing_keys = facts.select(
        *PLAY_DEDUP_KEY, F.lit("refused").alias("outcome")
    ).distinct()
    return join_aggregate(resolved, existing_keys, PLAY_DEDUP_KEY, "left").fillna(
        "recovered", ["outcome"]
    )


def recover_plays(warehouse: Warehouse, attempt: str) -> DataFrame:
    """Release quarantined plays whose track, artist and user now exist in the dimensions.

    Returns them with their ``date_id`` and ``outcome``: *refused* if a fact with the same user and
    timestamp exists, otherwise *recovered* and appended to their date partition. This result is
    checkpointed first under the name ``attempt``, so a retry only completes the original attempt.
    """
    keys_ddl = ", ".join(f"{key} bigint" for key in SURROGATE_KEYS)
    schema = StructType.fromDDL(
        f"{TABLES['streams'].columns}, date_id int, outcome string, {keys_ddl}"
    )
    checkpoint = VersionedTable(
        warehouse.spark, f"{warehouse.root}/recovery/{attempt}", schema
    )
    quarantined = warehouse.all_quarantined("plays")
    # An existing checkpoint is revalidated: facts and keys may have changed since it was written.
    is_new_attempt = bool(quarantined) and not checkpoint.exists()
    if is_new_attempt:
        checkpoint.replace(
            _get_recoverable_plays(warehouse, union_all(quarantined.values()))
        )
    released = checkpoint.read()
    appended_count = append_plays(
        warehouse, released.filter("outcome = 'recovered'"), vetted=is_new_attempt
    )
    log.info("Recovery %s stored %d plays", attempt, appended_count)
    for load_id, plays in quarantined.items():
        remaining = plays.join(released, "stream_id", "left_anti").withColumnRenamed(
            "reason", "was"
        )
        revalidated = with_surrogate_keys(warehouse, remaining).withColumn(
            "reason", F.coalesce("reason", "was")
        )
        warehouse.set_aside(revalidated.select(*plays.columns), "plays", load_id)
    return released.drop(*SURROGATE_KEYS)
