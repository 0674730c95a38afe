"""Folding a keyed change log (insert, full-row update, delete) into table states.

The latest change of a key is the one with the largest ``(ts, seq)``. It is
picked with ``max`` over a struct led by those two fields: an ordinary
aggregate with a map-side partial step, so a key with a huge number of
changes never has to be gathered into one task, and identical repeated rows
(same ``seq``) resolve to the same winner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import DateLike, ts_lit
from orderlake.operators.joins import broadcast_if_small
from orderlake.sources.schemas import ORDER_PAYLOAD
from orderlake.sources.workspace import materialize

KEY = "OrderID"


def latest_changes(changes: DataFrame, key: str = KEY, payload: list[str] | None = None) -> DataFrame:
    """One row per key: the winning change, with ``ts``, ``seq``, ``op`` and the payload."""
    payload = payload or ORDER_PAYLOAD
    winner = F.max(F.struct("ts", "seq", "op", *payload)).alias("w")
    return changes.groupBy(key).agg(winner).select(key, "w.*")


def state_from_changes(changes: DataFrame, key: str = KEY, payload: list[str] | None = None) -> DataFrame:
    """The table the changes leave behind: keys whose latest change is not a delete."""
    payload = payload or ORDER_PAYLOAD
    return latest_changes(changes, key, payload).filter(F.col("op") != "D").select(key, *payload)


def state_at(changes: DataFrame, at: DateLike, key: str = KEY, payload: list[str] | None = None) -> DataFrame:
    """The table as it stood at ``at``: changes with ``ts <= at`` folded."""
    return state_from_changes(changes.filter(F.col("ts") <= ts_lit(at)), key, payload)


def apply_changes(base: DataFrame, changes: DataFrame, key: str = KEY, payload: list[str] | None = None) -> DataFrame:
    """Upsert ``changes`` into ``base``: per key the latest change decides.

    A delete removes the key, an insert or update replaces the whole row, and
    keys without a change stay as they were. Applying the same changes twice
    gives the same table.
    """
    payload = payload or ORDER_PAYLOAD
    # Checkpointed: the size check, the anti-join and the union all read the winners.
    winners = materialize(latest_changes(changes, key, payload))
    # A change batch usually touches few keys next to the table: broadcast them once size-checked.
    kept = base.join(broadcast_if_small(winners.select(key)), key, "left_anti").select(key, *payload)
    return kept.unionByName(winners.filter(F.col("op") != "D").select(key, *payload))
