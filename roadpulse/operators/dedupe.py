"""Keep-one-row-per-key operators built on aggregates.

Picking the first or last row of a key with ``max_by`` over a struct of the
whole row is a declarative aggregate: Spark combines it map-side before the
shuffle, so a key that holds a large share of the rows (a burst of redelivered
copies, a hot camera) is reduced in every task instead of landing whole in one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_extreme(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], *, latest: bool) -> DataFrame:
    """One row per key: the row with the greatest (``latest``) or smallest ``order``.

    NULL keys group together. Ties on ``order`` are broken by the remaining
    columns so that the choice is deterministic.
    """
    cols = df.columns
    rest = [F.col(c) for c in cols if c not in keys]
    ordering = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order], *rest)
    pick = F.max_by if latest else F.min_by
    row = F.struct(*[F.col(c) for c in cols])
    return df.groupBy(*keys).agg(pick(row, ordering).alias("_row")).select("_row.*")


def dedupe_latest(df: DataFrame, keys: Sequence[str], order: str = "detection_id") -> DataFrame:
    """Remove rows that another row shares every key with and beats on ``order``.

    Rows with a NULL in any key are always kept, as they cannot be matched.
    Running it twice gives the same rows.
    """
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    keyed = df.filter(~any_null)
    kept = keep_extreme(keyed, keys, [order], latest=True)
    return kept.unionByName(df.filter(any_null))


def drop_copies(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` for tables where rows equal in ``key`` are copies."""
    rest = [c for c in df.columns if c != key]
    return df.groupBy(key).agg(*[F.any_value(c).alias(c) for c in rest]).select(*df.columns)
