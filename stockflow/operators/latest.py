"""Keeping one row per key: the newest, or the first under a tie-breaking order.

Two forms, both safe when one key holds a large share of the rows:

* ``latest_by_max`` groups by the key and takes ``max`` of a struct whose
  fields are the ordering columns followed by the payload.  Struct comparison
  is field by field with NULL lowest, so this is "greatest first field, then
  greatest second field, ...".  The aggregate runs partially before the
  shuffle, so a hot key reaches the shuffle as one row per map task, and
  extra per-key aggregates (such as a row count) come in the same pass.
* ``first_per_key`` is ``row_number() = 1`` over a window and allows mixed
  ascending / descending orderings.  Spark plans it with a group limit on
  both sides of the shuffle, again pre-reducing hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_WINNER = "__winner"
_ROW_NUMBER = "__row_number"


def latest_by_max(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  payload: Sequence[str] = (), extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """One row per key: the row greatest in ``order`` (NULLs lowest), with ``payload``.

    Returns ``keys``, ``order`` columns, ``payload`` columns and ``extra_aggs``.
    """
    fields = list(dict.fromkeys([*order, *payload]))
    winner = F.max(F.struct(*[F.col(c) for c in fields])).alias(_WINNER)
    grouped = df.groupBy(*keys).agg(winner, *extra_aggs)
    extra_names = [c for c in grouped.columns if c not in (*keys, _WINNER)]
    return grouped.select(*keys, *[F.col(f"{_WINNER}.{c}").alias(c) for c in fields],
                          *extra_names)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first row under ``order`` (ties beyond it are arbitrary)."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(_ROW_NUMBER, F.row_number().over(window))
              .where(F.col(_ROW_NUMBER) == 1)
              .drop(_ROW_NUMBER))


def top_n_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                  rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows per key under ``order``, numbered 1..n in ``rank_col``."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(window))
              .where(F.col(rank_col) <= n))
