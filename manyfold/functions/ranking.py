"""Running sums and row positions within groups, without one task per group.

A window over ``partitionBy(group)`` puts a whole group into one task, and one
dataset may hold a third of all rows. Here every row also gets a *block*: a value
computed from its own order key that never decreases along the order. Each
(group, block) is summed on its own, the small table of block totals gets a prefix
sum, and the block offset is added back. Blocks come from the row's values alone, so
every recomputation after a lost executor yields the same blocks, and the result
equals the single-window answer for any data layout.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BLOCK = "_block"

# Blocks per doubling of a double value: each block spans a factor of 2**(1/1024).
_STEPS_PER_OCTAVE = 1024
_LOG_LIMIT = 1100 * _STEPS_PER_OCTAVE


def _as_cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def integer_block(c, width: int = 4096) -> Column:
    """Block of an integer order key: consecutive runs of ``width`` values."""
    c = F.col(c) if isinstance(c, str) else c
    return F.floor(c / F.lit(width)).cast("long")


def double_block(c) -> Column:
    """A block id that never decreases as the double value grows.

    Zero is block 0; positive values climb with their base-2 logarithm in steps of
    1/1024 of an octave, negative values mirror that below zero. Logarithms are
    semi-monotone in IEEE arithmetic, so the ordering holds exactly.
    """
    c = F.col(c) if isinstance(c, str) else c
    step = F.floor(F.log2(F.abs(c)) * _STEPS_PER_OCTAVE)
    step = F.least(F.greatest(step, F.lit(-_LOG_LIMIT)), F.lit(_LOG_LIMIT)) + (_LOG_LIMIT + 1)
    return (F.when(c > 0, step).when(c < 0, -step).otherwise(F.lit(0))).cast("long")


def unit_block(c, blocks: int = 4096) -> Column:
    """Block of a value in [0, 1): ``blocks`` equal slices."""
    c = F.col(c) if isinstance(c, str) else c
    return F.least(F.floor(c * blocks), F.lit(blocks - 1)).cast("long")


def exclusive_prefix_sums(df: DataFrame, keys: Sequence[str], order: Sequence,
                          values: Mapping[str, Column], block: Column,
                          prefix: str = "before_") -> DataFrame:
    """Add ``prefix + name`` = sum of ``values[name]`` over earlier rows of the same key.

    ``order`` must be a total order within a key group, and ``block`` must never
    decrease along it.
    """
    key_cols = _as_cols(keys)
    order_cols = _as_cols(order)
    staged = df.select("*", block.alias(_BLOCK),
                       *[v.alias("_v_" + name) for name, v in values.items()])
    w_in = (Window.partitionBy(*key_cols, F.col(_BLOCK)).orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1))
    inner = staged.select("*", *[
        F.coalesce(F.sum("_v_" + name).over(w_in), F.lit(0)).alias("_in_" + name)
        for name in values])
    totals = staged.groupBy(*keys, _BLOCK).agg(
        *[F.sum("_v_" + name).alias("_tot_" + name) for name in values])
    w_blk = (Window.partitionBy(*key_cols).orderBy(_BLOCK)
             .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*keys, _BLOCK, *[
        F.coalesce(F.sum("_tot_" + name).over(w_blk), F.lit(0)).alias("_off_" + name)
        for name in values])
    # Null-safe on every key, so a group whose key is null keeps its rows.
    renamed = offsets.select(*[F.col(k).alias("_k_" + k) for k in [*keys, _BLOCK]],
                             *["_off_" + name for name in values])
    cond = [inner[k].eqNullSafe(renamed["_k_" + k]) for k in [*keys, _BLOCK]]
    out = inner.join(renamed, cond).drop(*["_k_" + k for k in [*keys, _BLOCK]])
    for name in values:
        out = out.withColumn(prefix + name, F.col("_in_" + name) + F.col("_off_" + name))
    drop = [_BLOCK] + [p + name for name in values for p in ("_v_", "_in_", "_off_", "_tot_")]
    return out.drop(*drop)


def row_position(df: DataFrame, keys: Sequence[str], order: Sequence, block: Column,
                 name: str = "position") -> DataFrame:
    """Add the 0-based position of each row within its key group in ``order``."""
    out = exclusive_prefix_sums(df, keys, order, {"_one": F.lit(1).cast("long")},
                                block=block, prefix="_pos")
    return out.withColumnRenamed("_pos_one", name)
