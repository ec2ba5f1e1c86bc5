"""Bar ordinals and session-blocked windows.

Bars are processed in blocks of one ``(symbol, session)``: a trading session
holds a bounded number of bars, so a window partitioned that way never puts a
whole history into one task, whatever the skew between symbols.

* :func:`number_bars` gives every bar its ordinal within the session and within
  the symbol's whole history. The history ordinal is built from per-session
  counts (a small table, one row per symbol-session) plus a running offset, so
  no task ever sorts a symbol's full history.
* :func:`with_halo` copies the last ``before`` bars of earlier sessions and the
  first ``after`` bars of later sessions into each block, so a window frame
  that spans sessions (lags, rolling means, pivots) is computed exactly within
  ``(symbol, session)`` partitions. Only rows near a session edge are copied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

KEYS = ("symbol",)


def session_window(keys=KEYS) -> Window:
    return Window.partitionBy(*keys, "session").orderBy("ts")


def number_sessions(bars: DataFrame, keys=KEYS) -> DataFrame:
    """Add ``session_seq`` (zero-based within the session) and ``session_rows``."""
    w = session_window(keys)
    return (
        bars.withColumn("session_seq", F.row_number().over(w) - 1)
        .withColumn("session_rows", F.count(F.lit(1)).over(Window.partitionBy(*keys, "session")))
    )


def session_blocks(numbered: DataFrame, keys=KEYS) -> DataFrame:
    """One row per (key, session): rows, start ordinal and block index in the history."""
    sizes = numbered.groupBy(*keys, "session").agg(F.count(F.lit(1)).alias("session_rows"))
    w = Window.partitionBy(*keys).orderBy("session")
    return (
        sizes.withColumn("block_start", F.sum("session_rows").over(w) - F.col("session_rows"))
        .withColumn("block_idx", F.row_number().over(w) - 1)
    )


def number_bars(bars: DataFrame, keys=KEYS) -> DataFrame:
    """Add ``seq`` (zero-based over the key's whole history), ``session_seq``,
    ``session_rows``, ``block_start`` and ``block_idx``."""
    ses = bars.withColumn("session_seq", F.row_number().over(session_window(keys)) - 1)
    blocks = session_blocks(ses, keys)
    return (
        ses.join(blocks, [*keys, "session"])
        .withColumn("seq", F.col("block_start") + F.col("session_seq"))
    )


def with_halo(numbered: DataFrame, before: int, after: int = 0, keys=KEYS) -> DataFrame:
    """Each (key, session) block plus neighbouring bars from other sessions.

    Output has every input column plus ``blk`` (the session the row is placed
    in) and ``core`` (true for the block's own rows). A window partitioned by
    ``(key, blk)`` and ordered by ``seq`` then sees, for each core row, at least
    ``before`` earlier and ``after`` later bars of the same key, exactly as a
    window over the whole history would. Keep only ``core`` rows afterwards.

    Routing is one pass: a per-session table (one row per key and session)
    lists the later sessions that need this session's last rows and the
    earlier ones that need its first rows; every bar is joined to its own
    session's entry and exploded into itself plus the copies it owes. Only
    bars within ``before``/``after`` of a session edge produce copies.
    """
    blocks = numbered.groupBy(*keys, "session").agg(
        F.first("block_start").alias("b_start"), F.first("session_rows").alias("b_rows"))
    order = Window.partitionBy(*keys).orderBy("b_start")
    info = F.struct(F.col("session").alias("s"), F.col("b_start").alias("start"), F.col("b_rows").alias("rows"))
    empty = F.array().cast("array<struct<s:date,start:bigint,rows:bigint>>")
    end = F.col("b_start") + F.col("b_rows")
    later = F.filter(F.collect_list(info).over(order.rowsBetween(1, before)),
                     lambda d: d["start"] - before < end) if before > 0 else empty
    earlier = F.filter(F.collect_list(info).over(order.rowsBetween(-after, -1)),
                       lambda d: d["start"] + d["rows"] + after > F.col("b_start")) if after > 0 else empty
    routes = blocks.select(*keys, "session", later.alias("_later"), earlier.alias("_earlier"))
    seq = F.col("seq")
    own = F.array(F.struct(F.col("session").alias("blk"), F.lit(True).alias("core")))
    to_later = F.transform(F.filter("_later", lambda d: (seq >= d["start"] - before) & (seq < d["start"])),
                           lambda d: F.struct(d["s"].alias("blk"), F.lit(False).alias("core")))
    to_earlier = F.transform(
        F.filter("_earlier", lambda d: (seq >= d["start"] + d["rows"]) & (seq < d["start"] + d["rows"] + after)),
        lambda d: F.struct(d["s"].alias("blk"), F.lit(False).alias("core")))
    placed = numbered.join(routes, [*keys, "session"]).withColumn(
        "_to", F.explode(F.concat(own, to_later, to_earlier)))
    return placed.withColumn("blk", F.col("_to.blk")).withColumn("core", F.col("_to.core")) \
        .drop("_to", "_later", "_earlier")


def block_window(keys=KEYS) -> Window:
    """Window over a halo block, ordered along the key's whole history."""
    return Window.partitionBy(*keys, "blk").orderBy("seq")


def across_sessions(numbered: DataFrame, before: int, after: int, compute, keys=KEYS) -> DataFrame:
    """Run ``compute(df, window)`` over halo blocks and keep the blocks' own rows.

    ``compute`` receives the halo frame and :func:`block_window` and must only
    use frames reaching at most ``before`` rows back and ``after`` rows ahead.
    """
    halo = with_halo(numbered, before, after, keys)
    out = compute(halo, block_window(keys))
    return out.filter(F.col("core")).drop("blk", "core")
