"""Telling apart, without a shuffle, the rows of a large table that may have one of many ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the filter: at most 4096 rows of 4 KiB, whatever the number of ids.
FILTER_BITS, ROW_BITS = 1 << 27, 1 << 15


def mark_possible(df: DataFrame, key: str, ids: DataFrame, mark: str) -> DataFrame:
    """``df`` with a boolean ``mark`` that is false only where ``key`` is none of ``ids``.

    ``ids`` has one column. Each id sets one bit of a bitmap of fixed size, which is
    broadcast. A join of the marked rows with ``ids`` then gives the exact answer and
    only has to move those; with very many ids more rows are marked, none too few.
    """
    def slot(c: Column) -> Column:
        return F.pmod(F.xxhash64(c.cast("bigint")), F.lit(FILTER_BITS))

    of_id = slot(F.col(ids.columns[0]))
    bitmaps = ids.select(F.floor(of_id / ROW_BITS).alias("__row"), (of_id % ROW_BITS).alias("__bit")) \
        .repartition("__row").groupBy("__row").agg(F.bitmap_construct_agg("__bit").alias("__bits"))
    bit = slot(F.col(key)) % ROW_BITS
    byte = F.conv(F.hex(F.substring("__bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return df.withColumn("__row", F.floor(slot(F.col(key)) / ROW_BITS)).join(F.broadcast(bitmaps), "__row", "left") \
        .select(*[F.col(f"`{c}`") for c in df.columns],
                F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False)).alias(mark))
