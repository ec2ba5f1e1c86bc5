"""Minute bars, model scores and alerts from the captured quote stream."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from barflow.session import is_directory
from barflow.streaming.quotes import utc_instant

# Exchange-local clock of the feed (UTC+05:30).
EXCHANGE_OFFSET = "+05:30"
LATE_AFTER_S = 600
BAR_SCHEMA = ("exchange string, token long, minute timestamp_ntz, open double, high double, low double, "
              "close double, ticks long, day_volume long")


def local_wall(instant: Column, spark: SparkSession) -> Column:
    """An instant as exchange-local wall time (``timestamp_ntz``)."""
    tz = spark.conf.get("spark.sql.session.timeZone")
    return F.convert_timezone(F.lit(tz), F.lit(EXCHANGE_OFFSET), instant.cast("timestamp_ntz"))


def timely(quotes: DataFrame, spark: SparkSession, late_after_s: int = LATE_AFTER_S) -> DataFrame:
    """Quotes with a price and feed time that landed within ``late_after_s`` of it."""
    lag = F.unix_micros(utc_instant(F.col("received_at"), spark)) - F.unix_micros(F.col("feed_time"))
    return quotes.filter(F.col("last_price").isNotNull() & F.col("feed_time").isNotNull()
                         & (lag <= F.lit(late_after_s * 1_000_000)))


def minute_bars(quotes: DataFrame, spark: SparkSession, watermark: str | None = None) -> DataFrame:
    """One-minute bars per (exchange, token) from last-traded prices.

    Open and close follow feed time with ``msg_id`` breaking ties; volume is
    the largest cumulative day volume seen in the minute. Works on batch and
    streaming frames; give ``watermark`` for a stream so finished minutes are
    emitted and their state dropped.
    """
    q = timely(quotes, spark)
    if watermark:
        q = q.withWatermark("feed_time", watermark)
    order = F.struct(F.col("feed_time"), F.col("msg_id"))
    agg = q.groupBy("exchange", "token", F.window("feed_time", "1 minute").alias("w")).agg(
        F.min_by("last_price", order).alias("open"),
        F.max("last_price").alias("high"),
        F.min("last_price").alias("low"),
        F.max_by("last_price", order).alias("close"),
        F.count(F.lit(1)).alias("ticks"),
        F.max("day_volume").alias("day_volume"),
    )
    return agg.select("exchange", "token", local_wall(F.col("w.start"), spark).alias("minute"),
                      "open", "high", "low", "close", "ticks", "day_volume")


def open_minutes(quotes: DataFrame, finished: DataFrame, spark: SparkSession) -> DataFrame:
    """Bars of the minutes that the watermark has not passed yet, as they stand now.

    The watermark finishes minutes in order for all tokens, so whatever is later than
    the last finished minute is open; only those quotes are read."""
    last = finished.agg(F.max("minute")).first()[0]
    if last is not None:
        tz = spark.conf.get("spark.sql.session.timeZone")
        after = F.convert_timezone(F.lit(EXCHANGE_OFFSET), F.lit(tz), F.lit(last).cast("timestamp_ntz"))
        quotes = quotes.filter(F.col("feed_time") >= after.cast("timestamp") + F.expr("INTERVAL 1 MINUTE"))
    return minute_bars(quotes, spark)


#: The latest bars of a token's current session; those of the one before go when it starts.
SCORE_STATE = "session string, minutes array<long>, bodies array<double>"
FEATURE_SCHEMA = "token long, minute timestamp_ntz, anchor double, features array<double>"


class SessionWindow:
    """The last ``n`` candle bodies of one session by minute.

    A minute that comes again replaces its entry and gives no second window, and bars of
    an earlier session are left out, so replayed input changes nothing."""

    def __init__(self, n: int, min_anchor: float = 1.0, session: str = "", minutes=(), bodies=()):
        self.n, self.min_anchor, self.session = n, min_anchor, session
        self.bodies = dict(zip(minutes, bodies))

    def add(self, minute: pd.Timestamp, body: float) -> tuple[float, list[float]] | None:
        """The anchor and the scaled window that end with this bar, if there are both."""
        day, at = str(minute.date()), minute.value
        if day < self.session:
            return None
        if day > self.session:
            self.session, self.bodies = day, {}
        latest = max(self.bodies, default=at - 1)
        if at <= latest:
            if at in self.bodies:
                self.bodies[at] = body
            return None
        self.bodies[at] = body
        if len(self.bodies) > self.n:
            del self.bodies[min(self.bodies)]
        window = list(self.bodies.values())
        anchor = next((v for v in window[-1:-4:-1] if v > self.min_anchor), None)
        return (anchor, [v / anchor for v in window]) if anchor is not None and len(window) == self.n else None


def _windows(token: int, bars: pd.DataFrame, held: SessionWindow) -> pd.DataFrame:
    rows = [(token, minute, *found) for minute, o, c in bars.sort_values("minute")[["minute", "open", "close"]].itertuples(index=False)
            if (found := held.add(minute, float(c - o)))]
    out = pd.DataFrame(rows, columns=["token", "minute", "anchor", "features"])
    return out.astype({"token": "int64", "minute": "datetime64[us]", "anchor": "float64"})


def window_features(bars: DataFrame, n: int = 90) -> DataFrame:
    """Per token, the window of its last ``n`` bodies of the session at each finished
    bar of a stream, scaled by a recent anchor body. No anchor, no row."""
    def fn(key, frames, state):
        held = SessionWindow(n, 1.0, *state.get) if state.exists else SessionWindow(n)
        yield _windows(key[0], pd.concat(list(frames), ignore_index=True), held)
        state.update((held.session, list(held.bodies), list(held.bodies.values())))

    return bars.select("token", "minute", "open", "close").groupBy("token").applyInPandasWithState(
        fn, FEATURE_SCHEMA, SCORE_STATE, "append", GroupStateTimeout.NoTimeout)


def open_window_features(finished: DataFrame, still_open: DataFrame, n: int = 90) -> DataFrame:
    """The windows that end in minutes not finished yet, from stored bars; a task holds one session of a token."""
    day = F.to_date("minute").alias("day")
    bars = finished.select("token", "minute", "open", "close", day, F.lit(False).alias("is_open")).join(
        still_open.select("token", day).distinct(), ["token", "day"], "left_semi")
    rows = bars.unionByName(still_open.select("token", "minute", "open", "close", day, F.lit(True).alias("is_open")))

    def fn(key, session):
        found = _windows(key[0], session, SessionWindow(n))
        return found[found["minute"].isin(session.loc[session["is_open"], "minute"])]

    return rows.groupBy("token", "day").applyInPandas(fn, FEATURE_SCHEMA)


def alerts(scores: DataFrame, bull_limit: float = 0.54, bear_limit: float = 0.55) -> DataFrame:
    """Alert rows for scores above their limits; a bar may raise both kinds."""
    kinds = F.array(
        F.struct(F.lit("bull").alias("kind"), F.col("p_bull").alias("probability"),
                 (F.col("p_bull") > bull_limit).alias("on")),
        F.struct(F.lit("bear").alias("kind"), F.col("p_bear").alias("probability"),
                 (F.col("p_bear") > bear_limit).alias("on")),
    )
    out = scores.select("token", "minute", F.explode(kinds).alias("k")).filter(F.col("k.on"))
    msg = F.format_string("%s alert for token %d at %s", F.col("k.kind"), F.col("token"),
                          F.date_format("minute", "yyyy-MM-dd HH:mm"))
    return out.select("token", "minute", "k.kind", "k.probability", msg.alias("message"))


def score_batch(spark: SparkSession, models: dict, root: str):
    """``foreachBatch`` body: score new windows, write scores and new alerts.

    Each epoch overwrites its own folder, and alerts already in the outbox
    from earlier epochs are not written again, so replays add no copies.
    """
    from barflow.operators.models import score_moves

    def run(batch: DataFrame, epoch: int) -> None:
        scored = score_moves(models, batch).select("token", "minute", "p_bull", "p_bear").cache()
        scored.write.mode("overwrite").parquet(f"{root}/scores/epoch={epoch}")
        new = alerts(scored)
        outbox = f"{root}/outbox"
        if is_directory(outbox, spark):
            keys = new.select("token", "minute", "kind", F.lit(0).cast("long").alias("epoch")).schema
            sent = spark.read.schema(keys).parquet(outbox).filter(F.col("epoch") < epoch).drop("epoch")
            new = new.join(sent, ["token", "minute", "kind"], "left_anti")
        new.write.mode("overwrite").parquet(f"{outbox}/epoch={epoch}")
        scored.unpersist()
    return run
