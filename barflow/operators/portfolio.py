"""Strategy and portfolio catalogue queries.

The catalogue is four tables: strategies, portfolios, allocations (portfolio
to strategy links) and stored backtests. Dimension-sized sides are left to the
optimizer, which broadcasts them when their measured size allows; skewed users
and popular strategies are handled by aggregating before joining and by AQE's
skew-join splitting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Allowed values of the catalogue's enumerations.
RISK_LEVELS = ("low", "medium", "high")
ALGORITHM_TYPES = ("trend_following", "mean_reversion", "breakout", "momentum", "arbitrage")
TIMEFRAMES = ("1m", "5m", "15m", "1h", "1d", "1w")
# Display labels for risk levels.
RISK_LABELS = {"low": "Low Risk", "medium": "Medium Risk", "high": "High Risk"}


def normalized_risk() -> Column:
    return F.lower(F.trim(F.col("risk_level")))


def risk_label(level: Column) -> Column:
    pairs = []
    for k, v in RISK_LABELS.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), level)


def algorithm_label(col: Column) -> Column:
    """``trend_following`` -> ``Trend Following``."""
    return F.initcap(F.regexp_replace(col, "_", " "))


def filter_strategies(strategies: DataFrame, algorithm_type: str | None = None,
                      risk_level: str | None = None) -> DataFrame:
    """Active strategies matching the optional filters, with display labels.

    Risk levels are compared after trimming and lower-casing.
    """
    df = strategies.filter(F.col("is_active"))
    if algorithm_type is not None:
        df = df.filter(F.col("algorithm_type") == algorithm_type)
    if risk_level is not None:
        df = df.filter(normalized_risk() == risk_level.strip().lower())
    return df.select("strategy_id", "name", risk_label(normalized_risk()).alias("risk_label"),
                     algorithm_label(F.col("algorithm_type")).alias("algorithm_label"), "performance")


def top_strategies(strategies: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best active strategies by performance (ties to the lower id)."""
    best = (strategies.filter(F.col("is_active") & F.col("performance").isNotNull())
            .orderBy(F.col("performance").desc(), F.col("strategy_id").asc()).limit(k))
    # k rows at most
    return best.select(F.row_number().over(Window.orderBy(F.col("performance").desc(), F.col("strategy_id")))
                       .cast("int").alias("rank"), "strategy_id", "name", "performance")


def backtest_win_rate(backtests: DataFrame) -> DataFrame:
    """Winning trades as a percentage of all trades; 0 when there were none."""
    rate = F.when(F.col("total_trades") > 0,
                  F.col("winning_trades") / F.col("total_trades") * 100).otherwise(F.lit(0.0))
    return backtests.select("backtest_id", "strategy_id", rate.cast("double").alias("win_rate"))


def recent_backtests(backtests: DataFrame, strategies: DataFrame, k: int = 5) -> DataFrame:
    """Newest ``k`` backtests of each existing strategy, ``rank`` 1..k.

    The rank filter lets Spark keep only ``k`` rows per strategy in each task
    before the shuffle, so a heavily tested strategy never moves whole.
    """
    known = backtests.join(strategies.select("strategy_id"), "strategy_id", "left_semi")
    w = Window.partitionBy("strategy_id").orderBy(F.col("created_at").desc(), F.col("backtest_id").desc())
    return (known.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
            .select("strategy_id", "rank", "backtest_id", "created_at", "final_capital"))


def portfolio_summary(portfolios: DataFrame, allocations: DataFrame) -> DataFrame:
    """Per user: portfolios, total balance, mean return and active allocation rows.

    Allocations are counted per portfolio before joining, so the join carries
    one row per portfolio.
    """
    active = allocations.groupBy("portfolio_id").agg(F.count_if(F.col("is_active")).alias("_act"))
    df = portfolios.join(active, "portfolio_id", "left")
    return df.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("portfolios"),
        F.coalesce(F.sum("balance"), F.lit(0)).cast("decimal(25,2)").alias("total_balance"),
        F.avg("total_return").alias("mean_return"),
        F.coalesce(F.sum("_act"), F.lit(0)).cast("long").alias("active_allocations"),
    )


def portfolio_holdings(portfolios: DataFrame, allocations: DataFrame, strategies: DataFrame) -> DataFrame:
    """Each allocation with its portfolio's owner and its strategy's name; orphans drop out."""
    return (
        allocations.join(portfolios.select("portfolio_id", "user_id"), "portfolio_id")
        .join(strategies.select("strategy_id", F.col("name").alias("strategy_name")), "strategy_id")
        .select("allocation_id", "portfolio_id", "user_id", "strategy_id", "strategy_name", "allocation", "is_active")
    )


def user_portfolios(portfolios: DataFrame, k: int = 2) -> DataFrame:
    """Each user's ``k`` portfolios with the lowest ids, ``rank`` 1..k."""
    w = Window.partitionBy("user_id").orderBy("portfolio_id")
    return (portfolios.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
            .select("user_id", "rank", "portfolio_id", "name", "balance"))


def catalog_violations(strategies: DataFrame, portfolios: DataFrame, allocations: DataFrame,
                       backtests: DataFrame) -> DataFrame:
    """One row per broken rule: ``table_name, row_id, rule``.

    Duplicate allocation pairs, orphan references (anti joins), enumerations
    outside their domain and out-of-range values.
    """
    def rows(df: DataFrame, table: str, id_col: str, rule: str) -> DataFrame:
        return df.select(F.lit(table).alias("table_name"), F.col(id_col).alias("row_id"), F.lit(rule).alias("rule"))

    pair = Window.partitionBy("portfolio_id", "strategy_id")
    dup = allocations.withColumn("_n", F.count(F.lit(1)).over(pair)).filter(F.col("_n") > 1)
    sids = strategies.select("strategy_id")
    pids = portfolios.select("portfolio_id")
    parts = [
        rows(dup, "allocations", "allocation_id", "dup_pair"),
        rows(allocations.join(sids, "strategy_id", "left_anti"), "allocations", "allocation_id", "orphan_strategy"),
        rows(backtests.join(sids, "strategy_id", "left_anti"), "backtests", "backtest_id", "orphan_strategy"),
        rows(allocations.join(pids, "portfolio_id", "left_anti"), "allocations", "allocation_id", "orphan_portfolio"),
        rows(strategies.filter(~F.col("risk_level").isin(*RISK_LEVELS)), "strategies", "strategy_id", "bad_risk_level"),
        rows(strategies.filter(~F.col("algorithm_type").isin(*ALGORITHM_TYPES)), "strategies", "strategy_id",
             "bad_algorithm"),
        rows(strategies.filter(~F.col("timeframe").isin(*TIMEFRAMES)), "strategies", "strategy_id", "bad_timeframe"),
        rows(strategies.filter((F.col("success_rate") < 0) | (F.col("success_rate") > 100)), "strategies",
             "strategy_id", "rate_range"),
        rows(portfolios.filter((F.col("risk_score") < 1) | (F.col("risk_score") > 10)), "portfolios",
             "portfolio_id", "score_range"),
        rows(backtests.filter(F.col("winning_trades") > F.col("total_trades")), "backtests", "backtest_id",
             "wins_over_trades"),
        rows(backtests.filter(F.col("end_date") < F.col("start_date")), "backtests", "backtest_id", "dates_reversed"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def strategy_exposure(strategies: DataFrame, portfolios: DataFrame, allocations: DataFrame) -> DataFrame:
    """Portfolios, users and money that follow each strategy.

    Of repeated allocations of one strategy in one portfolio only the latest counts,
    and only if it is active.
    """
    latest = allocations.groupBy("portfolio_id", "strategy_id").agg(
        F.max_by(F.struct("allocation", "is_active"), F.struct("last_rebalance", "allocation_id")).alias("a"))
    money = F.coalesce(F.col("balance"), F.lit(0)) * F.col("a.allocation")
    held = latest.where("a.is_active").join(portfolios.select("portfolio_id", "user_id", "balance"), "portfolio_id") \
        .groupBy("strategy_id").agg(F.count("*").alias("portfolios"), F.count_distinct("user_id").alias("users"),
                                    F.sum(money).alias("amount"))
    percent = F.lit("0.01").cast("decimal(3,2)")
    return strategies.select("strategy_id", "name").join(held, "strategy_id", "left").select(
        "strategy_id", "name", F.coalesce("portfolios", F.lit(0)).cast("bigint").alias("portfolios"),
        F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
        F.coalesce(F.col("amount") * percent, F.lit(0)).cast("decimal(38,6)").alias("amount"))


def refreshed_strategies(strategies: DataFrame, backtests: DataFrame) -> DataFrame:
    """``strategies`` with ``performance`` and ``success_rate`` from their backtests, and ``backtests``, their number.

    A backtest counts if it ends after its start, had capital and no more wins than
    trades. ``performance`` is the mean return in percent, ``success_rate`` the share of
    winning trades. Strategies without such a backtest keep their stored values.
    """
    sound = backtests.where("end_date >= start_date and initial_capital > 0 and winning_trades between 0 and total_trades")
    capital = (F.col("final_capital").cast("double") / F.col("initial_capital").cast("double") - 1) * 100
    rate = F.coalesce(F.try_divide(F.sum("winning_trades") * 100.0, F.sum("total_trades")), F.lit(0.0))
    results = sound.groupBy("strategy_id").agg(F.count("*").alias("_n"), F.avg(capital).alias("_gain"), rate.alias("_rate"))
    has = F.col("_n").isNotNull()
    return strategies.join(results, "strategy_id", "left").withColumns({
        "performance": F.when(has, F.col("_gain")).otherwise(F.col("performance")),
        "success_rate": F.when(has, F.col("_rate")).otherwise(F.col("success_rate")),
        "backtests": F.coalesce("_n", F.lit(0)),
    }).select(*strategies.columns, "backtests")
