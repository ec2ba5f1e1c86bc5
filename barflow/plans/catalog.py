"""Strategy and portfolio catalogue jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.operators import portfolio
from barflow.session import new_run_path
from barflow.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def filter_strategies(spark: SparkSession, data_dir: str, algorithm_type: str | None = None,
                      risk_level: str | None = None) -> DataFrame:
    return portfolio.filter_strategies(_t(spark, data_dir, "strategies"), algorithm_type, risk_level)


def top_strategies(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return portfolio.top_strategies(_t(spark, data_dir, "strategies"), k)


def backtest_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.backtest_win_rate(_t(spark, data_dir, "backtests"))


def recent_backtests(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return portfolio.recent_backtests(_t(spark, data_dir, "backtests"), _t(spark, data_dir, "strategies"), k)


def portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.portfolio_summary(_t(spark, data_dir, "portfolios"), _t(spark, data_dir, "allocations"))


def portfolio_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.portfolio_holdings(_t(spark, data_dir, "portfolios"), _t(spark, data_dir, "allocations"),
                                        _t(spark, data_dir, "strategies"))


def user_portfolios(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    return portfolio.user_portfolios(_t(spark, data_dir, "portfolios"), k)


def catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule violations across the catalogue, with a quarantine copy of each
    violating row written per table."""
    tables = {n: _t(spark, data_dir, n) for n in ("strategies", "portfolios", "allocations", "backtests")}
    violations = portfolio.catalog_violations(tables["strategies"], tables["portfolios"],
                                              tables["allocations"], tables["backtests"])
    out = new_run_path(spark, "catalog_audit")
    violations.write.mode("overwrite").parquet(f"{out}/violations")
    found = spark.read.parquet(f"{out}/violations")
    ids = {"strategies": "strategy_id", "portfolios": "portfolio_id", "allocations": "allocation_id",
           "backtests": "backtest_id"}
    for name, df in tables.items():
        bad = found.filter(F.col("table_name") == name).groupBy("row_id").agg(
            F.collect_set("rule").alias("rules"))
        df.join(bad, df[ids[name]] == bad["row_id"]).drop("row_id") \
            .write.mode("overwrite").parquet(f"{out}/quarantine/{name}")
    return found


def strategy_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio.strategy_exposure(*(_t(spark, data_dir, t) for t in ("strategies", "portfolios", "allocations")))


def strategy_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Performance and success rate of every strategy, recomputed from its backtests.

    The strategy table is written with the new values and all its other columns."""
    out = new_run_path(spark, "strategy_refresh")
    portfolio.refreshed_strategies(read_table(spark, data_dir, "strategies"), read_table(spark, data_dir, "backtests")) \
        .write.parquet(f"{out}/refreshed")
    table = spark.read.parquet(f"{out}/refreshed")
    table.drop("backtests").write.parquet(f"{out}/strategies")
    return table.select("strategy_id", "backtests", "performance", "success_rate")
