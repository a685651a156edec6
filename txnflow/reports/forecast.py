"""Daily volume forecasts for relay capacity planning and detecting missing exports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    col,
    date_add,
    dayofweek,
    explode,
    greatest,
    lit,
    regr_intercept,
    regr_slope,
    to_date,
    try_divide,
    when,
)

from txnflow.operators.versions import current_transactions
from txnflow.sources.tables import read_table

CHANNELS = ["Online", "ATM", "Branch"]


def daily_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 4, 1),
    horizon_days: int = 14,
    history_days: int = 91,
) -> DataFrame:
    """Return forecast and actual daily transaction counts per channel, starting at `first_day`.

    The model is a linear trend with multiplicative day-of-week seasonality, fitted only on days
    before `first_day`.
    """
    transactions_df = current_transactions(
        read_table(spark, data_dir, "received_txns"), "channel", "transactiondate"
    )
    counts_df = transactions_df.groupBy(
        "channel", to_date("transactiondate").alias("txn_day")
    ).count()
    calendar_df = spark.range(-history_days, horizon_days, numPartitions=1).select(
        col("id").alias("day_no"),
        date_add(lit(first_day), col("id").cast("int")).alias("txn_day"),
        explode(lit(CHANNELS)).alias("channel"),
    )
    series_df = calendar_df.join(counts_df, ["channel", "txn_day"], "left").fillna(
        0, ["count"]
    )

    historical_count = when(col("day_no") < 0, col("count"))
    channel_window = Window.partitionBy("channel")
    weekday_window = Window.partitionBy("channel", dayofweek("txn_day"))
    seasonal_factor = try_divide(
        avg(historical_count).over(weekday_window),
        avg(historical_count).over(channel_window),
    )
    deseasonalized = try_divide(historical_count, "factor")
    intercept = regr_intercept(deseasonalized, "day_no").over(channel_window)
    trend = intercept + regr_slope(deseasonalized, "day_no").over(channel_window) * col(
        "day_no"
    )
    return (
        series_df.withColumn("factor", seasonal_factor)
        .withColumn("forecast", greatest(trend * col("factor"), lit(0.0)))
        .where("day_no >= 0")
        .selectExpr("channel", "txn_day", "forecast", "count AS actual")
    )
