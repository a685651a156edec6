"""Account segmentation."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, lit, log1p

from txnflow.functions.text import non_empty
from txnflow.operators.versions import current_transactions
from txnflow.session import materialize_with_count
from txnflow.sources.tables import read_table


def account_segments(
    spark: SparkSession, data_dir: str, segments: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster accounts with k-means on transaction count, mean absolute amount and channel mix."""
    store_df = read_table(spark, data_dir, "received_txns")
    accounts_df, account_count = materialize_with_count(
        current_transactions(store_df, "accountid", "transactionamount", "channel")
        .where(non_empty("accountid") & col("transactionamount").isNotNull())
        .groupBy("accountid")
        .agg(
            expr("count(*) AS transactions"),
            expr("avg(abs(transactionamount)) AS mean_amount"),
            expr("count_if(channel = 'Online') / count(*) AS online_share"),
            expr("count_if(channel = 'ATM') / count(*) AS atm_share"),
        )
    )
    if account_count == 0:
        return accounts_df.withColumn("segment_no", lit(0))

    features = array(
        log1p("transactions"), log1p("mean_amount"), "online_share", "atm_share"
    )
    features_df = accounts_df.withColumn("traits", array_to_vector(features))
    scaler = StandardScaler(inputCol="traits", outputCol="features", withMean=True).fit(
        features_df
    )
    scaled_df = scaler.transform(features_df)
    kmeans = KMeans(
        k=segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment_no"
    )
    return (
        kmeans.fit(scaled_df)
        .transform(scaled_df)
        .select(*accounts_df.columns, "segment_no")
    )
