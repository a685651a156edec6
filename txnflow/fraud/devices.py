"""Graph analysis of accounts linked by shared devices in online transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, lit

from txnflow.functions.text import non_empty
from txnflow.operators.graphs import (
    LinkTable,
    connected_components,
    find_nearest_sources,
)
from txnflow.operators.joins import prepare_lookup
from txnflow.operators.versions import current_transactions, verdicts
from txnflow.session import materialize, pin_partitioning
from txnflow.sources.tables import read_table


def device_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account to a ring: its connected component in the shared-device graph.

    The ring ID is the minimum account ID in the component.
    """
    links = materialize(_build_device_links(_read_transactions(spark, data_dir)))
    # Linking a device's accounts to its owner (minimum ID) gives the same components as all pairs.
    owners = prepare_lookup(
        links.groupBy("deviceid").agg(F.min("accountid").alias("owner"))
    )
    edges = links.join(owners, "deviceid").where("accountid <> owner")
    components = connected_components(edges.selectExpr("accountid AS a", "owner AS b"))

    # Attribute each device to its owner so that it is counted only once.
    members = materialize(
        links.selectExpr("accountid AS node", "0 AS owned")
        .unionByName(owners.selectExpr("owner AS node", "1 AS owned"))
        .groupBy("node")
        .agg(F.sum("owned").alias("owned"))
        .join(components, "node", "left")
        .selectExpr(
            "node AS accountid", "coalesce(component, node) AS component", "owned"
        )
    )
    rings = members.groupBy("component").agg(
        F.min("accountid").alias("ring_id"),
        count("*").alias("ring_accounts"),
        F.sum("owned").alias("ring_devices"),
    )
    return members.join(prepare_lookup(rings), "component").drop("component", "owned")


def hops_to_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's nearest confirmed-fraud account and the distance in device hops."""
    transactions = materialize(_read_transactions(spark, data_dir))
    fraud_accounts = _get_fraud_accounts(
        transactions, read_table(spark, data_dir, "fraud_reviews")
    )
    nearest = find_nearest_sources(
        _build_device_links(transactions).toDF("node", "hub"),
        fraud_accounts.toDF("node"),
    )
    return nearest.toDF("accountid", "hops", "nearest_source")


def fraud_risk_spread(
    spark: SparkSession, data_dir: str, steps: int = 10, own_weight: float = 0.15
) -> DataFrame:
    """Propagate a risk score in [0, 1] from confirmed-fraud accounts through shared devices.

    In each iteration, a device's risk is the mean risk of its accounts. An account's risk is then
    the weighted average of its own fraud label (`own_weight`) and the mean risk of its devices.
    """
    transactions = materialize(_read_transactions(spark, data_dir))
    fraud_accounts = _get_fraud_accounts(
        transactions, read_table(spark, data_dir, "fraud_reviews")
    )
    links = LinkTable(
        _build_device_links(transactions)
        .join(
            prepare_lookup(fraud_accounts.withColumn("own", lit(1.0))),
            "accountid",
            "left",
        )
        .fillna(0.0, ["own"])
        .toDF("node", "hub", "own")
    )
    seed_risk = F.max("own")
    accounts = links.table.groupBy("node").agg(
        seed_risk.alias("own"), seed_risk.alias("risk")
    )
    for _ in range(steps):
        link_risks = links.at("node", accounts.drop("own"))
        devices = link_risks.groupBy("hub").agg(avg("risk").alias("risk"))
        risk = own_weight * seed_risk + (1 - own_weight) * avg("risk")
        updated_accounts = (
            links.at("hub", devices)
            .groupBy("node")
            .agg(seed_risk.alias("own"), risk.alias("risk"))
        )
        accounts = pin_partitioning(materialize(updated_accounts))
    return accounts.selectExpr("node AS accountid", "own = 1 AS is_source", "risk")


def _read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    store = read_table(spark, data_dir, "received_txns")
    transactions = current_transactions(store, "accountid", "deviceid", "channel")
    return transactions.where(non_empty("accountid"))


def _build_device_links(transactions: DataFrame) -> DataFrame:
    """Return distinct account-device pairs, online only as ATM and branch terminals are public."""
    online = transactions.where("channel = 'Online' AND deviceid <> ''")
    return online.select("accountid", "deviceid").distinct()


def _get_fraud_accounts(transactions: DataFrame, reviews: DataFrame) -> DataFrame:
    confirmed_fraud = transactions.join(
        verdicts(reviews).where("is_fraud"), "transactionid"
    )
    return confirmed_fraud.select("accountid").distinct()
