"""Resumable HTTP delivery for batch jobs: a rerun posts only the undelivered records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline
from pyspark.sql.types import ArrayType, StructType

from txnflow.operators.delivery import (
    RECEIPT_SCHEMA,
    DeliveryError,
    Endpoint,
    post_records,
)
from txnflow.sources.batch_tables import BatchTable
from txnflow.sources.files import LARGE_ROW_OPTIONS


class Outbox:
    """Posts records and stores the `receipts` in `folder`. The `key` columns identify a record."""

    def __init__(
        self, spark: SparkSession, endpoint: Endpoint, folder: str, key: StructType
    ):
        self._endpoint = endpoint
        self._key = key.names
        self.receipts = BatchTable(spark, f"{folder}/receipts", LARGE_ROW_OPTIONS)
        self.receipts.declare(
            StructType.fromDDL(RECEIPT_SCHEMA).add("carried", ArrayType(key))
        )

    @property
    def runs(self) -> int:
        """The number of delivery runs recorded by `send`."""
        return max(self.receipts.batch_ids(), default=0)

    def unsent(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key does not appear in any accepted request."""
        delivered_keys = (
            self.receipts.read().where("accepted").select(inline("carried"))
        )
        return df.join(delivered_keys, self._key, "anti")

    def send(self, records: DataFrame) -> int:
        """Post the `json` column and return the record count. Raise if any record is rejected."""
        self._endpoint.check_health()
        run_id = self.runs + 1
        self.receipts.append(post_records(records, self._endpoint, self._key), run_id)
        counts = dict(
            self.receipts.read([run_id])
            .groupBy("accepted")
            .sum("record_count")
            .collect()
        )
        if False in counts:
            raise DeliveryError(f"the receiver did not accept {counts[False]} records")
        return counts.get(True, 0)
