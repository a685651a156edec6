"""Dead-letter redrive: resend the records from failed requests."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from txnflow.functions.text import non_empty
from txnflow.operators.delivery import Endpoint, dry_run_endpoint, echoed_records
from txnflow.operators.letters import explode_dead_letters, parse_dead_letters
from txnflow.operators.outbox import Outbox
from txnflow.operators.versions import latest_per_key
from txnflow.session import materialize_with_count, new_scratch_path
from txnflow.sources.batch_tables import BatchTable
from txnflow.sources.tables import SCHEMAS, read_table

log = logging.getLogger(__name__)


class Redrive:
    """Resends dead-lettered records missing from the receiver, with state tables in `folder`.

    `finished` tracks processed dead letters, `unreadable` quarantines those whose body is not a
    single complete JSON array, and `outbox.receipts` has one row per request.
    """

    def __init__(self, spark: SparkSession, endpoint: Endpoint, folder: str):
        self.outbox = Outbox(
            spark, endpoint, folder, StructType().add("transactionid", "string")
        )
        self.finished = BatchTable(spark, f"{folder}/finished")
        self.unreadable = BatchTable(spark, f"{folder}/unreadable")
        self.finished.declare("letter_id bigint")
        self.unreadable.declare(SCHEMAS["dead_letters"])

    def run(self, dead_letters_df: DataFrame, store_df: DataFrame) -> int:
        """Send the latest failed version of each transaction not in `store_df`; return the count.

        If a request is rejected, this raises and the dead letters remain pending. The next run
        skips records that were already accepted.
        """
        dead_letters_df = dead_letters_df.select(
            "letter_id", "failed_at", "http_status", "body"
        )
        pending_df, pending_count = materialize_with_count(
            parse_dead_letters(
                dead_letters_df.join(self.finished.read(), "letter_id", "anti")
            )
        )
        if pending_count == 0:
            return 0

        records_df = explode_dead_letters(pending_df).where(non_empty("transactionid"))
        latest_df = latest_per_key(
            records_df, ["transactionid"], ["failed_at", "letter_id", "place"]
        )
        missing_df = latest_df.join(
            store_df.select("transactionid").distinct(), "transactionid", "anti"
        )
        sent_count = self.outbox.send(self.outbox.unsent(missing_df))

        run_id = self.outbox.runs
        self.unreadable.append(
            pending_df.where("records IS NULL").drop("records").distinct(), run_id
        )
        self.finished.append(pending_df.select("letter_id").distinct(), run_id)
        log.info("sent %d records again", sent_count)
        return sent_count


def redrive_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redrive twice to a dry-run endpoint and return the records sent. The rerun is a no-op."""
    redrive = Redrive(spark, dry_run_endpoint(), new_scratch_path(spark, "redrive"))
    dead_letters_df = read_table(spark, data_dir, "dead_letters")
    for _ in range(2):
        redrive.run(dead_letters_df, read_table(spark, data_dir, "received_txns"))
    return echoed_records(redrive.outbox.receipts.read()).drop("trace")
