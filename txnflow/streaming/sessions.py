"""Account sessionization, updated incrementally for the sessions each micro-batch affects.

`session_window` needs a watermark, which would drop late records, and processes a whole account in
one task. Instead, time is split into fixed slots as long as the idle timeout. A session cannot time
out between records in one slot or skip a slot, so a record can affect only the sessions in its own
slot and the two adjacent ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lag,
    lit,
    sequence,
    unix_micros,
)

from txnflow.functions.dates import MICROS_PER_SECOND
from txnflow.functions.text import non_empty
from txnflow.operators.codec import decode
from txnflow.operators.joins import prepare_lookup, prepare_lookup_with_stats
from txnflow.operators.versions import latest_per_key
from txnflow.record import select_fields
from txnflow.session import materialize
from txnflow.sources.batch_tables import BatchTable, MergedTable
from txnflow.streaming.jobs import StreamJob, to_batches
from txnflow.streaming.replay import replay

_SLOT_KEYS = ["accountid", "slot"]
_SESSION_KEYS = ["accountid", "session_start"]
_SESSIONS_SCHEMA = (
    "accountid string, session_start timestamp, session_last timestamp, messages bigint, "
    "transactions bigint, max_login_attempts int"
)


class SessionTable:
    """Account sessions in `<folder>/sessions`, built from partial aggregates in `<folder>/pieces`.

    Partial aggregates are grouped by account, slot and transaction ID. A session that was merged
    into another remains as a tombstone row with null `messages`.
    """

    def __init__(self, spark: SparkSession, folder: str, idle_minutes: int):
        self._idle_micros = idle_minutes * 60 * MICROS_PER_SECOND
        self._pieces = BatchTable(spark, f"{folder}/pieces")
        self._sessions = MergedTable(
            spark,
            f"{folder}/sessions",
            _SESSION_KEYS,
            lambda df: latest_per_key(df, _SESSION_KEYS, ["batch_id"]),
        )
        self._sessions.declare(_SESSIONS_SCHEMA)

    def current(self) -> DataFrame:
        return self._sessions.current().where("messages IS NOT NULL")

    def add(self, records: DataFrame, batch_id: int) -> None:
        """Store the batch's partial aggregates and recompute the affected sessions."""
        partial_aggs = records.groupBy(
            "accountid", self._slot("transactiondate"), "transactionid"
        ).agg(
            F.min("transactiondate").alias("first_at"),
            F.max("transactiondate").alias("last_at"),
            count("*").alias("messages"),
            F.max("loginattempts").alias("attempts"),
        )
        self._pieces.append(partial_aggs, batch_id)
        new_aggs = self._pieces.read([batch_id])
        self._sessions.append(
            self._mended(new_aggs) if batch_id else self._chained(new_aggs), batch_id
        )

    def _mended(self, new_aggs: DataFrame) -> DataFrame:
        def explode_slots(sessions: DataFrame) -> DataFrame:
            slot_range = sequence(
                self._slot("session_start"), self._slot("session_last")
            )
            return sessions.withColumn("slot", explode(slot_range))

        nearby_slots = new_aggs.selectExpr(
            "accountid", "explode(sequence(slot - 1, slot + 1)) AS slot"
        )
        nearby_sessions = explode_slots(self.current()).join(
            prepare_lookup(nearby_slots.distinct()), _SLOT_KEYS, "semi"
        )
        affected_sessions = materialize(
            nearby_sessions.select(*_SESSION_KEYS, "session_last").distinct()
        )

        slots = (
            explode_slots(affected_sessions)
            .select(_SLOT_KEYS)
            .union(new_aggs.select(_SLOT_KEYS))
            .distinct()
        )
        slot_lookup = prepare_lookup_with_stats(
            slots, first=F.min("slot"), last=F.max("slot")
        )
        # Batches are clustered in time, so filtering on literal bounds skips most of their files.
        in_range = col("slot").between(
            slot_lookup.totals["first"], slot_lookup.totals["last"]
        )
        partial_aggs = materialize(
            self._pieces.read()
            .where(in_range)
            .join(slot_lookup.table, _SLOT_KEYS, "semi")
        )
        return self._chained(partial_aggs).join(
            affected_sessions.select(_SESSION_KEYS), _SESSION_KEYS, "full"
        )

    def _chained(self, partial_aggs: DataFrame) -> DataFrame:
        # An account's window partition is bounded by its time range, regardless of record count.
        account_window = Window.partitionBy("accountid").orderBy("slot")
        gap_micros = unix_micros("first_at") - unix_micros(
            lag("last_at").over(account_window)
        )
        slot_sessions = (
            partial_aggs.groupBy(_SLOT_KEYS)
            .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
            .withColumn("opens", coalesce(gap_micros > self._idle_micros, lit(True)))
            .withColumn(
                "session_start",
                expr("max(if(opens, first_at, NULL))").over(account_window),
            )
            .select(*_SLOT_KEYS, "session_start")
        )
        return (
            partial_aggs.join(prepare_lookup(slot_sessions), _SLOT_KEYS)
            .groupBy(_SESSION_KEYS)
            .agg(
                F.max("last_at").alias("session_last"),
                F.sum("messages").alias("messages"),
                expr("count(DISTINCT nullif(transactionid, ''))").alias("transactions"),
                F.max("attempts").alias("max_login_attempts"),
            )
        )

    def _slot(self, timestamp_col: str) -> Column:
        micros = f"unix_micros({timestamp_col})"
        slot_length = self._idle_micros
        return expr(
            f"({micros} - pmod({micros}, {slot_length})) div {slot_length}"
        ).alias("slot")


def sessions_job(messages: DataFrame, folder: str, idle_minutes: int = 30) -> StreamJob:
    """Sessionize records by account, ending a session after more than `idle_minutes` of inactivity."""
    fields = select_fields(
        "transactiondate", "accountid", "transactionid", "loginattempts"
    )
    has_account_and_date = non_empty("accountid") & isnotnull("transactiondate")
    records = decode(messages, fields).where(has_account_and_date)
    table = SessionTable(messages.sparkSession, folder, idle_minutes)
    return to_batches(records.drop(*messages.columns), folder, table.add, table.current)


def stream_account_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained topic's sessions, including open ones, using a 30-minute idle timeout."""
    return replay(spark, data_dir, sessions_job)
