"""Relay monitoring: throughput, batch durations, backlog and alerts."""

from __future__ import annotations

import json
import logging
import statistics
from collections import deque
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from txnflow.sources.files import Folder
from txnflow.streaming.relay import BatchCounts, Relay

log = logging.getLogger(__name__)

_PROGRESS_SCHEMA = (
    "run_no int, batch_id bigint, finished_at timestamp, received bigint, sent bigint, "
    "requests bigint, duration_ms bigint, messages_per_second double, slowest_request_ms int, "
    "backlog bigint, seconds_to_catch_up double, falling_behind boolean, receiver_slow boolean"
)


@dataclass(frozen=True)
class AlertRules:
    """Alert thresholds for the progress monitor.

    The relay is falling behind if its backlog grew for `rising_batches` consecutive batches or
    would take over `max_catch_up_seconds` to clear. The receiver is slow if a request's latency
    reaches `slow_request_ms`, or reaches both `noticeable_ms` and `slowdown_factor` times the
    median peak latency of recent batches.
    """

    max_catch_up_seconds: float = 300
    rising_batches: int = 3
    slow_request_ms: int = 5000
    slowdown_factor: float = 3
    noticeable_ms: int = 250
    remembered_batches: int = 20


class ProgressMonitor:
    """A relay `on_batch` callback that appends a row to `<folder>/progress` per micro-batch."""

    def __init__(self, relay: Relay, rules: AlertRules = AlertRules()):
        self._topic = relay.topic
        self._rules = rules
        self._folder = Folder(relay.topic.spark, relay.folder)
        self._folder.make("progress")
        self._backlogs = deque(maxlen=rules.rising_batches + 1)
        self._latencies = deque(maxlen=rules.remembered_batches)

    def __call__(self, counts: BatchCounts) -> None:
        rate = 1000 * counts.received / max(counts.duration_ms, 1)
        backlog = self._topic.backlog(counts.received, counts.last_serial)
        catch_up_seconds = backlog / rate if backlog is not None and rate else None
        alerts = {
            "falling_behind": self._falling_behind(backlog, catch_up_seconds),
            "receiver_slow": self._receiver_slow(counts.slowest_request_ms),
        }
        if alerts["falling_behind"]:
            log.warning("the relay is falling behind: %d messages are waiting", backlog)
        if alerts["receiver_slow"]:
            log.warning(
                "the receiver is slow: a request took %d ms", counts.slowest_request_ms
            )
        row = asdict(counts) | alerts
        row |= {
            "finished_at": datetime.now(UTC).isoformat(),
            "messages_per_second": rate,
            "backlog": backlog,
            "seconds_to_catch_up": catch_up_seconds,
        }
        path = f"progress/run-{counts.run_no}-batch-{counts.batch_id}.json"
        self._folder.write_text_once(path, json.dumps(row))

    def read(self) -> DataFrame:
        """Return the progress recorded so far. Safe to call while the relay is running."""
        return self._topic.spark.read.schema(_PROGRESS_SCHEMA).json(
            self._folder / "progress"
        )

    def _falling_behind(
        self, backlog: int | None, catch_up_seconds: float | None
    ) -> bool:
        if backlog is None:
            return False
        self._backlogs.append(backlog)
        recent = list(self._backlogs)
        is_increasing = len(recent) == self._backlogs.maxlen and recent == sorted(
            set(recent)
        )
        return (
            is_increasing or (catch_up_seconds or 0) > self._rules.max_catch_up_seconds
        )

    def _receiver_slow(self, latency_ms: int | None) -> bool:
        if latency_ms is None:
            return False
        median_ms = statistics.median(self._latencies or [latency_ms])
        self._latencies.append(latency_ms)
        rules = self._rules
        slowdown_threshold_ms = max(
            rules.noticeable_ms, rules.slowdown_factor * median_ms
        )
        return latency_ms >= min(rules.slow_request_ms, slowdown_threshold_ms)
