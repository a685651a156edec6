"""End-to-end pipeline: ingest CSV exports and relay them to the receiver in one run."""

from __future__ import annotations

from typing import Any

from txnflow.operators.profiles import ProfileSource
from txnflow.plans.ingest import InvalidExportError, ingest_csv
from txnflow.streaming.relay import Relay


def ingest_and_relay(
    path: str, profiles: ProfileSource, relay: Relay, rejects_path: str, **options: Any
) -> InvalidExportError:
    """Ingest the files at `path` into the relay's topic, then deliver all pending messages.

    The health check runs first so that nothing is published if the receiver is unavailable.
    `options` are passed to `ingest_csv`.
    """
    relay.endpoint.check_health()
    counts = ingest_csv(path, relay.topic, profiles, rejects_path, **options)
    relay.drain()
    return counts
