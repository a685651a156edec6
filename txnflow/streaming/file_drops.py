"""Streaming ingestion that enriches incoming rows with pooled profiles."""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from txnflow.operators.profiles import PROFILE_COLUMNS, ProfilePool, ProfileSource
from txnflow.operators.validation import enrich_and_validate, normalize_columns
from txnflow.plans.ingest import get_required_columns, publish
from txnflow.session import new_scratch_path
from txnflow.sources import csv_files
from txnflow.sources.batch_tables import BatchTable
from txnflow.sources.files import Folder
from txnflow.sources.tables import read_table, stream_table
from txnflow.sources.topics import Topic
from txnflow.streaming.jobs import StreamJob, to_batches, append_to_table


def file_drop_job(
    path: str,
    topic: Topic,
    profiles: ProfileSource,
    folder: str,
    files_per_batch: int | None = None,
) -> StreamJob:
    """Watch `path` for new CSV files and publish each file's valid rows once.

    Files with a missing header are recorded in `<folder>/unusable_files` so they do not block
    other files. Rejected rows go to `<folder>/rejects`. Files must be delivered atomically,
    for example by a rename.
    """
    spark, columns, profiles = (
        topic.spark,
        get_required_columns(profiles),
        profiles.for_stream(),
    )
    unusable_files = BatchTable(spark, f"{folder}/unusable_files")
    rejects = BatchTable(spark, f"{folder}/rejects")
    # Distinguishes this job's batches from those of other jobs appending to the topic.
    job_id = Folder(spark, folder).settle("job_id.json", uuid.uuid4().hex)

    def ingest_batch(lines: DataFrame, batch_id: int) -> None:
        files = csv_files.scan(lines)
        unusable_files.append(
            files.check(list(columns)).where("status <> 'ok'"), batch_id
        )
        publish(
            enrich_and_validate(profiles.stage(files.select(columns)), profiles),
            topic,
            set_aside=lambda rejected_rows: rejects.append(rejected_rows, batch_id),
            token=f"{job_id}-{batch_id}",
        )

    lines = csv_files.watch_folder(spark, path, files_per_batch)
    job = to_batches(lines, folder, ingest_batch, topic.read)
    return replace(job, read_defaults=csv_files.READ_DEFAULTS)


def enrich_stream_by_account(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Stream the export rows and enrich all rows of an account with the same pooled profile."""
    pool = ProfilePool(
        read_table(spark, data_dir, "profile_responses"), "accountid", seed
    )
    pool = pool.for_stream(
        normalize_columns(read_table(spark, data_dir, "export_rows"))
    )
    rows = normalize_columns(stream_table(spark, data_dir, "export_rows"))
    enriched = pool.attach(rows).select("row_id", "accountid", *PROFILE_COLUMNS)
    return append_to_table(enriched, new_scratch_path(spark, "enriched")).drain()
