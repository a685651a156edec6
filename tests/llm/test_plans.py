"""Tests for execution behavior that results alone don't show: physical plans and task retries."""

import re
import subprocess
import sys
from collections import Counter

import pyarrow as pa
import pytest
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import arrow_udf

from tests.llm.texts import documents, edge_case_rows, make_prose
from txnflow.llm.bpe import WORD_TOKENIZER, Encoder, Tokenizer, bpe_round_trip
from txnflow.llm.jaccard_join import similarity_classes
from txnflow.llm.license_scan import license_scan
from txnflow.llm.quality_rules import quality_rules
from txnflow.llm.secret_scan import secret_scan
from txnflow.llm.sharding import balanced_sharding, shard_documents
from txnflow.llm.tiered_packing import checked_pieces, tiered_packing
from txnflow.llm.token_matrices import token_matrices


@pytest.fixture
def plans_of(spark, small_dir, monkeypatch, capsys):
    """Return a function that captures the physical plans of a job's Parquet writes and result."""
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain()
        original_write(writer, path)

    def capture_plans(job):
        job(spark, small_dir).explain()
        return capsys.readouterr().out

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return capture_plans


@pytest.mark.parametrize("job", [quality_rules, secret_scan, license_scan])
def test_rules_and_scans_avoid_python_udfs_and_shuffles(plans_of, job):
    assert not re.search("Exchange|Python|Arrow|Pandas", plans_of(job))


def test_sharding_avoids_python_udfs_and_scans_text_once(plans_of):
    plans = plans_of(balanced_sharding)
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plans)
    assert plans.count("text:string") == 1


@pytest.mark.parametrize("job", [bpe_round_trip, tiered_packing, token_matrices])
def test_tokenizes_once_without_shuffle(plans_of, job):
    assert len(re.findall("Exchange|ArrowEvalPython|MapInArrow", plans_of(job))) == 1


@pytest.mark.parametrize(
    "operator", [similarity_classes, shard_documents, checked_pieces]
)
def test_task_retries_produce_same_result(spark, setting, operator):
    @arrow_udf("string")
    def fail_first_attempt(texts: pa.Array) -> pa.Array:
        if TaskContext.get().attemptNumber() == 0 and texts.null_count:
            raise OSError("lost")
        return texts

    docs = documents(
        spark,
        [(100 + n, make_prose(n % 40)) for n in range(60)] + edge_case_rows()[:10],
    )
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    retried_df = operator(docs.withColumn("text", fail_first_attempt("text")))
    assert Counter(retried_df.collect()) == Counter(operator(docs).collect())


def test_pickled_encoder_works_without_txnflow_installed(spark, tmp_path):
    payload = cloudpickle.dumps(
        (Encoder(Tokenizer.load(WORD_TOKENIZER)), pa.array(["A"]))
    )
    script = (
        "import pickle, sys; sys.modules['txnflow'] = None;"
        "encoder, texts = pickle.load(sys.stdin.buffer); print(*encoder.encode(texts).values)"
    )
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], input=payload, cwd=tmp_path
    )
    assert stdout.split() == [b"320"]
