"""Pipeline that turns raw documents into packed training sequences.

Cheap filters run first to reduce the input to the similarity join. Secrets are masked after the
join, because masking could make distinct texts look similar, and before tokenization.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, when

from txnflow.llm.corpus import read_documents, read_labels, configure_for_text
from txnflow.llm.jaccard_join import drop_near_duplicates
from txnflow.llm.quality_classifier import (
    held_out,
    filter_by_score,
    train_quality_model,
)
from txnflow.llm.quality_rules import filter_by_rules
from txnflow.llm.secret_scan import MASK, mask_secrets
from txnflow.llm.tiered_packing import checked_pieces
from txnflow.session import build_session, new_scratch_path, write_table


def classify_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a quality model on the labelled documents in `data_dir` and filter `docs` by score."""
    labels = read_labels(spark, data_dir).where(~held_out())
    return filter_by_score(
        docs, train_quality_model(read_documents(spark, data_dir), labels)
    )


def apply_quality_rules(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that are too short, mostly repetitive, or rated low quality by the rules."""
    configure_for_text(spark)
    return filter_by_rules(docs)


def keep_one_per_class(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each cluster."""
    configure_for_text(spark)
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask secrets and recompute `n_chars` for the masked texts. No documents are dropped."""
    configure_for_text(spark)
    masked_df = mask_secrets(docs)
    if "n_chars" not in docs.columns:
        return masked_df
    masked_length = when(col("text").contains(MASK), length("text"))
    return masked_df.withColumn("n_chars", coalesce(masked_length, "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and pack documents into one row per piece, with token ids and sequence position."""
    return checked_pieces(docs)


STAGES = [
    ("quality_classifier", classify_quality),
    ("quality_rules", apply_quality_rules),
    ("jaccard_join", keep_one_per_class),
    ("secret_scan", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared directory."""
    docs = read_documents(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "corpus-pipeline")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, tokenize and pack a corpus."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new Parquet folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
