"""Read a directory of CSV files, using each file's own header.

`spark.read.csv` is unsuitable here: it applies the first file's header to all files, reads both
empty and missing fields as null, and reads each file in a single task in multiline mode. Instead,
files are read as text lines, which are splittable. A first pass produces one summary row per split
to resolve record boundaries, and a second pass rereads the files to parse the records. No data is
copied, and only multiline records are shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    reverse,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from txnflow.operators.joins import prepare_lookup, prepare_lookup_with_stats
from txnflow.session import configure, defaults_for_now, pin_partitioning
from txnflow.sources.csv_lines import (
    parse_fields,
    summarize_splits,
    with_line_positions,
)
from txnflow.sources.files import list_input_files

FILE_ORDER = ["file", "record_no"]
# Spark adds a 4 MB open cost per file by default. With many small files, that creates hundreds
# of near-empty tasks and inflates the split size until a large file is read by a single task.
READ_DEFAULTS = {"spark.sql.files.openCostInBytes": "64k"}


def read_folder(spark: SparkSession, path: str) -> CsvFiles:
    """Scan a CSV file, or a directory recursively. Raise an error if the path doesn't exist.

    The files must not change while the result is in use.
    """
    text_df = configure(spark).read.text(path, lineSep="\n", recursiveFileLookup=True)
    with defaults_for_now(spark, READ_DEFAULTS):
        csv_files = scan(_with_file_metadata(text_df))
    paths_df, file_count = list_input_files(text_df)
    if file_count == csv_files.file_count:
        return csv_files
    # Zero-byte files produce no lines, so they appear only in the file listing.
    paths_df = paths_df.select(_normalize_uri(col("file")).alias("file"))
    files_df = paths_df.join(csv_files.files, "file", "left").fillna({"broken": False})
    return replace(csv_files, files=files_df, file_count=file_count)


def watch_folder(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from files as they arrive in a directory. Pass each micro-batch to `scan`."""
    reader = configure(spark).readStream
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default, Spark ignores files modified over a week before the latest file it has seen.
    reader = reader.option("maxFileAge", "36500d")
    return _with_file_metadata(
        reader.text(path, lineSep="\n", recursiveFileLookup=True)
    )


@dataclass(frozen=True)
class CsvFiles:
    """The result of scanning CSV files.

    `files` has `file`, `header` (null if absent) and `broken` (the file has an unclosed quote).
    `records` has `file`, `record_no` (1-based) and `fields` for every complete record.
    `join_hint` is the hint for joining a table with one row per file, based on measured size.
    """

    files: DataFrame
    records: DataFrame
    file_count: int
    join_hint: str

    def check(self, required_headers: Sequence[str]) -> DataFrame:
        """Validate each file and return its `header`, `missing_headers` and `status`.

        The status is 'ok', 'empty', 'missing_headers' or 'broken_quotes'.
        """
        header = coalesce("header", array())
        missing_headers = array_except(lit(list(required_headers)), header)
        status = (
            when(col("broken"), "broken_quotes")
            .when(col("header").isNull(), "empty")
            .when(size(missing_headers) > 0, "missing_headers")
            .otherwise("ok")
        )
        return self.files.select(
            "file",
            status.alias("status"),
            array_join(missing_headers, ",").alias("missing_headers"),
            header.alias("header"),
        )

    def select(self, column_mapping: Mapping[str, str]) -> DataFrame:
        """Select `file`, `record_no` and one string column per `{header: name}` entry.

        Only valid files with all the requested headers are included. Empty fields are '', and
        fields missing from a short record are null. For duplicate headers, the last one is used.
        """
        field_indices = transform(
            lit(list(column_mapping)),
            lambda name: size("header") - array_position(reverse("header"), name),
        ).cast("array<int>")
        layouts_df = self.check(list(column_mapping)).where("status = 'ok'")
        layouts_df = layouts_df.select("file", field_indices.alias("places")).hint(
            self.join_hint
        )
        return self.records.join(layouts_df, "file").selectExpr(
            *FILE_ORDER,
            *(
                f"get(fields, places[{i}]) AS {name}"
                for i, name in enumerate(column_mapping.values())
            ),
        )

    def audit(self, required_headers: Sequence[str]) -> DataFrame:
        """Report each file's header issues and counts of records with too few or too many fields."""
        width_counts_df = self.records.groupBy(
            "file", size("fields").alias("width")
        ).count()
        extra_headers = F.filter("header", lambda name: ~name.isin(*required_headers))
        files_df = self.check(required_headers).select(
            "file",
            "status",
            "missing_headers",
            size(extra_headers).cast("bigint").alias("extra_headers"),
            size("header").alias("expected"),
        )
        return (
            files_df.join(width_counts_df, "file", "left")
            .groupBy("file", "status", "missing_headers", "extra_headers")
            .agg(
                expr("sum(coalesce(count, 0)) AS record_count"),
                expr("sum(if(width < expected, count, 0)) AS short_records"),
                expr("sum(if(width > expected, count, 0)) AS long_records"),
            )
        )


def scan(lines_df: DataFrame) -> CsvFiles:
    """Assemble numbered records from the lines of complete files, in Spark's read order."""
    lines_df = with_line_positions(pin_partitioning(lines_df))
    split_lookup = prepare_lookup_with_stats(
        summarize_splits(lines_df),
        files=expr("count_if(split = 0)"),
        joined_lines=F.sum("joined_lines"),
        long_headers=expr("count_if(first_line IS NULL AND file_records > 0)"),
    )
    numbered_df = (
        lines_df.join(split_lookup.table, ["file", "split"])
        .selectExpr("*", "if(opens_quoted, quoted, plain) AS place")
        .selectExpr("*", "records_before + place.records - 1 AS record_no")
        .where(
            "(place.continues OR NOT blank) AND NOT (unclosed AND record_no = file_records - 1)"
        )
    )
    is_multiline = expr("place.continues OR place.goes_on")
    records_df = numbered_df.where(~is_multiline).select(*FILE_ORDER, "line")
    files_df = split_lookup.stored.where("split = 0").selectExpr(
        "file", "unclosed", "first_line AS line"
    )

    if split_lookup.totals["joined_lines"]:
        sorted_lines = sort_array(
            collect_list(struct("split", "place.line_no", "line"))
        )
        multiline_df = numbered_df.where(is_multiline).groupBy(*FILE_ORDER)
        multiline_df = multiline_df.agg(
            array_join(sorted_lines["line"], "\n").alias("line")
        )
        records_df = records_df.union(multiline_df)
        if split_lookup.totals["long_headers"]:
            headers_df = prepare_lookup(
                multiline_df.where("record_no = 0").selectExpr("file", "line AS long")
            )
            files_df = files_df.join(headers_df, "file", "left")
            files_df = files_df.withColumn("line", coalesce("line", "long"))

    fields = parse_fields(col("line"))
    return CsvFiles(
        files_df.select(
            "file", col("unclosed").alias("broken"), fields.alias("header")
        ),
        records_df.where("record_no > 0").select(*FILE_ORDER, fields.alias("fields")),
        split_lookup.totals["files"],
        split_lookup.hint,
    )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        _normalize_uri(col("_metadata.file_path")).alias("file"),
        col("_metadata.file_block_start").alias("split"),
        col("value").alias("line"),
    )


def _normalize_uri(uri: Column) -> Column:
    return F.replace(uri, lit(":///"), lit(":/"))
