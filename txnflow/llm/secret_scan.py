"""Detect and mask credentials using known patterns and randomness tests.

Every long token is tested for randomness. Across billions of tokens some ordinary words pass by
chance, so the Benjamini-Hochberg procedure sets the significance threshold. Thresholds are computed
over the whole corpus, stratified by encoding and length: they are strict where most tokens are
words and lenient where most are keys.

The texts are scanned using only built-in functions and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    btrim,
    col,
    concat,
    concat_ws,
    desc,
    floor,
    greatest,
    inline,
    length,
    lit,
    log2,
    regexp_extract,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from txnflow.functions.expressions import nested_literal, let
from txnflow.llm.corpus import read_documents, text_or_empty
from txnflow.llm.randomness import detect_encoding, text_p_value
from txnflow.llm.spans import find_all, mask_spans
from txnflow.session import new_scratch_path, write_table

# Known patterns: an assignment to a sensitive name, a cloud access key id, and a long hex digest.
SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
ASSIGNMENT_PATTERN = (
    f"""(?i)({SECRET_NAME_PATTERN})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
MIN_ASSIGNED_CHARS = 6
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
HEX_PATTERN = "[0-9a-f]{24,}"

# Tokens to test for randomness. Shorter ones cannot be tested reliably.
CANDIDATE_PATTERN = "[A-Za-z0-9+/_-]{20,}={0,2}"

KNOWN_KINDS = ("assign", "access", "hex")
KINDS = (*KNOWN_KINDS, "random")

FALSE_DISCOVERY_RATE = 0.05
MASK = "[SECRET]"

# P-values are rounded up to log-scale levels, so a small histogram can represent all of them.
_LEVELS_PER_HALVING = 8
_MIN_P_VALUE = 2.0**-48


def find_secrets(
    docs: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Return each row's `doc_id` and `secrets`, an array of (`kind`, `start`, `end`) spans.

    Offsets are in code points and `end` is exclusive. Spans are sorted by start, then in `KINDS`
    order, and spans of different kinds may overlap. Null and empty texts have no spans. Duplicate
    rows and rows with a null `doc_id` are preserved. Empty input returns an empty result.
    """
    known_spans = _find_known_secrets(text_or_empty())
    candidates = _find_candidates(text_or_empty())
    matches = write_table(
        docs.select(
            "doc_id", known_spans.alias("known"), candidates.alias("candidates")
        ),
        new_scratch_path(docs.sparkSession, "secret-candidates"),
    )
    secrets = _select_secret_spans(
        matches, col("known"), col("candidates"), false_discovery_rate
    )
    return matches.select("doc_id", secrets.alias("secrets"))


def mask_secrets(
    docs: DataFrame,
    mask: str = MASK,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """Replace each contiguous range of secrets in `text` with `mask`, keeping all rows and columns.

    Texts without secrets, including nulls, are unchanged. `docs` is read twice, not materialised.
    """
    known_spans = _find_known_secrets(text_or_empty())
    candidates = _find_candidates(text_or_empty())
    secrets = _select_secret_spans(docs, known_spans, candidates, false_discovery_rate)
    return docs.withColumn(
        "text", let(secrets, lambda spans: mask_spans(col("text"), spans, mask))
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of known-kind spans, and all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in KNOWN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*KNOWN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        size(filter_by_kind("random")).cast("long").alias("n_random"),
    )


def compute_fdr_thresholds(
    candidates: DataFrame, false_discovery_rate: float
) -> dict[str, int]:
    """Return the minimum significant `level` per `stratum`, using Benjamini-Hochberg."""
    window = Window.partitionBy("stratum")
    rank_fraction = F.sum("count").over(window.orderBy(desc("level"))) / F.sum(
        "count"
    ).over(window)
    p_value = F.pow(0.5, col("level") / _LEVELS_PER_HALVING)
    return dict(
        candidates.groupBy("stratum", "level")
        .count()
        .withColumn("passes", p_value <= false_discovery_rate * rank_fraction)
        .where("passes")
        .groupBy("stratum")
        .agg(F.min("level"))
        .collect()
    )


def _select_secret_spans(
    df: DataFrame, known_spans: Column, candidates: Column, fdr: float
) -> Column:
    """Combine `known_spans` with the `candidates` that meet the FDR thresholds computed over `df`."""
    thresholds = nested_literal(
        compute_fdr_thresholds(df.select(inline(candidates)), fdr), "map<string, int>"
    )
    discoveries = F.filter(candidates, lambda c: c["level"] >= thresholds[c["stratum"]])
    return transform(
        sort_array(concat(known_spans, _with_kind_rank(discoveries, "random"))),
        lambda span: struct(
            lit(list(KINDS))[span["rank"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )


def _find_known_secrets(text: Column) -> Column:
    assignments = F.filter(
        find_all(text, ASSIGNMENT_PATTERN),
        lambda span: length(regexp_extract(span["match"], ASSIGNMENT_PATTERN, 2))
        >= MIN_ASSIGNED_CHARS,
    )
    return concat(
        _with_kind_rank(assignments, "assign"),
        _with_kind_rank(find_all(text, ACCESS_KEY_PATTERN), "access"),
        _with_kind_rank(find_all(text, HEX_PATTERN), "hex"),
    )


def _find_candidates(text: Column) -> Column:
    """Find long tokens in a known encoding, each with its `stratum` and p-value `level`."""

    def score_token(span: Column, token: Column, encoding: Column) -> Column:
        # Tokens without digits are nearly all words, so they get their own strata to avoid
        # tightening the threshold for real keys.
        length_bucket = floor(2 * log2(length(token)))
        p_value = greatest(text_p_value(token, encoding), lit(_MIN_P_VALUE))
        candidate = struct(
            span["start"].alias("start"),
            span["end"].alias("end"),
            concat_ws("/", encoding, token.rlike("[0-9]"), length_bucket).alias(
                "stratum"
            ),
            floor(-_LEVELS_PER_HALVING * log2(p_value)).cast("int").alias("level"),
        )
        return when(encoding.isNotNull(), candidate)

    def build_candidate(span: Column) -> Column:
        return let(
            btrim(span["match"], lit("=")),
            lambda token: let(
                detect_encoding(token),
                lambda encoding: score_token(span, token, encoding),
            ),
        )

    return array_compact(transform(find_all(text, CANDIDATE_PATTERN), build_candidate))


def _with_kind_rank(spans: Column, kind: str) -> Column:
    rank = lit(KINDS.index(kind)).alias("rank")
    return transform(
        spans,
        lambda span: struct(
            span["start"].alias("start"), rank, span["end"].alias("end")
        ),
    )
