"""Find the core of a large near-duplicate family: members guaranteed to be pairwise similar.

Jaccard distance satisfies the triangle inequality, so all sets within half the maximum distance
of a common centre are pairwise similar. One comparison per member replaces n^2/2 comparisons.

Results are exact for any centre. A family's centre is the set of shingles found in a majority of
sampled members, which recovers their common source text even if it is not in the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, collect_list, xxhash64

from txnflow.llm.minhash import SimilarityConfig
from txnflow.llm.ragged import RaggedArray
from txnflow.llm.shingles import build_shingle_sets
from txnflow.operators.joins import prepare_lookup
from txnflow.operators.ordering import top_n_per_group

# Number of members sampled to compute a family's centre.
CONSENSUS_SAMPLE_SIZE = 5

# Prevents floating-point error from including a member just outside the radius.
_EPSILON = 1e-12


def find_core_members(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the members that belong to their family's core, without the `text` column.

    `members` must have `node`, `family` and `text` columns, with at least one word in every text.
    """

    @arrow_udf("binary")
    def compute_centre(samples: pa.Array) -> pa.Array:
        sets_by_family = (
            build_shingle_sets(texts.values, similarity.shingle_words)
            for texts in samples
        )
        return pa.array(
            [_majority_values(sets).tobytes() for sets in sets_by_family], pa.binary()
        )

    @arrow_udf("double")
    def compute_distance(texts: pa.Array, centres: pa.Array) -> pa.Array:
        sets = build_shingle_sets(texts, similarity.shingle_words)
        return pa.array(
            _jaccard_distances(sets, RaggedArray.of_bytes(centres, np.uint64))
        )

    centres = (
        top_n_per_group(
            members,
            ["family"],
            [xxhash64("text"), "node"],
            CONSENSUS_SAMPLE_SIZE,
            "voter",
        )
        .groupBy("family")
        .agg(collect_list("text").alias("voters"))
        .select("family", compute_centre("voters").alias("centre"))
    )
    radius = (1 - similarity.threshold) / 2 - _EPSILON
    return (
        members.join(prepare_lookup(centres), "family")
        .where(compute_distance("text", "centre") <= radius)
        .drop("text", "centre")
    )


def count_core_links(core_members: DataFrame) -> DataFrame:
    """Return each `node`, its core's `root`, and `links`, the sum of the other members' `copies`."""
    totals = core_members.groupBy("family").agg(
        F.sum("copies").alias("total"), F.min("node").alias("root")
    )
    return (
        core_members.join(prepare_lookup(totals), "family")
        .selectExpr("node", "root", "total - copies AS links")
        .where("links > 0")
    )


def _majority_values(sets: RaggedArray) -> np.ndarray:
    values, counts = np.unique(sets.values, return_counts=True)
    return values[2 * counts > len(sets)]


def _jaccard_distances(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    intersections = (
        np.intersect1d(left[i], right[i], assume_unique=True) for i in range(len(left))
    )
    intersection_sizes = np.fromiter(map(len, intersections), np.int64)
    return 1 - intersection_sizes / (left.lengths + right.lengths - intersection_sizes)
