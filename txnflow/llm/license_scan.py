"""Licence notice detection using a positional inverted index of rare words.

Each template word is weighted by its inverse document frequency (IDF) in the corpus. Enough of the
rarest words are indexed, with their positions, that no passage can reach the minimum score without
one. When a text contains an indexed word, its postings give candidate templates and start offsets.
Candidates are deduplicated by template and offset, then scored by the total weight of the words
found at their expected positions. A match must also contain all of the template's key phrases.

The texts are scanned twice, for document frequencies and for matching, using only built-in
functions. They are never shuffled; the index scales with the templates and is embedded in the plan.
"""

from __future__ import annotations

import math
import re
import string
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_union,
    coalesce,
    col,
    concat_ws,
    contains,
    explode,
    flatten,
    forall,
    greatest,
    inline,
    lit,
    pmod,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from txnflow.functions.expressions import nested_literal, let
from txnflow.llm.arrays import index_range, total
from txnflow.llm.corpus import read_documents, text_or_empty
from txnflow.llm.license_templates import FAMILY_PHRASES, TEMPLATES, LicenseTemplate

# A run of digits, ASCII letters and non-ASCII characters. Assumes A-Z are already lowercased.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

MIN_SCORE = 0.6

# Maximum distance, in words, between a word's actual position and its position in the template.
SLACK = 2

_LOWER_CASE = string.ascii_uppercase, string.ascii_lowercase
_NOTICE_SCHEMA = (
    "label string, words array<string>, shares array<double>, phrases array<string>"
)
_POSTING_SCHEMA = "template int, position int"


@dataclass(frozen=True)
class LicenseIndex:
    """IDF-weighted templates and an index from rare words to (template, position) postings."""

    notices: list[dict]
    postings: dict[str, list[dict]]
    min_score: float

    @classmethod
    def build(
        cls,
        templates: Sequence[LicenseTemplate],
        idf: Mapping[str, float],
        min_score: float,
    ) -> LicenseIndex:
        notices, postings = [], defaultdict(list)
        for template_id, template in enumerate(templates):
            words = _split_words(template.text)
            total_idf = sum(idf[word] for word in words)
            weights = [idf[word] / total_idf for word in words]
            phrases = [
                f" {' '.join(_split_words(phrase))} " for phrase in template.key_phrases
            ]
            notices.append(
                dict(label=template.label, words=words, shares=weights, phrases=phrases)
            )

            indexed_weight = 0.0
            for position in sorted(range(len(words)), key=lambda i: -weights[i]):
                if indexed_weight > 1 - min_score:
                    break
                postings[words[position]].append(
                    dict(template=template_id, position=position)
                )
                indexed_weight += weights[position]
        return cls(notices, dict(postings), min_score)

    def matches(self, words: Column, positions: Column) -> Column:
        """Look up the words at `positions` and return (`label`, `score`) per matching notice."""
        postings = nested_literal(
            self.postings, f"map<string, array<struct<{_POSTING_SCHEMA}>>>"
        )
        notices = nested_literal(self.notices, f"array<struct<{_NOTICE_SCHEMA}>>")
        num_templates = len(self.notices)

        # Pack the start offset and template id into one long, as only primitive values are hashed.
        def get_candidates(position: Column) -> Column:
            return transform(
                postings[words[position]],
                lambda posting: (position - posting["position"]).cast("long")
                * num_templates
                + posting["template"],
            )

        def verify_candidate(candidate: Column) -> Column:
            template_id = pmod(candidate, lit(num_templates))
            start = ((candidate - template_id) / num_templates).cast("int")
            return let(
                notices[template_id],
                lambda notice: let(start, _build_verifier(words, notice)),
            )

        candidates = array_distinct(
            flatten(array_compact(transform(positions, get_candidates)))
        )
        return F.filter(
            transform(candidates, verify_candidate),
            lambda m: m["score"] >= self.min_score,
        )


def inverse_document_frequencies(
    docs: DataFrame, vocabulary: Sequence[str]
) -> dict[str, float]:
    """Compute a smoothed, strictly positive IDF for each word in `vocabulary`."""
    doc_terms = array_intersect(
        _words(), nested_literal(list(vocabulary), "array<string>")
    )
    # Append an empty-string sentinel to every document so that its count gives the corpus size.
    terms = docs.select(explode(array_append(doc_terms, "")).alias("word"))
    doc_counts = defaultdict(int, terms.groupBy("word").count().collect())
    return {
        word: 1 + math.log((1 + doc_counts[""]) / (1 + doc_counts[word]))
        for word in vocabulary
    }


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    phrases: Mapping[str, str] = FAMILY_PHRASES,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return `doc_id`, `n_words` and the detected licences for each row.

    `n_base` counts exact matches of `phrases`; `first_word` and `last_word` are the word offsets of
    the first and last match, or null. `base_labels` holds the labels of those matches, and `labels`
    also includes those of matching templates. Both are sorted and deduplicated. `score` is the
    highest template score, from `min_score` to 1, or 0 if no template matches.

    Null text has no words. Every row, including duplicates and rows with a null `doc_id`, appears
    in the output and counts towards document frequencies. Empty input produces an empty result.
    """
    vocabulary = sorted(
        {word for template in templates for word in _split_words(template.text)}
    )
    index = LicenseIndex.build(
        templates, inverse_document_frequencies(docs, vocabulary), min_score
    )
    tokenized_phrases = [
        dict(label=label, words=_split_words(phrase))
        for phrase, label in phrases.items()
    ]
    anchor_words = sorted(
        {*index.postings, *(phrase["words"][0] for phrase in tokenized_phrases)}
    )

    def find_matches(words: Column) -> Column:
        return let(
            F.filter(index_range(size(words)), lambda i: words[i].isin(anchor_words)),
            lambda positions: struct(
                size(words).alias("n_words"),
                _match_phrases_at(words, positions, tokenized_phrases).alias("base"),
                index.matches(words, positions).alias("matches"),
            ),
        )

    return docs.select("doc_id", inline(array(let(_words(), find_matches)))).select(
        "doc_id",
        col("n_words").cast("long"),
        size("base").cast("long").alias("n_base"),
        array_min("base.start").cast("long").alias("first_word"),
        array_max("base.start").cast("long").alias("last_word"),
        sort_array(array_distinct("base.label")).alias("base_labels"),
        sort_array(array_union("base.label", "matches.label")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences in every document, returning labels as comma-separated strings."""
    results = scan_licenses(read_documents(spark, data_dir))
    return results.withColumns(
        {name: array_join(name, ",") for name in ("base_labels", "labels")}
    )


def _build_verifier(words: Column, notice: Column) -> Callable[[Column], Column]:
    def verify(start: Column) -> Column:
        def slice_with_slack(offset: Column, length: Column | int) -> Column:
            begin = greatest(offset - SLACK, lit(0))
            return F.slice(
                words, begin + 1, greatest(offset + length + SLACK - begin, lit(0))
            )

        def score_word(word: Column, i: Column) -> Column:
            return (
                array_contains(slice_with_slack(start + i, 1), word).cast("int")
                * notice["shares"][i]
            )

        passage = concat_ws(
            " ", lit(""), slice_with_slack(start, size(notice["words"])), lit("")
        )
        score = F.round(total(transform(notice["words"], score_word)), 6)
        has_key_phrases = forall(
            notice["phrases"], lambda phrase: contains(passage, phrase)
        )
        return struct(
            notice["label"].alias("label"), when(has_key_phrases, score).alias("score")
        )

    return verify


def _match_phrases_at(words: Column, positions: Column, phrases: list[dict]) -> Column:
    phrase_array = nested_literal(
        phrases, "array<struct<label: string, words: array<string>>>"
    )

    def find_matches_at(position: Column) -> Column:
        def is_match(phrase: Column) -> Column:
            return (
                F.slice(words, position + 1, size(phrase["words"])) == phrase["words"]
            )

        return transform(
            F.filter(phrase_array, is_match),
            lambda match: match.withField("start", position),
        )

    return flatten(transform(positions, find_matches_at))


def _words() -> Column:
    lowercased = translate(text_or_empty(), *_LOWER_CASE)
    return regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)


def _split_words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.translate(str.maketrans(*_LOWER_CASE)))
