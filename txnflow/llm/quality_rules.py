"""Quality filtering by weak supervision, with rule votes weighted by their estimated accuracy.

Each rule votes for a document, votes against it, or abstains. No labels are needed:
expectation-maximisation estimates each rule's accuracy from the agreement between rules. Documents
are filtered on their posterior probability of being good, so one can fail a rule and still be kept.
See Dawid and Skene (1979), and Ratner et al., "Data Programming" (NeurIPS 2016).

The texts are scanned once, using only built-in functions, and never shuffled. Fitting needs only
the count of each vote pattern, and n rules produce at most 3^n patterns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat_ws, exp, expr, inline, lit, when

from txnflow.llm.corpus import carried, read_documents, restore_columns, text_or_empty
from txnflow.llm.text_measures import text_measures
from txnflow.session import new_scratch_path, write_table

FOR, ABSTAIN, AGAINST = 1, 0, -1

# Hard limits: shorter or more repetitive documents are rejected regardless of the votes.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Limits the number of vote patterns collected to the driver.
MAX_RULES = 12

# Priors: most documents are good, and each rule rarely votes against a good one but detects only
# some kinds of bad ones. The prior's weight scales with the corpus size, so that a corpus without
# bad documents is not split in two just because the model has two classes.
PRIOR_GOOD_SHARE = 0.85
PRIOR_ACCURACY_ON_GOOD = 0.97
PRIOR_ACCURACY_ON_BAD = 0.35
PRIOR_WEIGHT = 0.05
PRIOR_DOCUMENTS = 20

RESULT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
    "quality",
    "voted_against",
)


@dataclass(frozen=True)
class Rule:
    """A labelling function with two SQL predicates on `text_measures`. Abstains if neither holds."""

    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        return (
            when(expr(self.bad), AGAINST).when(expr(self.good), FOR).otherwise(ABSTAIN)
        )


RULES = (
    Rule("symbols", "n_symbols < 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    Rule("mark_runs", "n_mark_runs < 0.01 * n_words", "n_mark_runs > 0.1 * n_words"),
    Rule(
        "capitals", "n_capital_runs < 0.05 * n_words", "n_capital_runs > 0.3 * n_words"
    ),
    Rule(
        "letters",
        "n_letterless_words < 0.05 * n_words",
        "n_letterless_words > 0.2 * n_words",
    ),
    Rule(
        "function_words",
        "n_short_words > 0.15 * n_words",
        "n_short_words < 0.05 * n_words",
    ),
    Rule(
        "word_length",
        "word_chars BETWEEN 4 * n_words AND 7 * n_words",
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    ),
    Rule("repeated_lines", "n_dup_lines = 0", "n_dup_lines > 0.3 * n_lines"),
    Rule(
        "repeated_phrases",
        "n_repeat_words < 0.1 * n_words",
        "n_repeat_words > 0.4 * n_words",
    ),
    # Vocabulary size grows roughly with the square root of the text length (Heaps' law).
    Rule(
        "vocabulary",
        "n_distinct_words > 5 * sqrt(n_words)",
        "n_distinct_words < 3 * sqrt(n_words)",
    ),
    Rule(
        "sentence_ends",
        "n_ended_lines > 0.8 * n_lines",
        "n_ended_lines + 1 < 0.3 * n_lines",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The estimated fraction of good documents and each rule's accuracy on good and bad ones."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(
        cls, patterns: np.ndarray, counts: np.ndarray, max_iter: int = 500
    ) -> LabelModel:
        """Fit by expectation-maximisation on vote `patterns`, weighted by document `counts`."""
        votes_for = patterns == FOR
        votes_against = patterns == AGAINST
        pseudocount = PRIOR_DOCUMENTS + PRIOR_WEIGHT * counts.sum()

        def estimate_accuracy(
            weights: np.ndarray, is_correct: np.ndarray, prior: float
        ) -> np.ndarray:
            return (weights @ is_correct + pseudocount * prior) / (
                weights @ (patterns != ABSTAIN) + pseudocount
            )

        def m_step(good_counts: np.ndarray, bad_counts: np.ndarray) -> LabelModel:
            return cls(
                (good_counts.sum() + pseudocount * PRIOR_GOOD_SHARE)
                / (good_counts.sum() + bad_counts.sum() + pseudocount),
                estimate_accuracy(good_counts, votes_for, PRIOR_ACCURACY_ON_GOOD),
                estimate_accuracy(bad_counts, votes_against, PRIOR_ACCURACY_ON_BAD),
            )

        posterior = np.zeros(len(counts))
        model = m_step(posterior, posterior)
        for _ in range(max_iter):
            bias, weights_for, weights_against = model.log_odds()
            logits = bias + votes_for @ weights_for + votes_against @ weights_against
            prev_posterior = posterior
            posterior = 1 / (1 + np.exp(-logits))
            model = m_step(counts * posterior, counts * (1 - posterior))
            if np.allclose(prev_posterior, posterior, rtol=0, atol=1e-9):
                break
        return model

    def log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of being good and each rule's `FOR` and `AGAINST` weights."""
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad)),
            np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad),
        )

    def quality(self, votes: Sequence[Column]) -> Column:
        """Return the posterior probability that a document is good, given its votes."""
        bias, weights_for, weights_against = self.log_odds()
        logit = lit(bias)
        for vote, weight_for, weight_against in zip(
            votes, weights_for.tolist(), weights_against.tolist()
        ):
            logit += (
                when(vote == FOR, weight_for)
                .when(vote == AGAINST, weight_against)
                .otherwise(0.0)
            )
        return 1 / (1 + exp(-logit))


def evaluate_quality_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_quality: float = 0.5
) -> DataFrame:
    """Evaluate `rules` on each row and return its `doc_id` and the `RESULT_COLUMNS`.

    `base_failed` flags texts that are too short or too repetitive, including null and empty ones.
    Other rows are `kept` if their `quality` is at least `min_quality`. `voted_against` lists the
    failed rules. Each row is evaluated separately, including duplicates and rows with a null
    `doc_id`. Empty input returns an empty result.
    """
    return restore_columns(
        _with_rule_results(docs, ["doc_id"], rules, min_quality),
        ["doc_id"],
        *RESULT_COLUMNS,
    )


def filter_by_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_quality: float = 0.5
) -> DataFrame:
    """Keep the rows that pass `evaluate_quality_rules`, with all columns regardless of name."""
    return restore_columns(
        _with_rule_results(docs, docs.columns, rules, min_quality).where("kept"),
        docs.columns,
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the default quality rules on every document."""
    return evaluate_quality_rules(read_documents(spark, data_dir))


def _with_rule_results(
    docs: DataFrame, columns: Sequence[str], rules: Sequence[Rule], min_quality: float
) -> DataFrame:
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give 1 to {MAX_RULES} rules")
    text_stats = write_table(
        carried(docs, columns, inline(array(text_measures(text_or_empty())))),
        new_scratch_path(docs.sparkSession, "text-measures"),
    )

    votes = [rule.vote() for rule in rules]
    pattern_counts = np.array(text_stats.groupBy(*votes).count().collect(), np.int64)
    pattern_counts = pattern_counts.reshape(-1, len(rules) + 1)
    pattern_counts = pattern_counts[np.lexsort(pattern_counts.T)]
    model = LabelModel.fit(pattern_counts[:, :-1], pattern_counts[:, -1])

    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    failed_rules = (
        when(vote == AGAINST, rule.name) for rule, vote in zip(rules, votes)
    )
    return text_stats.withColumns(
        {
            "base_failed": (n_words < MIN_WORDS)
            | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words),
            "quality": model.quality(votes),
            "voted_against": concat_ws(",", *failed_rules),
        }
    ).withColumn("kept", ~col("base_failed") & (col("quality") >= min_quality))
