"""Judge document quality by weak supervision, without any labels.

Each rule votes good or bad, or abstains. Expectation-maximisation estimates from their agreement
how often each rule is right on good and on bad documents (Dawid and Skene, 1979), and a document is
judged by its posterior probability of being good. So it need not pass every rule: an objection that
other rules seldom share is outvoted, and a reliable one is not.

Texts are read by built-in functions only. All that the estimate needs is how many different texts
got each combination of votes: at most 3 ** rules numbers, however large the corpus is.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    exp,
    expr,
    inline,
    lit,
    struct,
    when,
)

from smeltery.functions.names import column
from smeltery.llm.frames import settle, text_key, select_texts, text_or_empty
from smeltery.llm.quality_signals import quality_signals

GOOD, ABSTAIN, BAD = 1, 0, -1
# Bounds the combinations of votes at about half a million.
MAX_RULES = 12
# What no vote can make up for: too few words, or too many in repeated windows.
BASE_FAILURE_CONDITION = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

# What is believed before any vote is seen, and as how many documents that belief counts. A rule
# looks for one kind of junk, so it is right on nearly all good documents but on few bad ones.
_PRIOR_GOOD_SHARE = 0.85
_PRIOR_ON_GOOD = 0.99
_PRIOR_ON_BAD = 0.3
_PRIOR_WEIGHT = 10
_MAX_ITERATIONS, _TOLERANCE = 500, 1e-9


@dataclass(frozen=True)
class Rule:
    """Two SQL conditions on the quality signals. The rule abstains where neither is true."""

    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        return when(expr(self.bad), BAD).when(expr(self.good), GOOD).otherwise(ABSTAIN)


RULES = (
    Rule("symbols", "n_symbols < 0.03 * n_words", "n_symbols > 0.1 * n_words"),
    Rule(
        "symbol_density",
        "n_symbols < 0.01 * word_chars",
        "n_symbols > 0.04 * word_chars",
    ),
    Rule(
        "letters",
        "n_letters > 0.9 * word_chars",
        "n_letters + n_digits < 0.75 * word_chars",
    ),
    Rule("digits", "n_digits < 0.05 * word_chars", "n_digits > 0.4 * word_chars"),
    Rule(
        "capitals", "n_capitals < 0.15 * n_letters", "n_capitals > 0.4 * n_letters + 5"
    ),
    Rule(
        "exclamations",
        "n_exclamations < 0.05 * n_words",
        "n_exclamations > 0.3 * n_words + 1",
    ),
    Rule("stutter", "n_stutters < 0.05 * n_words", "n_stutters > 0.2 * n_words + 1"),
    Rule(
        "vocabulary",
        "n_distinct_words > pow(n_words, 0.8)",
        "n_distinct_words < pow(n_words, 0.75)",
    ),
    Rule(
        "repeats", "n_repeat_words < 0.05 * n_words", "n_repeat_words > 0.3 * n_words"
    ),
    Rule(
        "repeated_lines",
        "n_dup_lines < 0.1 * (n_lines - 2)",
        "n_dup_lines > 0.3 * n_lines + 1",
    ),
    Rule(
        "word_lengths",
        "n_short_words > 0.15 * n_words AND word_chars BETWEEN 3 * n_words AND 10 * n_words",
        "n_words >= 20 AND (n_short_words < 0.03 * n_words OR word_chars < 2 * n_words)",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The share of good documents, and how often each rule's votes are right on either kind."""

    good_share: float
    accuracy_on_good: Sequence[float]
    accuracy_on_bad: Sequence[float]

    def weights(self) -> list[tuple[float, float]]:
        """What a good and a bad vote of each rule add to the log-odds of being good.

        A rule that does worse than chance is ignored, not read as its opposite.
        """
        return [
            (max(math.log(good / (1 - bad)), 0), min(math.log((1 - good) / bad), 0))
            for good, bad in zip(
                self.accuracy_on_good, self.accuracy_on_bad, strict=True
            )
        ]

    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def probability(self, votes: Column) -> Column:
        evidence = [
            when(votes[rule] == GOOD, good).when(votes[rule] == BAD, bad).otherwise(0.0)
            for rule, (good, bad) in enumerate(self.weights())
        ]
        return 1 / (1 + exp(-sum(evidence, lit(self.prior_log_odds()))))


def fit_label_model(
    votes: Sequence[Sequence[int]], counts: Sequence[int], rules: int
) -> LabelModel:
    """Expectation-maximisation on combinations of votes and how often each occurs."""
    votes = np.array(votes).reshape(len(counts), rules)
    counts = np.array(counts, float)
    says_good = (votes == GOOD).astype(float)
    says_bad = (votes == BAD).astype(float)

    def share(part: np.ndarray, whole: np.ndarray, prior: float) -> list[float] | float:
        return ((part + _PRIOR_WEIGHT * prior) / (whole + _PRIOR_WEIGHT)).tolist()

    model = LabelModel(
        _PRIOR_GOOD_SHARE, [_PRIOR_ON_GOOD] * rules, [_PRIOR_ON_BAD] * rules
    )
    posterior = np.zeros(len(counts))
    for _ in range(_MAX_ITERATIONS):
        for_good, for_bad = np.array(model.weights()).T
        log_odds = model.prior_log_odds() + says_good @ for_good + says_bad @ for_bad
        previous = posterior
        posterior = (1 + np.tanh(log_odds / 2)) / 2
        good = counts * posterior
        bad = counts * (1 - posterior)
        model = LabelModel(
            share(good.sum(), counts.sum(), _PRIOR_GOOD_SHARE),
            share(good @ says_good, good @ (says_good + says_bad), _PRIOR_ON_GOOD),
            share(bad @ says_bad, bad @ (says_good + says_bad), _PRIOR_ON_BAD),
        )
        if np.abs(posterior - previous).max(initial=0) < _TOLERANCE:
            break
    return model


def score_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
    base_failure: str = BASE_FAILURE_CONDITION,
) -> DataFrame:
    """`doc_id`, the signals, `votes`, `probability`, `base_failed` and `kept` for each row.

    A document is kept from `min_probability` on, unless it meets `base_failure`. Null and empty
    texts have no words, so every rule abstains and they fail the base. Copies of a text count once
    in the estimate, and each of their rows gets the same verdict, whatever its `doc_id`.
    """
    judged = _score_documents(
        select_texts(docs), ["doc_id"], rules, min_probability, base_failure
    )
    return judged.select("row.doc_id", *judged.drop("row", "text_key").columns)


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
    base_failure: str = BASE_FAILURE_CONDITION,
) -> DataFrame:
    """The rows that `score_quality` keeps, unchanged. They are stored once and never shuffled."""
    judged = _score_documents(docs, docs.columns, rules, min_probability, base_failure)
    return judged.filter("kept").select("row.*")


def _score_documents(
    docs: DataFrame,
    carried: Sequence[str],
    rules: Sequence[Rule],
    min_probability: float,
    base_failure: str,
) -> DataFrame:
    """Signals and verdicts, with the `carried` columns of each document in the struct `row`."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(
            f"the label model takes 1 to {MAX_RULES} rules, not {len(rules)}"
        )
    signals = inline(array(quality_signals(col("text"))))
    row = struct(*map(column, carried)).alias("row")
    measured = docs.select(
        row, text_or_empty().alias("text"), text_key().alias("text_key")
    )
    voted = settle(measured.select("row", "text_key", signals), "signals").withColumn(
        "votes", array(*[rule.vote() for rule in rules])
    )
    seen = sorted(voted.groupBy("votes").agg(count_distinct("text_key")).collect())
    model = fit_label_model(
        [votes for votes, _ in seen], [count for _, count in seen], len(rules)
    )
    return voted.withColumns(
        {
            "probability": model.probability(col("votes")),
            "base_failed": expr(base_failure),
        }
    ).withColumn("kept", ~col("base_failed") & (col("probability") >= min_probability))
