"""Quality filtering with weak supervision (Dawid and Skene, 1979; Ratner et al., 2016).

Each rule is a labelling function that votes good or bad, or abstains. Expectation-maximisation (EM)
estimates each rule's accuracy from the votes alone, and a text is scored by its posterior probability
of being good. A text that fails one unreliable rule is still kept if more accurate rules outweigh it.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.llm.frames import stored
from ebbline.llm.pieces import WORD_PATTERN, TextSegments, as_numpy, map_texts

STATISTICS = (
    "n_words",
    "word_chars",  # total code points across all words
    "n_symbols",  # occurrences of the characters #*$%&|<>
    "n_dup_lines",  # non-blank lines that duplicate an earlier line
    "n_repeat_words",  # words covered by a repeated trigram
    "n_lines",  # non-blank lines
    "n_closed_lines",  # lines ending in terminal punctuation
    "n_plain_words",  # alphabetic words, optionally with ordinary punctuation
    "n_short_words",  # words of one to three letters, a language-agnostic proxy for function words
    "n_capital_words",
    "n_digit_words",
)

# Texts that are too short or too repetitive are rejected regardless of the votes.
BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# One count per vote pattern is collected to the driver, and there are at most 3 ** MAX_RULES patterns.
MAX_RULES = 12

# Accuracy estimates are smoothed with a prior of ten pseudo-observations, seven of them correct.
_PRIOR_SAMPLE_SIZE = 10
_PRIOR_ACCURACY = 0.7
_CONVERGENCE_TOLERANCE = 1e-9

_PLAIN_WORD_PATTERN = r"^[\p{Ps}\p{Pi}\"'¿¡]?[\pL\pM]+(['’-][\pL\pM]+)*[\p{Pe}\p{Pf}\"']?[.,;:!?]?[\p{Pe}\p{Pf}\"']?$"
_TERMINAL_PUNCTUATION_PATTERN = r"[.!?…。][\p{Pe}\p{Pf}\"']?\s*$"


@dataclass(frozen=True)
class VotingRule:
    """A SQL metric over `STATISTICS`, with the predicates that turn it into a vote.

    Omit `good` when the absence of a defect is weak evidence of quality. A rule abstains if
    neither predicate matches or its metric is null.
    """

    name: str
    measure: str
    bad: str
    good: str | None = None

    def vote(self) -> Column:
        """Return -1 for bad, 1 for good and 0 to abstain."""
        is_good = f"({self.measure}) {self.good}" if self.good else "false"
        return F.expr(
            f"CASE WHEN ({self.measure}) {self.bad} THEN -1 WHEN {is_good} THEN 1 ELSE 0 END"
        )


RULES = (
    VotingRule(
        "plain_words",
        "try_divide(n_plain_words, n_words)",
        bad="< 0.65",
        good=">= 0.85",
    ),
    VotingRule(
        "function_words",
        "try_divide(n_short_words, n_words)",
        bad="< 0.06",
        good="BETWEEN 0.12 AND 0.7",
    ),
    VotingRule(
        "closed_lines",
        "try_divide(n_closed_lines, n_lines)",
        bad="< 0.3",
        good=">= 0.9",
    ),
    VotingRule("symbols", "try_divide(n_symbols, n_words)", bad="> 0.1"),
    VotingRule(
        "word_length", "try_divide(word_chars, n_words)", bad="NOT BETWEEN 3 AND 10"
    ),
    VotingRule("capitals", "try_divide(n_capital_words, n_words)", bad="> 0.4"),
    VotingRule("digits", "try_divide(n_digit_words, n_words)", bad="> 0.25"),
    VotingRule("repeated_lines", "try_divide(n_dup_lines, n_lines)", bad="> 0.3"),
    VotingRule("repeated_phrases", "try_divide(n_repeat_words, n_words)", bad="> 0.25"),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good texts, and each rule's accuracy when it does not abstain."""

    rules: Sequence[VotingRule]
    accuracies: Sequence[float]
    good_share: float

    def probability(self) -> Column:
        """Return the posterior probability that a text is good, given its `STATISTICS` columns."""
        weighted_votes = (
            rule.vote() * _logit(accuracy)
            for rule, accuracy in zip(self.rules, self.accuracies)
        )
        return 1 / (1 + F.exp(-sum(weighted_votes, F.lit(_logit(self.good_share)))))


def score_quality(
    documents: DataFrame, rules: Sequence[VotingRule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Score each row's `text`, returning `doc_id`, `STATISTICS`, `base_failed`, `kept` and `quality_probability`.

    A text is kept if it passes the base filter and its probability is at least `threshold`. Null and
    empty texts have all-zero statistics and fail the base filter. Long texts are not truncated.
    Duplicate rows and rows with a null id are scored normally. Extra columns are ignored regardless
    of name, and empty input yields empty output.
    """
    stats_df = stored(_measured(documents, F.col("doc_id")))
    return _with_quality_scores(stats_df, fit_label_model(stats_df, rules), threshold)


def drop_low_quality(
    documents: DataFrame, rules: Sequence[VotingRule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return the full rows that `score_quality` keeps. Statistics are computed once and texts are never shuffled."""
    stats_df = stored(_measured(documents, F.struct("*").alias("row")))
    return (
        _with_quality_scores(stats_df, fit_label_model(stats_df, rules), threshold)
        .filter("kept")
        .select("row.*")
    )


def fit_label_model(
    stats_df: DataFrame, rules: Sequence[VotingRule] = RULES
) -> LabelModel:
    """Estimate the rules' accuracies from all rows, without labels.

    Rows with identical votes are equivalent to the model, so Spark counts each vote pattern once and
    EM iterates over those counts. A rule that does no better than chance gets zero weight.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give between 1 and {MAX_RULES} rules")
    patterns_df = stats_df.groupBy(
        *(rule.vote().alias(f"vote_{index}") for index, rule in enumerate(rules))
    ).count()
    table = patterns_df.toArrow().sort_by(
        [(name, "ascending") for name in patterns_df.columns]
    )
    *vote_columns, counts = (as_numpy(column) for column in table.columns)
    votes = np.column_stack(vote_columns)

    accuracies = np.full(len(rules), _PRIOR_ACCURACY)
    good_share = 0.5
    delta = math.inf
    while delta > _CONVERGENCE_TOLERANCE:
        expected_good = counts / (
            1
            + np.exp(
                -_logit(good_share) - votes @ np.log(accuracies / (1 - accuracies))
            )
        )
        expected_correct = expected_good @ (votes > 0) + (counts - expected_good) @ (
            votes < 0
        )
        new_accuracies = np.maximum(
            0.5,
            (expected_correct + _PRIOR_SAMPLE_SIZE * _PRIOR_ACCURACY)
            / (counts @ (votes != 0) + _PRIOR_SAMPLE_SIZE),
        )
        new_good_share = (expected_good.sum() + _PRIOR_SAMPLE_SIZE / 2) / (
            counts.sum() + _PRIOR_SAMPLE_SIZE
        )
        delta = max(
            np.abs(new_accuracies - accuracies).max(), abs(new_good_share - good_share)
        )
        accuracies = new_accuracies
        good_share = float(new_good_share)
    return LabelModel(tuple(rules), tuple(accuracies.tolist()), good_share)


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))


def _with_quality_scores(
    stats_df: DataFrame, model: LabelModel, threshold: float
) -> DataFrame:
    base_failed = F.expr(BASE_FAILURE_CONDITION)
    probability = model.probability()
    return stats_df.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (probability >= threshold),
            "quality_probability": probability,
        }
    )


def _measured(documents: DataFrame, passthrough_col: Column) -> DataFrame:
    statistics = map_texts(
        "text",
        _compute_text_statistics,
        ", ".join(f"{name} long" for name in STATISTICS),
    )
    nested_df = documents.select(passthrough_col, statistics.alias("statistics"))
    return nested_df.select(nested_df.columns[0], "statistics.*")


def _compute_text_statistics(texts: pa.Array) -> pa.StructArray:
    words = TextSegments.words(texts)
    lines = TextSegments.of(pc.split_pattern(texts, "\n"))
    lines = lines.only(pc.match_substring_regex(lines.distinct, WORD_PATTERN))
    word_lengths = pc.utf8_length(words.distinct)
    _, unique_line_indices = np.unique(
        _factorize_pairs(lines.rows, lines.ids), return_index=True
    )
    counts = {
        "n_words": words.counts(),
        "word_chars": words.total(word_lengths),
        "n_symbols": words.total(
            pc.count_substring_regex(words.distinct, "[#*$%&|<>]")
        ),
        "n_dup_lines": lines.counts()
        - np.bincount(lines.rows[unique_line_indices], minlength=len(texts)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": lines.counts(),
        "n_closed_lines": lines.total(
            pc.match_substring_regex(lines.distinct, _TERMINAL_PUNCTUATION_PATTERN)
        ),
        "n_plain_words": words.total(
            pc.match_substring_regex(words.distinct, _PLAIN_WORD_PATTERN)
        ),
        "n_short_words": words.total(
            pc.and_(pc.utf8_is_alpha(words.distinct), pc.less_equal(word_lengths, 3))
        ),
        "n_capital_words": words.total(
            pc.and_(pc.utf8_is_upper(words.distinct), pc.greater(word_lengths, 1))
        ),
        "n_digit_words": words.total(pc.match_substring_regex(words.distinct, "[0-9]")),
    }
    return pa.StructArray.from_arrays([counts[name] for name in STATISTICS], STATISTICS)


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode each distinct (left, right) pair as a dense integer id."""
    return as_numpy(
        pa.array(left.astype(np.int64) << 32 | right).dictionary_encode().indices
    )


def _count_repeated_words(words: TextSegments) -> np.ndarray:
    # A trigram can repeat only if its prefix does, so pruning leaves few candidates for the second and third word.
    starts = words.run_starts(3)
    prefix_ids = words.rows[starts]
    for offset in range(3):
        prefix_ids = _factorize_pairs(prefix_ids, words.ids[starts + offset])
        is_repeated = np.bincount(prefix_ids)[prefix_ids] > 1
        starts = starts[is_repeated]
        prefix_ids = prefix_ids[is_repeated]
    is_covered = np.zeros(len(words.ids), bool)
    is_covered[starts[:, None] + np.arange(3)] = True
    return np.bincount(words.rows[is_covered], minlength=words.n_texts)
