"""Interpretable quality rules: a decision list of thresholds, learned by sequential covering.

Each rule is grown on two thirds of the examples not covered by earlier rules and pruned on the other third, as
in incremental reduced-error pruning (Fürnkranz and Widmer, 1994). The list becomes one Spark CASE expression.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitloom.llm.sampling import labelled_sample
from transitloom.llm.text_statistics import COUNTS, text_counts, text_ratios

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30


class Condition(NamedTuple):
    """A threshold predicate: ``statistic > threshold`` if ``above``, otherwise ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def test(self, statistics):
        """Evaluate the condition on Spark or pandas columns, looked up by name."""
        values = statistics[self.statistic]
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Rules in evaluation order. A document is rejected if it meets all conditions of any rule."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, statistics: Mapping[str, Column]) -> Column:
        """Return the first matching rule as a string, or null if no rule matches."""
        case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            case_expr = case_expr.when(
                _covers(rule, statistics), " AND ".join(map(str, rule))
            )
        return case_expr


def base_failed(counts: Column) -> Column:
    """Flag texts that are too short or too repetitive. This fixed base check runs before any learned rule."""
    n_words = counts["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * n_words
    )


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000
) -> DecisionList:
    """Learn rules from the ``text`` of ``docs`` and the boolean ``good`` of ``labels``, joined on ``doc_id``.

    Training uses a `labelled_sample` of at most ``max_rows`` documents, excluding those that fail the base check.
    If there are no bad examples, the list is empty and rejects nothing.
    """
    counts = text_counts("text")
    ratios = text_ratios(counts)
    sample = labelled_sample(docs, labels, "good", max_rows).withColumns(
        {**ratios, "failed": base_failed(counts)}
    )
    examples = (
        sample.drop("text").toArrow().sort_by("draw").to_pandas().query("not failed")
    )
    return sequential_covering(
        examples[list(ratios)], ~examples["label"].to_numpy(bool)
    )


def apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Evaluate the ``text`` of each row, adding its `text_counts`, ``base_failed``, ``kept`` and ``rule``.

    ``rule`` is the learned rule that rejected the document. Null or blank texts fail the base check, and a statistic
    equal to a threshold is not above it. Texts are never truncated, and duplicate rows get identical results. Existing
    columns are preserved unless they share a name with an output column. Empty input produces empty output.
    """
    counts_expr = text_counts("text")
    docs_with_counts = docs.withColumns({name: counts_expr[name] for name in COUNTS})
    counts = F.struct(*COUNTS)
    failed = base_failed(counts)
    rule = F.when(~failed, rules.first_match(text_ratios(counts)))
    return docs_with_counts.withColumns(
        {"base_failed": failed, "kept": ~failed & rule.isNull(), "rule": rule}
    )


def sequential_covering(
    statistics: pd.DataFrame,
    is_bad: np.ndarray,
    min_precision: float = 0.8,
    min_support: float = 0.001,
) -> DecisionList:
    """Learn rejection rules one at a time, removing the examples each covers. Rows must be in random order.

    Stop when the next rule's precision is below ``min_precision``, or when the bad examples it covers number
    fewer than two or less than a ``min_support`` fraction of all examples.
    """
    min_true_positives = max(2, min_support * len(is_bad))
    rules: list[Rule] = []
    while is_bad.any():
        held_out = np.where(is_bad, np.cumsum(is_bad), np.cumsum(~is_bad)) % 3 == 0
        unpruned_rule = _grow(statistics[~held_out], is_bad[~held_out])
        rule = _prune(unpruned_rule, statistics[held_out], is_bad[held_out])
        if not rule:
            break
        covered = _covers(rule, statistics).to_numpy()
        if is_bad[covered].sum() < max(
            min_true_positives, min_precision * covered.sum()
        ):
            break
        rules.append(rule)
        statistics = statistics[~covered]
        is_bad = is_bad[~covered]
    return DecisionList(tuple(rules))


def _covers(rule: Sequence[Condition], statistics):
    return reduce(operator.and_, (condition.test(statistics) for condition in rule))


def _grow(statistics: pd.DataFrame, is_bad: np.ndarray) -> Rule:
    """Greedily add the highest-gain condition until the rule covers no good examples or no gain is positive."""
    rule: list[Condition] = []
    while is_bad.any() and not is_bad.all():
        splits = (
            _best_condition(statistics[name], is_bad, above)
            for name in statistics
            for above in (True, False)
        )
        gain, condition = max(splits, key=operator.itemgetter(0))
        if gain <= 0:
            break
        rule.append(condition)
        covered = condition.test(statistics).to_numpy()
        statistics, is_bad = statistics[covered], is_bad[covered]
    return tuple(rule)


def _best_condition(
    statistic: pd.Series, is_bad: np.ndarray, above: bool
) -> tuple[float, Condition | None]:
    """Return the highest FOIL gain and its condition, with the threshold midway between two adjacent values."""
    order = np.argsort(-statistic.to_numpy() if above else statistic.to_numpy())
    values = statistic.to_numpy()[order]
    true_positives = np.cumsum(is_bad[order])
    splits = np.flatnonzero((values[:-1] != values[1:]) & (true_positives[:-1] > 0))
    if not len(splits):
        return 0.0, None
    gains = true_positives[splits] * np.log2(
        true_positives[splits] / (splits + 1) / is_bad.mean()
    )
    best_split = splits[gains.argmax()]
    return gains.max(), Condition(
        statistic.name, above, float(values[best_split] + values[best_split + 1]) / 2
    )


def _prune(rule: Rule, statistics: pd.DataFrame, is_bad: np.ndarray) -> Rule:
    """Drop trailing conditions when doing so does not reduce accuracy on the held-out examples."""

    def score_rule(conditions: Rule) -> int:
        covered = _covers(conditions, statistics).to_numpy()
        return 2 * is_bad[covered].sum() - covered.sum()

    return max(
        (rule[:size] for size in range(1, len(rule) + 1)), key=score_rule, default=()
    )
