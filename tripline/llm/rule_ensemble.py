"""A quality classifier built from a short list of weighted rules, such as "capital_share > 0.3 and n_words > 9".

Shallow boosted trees are trained on text statistics. Every path from a root is a conjunctive rule, and a lasso
logistic regression selects a sparse subset (Friedman and Popescu, "Predictive Learning via Rule Ensembles",
2008). The model compiles into one column expression, so scoring a corpus needs no shuffle and no Python UDF.
"""

import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    exp,
    lit,
    size,
    struct,
    when,
)

from tripline.llm.columns import expand_struct, let, share, total, text_or_empty
from tripline.llm.text_statistics import CHARACTER_CLASSES, statistics
from tripline.llm.training import (
    MAX_TRAINING_ROWS,
    SparseMatrix,
    fit_logistic,
    sample_training_data,
)

_LEARNING_RATE = 0.1
_MIN_LEAF_ROWS = 2


class Condition(NamedTuple):
    """The predicate ``feature > threshold`` if ``above`` is true, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on a struct column or a mapping of arrays."""
        return (operator.gt if self.above else operator.le)(
            features[self.feature], self.threshold
        )

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model whose log odds of label 1 are ``intercept`` plus the weights of the matching ``rules``."""

    intercept: float
    rules: Sequence[tuple[Rule, float]]

    def probability(self, text: Column) -> Column:
        """Return a column expression for the probability of label 1. ``text`` must be non-null."""

        def logistic(features: Column) -> Column:
            terms = (
                when(_evaluate_rule(rule, features), weight).otherwise(0.0)
                for rule, weight in self.rules
            )
            return 1 / (1 + exp(-total(array(lit(self.intercept), *terms), "double")))

        return let(text_features(text), then=logistic)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability of label 1, from each row's full text (empty if null)."""
        return docs.select(
            "doc_id",
            expand_struct(struct(self.probability(text_or_empty()).alias("score"))),
        )

    def __str__(self) -> str:
        lines = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.rules
        )
        return "\n".join([f"{self.intercept:+.2f} always", *lines])


def text_features(text: Column) -> Column:
    """Return a struct of the features available to rules. All are 0 for an empty text."""

    def build_features(counts: Column) -> Column:
        n_chars = total(counts["classes"])
        n_words = counts["n_words"]
        features = {
            "n_words": n_words.cast("double"),
            "word_length": share(counts["word_chars"], n_words),
            "words_per_line": share(n_words, counts["n_lines"]),
            "symbols_per_word": share(counts["n_symbols"], n_words),
            "distinct_word_share": share(counts["n_distinct"], n_words),
            "repeat_word_share": share(counts["n_repeat_words"], n_words),
            "dup_line_share": share(counts["n_dup_lines"], counts["n_lines"]),
            **{
                f"{name}_share": share(counts["classes"][i], n_chars)
                for i, name in enumerate(CHARACTER_CLASSES)
            },
        }
        return struct(*(value.alias(name) for name, value in features.items()))

    return let(
        statistics(text, n_distinct=lambda tokens: size(array_distinct(tokens))),
        then=build_features,
    )


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    trees: int = 60,
    depth: int = 4,
    lasso: float = 0.5,
    max_training_rows: int = MAX_TRAINING_ROWS,
    seed: int = 1,
) -> RuleEnsemble:
    """Fit a rule ensemble on the ``docs`` that appear in ``labels`` (``doc_id`` and a ``label`` of 0 or 1).

    ``sample_training_data`` selects at most ``max_training_rows`` labelled documents. Their features, not their
    texts, are collected to the driver. A larger ``lasso`` penalty keeps fewer rules. If either class is missing the
    model has no rules, and with no training examples it scores 0.5.
    """
    sample = sample_training_data(docs, labels, max_training_rows)
    table = (
        sample.select("doc_id", "label", expand_struct(text_features(col("text"))))
        .toArrow()
        .sort_by("doc_id")
    )
    targets = table["label"].to_numpy()
    features = {name: table[name].to_numpy() for name in table.column_names[2:]}

    rules = _deduplicate_rules(
        _boosted_paths(features, targets, trees, depth, np.random.default_rng(seed)),
        features,
    )
    # Most documents match the same rules, so fit on the distinct rows, weighted by their counts.
    indicators = np.column_stack(
        [targets == 1, *(_evaluate_rule(rule, features) for rule in rules)]
    )
    _, unique_idx, counts = np.unique(
        np.packbits(indicators, axis=1), axis=0, return_index=True, return_counts=True
    )
    row_idx, col_idx = np.nonzero(indicators[unique_idx, 1:])
    matrix = SparseMatrix(row_idx, col_idx, np.ones(len(row_idx)), len(rules))
    weights, intercept = fit_logistic(matrix, targets[unique_idx], counts, lasso=lasso)
    selected_rules = [
        (rule, float(weight)) for rule, weight in zip(rules, weights) if weight
    ]
    return RuleEnsemble(
        intercept, sorted(selected_rules, key=lambda entry: -abs(entry[1]))
    )


def _evaluate_rule(rule: Rule, features):
    return reduce(operator.and_, (condition.holds(features) for condition in rule))


def _boosted_paths(
    features: dict[str, np.ndarray],
    targets: np.ndarray,
    trees: int,
    depth: int,
    rng: np.random.Generator,
) -> Iterator[Rule]:
    """Fit gradient-boosted trees with row and feature subsampling, yielding the path to every non-root node."""
    if len(set(targets)) < 2:
        return
    residuals = targets - targets.mean()
    feature_names = list(features)
    sort_orders = {
        name: np.argsort(values, kind="stable") for name, values in features.items()
    }
    for _ in range(trees):
        in_sample = rng.random(len(targets)) < 0.7
        stack = [((), np.ones(len(targets), bool))]
        while stack:
            path, in_node = stack.pop()
            train_mask = in_node & in_sample
            candidate_features = (
                rng.choice(
                    feature_names, len(feature_names) // 2, replace=False
                ).tolist()
                if len(path) < depth
                else []
            )
            rows = {
                name: sort_orders[name][train_mask[sort_orders[name]]]
                for name in candidate_features
            }
            splits = [
                (*_best_split(features[name][rows[name]], residuals[rows[name]]), name)
                for name in candidate_features
            ]
            gain, threshold, name = max(
                splits, key=lambda split: split[0], default=(0, None, None)
            )
            if gain > 1e-9:
                for condition in (
                    Condition(name, False, threshold),
                    Condition(name, True, threshold),
                ):
                    stack.append(
                        ((*path, condition), in_node & condition.holds(features))
                    )
                    yield stack[-1][0]
            elif train_mask.any():
                residuals[in_node] -= _LEARNING_RATE * residuals[train_mask].mean()


def _best_split(values: np.ndarray, residuals: np.ndarray) -> tuple[float, float]:
    """Return the squared-error reduction and midpoint threshold of the best split of sorted ``values``."""
    left_sizes = np.arange(_MIN_LEAF_ROWS, len(values) - _MIN_LEAF_ROWS + 1)
    left_sizes = left_sizes[values[left_sizes - 1] < values[left_sizes]]
    if not len(left_sizes):
        return 0.0, 0.0
    gains = (
        np.cumsum(residuals - residuals.mean())[left_sizes - 1] ** 2
        * len(values)
        / (left_sizes * (len(values) - left_sizes))
    )
    split_idx = left_sizes[gains.argmax()]
    return float(gains.max()), float(values[split_idx - 1] + values[split_idx]) / 2


def _deduplicate_rules(
    rules: Iterator[Rule], features: dict[str, np.ndarray]
) -> list[Rule]:
    """Deduplicate rules that match the same training rows, keeping the shortest."""
    rules_by_mask = {}
    for rule in sorted(rules, key=len):
        rules_by_mask.setdefault(
            np.packbits(_evaluate_rule(rule, features)).tobytes(), rule
        )
    return list(rules_by_mask.values())
