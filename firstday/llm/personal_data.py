"""PII detection with weak supervision (Dawid and Skene 1979; Ratner et al. 2017), using DataFrame operations.

Patterns extract candidate spans, and regex, gazetteer and context labeling functions vote on each or abstain.
Expectation-maximisation estimates each function's accuracy from their agreement across the corpus, without
ground-truth labels. The resulting probabilistic labels train a logistic span classifier, which also uses the
span's shape and context words and makes the final prediction.

The texts are read once and never shuffled. The driver collects only the counts of the few possible vote
patterns and a bounded sample of feature indices; both models then run as column expressions.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstday.functions.expressions import lookup_expr, with_expressions
from firstday.functions.expressions import text as literal
from firstday.llm.corpus import select_texts
from firstday.llm.learning import stratified_sample, fit_logistic, sigmoid
from firstday.llm.personal_data_rules import ENTITY_RULES, LABELING_FUNCTIONS
from firstday.sources.workspace import Scratch

MAX_TRAINING_SPANS = 10_000

# Prior accuracy of a labeling function, and the prior's weight as a pseudo-count of votes.
PRIOR_RELIABILITY = 0.8
PRIOR_VOTES = 20

# Probability that a span is personal data when every labeling function abstains.
NO_SUPPORT_PROBABILITY = 0.05

_CONTEXT_CHARACTERS = 48
_N_VOTE_FEATURES = 3 * len(LABELING_FUNCTIONS) * len(ENTITY_RULES)
_N_HASHED_FEATURES = 256


def find_personal_data(
    docs: DataFrame,
    *,
    min_probability: float = 0.6,
    max_training_spans: int = MAX_TRAINING_SPANS,
) -> DataFrame:
    """Find spans that their entity rule marks as certain, or that the classifier scores at least `min_probability`.

    Returns `doc_id` and `spans` for every input row. `spans` is an array of `(kind, start, end, certain, probability)`
    ordered by kind as in ENTITY_RULES, then by start. Offsets are in code points, with an exclusive end. Spans marked
    `certain` may overlap each other; any other span is dropped if it overlaps a certain or an earlier accepted span.

    Null and empty texts have no spans. Each row is scanned and returned independently, even if its id is null or
    duplicated. Runtime is linear in the text length. Empty input returns no rows.
    """
    matches = Scratch(docs.sparkSession).store(extract_candidates(docs))
    candidates = matches.filter("possible")
    weights = _fit_classifier(
        candidates, LabelModel.fit(candidates), max_training_spans
    )
    margin = f"aggregate(features, 0D, (total, feature) -> total + {_double_array_literal(weights)}[feature])"
    scored_matches = matches.selectExpr(
        *("row_no", "doc_id", "kind_no", "number", "gap", "length", "certain"),
        f"1 / (1 + exp(-{margin})) AS probability",
    )
    return _collect_spans_per_row(
        scored_matches.withColumn(
            "accepted", F.expr(f"certain OR probability >= {min_probability}")
        )
    )


def extract_candidates(docs: DataFrame) -> DataFrame:
    """Return one row per match of each entity rule, with votes and features, or a row of nulls for an unmatched text.

    Matches are wrapped in a delimiter and the text is split on it. Offsets are later derived from the part lengths.
    """
    split_exprs = (
        f"IF({rule.guard}, split(regexp_replace(text, {literal(rule.pattern)}, '\x01$0\x01'), '\x01'), array(''))"
        for rule in ENTITY_RULES
    )
    match_struct = f"""struct(
        kind_no AS kind_no, number AS number, length(parts[2 * number]) AS gap, parts[2 * number + 1] AS value,
        right(parts[2 * number], {_CONTEXT_CHARACTERS}) AS before,
        left(parts[2 * number + 2], {_CONTEXT_CHARACTERS}) AS after)"""
    matches_expr = f"transform(array_repeat(0, shiftright(size(parts), 1)), (unused, number) -> {match_struct})"
    matches = (
        select_texts(docs)
        .selectExpr(
            "doc_id",
            "replace(text, '\x01', '\x02') AS text",
            "text RLIKE '[0-9]' AS has_digit",
        )
        .withColumn("row_no", F.monotonically_increasing_id())
        .selectExpr(
            "row_no",
            "doc_id",
            f"inline_outer(flatten(transform(array({', '.join(split_exprs)}), (parts, kind_no) -> {matches_expr})))",
        )
        .withColumn("digits", F.regexp_replace("value", "[^0-9]", ""))
        .withColumn(
            "possible", F.expr(_lookup_by_kind(rule.possible for rule in ENTITY_RULES))
        )
    )
    matches_with_votes = with_expressions(
        matches,
        {
            "length": "length(value)",
            "certain": f"possible AND {_lookup_by_kind(rule.certain for rule in ENTITY_RULES)}",
            "votes": f"IF(possible, {_lookup_by_kind(rule.votes for rule in ENTITY_RULES)}, NULL)",
        },
    )
    return matches_with_votes.withColumn("features", F.expr(_features())).drop(
        "value", "before", "after", "digits"
    )


def _lookup_by_kind(expressions: Iterable[str]) -> str:
    return lookup_expr("kind_no", dict(enumerate(expressions)))


def _double_array_literal(values: np.ndarray) -> str:
    return f"array({', '.join(f'{value!r}D' for value in values.tolist())})"


def _features() -> str:
    """Build SQL for a candidate's feature indices: its votes, shape, first and last words, and context words."""
    shape = r"regexp_replace(regexp_replace(value, '\\p{L}+', 'a'), '[0-9]', '9')"
    word_before = r"regexp_extract(lower(before), '(\\p{L}++)\\P{L}*+$')"
    word_after = r"regexp_extract(lower(after), '(\\p{L}+)')"
    text_features = (
        shape,
        "substring_index(value, ' ', 1)",
        "substring_index(value, ' ', -1)",
        word_before,
        word_after,
    )
    hashed_features = (
        f"{_N_VOTE_FEATURES} + pmod(hash(kind_no, {index}, {feature}), {_N_HASHED_FEATURES})"
        for index, feature in enumerate(text_features)
    )
    vote_features = f"transform(votes, (vote, labeler) -> 3 * ({len(LABELING_FUNCTIONS)} * kind_no + labeler) + vote + 1)"
    return f"concat({vote_features}, array({', '.join(hashed_features)}))"


@dataclass(frozen=True, eq=False)
class LabelModel:
    """Estimated accuracy of each labeling function for each entity kind."""

    reliabilities: np.ndarray

    @classmethod
    def fit(cls, candidates: DataFrame) -> "LabelModel":
        """Estimate the accuracies by expectation-maximisation from the `kind_no` and `votes` of all candidates."""
        patterns = sorted(candidates.groupBy("kind_no", "votes").count().collect())
        kinds, votes = _kinds_and_votes(patterns)
        counts = np.array([pattern["count"] for pattern in patterns]) * (
            np.arange(len(ENTITY_RULES))[:, None] == kinds
        )
        model = cls(
            np.full((len(ENTITY_RULES), len(LABELING_FUNCTIONS)), PRIOR_RELIABILITY)
        )
        while True:
            posterior = model.probabilities(kinds, votes)[:, None]
            expected_correct = counts @ (
                (votes > 0) * posterior + (votes < 0) * (1 - posterior)
            )
            accuracies = (expected_correct + PRIOR_RELIABILITY * PRIOR_VOTES) / (
                counts @ np.abs(votes) + PRIOR_VOTES
            )
            # Assume no labeling function is worse than chance, which rules out the label-flipped solution.
            previous_model = model
            model = cls(np.maximum(accuracies, 0.5))
            if np.abs(model.reliabilities - previous_model.reliabilities).max() < 1e-6:
                return model

    def probabilities(self, kinds: np.ndarray, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each span is personal data, assuming a uniform class prior."""
        log_odds = (
            votes * np.log(self.reliabilities / (1 - self.reliabilities))[kinds]
        ).sum(axis=1)
        return np.where(votes.any(axis=1), sigmoid(log_odds), NO_SUPPORT_PROBABILITY)


def _kinds_and_votes(rows: list) -> tuple[np.ndarray, np.ndarray]:
    votes = np.array([row.votes for row in rows], np.int64).reshape(
        -1, len(LABELING_FUNCTIONS)
    )
    return np.array([row.kind_no for row in rows], np.int64), votes


def _fit_classifier(
    candidates: DataFrame, label_model: LabelModel, max_rows: int
) -> np.ndarray:
    """Fit feature weights to the label model's probabilities, on a sample of distinct candidates stratified by kind."""
    training_rows = candidates.select(
        "kind_no", "votes", "features", F.xxhash64("features").alias("draw")
    )
    sample = sorted(
        stratified_sample(training_rows, "kind_no", "draw", max_rows).collect()
    )
    design_matrix = np.zeros((len(sample), _N_VOTE_FEATURES + _N_HASHED_FEATURES))
    for row, candidate in zip(design_matrix, sample):
        np.add.at(row, candidate.features, 1)
    # Regularise hashed features more strongly, so they outweigh the votes only when supported by many spans.
    scales = np.repeat([1.0, 0.2], [_N_VOTE_FEATURES, _N_HASHED_FEATURES])
    return scales * fit_logistic(
        design_matrix * scales,
        label_model.probabilities(*_kinds_and_votes(sample)),
        penalty=0.05,
    )


def _collect_spans_per_row(scored_matches: DataFrame) -> DataFrame:
    """Compute offsets, resolve overlaps and collect accepted spans. All windows share one shuffle of narrow rows."""
    over_preceding = "OVER (PARTITION BY row_no ORDER BY {} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)".format
    end_expr = "sum(gap + length) OVER (PARTITION BY row_no, kind_no ORDER BY number)"
    prev_accepted_end = (
        f"coalesce(max(IF(accepted, `end`, 0)) {over_preceding('start, kind_no')}, 0)"
    )
    next_certain_start = f"coalesce(min(IF(certain, start, NULL)) {over_preceding('start DESC, kind_no DESC')}, `end`)"
    keep_condition = f"certain OR (accepted AND start >= {prev_accepted_end} AND `end` <= {next_certain_start})"
    names = [rule.name for rule in ENTITY_RULES]
    span = f"struct({_lookup_by_kind(map(literal, names))} AS kind, start, `end`, certain, probability) AS span"
    sortable_span = f"IF(stays, struct({_lookup_by_kind(str(names.index(name)) for name in names)} AS place, {span}), NULL)"
    return (
        scored_matches.repartition("row_no")
        .withColumn("end", F.expr(end_expr))
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("stays", F.expr(keep_condition))
        .groupBy("row_no", "doc_id")
        .agg(F.expr(f"sort_array(collect_list({sortable_span})).span AS spans"))
        .drop("row_no")
    )
