"""Estimate the accuracy of noisy labelling rules without ground truth (Dawid and Skene 1979).

Each document has a latent label, good or bad. Votes are conditionally independent given the label,
and each rule has a separate accuracy per class. Abstentions carry no information. The likelihood
depends only on the frequency of each vote pattern, so Spark aggregates the pattern counts in one
pass and expectation-maximisation (EM) runs on those counts.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, lit, when

GOOD, ABSTAIN, BAD = 1, 0, -1

# Caps the vote patterns collected to the driver at 3 ** 12, regardless of corpus size.
MAX_RULES = 12

# Priors and their weight as a document pseudo-count. A rule rarely rejects a good document, but it
# detects only one type of defect and so misses many bad ones.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ON_GOOD = 0.98
_PRIOR_ON_BAD = 0.4
_PRIOR_WEIGHT = 20
_TOLERANCE = 1e-7

VotePatternCounts = Mapping[tuple[int, ...], int]


@dataclass(frozen=True)
class LabelModel:
    """Model parameters: the fraction of good documents and each rule's per-class accuracy."""

    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    def posterior(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        log_odds = lit(self._prior_log_odds())
        for rule, weight in enumerate(self._vote_weights()):
            vote = votes[rule]
            evidence = when(vote == GOOD, weight[GOOD]).when(vote == BAD, weight[BAD])
            log_odds += evidence.otherwise(0.0)
        return 1 / (1 + exp(-log_odds))

    def improved(self, counts: VotePatternCounts) -> "LabelModel":
        """Run one EM iteration: compute expected class counts, then re-estimate the parameters."""
        weights = self._vote_weights()
        good_counts = {}
        bad_counts = {}
        for votes, n_docs in counts.items():
            log_odds = self._prior_log_odds() + sum(
                w[vote] for w, vote in zip(weights, votes)
            )
            good_counts[votes] = n_docs / (1 + math.exp(-log_odds))
            bad_counts[votes] = n_docs - good_counts[votes]
        rules = range(len(weights))
        return LabelModel(
            _smoothed_ratio(
                sum(good_counts.values()), sum(counts.values()), _PRIOR_GOOD_SHARE
            ),
            tuple(_accuracy(good_counts, rule, GOOD, _PRIOR_ON_GOOD) for rule in rules),
            tuple(_accuracy(bad_counts, rule, BAD, _PRIOR_ON_BAD) for rule in rules),
        )

    def parameters(self) -> tuple[float, ...]:
        return self.good_share, *self.accuracy_on_good, *self.accuracy_on_bad

    def _prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def _vote_weights(self) -> list[dict[int, float]]:
        """Return log-likelihood ratios. Rules worse than chance are ignored, never inverted."""
        return [
            {
                GOOD: max(0.0, math.log(good_accuracy / (1 - bad_accuracy))),
                ABSTAIN: 0.0,
                BAD: min(0.0, math.log((1 - good_accuracy) / bad_accuracy)),
            }
            for good_accuracy, bad_accuracy in zip(
                self.accuracy_on_good, self.accuracy_on_bad
            )
        ]


def fit_label_model(votes_df: DataFrame, n_rules: int) -> LabelModel:
    """Fit the model to the `votes` column, running EM until the parameters converge."""
    if not 0 < n_rules <= MAX_RULES:
        raise ValueError(f"between 1 and {MAX_RULES} rules can vote, not {n_rules}")
    patterns = sorted(votes_df.groupBy("votes").count().collect())
    counts = {tuple(votes): n_docs for votes, n_docs in patterns}
    model = LabelModel(
        _PRIOR_GOOD_SHARE, (_PRIOR_ON_GOOD,) * n_rules, (_PRIOR_ON_BAD,) * n_rules
    )
    while True:
        previous, model = model, model.improved(counts)
        if math.dist(previous.parameters(), model.parameters()) < _TOLERANCE:
            return model


def _accuracy(
    counts: Mapping[tuple[int, ...], float], rule: int, label: int, prior: float
) -> float:
    n_correct = sum(n for votes, n in counts.items() if votes[rule] == label)
    n_votes = sum(n for votes, n in counts.items() if votes[rule] != ABSTAIN)
    return _smoothed_ratio(n_correct, n_votes, prior)


def _smoothed_ratio(count: float, total: float, prior: float) -> float:
    return (count + prior * _PRIOR_WEIGHT) / (total + _PRIOR_WEIGHT)
