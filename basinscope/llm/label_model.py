"""Estimate the accuracy of labeling rules that vote or abstain, without ground truth (Dawid and Skene, 1979).

Rules are assumed conditionally independent given a row's latent class, each with separate accuracies on good
and bad rows. Abstentions carry no information. Expectation-maximization only needs the count of each distinct
vote pattern, so a single aggregation over the corpus serves every iteration.
"""

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GOOD, ABSTAIN, BAD = 1, 0, -1
# Limits the distinct vote patterns collected to the driver to 3 ** MAX_RULES.
MAX_RULES = 12

# Priors: most rows are good, good rows rarely violate a rule, and bad rows violate only some rules.
# The prior's pseudo-count is PRIOR_WEIGHT times the row count, which prevents a clean corpus
# from being split in two just because the model has two classes.
PRIOR_GOOD_SHARE = 0.8
PRIOR_ON_GOOD = 0.99
PRIOR_ON_BAD = 0.4
PRIOR_WEIGHT, MIN_PRIOR_ROWS = 0.02, 20


class LabelModel(NamedTuple):
    """The fraction of good rows, and each rule's accuracy on good (`on_good`) and bad (`on_bad`) rows."""

    good_share: float
    on_good: np.ndarray
    on_bad: np.ndarray

    def evidence(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of a good row and each rule's log-likelihood ratios for good and bad votes."""
        prior = math.log(self.good_share / (1 - self.good_share))
        return (
            prior,
            np.log(self.on_good / (1 - self.on_bad)),
            np.log((1 - self.on_good) / self.on_bad),
        )

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a row is good, given its array of votes."""
        prior, good_llrs, bad_llrs = self.evidence()
        log_odds = F.lit(prior)
        for rule, (good_llr, bad_llr) in enumerate(
            zip(good_llrs.tolist(), bad_llrs.tolist())
        ):
            log_odds += (
                F.when(votes[rule] == GOOD, good_llr)
                .when(votes[rule] == BAD, bad_llr)
                .otherwise(0.0)
            )
        return 1 / (1 + F.exp(-log_odds))


def fit_label_model(
    votes_df: DataFrame, num_rules: int, iterations: int = 200, tolerance: float = 1e-9
) -> LabelModel:
    """Fit the model to the `votes` array column with expectation-maximization. Empty input returns the prior."""
    if not 0 < num_rules <= MAX_RULES:
        raise ValueError(f"There must be between 1 and {MAX_RULES} rules")
    pattern_counts = sorted(votes_df.groupBy("votes").count().collect())
    votes = np.array([pattern for pattern, _ in pattern_counts]).reshape(-1, num_rules)
    counts = np.array([count for _, count in pattern_counts], float)
    voted_good = votes == GOOD
    voted_bad = votes == BAD
    pseudo_count = max(PRIOR_WEIGHT * counts.sum(), MIN_PRIOR_ROWS)
    pseudo_good = pseudo_count * PRIOR_GOOD_SHARE
    pseudo_bad = pseudo_count * (1 - PRIOR_GOOD_SHARE)

    model = LabelModel(
        PRIOR_GOOD_SHARE,
        np.full(num_rules, PRIOR_ON_GOOD),
        np.full(num_rules, PRIOR_ON_BAD),
    )
    posterior = np.zeros(len(counts))
    for _ in range(iterations):
        prior, good_llrs, bad_llrs = model.evidence()
        prev_posterior = posterior
        posterior = 1 / (
            1 + np.exp(-prior - voted_good @ good_llrs - voted_bad @ bad_llrs)
        )
        if np.allclose(prev_posterior, posterior, rtol=tolerance, atol=0):
            break
        good_counts = counts * posterior
        bad_counts = counts * (1 - posterior)
        on_good = (good_counts @ voted_good + pseudo_good * PRIOR_ON_GOOD) / (
            good_counts @ (voted_good | voted_bad) + pseudo_good
        )
        on_bad = (bad_counts @ voted_bad + pseudo_bad * PRIOR_ON_BAD) / (
            bad_counts @ (voted_good | voted_bad) + pseudo_bad
        )
        good_share = (good_counts.sum() + pseudo_good) / (counts.sum() + pseudo_count)
        # Clamp accuracy at chance level, so a rule can be uninformative but its votes are never inverted.
        model = LabelModel(good_share, on_good, np.maximum(on_bad, 1 - on_good))
    return model
