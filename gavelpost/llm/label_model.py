"""Estimate labeler reliability from agreement, without ground truth (Dawid-Skene model)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from gavelpost.llm.logistic import sigmoid

# Priors for labeler reliability and the positive rate, and their weight as a pseudo-count of spans.
_PRIOR_RELIABILITY = 0.8
_PRIOR_SHARE = 0.35
_PRIOR_SPANS = 20
# Bounds keep labelers better than chance but imperfect, and ensure a span with no positive votes is rejected.
_RELIABILITY_RANGE = (0.55, 0.97)
_SHARE_RANGE = (0.25, 0.45)


@dataclass(frozen=True)
class LabelModel:
    """The fraction of candidate spans that are true (``share``) and each labeler's accuracy."""

    share: float
    reliabilities: tuple[float, ...]

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each span is true, given its votes (1 for, -1 against, 0 abstain)."""
        return sigmoid(
            _log_odds(self.share) + votes @ _log_odds(np.array(self.reliabilities))
        )


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the model by expectation-maximisation over distinct vote patterns and their counts."""
    model = LabelModel(_PRIOR_SHARE, (_PRIOR_RELIABILITY,) * votes.shape[1])
    votes_per_labeler = counts @ abs(votes)
    for _ in range(1000):
        expected_positives = counts * model.posterior(votes)
        expected_correct = expected_positives @ (votes > 0) + (
            counts - expected_positives
        ) @ (votes < 0)
        positive_rate = (expected_positives.sum() + _PRIOR_SPANS * _PRIOR_SHARE) / (
            counts.sum() + _PRIOR_SPANS
        )
        reliabilities = (expected_correct + _PRIOR_SPANS * _PRIOR_RELIABILITY) / (
            votes_per_labeler + _PRIOR_SPANS
        )
        previous = model
        model = LabelModel(
            float(np.clip(positive_rate, *_SHARE_RANGE)),
            tuple(np.clip(reliabilities, *_RELIABILITY_RANGE).tolist()),
        )
        if np.allclose(
            [previous.share, *previous.reliabilities],
            [model.share, *model.reliabilities],
        ):
            break
    return model


def _log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))
