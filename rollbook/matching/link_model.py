"""Estimate match weights for probabilistic record linkage (Fellegi and Sunter, 1969).

A record pair is either a match or a non-match, and each class has its own agreement rates per field
(the m and u probabilities). Expectation maximization estimates these without labels, from the pair
counts of the roughly one hundred agreement patterns.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

MISSING = "missing"
DIFFERENT = "different"
EQUAL = "equal"
# Given names that share only their first letter (INITIAL) or differ only in that letter (TYPO).
INITIAL, TYPO = "initial", "typo"


class AgreementPattern(NamedTuple):
    """The agreement level of each field for a pair of records."""

    given: str
    family: str
    birth_date: str
    gender: str

    def clues(self) -> list[tuple[str, str]]:
        """Return `(comparison, outcome)` for each independent comparison of non-missing fields.

        Non-matches that share a given name usually share a gender too, so those two fields are
        combined into one comparison.
        """
        correlated = [
            field for field in ("given", "gender") if getattr(self, field) != MISSING
        ]
        groups = [correlated] + [
            [f] for f in ("family", "birth_date") if getattr(self, f) != MISSING
        ]
        return [
            ("+".join(fields), "+".join(getattr(self, field) for field in fields))
            for fields in groups
            if fields
        ]


@dataclass(frozen=True)
class LinkModel:
    """The prior log-odds of a match and the weight of each comparison outcome, both in bits."""

    prior_bits: float
    clue_bits: Mapping[tuple[str, str], float]

    def weight(self, agreement: AgreementPattern) -> float:
        """Return a pattern's match weight in bits. Positive values favor a match."""
        return sum(self.clue_bits.get(outcome, 0.0) for outcome in agreement.clues())

    def probability(self, agreement: AgreementPattern) -> float:
        """Return the probability that a pair with this pattern is a match."""
        return 1 / (1 + 2 ** -(self.prior_bits + self.weight(agreement)))

    @classmethod
    def fit(
        cls, pair_counts: Mapping[AgreementPattern, int], iterations: int = 200
    ) -> LinkModel:
        """Fit the model to per-pattern pair counts using expectation maximization.

        Pairs with equal given name, family name and birth date are the initial matches.
        """
        match_probs = {
            pattern: float(
                pattern.given == pattern.family == pattern.birth_date == EQUAL
            )
            for pattern in pair_counts
        }
        for _ in range(iterations):
            matches = {
                pattern: count * match_probs[pattern]
                for pattern, count in pair_counts.items()
            }
            non_matches = {
                pattern: count - matches[pattern]
                for pattern, count in pair_counts.items()
            }
            m_probs, u_probs = _estimate_outcome_probabilities(
                matches
            ), _estimate_outcome_probabilities(non_matches)
            model = cls(
                math.log2(
                    (sum(matches.values()) + 0.5) / (sum(non_matches.values()) + 0.5)
                ),
                {
                    outcome: math.log2(m / u_probs[outcome])
                    for outcome, m in m_probs.items()
                },
            )
            match_probs = {
                pattern: model.probability(pattern) for pattern in pair_counts
            }
        return model


def _estimate_outcome_probabilities(
    pair_counts: Mapping[AgreementPattern, float],
) -> dict[tuple[str, str], float]:
    """Estimate each comparison's outcome probabilities, with additive smoothing to avoid zeros."""
    outcome_counts = Counter()
    comparison_totals = Counter()
    for pattern, count in pair_counts.items():
        for outcome in pattern.clues():
            outcome_counts[outcome] += count
    for (comparison, _), count in outcome_counts.items():
        comparison_totals[comparison] += count + 0.5
    return {
        outcome: (count + 0.5) / comparison_totals[outcome[0]]
        for outcome, count in outcome_counts.items()
    }
