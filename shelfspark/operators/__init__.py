"""Reusable DataFrame operators behind the analyses."""

from shelfspark.operators.copies import without_copies
from shelfspark.operators.dominant import dominant_label, majority_of_two
from shelfspark.operators.links import join_folded, link_weights
from shelfspark.operators.pairs import pairs_within_groups
from shelfspark.operators.reshape import conditional_sums, other_sum, to_long
from shelfspark.operators.shares import share_of_total, share_within, with_grand_total

__all__ = [
    "conditional_sums",
    "dominant_label",
    "join_folded",
    "link_weights",
    "majority_of_two",
    "other_sum",
    "pairs_within_groups",
    "share_of_total",
    "share_within",
    "to_long",
    "with_grand_total",
    "without_copies",
]
