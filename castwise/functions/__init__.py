"""Column helpers and skew-safe building blocks shared by the operators."""

from castwise.functions.columns import fold, like_pattern, row_key, trunc_seconds
from castwise.functions.joins import join_frequent
from castwise.functions.ordering import carry_forward, dense_ids, latest_per_key

__all__ = ["fold", "like_pattern", "row_key", "trunc_seconds", "carry_forward", "dense_ids",
           "join_frequent", "latest_per_key"]
