"""Column helpers shared by the operators."""

from growthlens.functions.columns import (
    clean_label,
    dense_rank_desc,
    dense_rank_asc,
    label_or,
    month_index,
    month_start,
    ratio,
)

__all__ = [
    "clean_label",
    "dense_rank_asc",
    "dense_rank_desc",
    "label_or",
    "month_index",
    "month_start",
    "ratio",
]
