"""Reusable relational building blocks shared by the jobs."""

from shoplens.operators.counting import count_at_least, group_count, table_sizes
from shoplens.operators.ranking import rank_in_order, top_k
from shoplens.operators.splitting import hash_split

__all__ = [
    "count_at_least",
    "group_count",
    "hash_split",
    "rank_in_order",
    "table_sizes",
    "top_k",
]
