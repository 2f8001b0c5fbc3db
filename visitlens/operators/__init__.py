"""Row operators: latest row per key, counting, ranking, top-k, sessions, components."""

from visitlens.operators.components import connected_components
from visitlens.operators.dedup import earliest_per_visitor, first_per_key, latest_per_visitor
from visitlens.operators.ranking import count_by, dense_rank_by, sort_by_rank, top_k
from visitlens.operators.sessions import sessionize

__all__ = [
    "connected_components",
    "count_by",
    "dense_rank_by",
    "earliest_per_visitor",
    "first_per_key",
    "latest_per_visitor",
    "sessionize",
    "sort_by_rank",
    "top_k",
]
