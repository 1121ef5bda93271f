"""Reusable DataFrame -> DataFrame operators."""

from amity.operators.relational import (
    top_k_per_group, collect_ordered, keep_empty_groups, cogroup, top_k, global_rank,
    tagged_union, lookup_with_default, secondary_sort, latest_per_key, empty_array,
)
from amity.operators.graph import (
    friend_sets, friend_edges, edge_list, as_edges, undirected_edges, two_hop_pairs,
    candidate_counts, pairs_within_groups, pair_partitions, two_hop_pairs_by_user,
)

from amity.operators.selection import (
    filter_field_count, select_users, filter_demographic, to_edges, enrich_friends, exclude_friends,
    ratings_of, mutual_counts,
)

__all__ = [
    "filter_field_count", "select_users", "filter_demographic", "to_edges", "enrich_friends",
    "exclude_friends", "ratings_of", "mutual_counts",
    "top_k_per_group", "collect_ordered", "keep_empty_groups", "cogroup", "top_k",
    "global_rank", "tagged_union", "lookup_with_default", "secondary_sort",
    "latest_per_key", "empty_array", "friend_sets", "friend_edges", "edge_list", "as_edges",
    "undirected_edges", "two_hop_pairs", "candidate_counts", "pairs_within_groups",
    "pair_partitions", "two_hop_pairs_by_user",
]
