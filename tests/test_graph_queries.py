import pytest

from amity import jobs
from amity.plans import graph
from tests.conftest import assert_matches_sql, tables_dir

CASES = [
    (jobs.recommend_friends, graph.RECOMMEND_FRIENDS_SQL),
    (jobs.friends_of_friends, graph.FRIENDS_OF_FRIENDS_SQL),
    (jobs.candidate_scores, graph.CANDIDATE_SCORES_SQL),
    (jobs.two_hop_pairs, graph.TWO_HOP_PAIRS_SQL),
    (jobs.edge_list, graph.EDGE_LIST_SQL),
    (jobs.follower_lists, graph.FOLLOWER_LISTS_SQL),
    (jobs.degree_distribution, graph.DEGREE_DISTRIBUTION_SQL),
    (jobs.one_way_links, graph.ONE_WAY_LINKS_SQL),
    (jobs.dangling_friend_ids, graph.DANGLING_FRIEND_IDS_SQL),
    (jobs.two_hop_reach_counts, graph.TWO_HOP_REACH_COUNTS_SQL),
    (jobs.link_mutual_counts, graph.LINK_MUTUAL_COUNTS_SQL),
    (jobs.triangle_counts, graph.TRIANGLE_COUNTS_SQL),
    (jobs.clustering_coefficients, graph.CLUSTERING_COEFFICIENTS_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_graph_query_matches_sql(spark, job, sql, scale):
    path = tables_dir(scale)
    assert_matches_sql(job(spark, path), sql, path)
