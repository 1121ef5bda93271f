import pytest

from amity import jobs
from tests import brute_force_graph as ref
from tests.conftest import duck_for, tables_dir


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def graph(request):
    path = tables_dir(request.param)
    return path, ref.load_graph(path)


def test_connected_components_match_brute_force(spark, graph):
    path, (verts, out) = graph
    got = dict(jobs.connected_components(spark, path).collect())
    assert got == ref.components(verts, out)


def test_core_numbers_match_peeling(spark, graph):
    path, (verts, out) = graph
    got = dict(jobs.core_numbers(spark, path).collect())
    assert got == ref.core_numbers(verts, out)


def test_pagerank_within_tolerance(spark, graph):
    path, (verts, out) = graph
    got = dict(jobs.friend_pagerank(spark, path).collect())
    want = ref.pagerank(verts, out)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-6
    worst = max(abs(got[v] - want[v]) / want[v] for v in want)
    assert worst < 1e-3


def test_hop_distances_match_bfs(spark, graph):
    path, (verts, out) = graph
    got = {r.request_id: r.hops for r in jobs.hop_distances(spark, path).collect()}
    requests = duck_for(path).execute("SELECT request_id, user_a, user_b FROM pair_requests").fetchall()
    assert got == {rid: ref.bfs(out, a, b) for rid, a, b in requests}


def test_label_propagation_labels_every_vertex_within_its_component(spark, graph):
    path, (verts, out) = graph
    got = dict(jobs.label_propagation_communities(spark, path).collect())
    assert set(got) == verts
    comp = ref.components(verts, out)
    for v, label in got.items():
        assert comp[label] == comp[v]
