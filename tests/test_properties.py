"""Properties on seeded random graphs and plan-shape checks."""

import contextlib
import io

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from amity import jobs
from amity.operators import candidate_counts, friend_sets
from amity.operators.graph import edge_list
from amity.plans import graph, profiles
from tests.conftest import normalise, tables_dir

ids = st.integers(min_value=1, max_value=12)
adjacency = st.lists(st.tuples(ids, st.lists(st.one_of(ids, st.none()), max_size=6)), min_size=1, max_size=12)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _sets(spark, rows):
    return friend_sets(spark.createDataFrame(rows, "user_id bigint, friends array<bigint>"))


@SETTINGS
@given(rows=adjacency)
def test_recommendations_exclude_self_and_friends(spark, rows):
    sets = _sets(spark, rows)
    friends = {r.user_id: set(r.friends) for r in sets.collect()}
    recs = {r.user_id: r.recommendations for r in graph.recommend_friends(sets).collect()}
    fof = {r.user_id: set(r.candidates) for r in graph.friends_of_friends(sets).collect()}
    for user, rec in recs.items():
        assert user not in rec and not set(rec) & friends.get(user, set())
        assert len(rec) == len(set(rec)) <= 10
        assert set(rec) <= fof.get(user, set())


@SETTINGS
@given(rows=adjacency)
def test_symmetric_graph_counts_equal_mutual_friends(spark, rows):
    links = {(u, f) for u, fs in rows for f in fs if f is not None and f != u}
    links |= {(f, u) for u, f in links}
    sym = {}
    for u, f in links:
        sym.setdefault(u, []).append(f)
    sets = _sets(spark, list(sym.items()) or [(1, [])])
    counts = {(r.user_id, r.candidate_id): r.mutual_count for r in candidate_counts(sets).collect()}
    for (u, c), n in counts.items():
        assert n == len(set(sym.get(u, [])) & set(sym.get(c, [])))


def test_cogroup_loses_no_rows(spark):
    path = tables_dir("odd")
    bags = jobs.cogroup_ratings_movies(spark, path)
    totals = bags.agg(F.sum(F.size("ratings")), F.sum(F.size("movies"))).first()
    assert totals[0] == spark.read.parquet(f"{path}/ratings.parquet").count()
    assert totals[1] == spark.read.parquet(f"{path}/movies.parquet").count()
    assert bags.where((F.size("ratings") == 0) & (F.size("movies") == 0)).isEmpty()


def test_repartitioning_changes_nothing(spark):
    path = tables_dir("odd")
    lists = spark.read.parquet(f"{path}/friend_lists.parquet")
    a = normalise(graph.recommend_friends(friend_sets(lists)).collect())
    b = normalise(graph.recommend_friends(friend_sets(lists.repartition(13))).collect())
    assert a == b


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_plans_stay_in_the_jvm_and_use_limits(spark):
    path = tables_dir("odd")
    lists = spark.read.parquet(f"{path}/friend_lists.parquet")
    members = spark.read.parquet(f"{path}/members.parquet")
    sets = friend_sets(lists)
    recs = _plan(graph.recommend_friends(sets))
    top = _plan(profiles.top_by_friend_age(sets, members))
    for plan in (recs, top):
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "WindowGroupLimit" in recs
    assert "TakeOrderedAndProject" in top


def test_scans_prune_columns_and_push_filters(spark):
    path = tables_dir("odd")
    from amity.plans import ratings as rating_plans
    from amity.sources.tables import read_table
    audience = rating_plans.demographic_viewers(read_table(spark, path, "viewers"))
    plan = _plan(audience)
    assert "PushedFilters: [IsNotNull(gender), IsNotNull(age), EqualTo(gender,F)" in plan
    means = rating_plans.movie_mean_ratings(read_table(spark, path, "ratings"))
    plan = _plan(means)
    assert "ReadSchema: struct<movie_id:bigint,rating:double>" in plan


def test_links_and_ages_are_dealt_before_they_are_grouped(spark):
    lists = spark.createDataFrame([(1, [2, 3, 3, None]), (1, [2, 1]), (2, [3])], "user_id bigint, friends array<bigint>")
    links = edge_list(lists)
    assert sorted(map(tuple, links.collect())) == [(1, 2), (1, 3), (2, 3)]
    members = spark.createDataFrame([(2, "1/1/1980"), (3, "1/1/1990")], "user_id bigint, birth_text string")
    known = spark.createDataFrame([(1, 2), (1, 3), (2, 3)], "user_id bigint, friend_id bigint")
    for df in (links, profiles.friend_age_means(known, members)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert plan[:plan.index("Exchange")].count("HashAggregate") == 2
