"""Operator-level cases on small hand-built inputs, including odd rows."""

import datetime as dt

from pyspark.sql import functions as F

from amity.functions import age_years, pair_key, parse_birth_date, parse_number, truncated_mean
from amity.operators import (
    candidate_counts, cogroup, enrich_friends, exclude_friends, filter_demographic, filter_field_count, friend_sets,
    global_rank, latest_per_key, mutual_counts, ratings_of, select_users, tagged_union, to_edges,
    two_hop_pairs, two_hop_pairs_by_user,
)
from amity.operators.graph import link_candidates
from amity.operators.graph import lists_by_user
from amity.plans import graph

ADJ = [(1, [2, 3, 4]), (2, [1, 3, 5]), (3, [1, 2, 5]), (4, [1, 6]), (5, [2, 3]), (6, [4]), (7, []),
       (8, [9]), (9, [8]), (10, [1, 5])]


def _sets(spark, rows=ADJ):
    return friend_sets(spark.createDataFrame(rows, "user_id bigint, friends array<bigint>"))


def test_recommendations_on_a_worked_graph(spark):
    got = {r.user_id: r.recommendations for r in graph.recommend_friends(_sets(spark)).collect()}
    assert got == {1: [5, 6], 2: [4], 3: [4], 4: [2, 3], 5: [1], 6: [1], 7: [], 8: [], 9: [], 10: []}


def test_users_filter_restricts_rows(spark):
    got = graph.recommend_friends(_sets(spark), users=[1, 7]).collect()
    assert {r.user_id: r.recommendations for r in got} == {1: [5, 6], 7: []}
    fof = graph.friends_of_friends(_sets(spark), users=spark.createDataFrame([(2,)], "user_id bigint"))
    assert [(r.user_id, r.candidates) for r in fof.collect()] == [(2, [4])]


def test_score_counts_lists_not_mutual_friends(spark):
    counts = {(r.user_id, r.candidate_id): r.mutual_count
              for r in mutual_counts(two_hop_pairs(_sets(spark))).collect()}
    assert counts[(1, 5)] == 3


def test_repeated_and_null_friends_change_nothing(spark):
    # Made-up dirty rows: a repeated line, a repeated friend, a self link and a null element.
    dirty = ADJ + [(1, [2, 3, 4]), (2, [1, 1, None, 2])]
    a = sorted(map(tuple, graph.recommend_friends(_sets(spark, dirty)).collect()))
    b = sorted(map(tuple, graph.recommend_friends(_sets(spark)).collect()))
    assert a == b


def test_pair_key_compares_as_text(spark):
    row = spark.range(1).select(pair_key(F.lit(9), F.lit(10)).alias("k")).first()
    assert row.k == "10,9"


def test_ages_and_dates(spark):
    rows = [("3/1/1990",), ("3/2/1990",), ("2/29/1980",), (" 12/31/1975 ",), ("01/05/1985",), ("2/30/1987",),
            ("13/5/1990",), ("1/5/90",), ("1985-03-04",), ("unknown",), (None,), ("1/1/2020",)]
    df = spark.createDataFrame(rows, "t string").select(
        age_years(parse_birth_date("t"), dt.date(2016, 3, 1)).alias("age"))
    assert [r.age for r in df.collect()] == [26, 25, 36, 40, 31, None, None, None, None, None, None, None]
    leap = spark.range(1).select(age_years(F.lit(dt.date(1980, 2, 29)), dt.date(2015, 2, 28)).alias("a"),
                                 age_years(F.lit(dt.date(1980, 2, 29)), dt.date(2015, 3, 1)).alias("b")).first()
    assert (leap.a, leap.b) == (34, 35)


def test_parse_number_and_truncated_mean(spark):
    df = spark.createDataFrame([(" 07 ",), ("x1",), ("99999999999999999999",), ("2.5",)], "t string")
    got = [r.v for r in df.select(parse_number("t", "long").alias("v")).collect()]
    assert got == [7, None, None, None]
    ages = spark.createDataFrame([(1, 30), (1, 31), (1, 31)], "k int, a int")
    assert ages.groupBy("k").agg(truncated_mean("a").alias("m")).first().m == 30


def test_field_count_and_demographic(spark):
    lines = spark.createDataFrame([("a,b,c",), ("a,b,c,,",), ("a,b",)], "line string")
    assert filter_field_count(lines, "line", ",", 3).count() == 2
    viewers = spark.createDataFrame(
        [(1, "F", 20, "4", "10001"), (2, "F", 35, "7", "19999"), (3, "F", 36, "1", "10001"),
         (4, "M", 25, "2", "10001"), (5, "F", 25, "3", "21000"), (6, "F", 25, "3", "1"), (7, "f", 25, "3", "12")],
        "user_id bigint, gender string, age int, occupation string, zip string")
    got = filter_demographic(viewers, "F", (20, 35), "1.+")
    assert sorted(r.user_id for r in got.collect()) == [1, 2]


def test_edges_enrich_and_exclude(spark):
    adj = spark.createDataFrame([(1, [2, 3])], "user_id bigint, friends array<bigint>")
    assert sorted(map(tuple, to_edges(adj, reverse=True).collect())) == [(2, 1), (3, 1)]
    profiles = spark.createDataFrame([(2, "Bob"), (2, "Bob")], "user_id bigint, first_name string")
    assert [r.first_name for r in enrich_friends(to_edges(adj), profiles, ["first_name"], broadcast=True).collect()] \
        == ["Bob"]
    cands = spark.createDataFrame([(1, 2), (1, 4)], "user_id bigint, candidate_id bigint")
    assert [r.candidate_id for r in exclude_friends(cands, to_edges(adj)).collect()] == [4]
    assert select_users(cands, None).count() == 2


def test_cogroup_keeps_missing_sides_empty(spark):
    left = spark.createDataFrame([(1, "a"), (1, None), (2, "b")], "k bigint, v string")
    right = spark.createDataFrame([(1, 10.0), (3, 30.0)], "k bigint, w double")
    got = {r.k: (len(r.left), len(r.right)) for r in cogroup(left, right, "k").collect()}
    assert got == {1: (2, 1), 2: (1, 0), 3: (0, 1)}
    first = [r for r in cogroup(left, right, "k").collect() if r.k == 1][0]
    assert first.left[0].v is None


def test_ratings_of_and_latest(spark):
    ratings = spark.createDataFrame([(1, 5, 3.0, 10), (1, 5, 4.0, 20), (2, 6, 1.0, 5)],
                                    "user_id bigint, movie_id bigint, rating double, ts bigint")
    sel = spark.createDataFrame([(5, "x")], "movie_id bigint, t string")
    assert ratings_of(ratings, sel).count() == 2
    latest = latest_per_key(ratings, ["user_id", "movie_id"], ["ts"], ["rating"]).collect()
    assert sorted((r.user_id, r.rating) for r in latest) == [(1, 4.0), (2, 1.0)]


def test_global_rank_is_consecutive_and_ordered(spark):
    df = spark.range(0, 1000).select(F.col("id").alias("user_id"), ((F.col("id") * 7919) % 101).alias("v"))
    ranked = global_rank(df, [F.desc("v"), F.asc("user_id")], partitions=7).collect()
    ranks = sorted(r["rank"] for r in ranked)
    assert ranks == list(range(1, 1001))
    ordered = sorted(ranked, key=lambda r: r["rank"])
    assert [(r.v, r.user_id) for r in ordered] == sorted(((r.v, r.user_id) for r in ranked),
                                                         key=lambda t: (-t[0], t[1]))


def test_tagged_union(spark):
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(2, "y")], "x int, z string")
    got = sorted((r.x, r.source) for r in tagged_union(first=a, second=b).collect())
    assert got == [(1, "first"), (2, "second")]


def test_secondary_sort_orders_rows_within_each_partition(spark):
    from amity.operators import secondary_sort
    df = spark.range(0, 400).select((F.col("id") % 37).alias("user_id"), ((F.col("id") * 7) % 11).cast("double").alias("v"))
    out = secondary_sort(df, "user_id", [F.desc("v")]).select(
        F.spark_partition_id().alias("p"), F.monotonically_increasing_id().alias("pos"), "user_id", "v").collect()
    by_part = {}
    for r in out:
        by_part.setdefault(r.p, []).append(r)
    owners = {}
    for part, rows in by_part.items():
        rows.sort(key=lambda r: r.pos)
        keys = [(r.user_id, -r.v) for r in rows]
        assert keys == sorted(keys)
        for r in rows:
            assert owners.setdefault(r.user_id, part) == part


def _exchanges(df) -> int:
    """How many shuffles the plan of ``df`` has after its pairs were sent to their users."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("REPARTITION_BY_NUM")[0].count("Exchange hashpartitioning") - 1


def test_candidates_are_counted_and_ranked_where_their_user_is(spark):
    sets = _sets(spark).localCheckpoint()
    assert _exchanges(candidate_counts(sets)) == 0
    assert _exchanges(link_candidates(sets)) == 0
    assert _exchanges(graph.friends_of_friends(sets)) == 0


def test_reached_ids_are_told_apart_where_their_user_is(spark):
    sets = _sets(spark).localCheckpoint()
    plan = graph.two_hop_reach_counts(sets)._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Exchange" in line and "reached" in line]


def test_lists_reach_everyone_who_wants_them(spark):
    sets = _sets(spark)
    lists = dict(map(tuple, sets.collect()))
    wanted = [(user, via) for user in (1, 2, 99) for via in [*lists, -5]]
    for chunk in (0, 1, 256):
        got = lists_by_user(sets, spark.createDataFrame(wanted, "user_id bigint, via_id bigint"), chunk).collect()
        assert sorted(map(tuple, got)) == sorted((user, via, lists.get(via, [])) for user, via in wanted)


def test_lists_sent_to_every_task_give_the_same_pairs(spark):
    sets = _sets(spark)
    want = sorted(map(tuple, two_hop_pairs(sets).collect()))
    for chunk in (1, 2, 256):
        assert sorted(map(tuple, two_hop_pairs_by_user(sets, chunk).select("user_id", "candidate_id", "via_id").collect())) == want
