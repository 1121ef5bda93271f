"""Hand-worked cases: small text inputs read with the text readers, answers worked out by hand.

All names, addresses and ratings below are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from amity.operators import friend_sets
from amity.plans import profiles, ratings
from amity.plans.graph import friends_of_friends, recommend_friends
from amity.sources.text import read_adjacency, read_delimited, read_profiles

ADJACENCY = ["1\t2,3,4", "2\t1,3,5", "3\t1,2,5", "4\t1,6", "5\t2,3", "6\t4", "7\t", "8\t9", "9\t8", "10\t1,5"]
PROFILES = [
    "1,Ann,x,1 Oak,Alton,TX,01001,x,x,3/1/1990", "2,Bob,x,2 Oak,Alton,TX,10002,x,x,3/2/1990",
    "3,Cy,x,3 Elm,Burr,OH,10003,x,x,2/29/1980", "4,Dee,x,4 Elm,Burr,OH,20002,x,x,12/31/1975",
    "5,Dee,x,5 Elm,Burr,OH,20002,x,x,01/05/1985", "6,Eve,x,6 Ash,Cove,UT,30006,x,x,7/4/2000",
    "7,Fay,x,7 Ash,Cove,UT,30007,x,x,6/1/1960", "8,Gus,x,8 Fir,Dale,WA,40008,x,x,1/1/1976",
    "9,Hal,x,9 Fir,Dale,WA,40009,x,x,1/1/1996", "10,Ivy,x,10 Fir,Dale,WA,40010,x,x,1/1/2001", "11,too,short",
]
MOVIES = ["1:Ridge:Action|War", "2:Harbor:Action|Drama|War", "3:Reversed:War|Action",
          "4:Siege: Part Two:Action|War", "5:Unseen:Action|War"]
RATINGS = ["1:1:4:100", "1:2:1:101", "1:2:2:102", "2:2:2:103", "3:2:3:104", "4:2:2:105", "5:2:2:106",
           "6:2:2:107", "1:3:1:108", "1:4:1:109", "2:9:5:110"]
VIEWERS = ["1:F:20:4:10001", "2:F:35:7:19999", "3:F:36:1:10001", "4:M:25:2:10001", "5:F:25:3:21000",
           "6:F:25:3:1"]
AS_OF = dt.date(2016, 3, 1)


def _write(spark, folder, lines):
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(str(folder))
    return str(folder)


@pytest.fixture(scope="module")
def graph_inputs(spark, tmp_path_factory):
    base = tmp_path_factory.mktemp("golden")
    sets = friend_sets(read_adjacency(spark, _write(spark, base / "adj", ADJACENCY)))
    members = read_profiles(spark, _write(spark, base / "profiles", PROFILES))
    return sets, members


@pytest.fixture(scope="module")
def rating_inputs(spark, tmp_path_factory):
    base = tmp_path_factory.mktemp("golden_ratings")
    movies = read_delimited(spark, _write(spark, base / "movies", MOVIES), "movie_id bigint, title string, genres string")
    rated = read_delimited(spark, _write(spark, base / "ratings", RATINGS),
                           "user_id bigint, movie_id bigint, rating double, rated_at string")
    rated = rated.withColumn("ingested_at", F.timestamp_seconds(F.col("rated_at").cast("long")))
    viewers = read_delimited(spark, _write(spark, base / "viewers", VIEWERS),
                             "user_id bigint, gender string, age int, occupation string, zip string")
    return movies, rated, viewers


def _requests(spark, *ab):
    return spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(ab)], "request_id bigint, user_a bigint, user_b bigint")


def test_recommendations(graph_inputs):
    sets, _ = graph_inputs
    got = {r.user_id: r.recommendations for r in recommend_friends(sets).collect()}
    assert got == {1: [5, 6], 2: [4], 3: [4], 4: [2, 3], 5: [1], 6: [1], 7: [], 8: [], 9: [], 10: []}
    fof = {r.user_id: r.candidates for r in friends_of_friends(sets).collect()}
    assert fof == {1: [5, 6], 2: [4], 3: [4], 4: [2, 3], 5: [1], 6: [1]}


def test_ages_and_friend_age_rankings(graph_inputs):
    sets, members = graph_inputs
    ages = {r.user_id: r.age for r in profiles.member_ages(members.drop("birth_date"), AS_OF).collect()}
    assert [ages[u] for u in range(1, 11)] == [26, 25, 36, 40, 31, 15, 55, 40, 20, 15]
    top = [(r.user_id, round(r.avg_age, 3)) for r in
           sorted(profiles.top_by_friend_age(sets, members, AS_OF).collect(), key=lambda r: r["rank"])]
    assert top == [(6, 40.0), (9, 40.0), (1, 33.667), (2, 31.0), (5, 30.5), (10, 28.5), (3, 27.333), (4, 20.5),
                   (8, 20.0)]
    whole = [(r.user_id, r.avg_age) for r in
             sorted(profiles.top_by_whole_friend_age(sets, members, AS_OF).collect(), key=lambda r: r["rank"])]
    assert whole == [(6, 40), (9, 40), (1, 33), (2, 31), (5, 30), (10, 28), (3, 27), (4, 20), (8, 20)]


def test_movies_and_audience(rating_inputs):
    movies, rated, viewers = rating_inputs
    assert sorted(r.movie_id for r in ratings.genre_pattern_movies(movies).collect()) == [1, 2, 5]
    worst = ratings.lowest_rated(movies, rated).collect()
    assert [(r.movie_id, r.avg_rating) for r in worst] == [(2, 2.0)]
    audience = sorted(r.user_id for r in ratings.lowest_rated_audience(movies, rated, viewers).collect())
    assert audience == [1, 1, 2]


def test_cogroup_and_first_five(rating_inputs):
    movies, rated, _ = rating_inputs
    rated = rated.select("user_id", "movie_id", "rating", "rated_at", "ingested_at")
    bags = {r.movie_id: (len(r.ratings), len(r.movies)) for r in ratings.cogroup_ratings_movies(rated, movies).collect()}
    assert bags == {1: (1, 1), 2: (7, 1), 3: (1, 1), 4: (1, 1), 5: (0, 1), 9: (1, 0)}
    first = {r.movie_id for r in ratings.ratings_with_movies(rated, movies).collect()}
    assert first == {1, 2, 3, 4, 5}
