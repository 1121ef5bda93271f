"""Queries over the friend lists: recommendations, candidates and link statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from amity.operators.graph import (
    as_edges, candidate_counts, friend_edges, lists_by_user, pairs_within_groups, two_way_links, undirected_edges,
)
from amity.operators.relational import keep_empty_groups, top_k_per_group
from amity.operators.selection import select_users
from amity.sources.storage import write_round

# Friend set of every owner, shared by the SQL oracles below.
FRIEND_EDGES_SQL = """
edges AS (
  SELECT DISTINCT user_id, f AS friend_id
  FROM (SELECT user_id, unnest(friends) AS f FROM friend_lists)
  WHERE f IS NOT NULL AND f <> user_id),
owners AS (SELECT DISTINCT user_id FROM friend_lists),
sets AS (
  SELECT o.user_id, coalesce(list(e.friend_id ORDER BY e.friend_id)
                             FILTER (WHERE e.friend_id IS NOT NULL), []::BIGINT[]) AS friends
  FROM owners o LEFT JOIN edges e USING (user_id) GROUP BY o.user_id)"""

CANDIDATE_SCORES_SQL = f"""
WITH {FRIEND_EDGES_SQL},
paths AS (
  SELECT a.friend_id AS user_id, b.friend_id AS candidate_id, count(*) AS mutual_count
  FROM edges a JOIN edges b ON a.user_id = b.user_id AND a.friend_id <> b.friend_id
  GROUP BY 1, 2)
SELECT p.user_id, p.candidate_id, CAST(p.mutual_count AS BIGINT) AS mutual_count
FROM paths p ANTI JOIN edges e ON e.user_id = p.user_id AND e.friend_id = p.candidate_id
"""

RECOMMEND_FRIENDS_SQL = f"""
WITH scores AS ({CANDIDATE_SCORES_SQL}),
{FRIEND_EDGES_SQL},
ranked AS (
  SELECT user_id, candidate_id,
         row_number() OVER (PARTITION BY user_id ORDER BY mutual_count DESC, candidate_id) AS rn
  FROM scores),
top AS (SELECT user_id, list(candidate_id ORDER BY rn) AS recs FROM ranked WHERE rn <= 10 GROUP BY 1),
users AS (
  SELECT user_id FROM owners
  UNION SELECT e.friend_id FROM edges e JOIN sets s USING (user_id) WHERE len(s.friends) >= 2)
SELECT u.user_id, coalesce(t.recs, []::BIGINT[]) AS recommendations
FROM users u LEFT JOIN top t USING (user_id)
"""

RECOMMENDATION_TEXT_SQL = f"""
WITH r AS ({RECOMMEND_FRIENDS_SQL})
SELECT CAST(user_id AS VARCHAR) || chr(9) || array_to_string(recommendations, ',') AS line FROM r
"""

FRIENDS_OF_FRIENDS_SQL = f"""
WITH scores AS ({CANDIDATE_SCORES_SQL})
SELECT user_id, list(candidate_id ORDER BY candidate_id) AS candidates FROM scores GROUP BY 1
"""

EDGE_LIST_SQL = f"WITH {FRIEND_EDGES_SQL} SELECT user_id, friend_id FROM edges"

TWO_HOP_PAIRS_SQL = f"""
WITH {FRIEND_EDGES_SQL}
SELECT a.friend_id AS user_id, b.friend_id AS candidate_id, a.user_id AS via_id
FROM edges a JOIN edges b ON a.user_id = b.user_id AND a.friend_id <> b.friend_id
"""

FOLLOWER_LISTS_SQL = f"""
WITH {FRIEND_EDGES_SQL}
SELECT friend_id AS user_id, list(user_id ORDER BY user_id) AS followers FROM edges GROUP BY 1
"""

DEGREE_DISTRIBUTION_SQL = f"""
WITH {FRIEND_EDGES_SQL}
SELECT CAST(len(friends) AS BIGINT) AS degree, count(*) AS user_count FROM sets GROUP BY 1
"""

ONE_WAY_LINKS_SQL = f"""
WITH {FRIEND_EDGES_SQL}
SELECT e.user_id, e.friend_id FROM edges e
WHERE e.friend_id IN (SELECT user_id FROM owners)
  AND NOT EXISTS (SELECT 1 FROM edges r WHERE r.user_id = e.friend_id AND r.friend_id = e.user_id)
"""

DANGLING_FRIEND_IDS_SQL = f"""
WITH {FRIEND_EDGES_SQL}
SELECT friend_id, count(*) AS listed_by FROM edges
WHERE friend_id NOT IN (SELECT user_id FROM members) GROUP BY 1
"""

TWO_HOP_REACH_COUNTS_SQL = f"""
WITH {FRIEND_EDGES_SQL},
reach AS (
  SELECT user_id, friend_id AS w FROM edges
  UNION SELECT a.user_id, b.friend_id FROM edges a JOIN edges b ON a.friend_id = b.user_id)
SELECT s.user_id, CAST(len(s.friends) AS BIGINT) AS friend_count,
       count(r.w) FILTER (WHERE r.w <> s.user_id) AS reach
FROM sets s LEFT JOIN reach r USING (user_id) GROUP BY s.user_id, s.friends
"""

LINK_MUTUAL_COUNTS_SQL = f"""
WITH {FRIEND_EDGES_SQL}
SELECT e.user_id, e.friend_id,
       CAST(len(list_intersect(a.friends, coalesce(b.friends, []::BIGINT[]))) AS BIGINT) AS mutual_count
FROM edges e JOIN sets a ON a.user_id = e.user_id LEFT JOIN sets b ON b.user_id = e.friend_id
"""

UNDIRECTED_SQL = f"""
{FRIEND_EDGES_SQL},
und AS (SELECT user_id AS u, friend_id AS v FROM edges UNION SELECT friend_id, user_id FROM edges),
deg AS (SELECT u, count(*) AS degree FROM und GROUP BY u),
tri AS (
  SELECT a.u AS x, a.v AS y, b.v AS z FROM und a JOIN und b ON a.v = b.u JOIN und c ON b.v = c.u AND c.v = a.u
  WHERE a.u < a.v AND a.v < b.v),
credit AS (SELECT x AS u FROM tri UNION ALL SELECT y FROM tri UNION ALL SELECT z FROM tri),
tcount AS (SELECT u, count(*) AS triangles FROM credit GROUP BY u)"""

TRIANGLE_COUNTS_SQL = f"""
WITH {UNDIRECTED_SQL}
SELECT d.u AS user_id, coalesce(t.triangles, 0) AS triangles FROM deg d LEFT JOIN tcount t USING (u)
"""

CLUSTERING_COEFFICIENTS_SQL = f"""
WITH {UNDIRECTED_SQL}
SELECT d.u AS user_id, d.degree,
       CASE WHEN d.degree < 2 THEN NULL
            ELSE coalesce(t.triangles, 0) / (d.degree * (d.degree - 1) / 2.0) END AS coefficient
FROM deg d LEFT JOIN tcount t USING (u)
"""


MUTUAL_FRIEND_RECOMMENDATIONS_SQL = f"""
WITH {FRIEND_EDGES_SQL},
both_ways AS (SELECT a.user_id, a.friend_id FROM edges a JOIN edges b ON a.user_id = b.friend_id AND a.friend_id = b.user_id),
counts AS (
  SELECT a.friend_id AS user_id, b.friend_id AS candidate_id, count(*) AS mutual_count
  FROM both_ways a JOIN both_ways b ON a.user_id = b.user_id AND a.friend_id <> b.friend_id GROUP BY 1, 2),
ranked AS (
  SELECT c.*, row_number() OVER (PARTITION BY c.user_id ORDER BY mutual_count DESC, candidate_id) AS rank
  FROM counts c ANTI JOIN edges e ON e.user_id = c.user_id AND e.friend_id = c.candidate_id)
SELECT user_id, CAST(rank AS INTEGER) AS rank, candidate_id, mutual_count FROM ranked WHERE rank <= 10
"""


def mutual_friend_recommendations(links: DataFrame, k: int = 10) -> DataFrame:
    """``user_id, rank, candidate_id, mutual_count``: the ``k`` non-friends with the most mutual friends.

    Friends are mutual when each lists the other.  Members whom the user lists
    already are no candidates, whether or not they list the user.
    """
    both = write_round(two_way_links(links).groupBy("user_id").agg(F.array_sort(F.collect_list("friend_id")).alias("friends")))
    ranked = top_k_per_group(candidate_counts(both, known=links), "user_id", [F.desc("mutual_count"), F.asc("candidate_id")], k)
    return ranked.select("user_id", "rank", "candidate_id", "mutual_count")


def recommend_friends(sets: DataFrame, k: int = 10, users=None) -> DataFrame:
    """``user_id, recommendations``: the ``k`` best friend-of-friend candidates per user.

    Candidates are ranked by the number of friend lists they share with the
    user, ties by smaller id.  Every owner, and every member of a friend set
    of two or more ids, gets a row; those without candidates get ``[]``.
    ``users`` (ids or a DataFrame of ``user_id``) restricts the output to a
    sample; Spark pushes that filter down to just after the pair expansion.
    """
    scores = select_users(candidate_counts(sets), users)
    ranked = top_k_per_group(scores, "user_id",
                             [F.desc("mutual_count"), F.asc("candidate_id")], k)
    lists = (ranked.groupBy("user_id")
                   .agg(F.sort_array(F.collect_list(F.struct("rank", "candidate_id"))).alias("_r"))
                   .select("user_id", F.transform("_r", lambda s: s["candidate_id"]).alias("recommendations")))
    everyone = (sets.select("user_id")
                    .union(sets.where(F.size("friends") >= 2).select(F.explode("friends").alias("user_id")))
                    .distinct())
    return keep_empty_groups(select_users(everyone, users), lists, "user_id", "recommendations", "bigint")


def friends_of_friends(sets: DataFrame, users=None) -> DataFrame:
    """``user_id, candidates``: all friend-of-friend non-friends, ascending, uncapped."""
    return (select_users(candidate_counts(sets), users).groupBy("user_id")
            .agg(F.array_sort(F.collect_list("candidate_id")).alias("candidates")))


def follower_lists(graph: DataFrame) -> DataFrame:
    """``user_id, followers``: for each listed id, every owner listing it, ascending.

    ``graph`` is a link table or a friend-set table.
    """
    return (as_edges(graph).groupBy(F.col("friend_id").alias("user_id"))
            .agg(F.array_sort(F.collect_list("user_id")).alias("followers")))


def degree_distribution(graph: DataFrame, owners: DataFrame | None = None) -> DataFrame:
    """``degree, user_count``: how many owners have each friend-set size.

    From a friend-set table, or from a link table plus ``owners`` (ids owning
    a list), where degrees are counted per owner with map-side combining.
    """
    if owners is None:
        degrees = graph.select(F.size("friends").cast("long").alias("degree"))
    else:
        counted = as_edges(graph).groupBy("user_id").agg(F.count(F.lit(1)).alias("_d"))
        degrees = (owners.select("user_id").join(counted, "user_id", "left")
                   .select(F.coalesce("_d", F.lit(0)).cast("long").alias("degree")))
    return degrees.groupBy("degree").agg(F.count(F.lit(1)).alias("user_count"))


def one_way_links(graph: DataFrame, owners: DataFrame | None = None) -> DataFrame:
    """``user_id, friend_id``: links whose friend owns a list that does not name the user."""
    e = as_edges(graph)
    returned = e.select(F.col("friend_id").alias("user_id"), F.col("user_id").alias("friend_id"))
    owners = (graph if owners is None else owners).select(F.col("user_id").alias("friend_id"))
    return (e.join(owners, "friend_id", "left_semi")
             .join(returned, ["user_id", "friend_id"], "left_anti")
             .select("user_id", "friend_id"))


def dangling_friend_ids(graph: DataFrame, members: DataFrame) -> DataFrame:
    """``friend_id, listed_by``: listed ids without a profile and how many owners list them."""
    profiled = members.select(F.col("user_id").alias("friend_id"))
    return (as_edges(graph).join(profiled, "friend_id", "left_anti")
            .groupBy("friend_id").agg(F.count(F.lit(1)).alias("listed_by")))


def two_hop_reach_counts(sets: DataFrame) -> DataFrame:
    """``user_id, friend_count, reach``: distinct ids within two steps of each owner.

    The lists of friends travel to the owner, where their ids are told apart.
    """
    listed = friend_edges(sets).withColumnRenamed("friend_id", "via_id")
    reached = (lists_by_user(sets, listed).select("user_id", F.explode(F.array_append("list", F.col("via_id"))).alias("reached"))
               .where(F.col("reached") != F.col("user_id")).distinct()
               .groupBy("user_id").agg(F.count(F.lit(1)).alias("reach")))
    return (sets.select("user_id", F.size("friends").cast("long").alias("friend_count"))
                .join(reached, "user_id", "left")
                .select("user_id", "friend_count", F.coalesce("reach", F.lit(0)).cast("long").alias("reach")))


def link_mutual_counts(links: DataFrame) -> DataFrame:
    """``user_id, friend_id, mutual_count``: shared friends of the two ends of each link.

    A friend shared by both ends closes a triangle, so triangles are listed
    once each, by degree order, and credit those of their links whose two ends
    both list the third member.  No friend list is copied per link.
    """
    ahead = F.col("user_id") < F.col("friend_id")
    und = links.groupBy(F.least("user_id", "friend_id").alias("lo"), F.greatest("user_id", "friend_id").alias("hi")).agg(
        F.max(ahead).alias("up"), F.max(~ahead).alias("down"))
    both_ways = (und.select(F.col("lo").alias("user_id"), F.col("hi").alias("friend_id"), F.col("up").alias("out"), F.col("down").alias("back"))
                 .unionByName(und.select(F.col("hi").alias("user_id"), F.col("lo").alias("friend_id"),
                                         F.col("down").alias("out"), F.col("up").alias("back"))))
    _, oriented = degree_oriented(both_ways)
    near = oriented.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("friend_id", "out", "back"))).alias("_near"))
    wedges = pairs_within_groups(near, "user_id", "_near", unordered=True).withColumns(
        {"lo": F.col("left.friend_id"), "hi": F.col("right.friend_id")})
    triangles = wedges.join(und, ["lo", "hi"])

    lists = {("v", "lo"): "left.out", ("lo", "v"): "left.back", ("v", "hi"): "right.out", ("hi", "v"): "right.back",
             ("lo", "hi"): "up", ("hi", "lo"): "down"}
    ids = {"v": "user_id", "lo": "lo", "hi": "hi"}

    def credit(a: str, b: str) -> Column:
        third = next(x for x in ids if x not in (a, b))
        shared = F.col(lists[a, b]) & F.col(lists[a, third]) & F.col(lists[b, third])
        return F.when(shared, F.struct(F.col(ids[a]).alias("user_id"), F.col(ids[b]).alias("friend_id")))

    credits = triangles.select(F.explode(F.array_compact(F.array(*[credit(a, b) for a, b in lists]))).alias("link"))
    counts = credits.groupBy("link.user_id", "link.friend_id").agg(F.count(F.lit(1)).alias("_n"))
    return links.join(counts, ["user_id", "friend_id"], "left").select(
        "user_id", "friend_id", F.coalesce("_n", F.lit(0)).cast("long").alias("mutual_count"))


def degree_oriented(und: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Neighbour degrees and links oriented from the lower to the higher (degree, id).

    Orienting by degree keeps every out-list shorter than sqrt(2E), so the
    wedge expansion below stays small even around hub members.
    """
    deg = und.groupBy("user_id").agg(F.count(F.lit(1)).alias("degree"))
    d_u = deg.withColumnRenamed("degree", "_du")
    d_v = deg.select(F.col("user_id").alias("friend_id"), F.col("degree").alias("_dv"))
    lower = (F.col("_du") < F.col("_dv")) | ((F.col("_du") == F.col("_dv")) & (F.col("user_id") < F.col("friend_id")))
    oriented = und.join(d_u, "user_id").join(d_v, "friend_id").where(lower).select(*und.columns)
    return deg, oriented


def triangle_counts_with_degree(sets: DataFrame) -> DataFrame:
    """``user_id, degree, triangles`` over the undirected friendship graph."""
    und = undirected_edges(sets)
    deg, oriented = degree_oriented(und)
    out_lists = oriented.groupBy("user_id").agg(F.collect_list("friend_id").alias("_out"))
    wedges = pairs_within_groups(out_lists, "user_id", "_out", unordered=True).select(
        "user_id", F.least("left", "right").alias("left"), F.greatest("left", "right").alias("right"))
    closing = und.select(F.col("user_id").alias("left"), F.col("friend_id").alias("right"))
    closed = wedges.join(closing, ["left", "right"], "left_semi")
    credits = (closed.select(F.explode(F.array("user_id", "left", "right")).alias("user_id"))
                     .groupBy("user_id").agg(F.count(F.lit(1)).alias("triangles")))
    return (deg.join(credits, "user_id", "left")
               .select("user_id", "degree", F.coalesce("triangles", F.lit(0)).cast("long").alias("triangles")))


def triangle_counts(sets: DataFrame) -> DataFrame:
    """``user_id, triangles``: triangles through each id with at least one neighbour."""
    return triangle_counts_with_degree(sets).select("user_id", "triangles")


def clustering_coefficients(sets: DataFrame) -> DataFrame:
    """``user_id, degree, coefficient``: local clustering; null below degree 2."""
    t = triangle_counts_with_degree(sets)
    possible = F.col("degree") * (F.col("degree") - 1) / 2.0
    return t.select("user_id", "degree",
                    F.when(F.col("degree") >= 2, F.col("triangles") / possible).alias("coefficient"))


def recommend_friends_sql(friend_lists_sql: str = "friend_lists") -> str:
    """RECOMMEND_FRIENDS_SQL over another relation shaped like friend_lists."""
    return RECOMMEND_FRIENDS_SQL.replace("FROM friend_lists", f"FROM {friend_lists_sql}")
