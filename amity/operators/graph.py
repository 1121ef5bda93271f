"""Friend-graph building blocks.

The friend set of a user is the distinct non-null ids on all of that user's
friend-list rows, minus the user.  Links are directed as stored.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, functions as F

from amity.operators.relational import empty_array

# Friend lists longer than this are expanded by several tasks (see two_hop_pairs).
PAIR_CHUNK = 256

# Ids in the longest lists, which every task gets whole when pairs are gathered by user.
SHARED_IDS = 4_000_000
# Pairs of one task when they are gathered by user; their counts fit its memory.
PAIRS_PER_TASK = 2_000_000

# Links of one task when repeated ones are dropped; they fit its memory.
LINKS_PER_TASK = 2_000_000


def friend_sets(friend_lists: DataFrame) -> DataFrame:
    """``user_id, friends``: one row per owner with its sorted friend set.

    Merges split lines, drops repeats, nulls and self-links; a null list
    counts as empty.  One shuffle on ``user_id``.
    """
    merged = friend_lists.groupBy("user_id").agg(
        F.flatten(F.collect_list(F.coalesce(F.col("friends"), empty_array("bigint")))).alias("friends"))
    clean = F.filter("friends", lambda x: x.isNotNull() & (x != F.col("user_id")))
    return merged.select("user_id", F.array_sort(F.array_distinct(clean)).alias("friends"))


def friend_edges(sets: DataFrame) -> DataFrame:
    """``user_id, friend_id``: one row per link of a friend-set table."""
    return sets.select("user_id", F.explode("friends").alias("friend_id"))


def as_edges(graph: DataFrame) -> DataFrame:
    """``user_id, friend_id`` from either a link table or a friend-set table."""
    return graph.select("user_id", "friend_id") if "friend_id" in graph.columns else friend_edges(graph)


def edge_list(friend_lists: DataFrame) -> DataFrame:
    """``user_id, friend_id`` straight from raw lists.

    Deduplicating on the (user, friend) pair spreads even a single huge list
    over all tasks, unlike grouping by owner.  The pairs are dealt first: few
    of them repeat, so a task that looked for repeats in its share of the
    files would only fill its memory.
    """
    listed = friend_lists.agg(F.sum(F.size("friends"))).first()[0] or 0
    tasks = max(friend_lists.sparkSession.sparkContext.defaultParallelism, ceil(listed / LINKS_PER_TASK))
    e = friend_lists.select("user_id", F.explode("friends").alias("friend_id"))
    e = e.where(F.col("friend_id").isNotNull() & (F.col("friend_id") != F.col("user_id")))
    return e.repartition(tasks, "user_id", "friend_id").distinct()


def undirected_edges(graph: DataFrame) -> DataFrame:
    """``user_id, friend_id`` in both directions: neighbours ignoring direction.

    ``graph`` is a link table or a friend-set table.
    """
    e = as_edges(graph)
    back = e.select(F.col("friend_id").alias("user_id"), F.col("user_id").alias("friend_id"))
    return e.unionByName(back).distinct()


def pairs_within_groups(groups: DataFrame, group_col: str, items_col: str,
                        chunk: int = PAIR_CHUNK, with_size: bool = False,
                        unordered: bool = False) -> DataFrame:
    """``group, left, right``: every ordered pair of different positions of each list.

    Work is quadratic in list length, so each list is cut into chunks of
    ``chunk`` left elements and the chunks are spread over tasks by hash
    before pairing.  A list of d elements is shipped ceil(d / chunk) times
    and no task pairs more than ``chunk * d`` elements of one list.
    ``unordered`` emits each pair of positions once (left before right),
    halving the work when the caller's measure is symmetric.
    ``with_size`` adds ``group_size``, the length of the list a pair came from.
    """
    spark = groups.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    d = F.size(items_col)
    chunks = (groups.where(d >= 2)
                    .select(group_col, items_col,
                            F.explode(F.sequence(F.lit(0), F.floor((d - 1) / chunk).cast("int"))).alias("_chunk")))
    spread = chunks.repartition(n, group_col, "_chunk")
    left = spread.select(group_col, items_col, "_chunk",
                         F.posexplode(F.slice(items_col, F.col("_chunk") * chunk + 1, chunk)).alias("_lpos", "left"))
    left = left.withColumn("_lpos", F.col("_lpos") + F.col("_chunk") * chunk)
    extra = [F.size(items_col).alias("group_size")] if with_size else []
    if unordered:
        later = F.slice(items_col, F.col("_lpos") + 2, F.greatest(d - F.col("_lpos") - 1, F.lit(0)))
        return left.select(group_col, "left", F.explode(later).alias("right"), *extra)
    pairs = left.select(group_col, "_lpos", "left", F.posexplode(items_col).alias("_rpos", "right"), *extra)
    out = pairs.where(F.col("_lpos") != F.col("_rpos"))
    return out.select(group_col, "left", "right", *(["group_size"] if with_size else []))


def two_hop_pairs(sets: DataFrame, chunk: int = PAIR_CHUNK) -> DataFrame:
    """``user_id, candidate_id, via_id``: all ordered pairs of each friend set.

    An owner with d friends gives d(d-1) rows.  Nothing is excluded: the two
    ends may already be friends and need not own a list.
    """
    pairs = pairs_within_groups(sets, "user_id", "friends", chunk)
    return pairs.select(F.col("left").alias("user_id"), F.col("right").alias("candidate_id"),
                        F.col("user_id").alias("via_id"))


def pair_partitions(sets: DataFrame) -> int:
    """How many partitions the pairs of ``sets`` need when each holds about ``PAIRS_PER_TASK``."""
    d = F.size("friends").cast("double")
    pairs = sets.agg(F.sum(d * (d - 1))).first()[0] or 0
    return max(int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions")), ceil(pairs / PAIRS_PER_TASK))


def _least_shared_length(sets: DataFrame, chunk: int) -> int | None:
    """The length from which on lists are shared with every task: the longest ones, ``SHARED_IDS`` ids in all."""
    lengths = sets.groupBy(F.size("friends").alias("d")).agg(F.count(F.lit(1)).alias("n")).where(F.col("d") > chunk)
    least, room = None, SHARED_IDS
    for d, n in sorted(map(tuple, lengths.collect()), reverse=True):
        room -= d * n
        if room < 0:
            break
        least = d
    return least


def two_hop_pairs_by_user(sets: DataFrame, chunk: int = PAIR_CHUNK, known: DataFrame | None = None) -> DataFrame:
    """The rows of ``two_hop_pairs``, all those of a user in one partition.

    What groups or ranks them by user, or by user and candidate, needs no
    further shuffle.  The lists travel to their members whole and are paired
    there, which takes a fraction of the room of the pairs.  A list longer
    than ``chunk`` would travel very often, so the longest lists are broadcast
    instead and only their owners' ids travel.  ``known`` links come along as
    rows without a ``via_id``.  ``list_size`` is the length of the list that a
    pair comes from.
    """
    d = F.size("friends")
    least = _least_shared_length(sets, chunk)
    owner = F.col("user_id").alias("via_id")
    listed = sets.where(d >= 2) if least is None else sets.where((d >= 2) & (d < least))
    sent = listed.select(F.explode("friends").alias("user_id"), owner, F.col("friends").alias("_others"))
    if known is not None:
        sent = sent.unionByName(known.select("user_id", F.array("friend_id").alias("_others")), allowMissingColumns=True)
    if least is not None:
        long = sets.where(d >= least)
        sent = sent.unionByName(long.select(F.explode("friends").alias("user_id"), owner), allowMissingColumns=True)
    sent = sent.repartition(pair_partitions(sets), "user_id")
    if least is not None:
        whole = F.broadcast(long.select(owner, F.col("friends").alias("_whole")))
        sent = sent.join(whole, "via_id", "left").withColumn("_others", F.coalesce("_others", "_whole"))
    sized = sent.withColumn("list_size", F.size("_others"))
    pairs = sized.select("user_id", F.explode("_others").alias("candidate_id"), "via_id", "list_size")
    return pairs.where(F.col("candidate_id") != F.col("user_id"))


def lists_by_user(sets: DataFrame, wanted: DataFrame, chunk: int = PAIR_CHUNK) -> DataFrame:
    """``user_id, via_id, list``: the friend set of each ``via_id`` that a user wants, all those of a user in one partition.

    It is empty for ids that own no list.  The longest lists are broadcast, as
    in ``two_hop_pairs_by_user``.
    """
    least = _least_shared_length(sets, chunk)
    lists = sets.select(F.col("user_id").alias("via_id"), F.col("friends").alias("list"))
    short = lists if least is None else lists.where(F.size("list") < least)
    sent = wanted.select("user_id", "via_id").join(short, "via_id", "left").repartition(pair_partitions(sets), "user_id")
    if least is not None:
        whole = F.broadcast(lists.where(F.size("list") >= least).withColumnRenamed("list", "_whole"))
        sent = sent.join(whole, "via_id", "left").withColumn("list", F.coalesce("list", "_whole"))
    return sent.select("user_id", "via_id", F.coalesce("list", empty_array("bigint")).alias("list"))


def two_way_links(links: DataFrame) -> DataFrame:
    """Distinct links whose reverse is there too."""
    back = links.select(F.col("friend_id").alias("user_id"), F.col("user_id").alias("friend_id"))
    return links.unionByName(back).groupBy("user_id", "friend_id").count().where("count = 2").drop("count")


def candidate_counts(sets: DataFrame, chunk: int = PAIR_CHUNK, known: DataFrame | None = None) -> DataFrame:
    """``user_id, candidate_id, mutual_count`` for every friend-of-friend candidate.

    mutual_count is the number of friend sets holding both ids.  Direct links
    are counted in the same groups and drop them, which saves the shuffle of
    an anti-join.  ``known`` has the links to exclude when they are not those
    of ``sets``.  All rows of a user are in one partition.
    """
    pairs = two_hop_pairs_by_user(sets, chunk, friend_edges(sets) if known is None else known)
    counts = pairs.groupBy("user_id", "candidate_id").agg(F.count("via_id").alias("mutual_count"), F.count(F.lit(1)).alias("_rows"))
    return counts.where(F.col("mutual_count") == F.col("_rows")).drop("_rows")


def link_candidates(sets: DataFrame, chunk: int = PAIR_CHUNK) -> DataFrame:
    """``user_id, candidate_id, mutual_count, adamic_adar`` for non-linked friend-of-friend pairs.

    adamic_adar sums 1 / ln(d) over the shared lists, d being each list's
    length, so sharing a short list weighs more than sharing a long one.
    """
    pairs = two_hop_pairs_by_user(sets, chunk, friend_edges(sets))
    weight = F.when(F.col("via_id").isNotNull(), F.lit(1.0) / F.log("list_size"))
    scored = pairs.groupBy("user_id", "candidate_id").agg(
        F.count("via_id").alias("mutual_count"), F.sum(weight).alias("adamic_adar"), F.count(F.lit(1)).alias("_rows"))
    return scored.where(F.col("mutual_count") == F.col("_rows")).drop("_rows")
