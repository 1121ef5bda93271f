"""Groups of members who are all friends with each other."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from amity.operators.graph import pairs_within_groups, two_way_links
from amity.plans.graph import degree_oriented
from amity.sources.storage import write_round

GROUPS_SCHEMA = "members string, member_count int"
BATCH_GROUPS = 10_000


def whole_groups(near: list[int], outside: list[int]) -> Iterator[int]:
    """Sets of members who all know each other and to whom nobody can be added, as bit masks.

    ``near`` has for each member the mask of those they know.  ``outside`` has
    the same for people who are no members themselves but could be added.
    Whoever knows all of a group's possible additions is tried first, so only
    those whom this person does not know start a branch of their own.
    """
    open_groups = [(0, (1 << len(near)) - 1, outside)]
    while open_groups:
        group, possible, others = open_groups.pop()
        if not possible:
            if not others:
                yield group
            continue
        known = max((*others, *[near[i] for i in _bits(possible)]), key=lambda mask: (mask & possible).bit_count())
        for i in _bits(possible & ~known):
            open_groups.append((group | 1 << i, possible & near[i], [mask for mask in others if mask >> i & 1]))
            possible &= ~(1 << i)
            others = [*others, near[i]]


def _bits(mask: int) -> Iterator[int]:
    while mask:
        low = mask & -mask
        yield low.bit_length() - 1
        mask ^= low


def _groups_of(user_id: int, pairs: list[dict], outside: list[list[int]]) -> Iterator[list[int]]:
    """Groups of ``user_id`` and later members, of whom ``pairs`` know each other; nobody ``outside`` fits in."""
    ids = sorted({i for pair in pairs for i in pair.values()})
    place = {member: i for i, member in enumerate(ids)}
    near = [0] * len(ids)
    for pair in pairs:
        a, b = (place[i] for i in pair.values())
        near[a] |= 1 << b
        near[b] |= 1 << a
    masks = {sum(1 << place[i] for i in known if i in place) for known in outside}
    for group in whole_groups(near, list(masks)):
        yield sorted([user_id, *[ids[i] for i in _bits(group)]])


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batch(groups: list[list[int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([",".join(map(str, g)) for g in groups], pa.string()),
                                           pa.array([len(g) for g in groups], pa.int32())], ["members", "member_count"])

    found = []
    for row in (row for rows in batches for row in rows.to_pylist()):
        for group in _groups_of(row["user_id"], row["pairs"], row["outside"] or []):
            found.append(group)
            if len(found) == BATCH_GROUPS:
                yield batch(found)
                found = []
    yield batch(found)


def close_friend_groups(links: DataFrame) -> DataFrame:
    """``members, member_count``: every group of three or more mutual friends to which nobody can be added.

    Members are put in order by their number of mutual friends.  Each group is
    found once, at its first member, among the friends who come later; even a
    hub has few of these, as they must all have at least as many friends.
    Friends who come earlier only matter by whom of the later ones they know,
    so those who know the same people count once.  The work of one member is
    thus one row, and triangles are all that is shuffled.
    """
    _, ahead = degree_oriented(write_round(two_way_links(links)))
    ahead = write_round(ahead)
    later = ahead.groupBy("user_id").agg(F.collect_list("friend_id").alias("later"))
    ends = [F.least("left", "right").alias("low"), F.greatest("left", "right").alias("high")]
    wedges = pairs_within_groups(later, "user_id", "later", unordered=True).select("user_id", *ends)
    closing = ahead.select(F.col("user_id").alias("left"), F.col("friend_id").alias("right")).select("left", "right", *ends)
    triangles = write_round(wedges.join(closing, ["low", "high"]).select("user_id", "left", "right"))
    pairs = triangles.groupBy("user_id").agg(F.collect_list(F.struct("left", "right")).alias("pairs"))
    known = triangles.groupBy(F.col("left").alias("member"), "user_id").agg(F.sort_array(F.collect_list("right")).alias("known"))
    outside = known.where(F.size("known") > 1).groupBy(F.col("member").alias("user_id")).agg(F.collect_set("known").alias("outside"))
    return pairs.join(outside, "user_id", "left").mapInArrow(_find, GROUPS_SCHEMA)
