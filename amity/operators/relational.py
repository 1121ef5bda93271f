"""Generic relational building blocks, all expressed with built-in operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from amity.sources.storage import ensure_checkpoint_dir


def _cols(cols) -> list:
    return [cols] if isinstance(cols, (str, Column)) else list(cols)


def empty_array(element_type: str) -> Column:
    return F.array().cast(f"array<{element_type}>")


def top_k_per_group(df: DataFrame, keys, order_by, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order_by``, numbered from 1.

    ``row_number() <= k`` lets Spark insert a group limit both before and
    after the shuffle, so at most ``k`` rows per group and map task cross the
    network however large a group is.
    """
    w = Window.partitionBy(*_cols(keys)).orderBy(*_cols(order_by))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def collect_ordered(df: DataFrame, key, value: str, order_by: Sequence[str], alias: str) -> DataFrame:
    """Gather ``value`` per ``key`` into a list ordered by ``order_by`` (ascending)."""
    packed = F.sort_array(F.collect_list(F.struct(*[F.col(c) for c in order_by], F.col(value).alias("_v"))))
    return (df.groupBy(*_cols(key)).agg(packed.alias("_packed"))
              .select(*_cols(key), F.transform("_packed", lambda s: s["_v"]).alias(alias)))


def keep_empty_groups(keys: DataFrame, grouped: DataFrame, key, col: str, element_type: str) -> DataFrame:
    """Give every key in ``keys`` a row, with an empty list where ``grouped`` has none."""
    return (keys.join(grouped, _cols(key), "left")
                .withColumn(col, F.coalesce(F.col(col), empty_array(element_type))))


def cogroup(left: DataFrame, right: DataFrame, key: str,
            left_name: str = "left", right_name: str = "right") -> DataFrame:
    """One row per key of either input with each side's rows as a sorted bag.

    Each side is grouped on its own (map-side partial collection), then the
    two grouped sides meet in a full outer join on plain equality; a missing
    side becomes an empty array.  Bags are ordered by the whole row, nulls
    first.
    """
    def bag(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(*df.columns))).alias(name))

    lb, rb = bag(left, left_name), bag(right, right_name)
    lt = lb.schema[left_name].dataType.simpleString()
    rt = rb.schema[right_name].dataType.simpleString()
    return (lb.join(rb, key, "full")
              .select(key,
                      F.coalesce(left_name, F.array().cast(lt)).alias(left_name),
                      F.coalesce(right_name, F.array().cast(rt)).alias(right_name)))


def top_k(df: DataFrame, order_by, k: int) -> DataFrame:
    """The first ``k`` rows of the whole result (a take-ordered, no full sort)."""
    return df.orderBy(*_cols(order_by)).limit(k)


def global_rank(df: DataFrame, order_by, rank_col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Number every row 1..n in ``order_by`` order without a single-task sort.

    The rows are range-partitioned on the ordering and checkpointed, so the
    partition each row landed in is fixed.  Per-partition sizes (one small row
    per partition) give every partition its offset; each row's rank is its
    offset plus its position inside the partition.  ``order_by`` must order
    rows uniquely for the ranks to be deterministic.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = _cols(order_by)
    ranged = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return (ranged.join(F.broadcast(offsets), "_part")
                  .withColumn(rank_col, (F.col("_offset") + local).cast("long"))
                  .drop("_part", "_offset"))


def tagged_union(tag_col: str = "source", **frames: DataFrame) -> DataFrame:
    """Bag union of several inputs, each row marked with the name it was given."""
    out = None
    for tag, df in frames.items():
        tagged = df.withColumn(tag_col, F.lit(tag))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def lookup_with_default(df: DataFrame, dim: DataFrame, on, col: str, default="") -> DataFrame:
    """Left join to a dimension, replacing a miss with ``default``."""
    return df.join(dim, _cols(on), "left").withColumn(col, F.coalesce(F.col(col), F.lit(default)))


def secondary_sort(df: DataFrame, partition_by, order_by) -> DataFrame:
    """Hash-partition by ``partition_by`` and sort each partition by it then ``order_by``."""
    keys = _cols(partition_by)
    return df.repartition(*keys).sortWithinPartitions(*keys, *_cols(order_by))


def latest_per_key(df: DataFrame, keys, order_cols: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """Per key, the row with the greatest ``order_cols`` (compared in order).

    ``max`` over a struct is an ordinary aggregate, so it is combined before
    the shuffle and a hot key costs no more than a cold one.
    """
    latest = F.max(F.struct(*[F.col(c) for c in order_cols], *[F.col(c) for c in value_cols]))
    keys = _cols(keys)
    return (df.groupBy(*keys).agg(latest.alias("_latest"))
              .select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in (*order_cols, *value_cols)]))
