"""One entry point per query: ``job(spark, tables_dir) -> DataFrame``.

A job reads the stored tables it needs from ``tables_dir`` (one
``<name>.parquet`` dataset per table), runs the query and returns the result
as a lazy DataFrame.  Jobs whose purpose includes persisting output (text
exports, merged tables, quarantines, resumable stages, streams) write under
the folders of ``amity.sources.storage`` -- this run's folder for plain
outputs, the job's logged tables for anything resumed or replaced -- and
return what they wrote, read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, functions as F

from amity.functions.text import format_list
from amity.operators import graph as graph_ops
from amity.plans import approx, coverage, fair_scores, graph, groups, ingest, iterative, learn, pairs, profiles, ratings, reports, rules, segments
from amity.sources import storage
from amity.sources.changes import ChangeTable
from amity.sources.landing import validate_lines, parse_adjacency_lines, parse_profile_lines
from amity.sources.tables import RATINGS_SCHEMA, read_table
from amity.sources.text import keyed_lines, read_keyed_text, render_results, write_lines
from amity.streaming import ratings as streams

log = logging.getLogger(__name__)


def _persist(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once as Parquet and return the written copy.

    Jobs that both return and export a result compute it once this way; the
    copy also cuts the lineage for whatever is derived from it.  ``path`` is
    always inside the folder of the current call.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct links, written once for the job.

    Deduplicating on the (user, friend) pair spreads every list -- even one
    holding a large share of all entries -- over all tasks; queries that only
    need links use this instead of per-owner friend-set arrays.
    """
    return storage.write_round(graph_ops.edge_list(read_table(spark, tables_dir, "friend_lists")))


def _owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ids that own at least one friend-list row."""
    return read_table(spark, tables_dir, "friend_lists").select("user_id").distinct()


def _sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Friend sets, built once and written to the checkpoint folder.

    Most graph queries read the sets in several branches; Spark does not
    share the aggregation between them on its own, so sharing the written
    copy replaces repeated scans and shuffles of the friend lists.
    """
    return storage.write_round(graph_ops.friend_sets(read_table(spark, tables_dir, "friend_lists")))


# --- friend graph -----------------------------------------------------------

def recommendation_lines(recs: DataFrame) -> DataFrame:
    """``user<TAB>id,id,...`` per user, ids in ranked order; nothing after the tab when empty."""
    return keyed_lines(recs, "user_id", format_list("recommendations"))


def recommend_friends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-10 friend recommendations per user, also written as ``user<TAB>ids`` text."""
    folder = storage.run_folder(spark, "recommend_friends", tables_dir)
    recs = _persist(graph.recommend_friends(_sets(spark, tables_dir), k=10), f"{folder}/result")
    write_lines(recommendation_lines(recs), f"{folder}/text", mode="overwrite")
    return recs


def export_recommendation_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the recommendations as text lines and returns the lines as written."""
    folder = storage.run_folder(spark, "export_recommendation_text", tables_dir)
    recs = graph.recommend_friends(_sets(spark, tables_dir), k=10)
    write_lines(recommendation_lines(recs), f"{folder}/lines", mode="overwrite")
    return spark.read.text(f"{folder}/lines").withColumnRenamed("value", "line")


def read_recommendation_text(spark: SparkSession, path: str) -> DataFrame:
    """Parse exported recommendation lines back into ``user_id, recommendations``."""
    kv = read_keyed_text(spark, path, "bigint", "string")
    ids = F.filter(F.split("value", ","), lambda t: t != "")
    return kv.select(F.col("key").alias("user_id"),
                     F.transform(ids, lambda t: t.cast("bigint")).alias("recommendations"))


def friends_of_friends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every friend-of-friend candidate of each user, ascending and uncapped."""
    return graph.friends_of_friends(_sets(spark, tables_dir))


def candidate_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every friend-of-friend candidate with the number of friend lists shared with the user."""
    return graph_ops.candidate_counts(_sets(spark, tables_dir))


def two_hop_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ordered pairs of members of each friend set, with the list owner between them."""
    return graph_ops.two_hop_pairs(_sets(spark, tables_dir))


def edge_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per directed friendship link, as stored."""
    return graph_ops.edge_list(read_table(spark, tables_dir, "friend_lists"))


def follower_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each listed member, every owner whose list names them."""
    return graph.follower_lists(_links(spark, tables_dir))


def degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many owners have each friend-set size."""
    return graph.degree_distribution(_links(spark, tables_dir), _owners(spark, tables_dir))


def one_way_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links whose friend owns a list that does not name the user back."""
    return graph.one_way_links(_links(spark, tables_dir), _owners(spark, tables_dir))


def dangling_friend_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed ids without a member profile, with how many owners list them."""
    return graph.dangling_friend_ids(_links(spark, tables_dir), read_table(spark, tables_dir, "members"))


def two_hop_reach_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Friend count and distinct ids within two steps of each owner."""
    return graph.two_hop_reach_counts(_sets(spark, tables_dir))


def link_mutual_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of shared friends of the two ends of each link."""
    return graph.link_mutual_counts(_links(spark, tables_dir))


def triangle_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triangles through each member of the undirected friendship graph."""
    return graph.triangle_counts(_links(spark, tables_dir))


def clustering_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local clustering coefficient of each member of the undirected graph."""
    return graph.clustering_coefficients(_links(spark, tables_dir))


# --- requested pairs --------------------------------------------------------

def _pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pair_requests")


def _requested_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Friend sets of the members whose pairs are asked for; other lists are dropped before any are grouped."""
    lists = pairs.requested_lists(_pairs(spark, tables_dir), read_table(spark, tables_dir, "friend_lists"))
    return storage.write_round(graph_ops.friend_sets(lists))


def mutual_friend_lines(lists: DataFrame) -> DataFrame:
    return keyed_lines(lists, "pair_key", format_list("mutual_friends"))


def mutual_friend_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared friends per unordered pair, also written as ``pair_key<TAB>ids`` text."""
    folder = storage.run_folder(spark, "mutual_friend_lists", tables_dir)
    lists = _persist(pairs.mutual_friend_lists(_pairs(spark, tables_dir), _requested_sets(spark, tables_dir)),
                     f"{folder}/result")
    write_lines(mutual_friend_lines(lists), f"{folder}/text", mode="overwrite")
    return lists


def export_mutual_friend_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes each pair's shared friends as text lines and returns the lines as written."""
    folder = storage.run_folder(spark, "export_mutual_friend_text", tables_dir)
    lists = pairs.mutual_friend_lists(_pairs(spark, tables_dir), _requested_sets(spark, tables_dir))
    write_lines(mutual_friend_lines(lists), f"{folder}/lines", mode="overwrite")
    return spark.read.text(f"{folder}/lines").withColumnRenamed("value", "line")


def mutual_friends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared friends of each distinct ordered requested pair, one row per friend."""
    return pairs.mutual_friends(_pairs(spark, tables_dir), _requested_sets(spark, tables_dir))


def mutual_friend_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of shared friends for every pair request."""
    return pairs.mutual_friend_counts(_pairs(spark, tables_dir), _requested_sets(spark, tables_dir))


def approx_friend_list_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jaccard overlap of the two members' friend sets for every request (computed exactly)."""
    return pairs.friend_list_similarity(_pairs(spark, tables_dir), _requested_sets(spark, tables_dir))


def mutual_friend_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched friend labels per pair, also written as ``pair_key<TAB>[label, label]`` text."""
    folder = storage.run_folder(spark, "mutual_friend_labels", tables_dir)
    labels = _persist(pairs.mutual_friend_labels(_pairs(spark, tables_dir), _requested_sets(spark, tables_dir),
                                                 read_table(spark, tables_dir, "members")), f"{folder}/result")
    write_lines(keyed_lines(labels, "pair_key", format_list("labels", ", ", brackets=True)), f"{folder}/text", mode="overwrite")
    return labels


def mutual_friend_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared friends of each requested pair with their name:zip labels."""
    return pairs.mutual_friend_profiles(_pairs(spark, tables_dir), _requested_sets(spark, tables_dir),
                                        read_table(spark, tables_dir, "members"))


# --- member profiles --------------------------------------------------------

def _members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "members")


def member_ages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each member's parsed birth date and age in completed years on 2016-03-01."""
    return profiles.member_ages(_members(spark, tables_dir))


def profile_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each member's name:zip label and comma-joined address."""
    return profiles.profile_labels(_members(spark, tables_dir))


def friend_age_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and truncated mean age of each user's friends of known age."""
    return profiles.friend_age_means(_links(spark, tables_dir), _members(spark, tables_dir))


def friend_age_report_lines(top: DataFrame) -> DataFrame:
    """``user<TAB>address,mean`` lines in rank order (a bounded top-k, so one file)."""
    value = F.concat_ws(",", F.coalesce(F.col("address"), F.lit("null")), F.col("avg_age").cast("string"))
    return keyed_lines(top.orderBy("rank").coalesce(1), "user_id", value)


def top_by_friend_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 users with the oldest friends on average, also written as ranked text lines."""
    folder = storage.run_folder(spark, "top_by_friend_age", tables_dir)
    top = _persist(profiles.top_by_friend_age(_links(spark, tables_dir), _members(spark, tables_dir)),
                   f"{folder}/result")
    write_lines(friend_age_report_lines(top), f"{folder}/text", mode="overwrite")
    return top


def friend_age_chain_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The oldest-friends ranking as three persisted, resumable stages.

    1. every user's mean friend age as ``user<TAB>mean`` text;
    2. the twenty best, read back from stage 1, before any address lookup;
    3. ranks and addresses.
    Each stage's output is recorded in the job's log only once it is fully
    written.  A run skips every stage the log already holds, so a job stopped
    after any stage resumes where it left off, and output of a stage stopped
    midway is never read.  Stages made from other input files than today's
    are run again.
    """
    folder = storage.job_folder(spark, "friend_age_chain_resume", tables_dir)
    here = storage.run_folder(spark, "friend_age_chain_resume", tables_dir)
    log = f"{folder}/stages"
    inputs = storage.files_digest(spark, f"{tables_dir}/friend_lists.parquet", f"{tables_dir}/members.parquet")

    def stage(name: str, build) -> str:
        done = storage.committed_path(spark, log, name)
        if done is None or inputs not in done:
            done = f"{here}/{inputs}/{name}"
            build(done)
            storage.record(spark, log, done, name)
        return done

    def means_stage(path: str) -> None:
        means = profiles.friend_age_means(_links(spark, tables_dir), _members(spark, tables_dir))
        write_lines(keyed_lines(means, "user_id", "avg_age"), path, mode="overwrite")

    def top_stage(path: str) -> None:
        means = read_keyed_text(spark, means_path, "bigint", "double").select(
            F.col("key").alias("user_id"), F.col("value").alias("avg_age"))
        profiles.rank_top(means, "avg_age", 20).write.mode("overwrite").parquet(path)

    def ranked_stage(path: str) -> None:
        ranked = profiles.attach_address(spark.read.parquet(top_path), _members(spark, tables_dir))
        ranked.select("rank", "user_id", "address", "avg_age").write.mode("overwrite").parquet(path)

    means_path = stage("means", means_stage)
    top_path = stage("top", top_stage)
    return spark.read.parquet(stage("ranked", ranked_stage))


def top_by_whole_friend_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 profiled users with the highest truncated mean friend age, with addresses."""
    return profiles.top_by_whole_friend_age(_links(spark, tables_dir), _members(spark, tables_dir))


def rank_users_by_friend_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user ranked by mean friend age, highest first."""
    return profiles.rank_users_by_friend_age(_links(spark, tables_dir), _members(spark, tables_dir))


def approx_friend_age_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median age of each user's friends."""
    return profiles.approx_friend_age_median(_links(spark, tables_dir), _members(spark, tables_dir))


# --- ratings ----------------------------------------------------------------

def _ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ratings")


def _movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "movies")


def _viewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "viewers")


def movie_mean_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating count and mean of every rated movie."""
    return ratings.movie_mean_ratings(_ratings(spark, tables_dir))


def movie_gender_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating count and mean of each movie by female and by male viewers."""
    return ratings.movie_gender_means(_ratings(spark, tables_dir), _viewers(spark, tables_dir))


def rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many times each movie received each rating value."""
    return ratings.rating_histogram(_ratings(spark, tables_dir))


def duplicate_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Viewer and movie pairs rated more than once, exact repeats told apart from changes."""
    return ratings.duplicate_ratings(_ratings(spark, tables_dir))


def orphan_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings naming a movie or viewer that does not exist."""
    return ratings.orphan_ratings(_ratings(spark, tables_dir), _movies(spark, tables_dir),
                                  _viewers(spark, tables_dir))


def unrated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue movies without any rating."""
    return ratings.unrated_movies(_movies(spark, tables_dir), _ratings(spark, tables_dir))


def occupation_rating_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating count and mean per viewer occupation."""
    return ratings.occupation_rating_means(_ratings(spark, tables_dir), _viewers(spark, tables_dir),
                                           read_table(spark, tables_dir, "occupations"))


def lowest_rated_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lowest-rated movie of each genre."""
    return ratings.lowest_rated_per_genre(_movies(spark, tables_dir), _ratings(spark, tables_dir))


def genre_mean_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movie count, rating count and mean rating per genre."""
    return ratings.genre_mean_ratings(_movies(spark, tables_dir), _ratings(spark, tables_dir))


def top_rated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best-rated movies among those with at least 20 valid ratings."""
    return ratings.top_rated_movies(_ratings(spark, tables_dir), _movies(spark, tables_dir))


def viewer_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, valid ratings, distinct movies and mean rating per viewer."""
    return ratings.viewer_rating_summary(_ratings(spark, tables_dir))


def genre_pattern_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies whose genres fully match the Action-before-War pattern."""
    return ratings.genre_pattern_movies(_movies(spark, tables_dir))


def demographic_viewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Women aged 20 to 35 whose zip starts with 1."""
    return ratings.demographic_viewers(_viewers(spark, tables_dir))


def lowest_rated_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raters in the demographic of the lowest-rated Action-and-War movie."""
    return ratings.lowest_rated_audience(_movies(spark, tables_dir), _ratings(spark, tables_dir),
                                         _viewers(spark, tables_dir))


def cogroup_ratings_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings and catalogue rows grouped by every movie id of either table."""
    return ratings.cogroup_ratings_movies(_ratings(spark, tables_dir), _movies(spark, tables_dir))


def ratings_with_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bags of ratings and movie records for the five smallest movie ids, also rendered as text."""
    folder = storage.run_folder(spark, "ratings_with_movies", tables_dir)
    bags = _persist(ratings.ratings_with_movies(_ratings(spark, tables_dir), _movies(spark, tables_dir)),
                    f"{folder}/result")
    shown = render_results(bags.orderBy("movie_id").coalesce(1), "(%s,%s,%s)", "movie_id",
                           F.to_json("ratings"), F.to_json("movies"))
    write_lines(shown, f"{folder}/text", mode="overwrite")
    return bags


def upsert_latest_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upserts the ratings into a current-ratings table and returns the new version.

    The previous version, if any, is merged with the incoming rows by the same
    latest-wins rule, so re-applying the same rows changes nothing.
    """
    table = f"{storage.job_folder(spark, 'upsert_latest_ratings', tables_dir)}/current_ratings"
    merged = ratings.merge_current_ratings(storage.read_latest_version(spark, table), _ratings(spark, tables_dir))
    return spark.read.parquet(storage.publish_version(merged, table))


# --- landed lines and merges -----------------------------------------------

def _landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_lines")


def load_adjacency_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid adjacency lines as typed friend lists; invalid ones are quarantined with a reason."""
    folder = storage.run_folder(spark, "load_adjacency_lines", tables_dir)
    staged = _persist(ingest.load_adjacency_lines(_landing(spark, tables_dir)), f"{folder}/parsed_all")
    staged.where(F.col("reject_reason").isNull()).select("line_id", "user_id", "friends") \
        .write.mode("overwrite").parquet(f"{folder}/friend_lists")
    staged.where(F.col("reject_reason").isNotNull()).select("line_id", "reject_reason") \
        .write.mode("overwrite").parquet(f"{folder}/quarantine")
    storage.record(spark, _routing_log(spark, tables_dir), folder)
    return spark.read.parquet(f"{folder}/friend_lists")


def load_profile_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid ten-field profile lines as typed profiles; other lines are quarantined."""
    folder = storage.run_folder(spark, "load_profile_lines", tables_dir)
    staged = _persist(ingest.load_profile_lines(_landing(spark, tables_dir)), f"{folder}/parsed_all")
    staged.where(F.col("reject_reason").isNull()).select(
        "line_id", "user_id", "first_name", "street", "city", "state", "zip", "birth_date") \
        .write.mode("overwrite").parquet(f"{folder}/profiles")
    staged.where(F.col("reject_reason").isNotNull()).select("line_id", "reject_reason") \
        .write.mode("overwrite").parquet(f"{folder}/quarantine")
    storage.record(spark, _routing_log(spark, tables_dir), folder)
    return spark.read.parquet(f"{folder}/profiles")


def load_movie_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed movie lines parsed into catalogue rows."""
    return ingest.load_movie_lines(_landing(spark, tables_dir))


def load_rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rating lines parsed into rating rows."""
    return ingest.load_rating_lines(_landing(spark, tables_dir))


def load_viewer_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed viewer lines parsed into viewer rows."""
    return ingest.load_viewer_lines(_landing(spark, tables_dir))


ROUTED_PARSERS = {
    "adjacency": lambda df: parse_adjacency_lines(df).select("line_id", "user_id", "friends"),
    "profiles": lambda df: parse_profile_lines(df).select(
        "line_id", "user_id", "first_name", "street", "city", "state", "zip", "birth_date"),
    "movies": lambda df: ingest.load_movie_lines(df),
    "ratings": lambda df: ingest.load_rating_lines(df),
    "viewers": lambda df: ingest.load_viewer_lines(df),
}


def _routing_log(spark: SparkSession, tables_dir: str) -> str:
    return f"{storage.job_folder(spark, 'route_landing_lines', tables_dir)}/outputs"


def routed_lines(spark: SparkSession, tables_dir: str, part: str) -> DataFrame:
    """``parsed/<source>`` or ``quarantine`` of the newest complete run of ``route_landing_lines``."""
    return spark.read.parquet(f"{storage.committed_path(spark, _routing_log(spark, tables_dir))}/{part}")


def route_landing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checks every landed line by its source's rules and writes parsed and rejected lines.

    The checked lines are written once; each source's parsed table and the
    quarantine are derived from that copy.  A restart writes a complete new
    set of outputs in a folder of its own, so it neither loses nor duplicates
    a line.  The job's log names the folder once all of it is written;
    ``routed_lines`` reads the newest.
    """
    folder = storage.run_folder(spark, "route_landing_lines", tables_dir)
    checked = _persist(validate_lines(_landing(spark, tables_dir)), f"{folder}/checked")
    valid = checked.where(F.col("reject_reason").isNull())
    for source, parse in ROUTED_PARSERS.items():
        parse(valid.where(F.col("source") == source)).write.mode("overwrite").parquet(f"{folder}/parsed/{source}")
    checked.where(F.col("reject_reason").isNotNull()).select("line_id", "source", "reject_reason", "line") \
        .write.mode("overwrite").parquet(f"{folder}/quarantine")
    storage.record(spark, _routing_log(spark, tables_dir), folder)
    return ingest.route_counts(checked)


def merge_profile_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes the member table with landed profile lines upserted, as a new version."""
    table = f"{storage.job_folder(spark, 'merge_profile_updates', tables_dir)}/members"
    merged = ingest.merge_profile_updates(_members(spark, tables_dir), _landing(spark, tables_dir))
    return spark.read.parquet(storage.publish_version(merged, table))


def merge_adjacency_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes the friend-list table with landed adjacency lines upserted, as a new version."""
    table = f"{storage.job_folder(spark, 'merge_adjacency_updates', tables_dir)}/friend_lists"
    merged = ingest.merge_adjacency_updates(read_table(spark, tables_dir, "friend_lists"),
                                            _landing(spark, tables_dir))
    return spark.read.parquet(storage.publish_version(merged, table))


def refresh_recommendations_after_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merges landed adjacency updates, then republishes the friend recommendations on them."""
    folder = storage.job_folder(spark, "refresh_recommendations_after_updates", tables_dir)
    merged = ingest.merge_adjacency_updates(read_table(spark, tables_dir, "friend_lists"),
                                            _landing(spark, tables_dir))
    sets = spark.read.parquet(storage.publish_version(merged, f"{folder}/friend_lists"))
    recs = graph.recommend_friends(sets, k=10)
    return spark.read.parquet(storage.publish_version(recs, f"{folder}/recommendations"))


def profile_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of members failing each check; failing ids are written to a quarantine table."""
    folder = storage.run_folder(spark, "profile_quality_report", tables_dir)
    members = _members(spark, tables_dir)
    profiles.profile_failures(members).write.mode("overwrite").parquet(f"{folder}/quarantine")
    return profiles.profile_quality_report(members)


# --- streams ----------------------------------------------------------------
# Each stream job processes all ratings files available now and stops.  Its
# checkpoint keeps the progress, so running it again after a stop resumes
# where it left off and the final table is the same as an uninterrupted run.

def stream_rating_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appends valid ratings, with a typed rating time, to a table; invalid rows go to quarantine.

    Both outputs are file sinks with their own commit logs, so after a stop
    and restart every input row is written exactly once.
    """
    folder = storage.job_folder(spark, "stream_rating_ingest", tables_dir)
    validated = streams.validate_ratings(streams.ratings_stream(spark, tables_dir))
    valid = streams.typed_valid(validated).writeStream.format("parquet").option("path", f"{folder}/valid")
    streams.run_to_completion(valid, f"{folder}/checkpoint_valid")
    rejected = (validated.where(F.col("reject_reason").isNotNull()).drop("rated_ts")
                .writeStream.format("parquet").option("path", f"{folder}/quarantine"))
    streams.run_to_completion(rejected, f"{folder}/checkpoint_quarantine")
    return spark.read.parquet(f"{folder}/valid")


def stream_dedup_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drops exact repeated rating rows from the stream; kept rows are appended to a table.

    Files may arrive in any order: each batch is compared with the rows that
    were kept from its span of time, however old.
    """
    folder = storage.job_folder(spark, "stream_dedup_ratings", tables_dir)
    kept = ChangeTable(spark, f"{folder}/kept", lambda rows: rows)
    streams.run_batches(spark, tables_dir, f"{folder}/checkpoint", lambda batch, number: streams.add_unseen(kept, batch, number))
    return _or_empty(spark, kept.read(), RATINGS_SCHEMA)


def _or_empty(spark: SparkSession, table: DataFrame | None, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema) if table is None else table


def stream_movie_mean_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keeps each movie's rating count and mean up to date, batch by batch."""
    folder = storage.job_folder(spark, "stream_movie_mean_ratings", tables_dir)
    table = streams.movie_rating_table(spark, f"{folder}/table")
    streams.run_batches(spark, tables_dir, f"{folder}/checkpoint",
                        lambda batch, number: table.append(streams.movie_rating_state(batch), number))
    totals = _or_empty(spark, table.read(), "movie_id bigint, rating_count bigint, rating_sum double")
    return totals.select("movie_id", "rating_count", (F.col("rating_sum") / F.col("rating_count")).alias("avg_rating"))


def stream_current_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keeps the current rating per viewer and movie as ratings stream in."""
    folder = storage.job_folder(spark, "stream_current_ratings", tables_dir)
    table = streams.current_rating_table(spark, f"{folder}/table")
    streams.run_batches(spark, tables_dir, f"{folder}/checkpoint",
                        lambda batch, number: table.append(table.merge(streams.valid_rating_versions(batch)), number))
    current = _or_empty(spark, table.read(), "user_id bigint, movie_id bigint, rated_ts bigint, ingested_at timestamp, rating double")
    return current.select("user_id", "movie_id", "rating", F.timestamp_seconds("rated_ts").alias("rated_at"), "ingested_at")


def stream_hourly_rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts in-time ratings per movie and hour of rating time.

    The result holds every window so far.  Two side tables hold the late rows,
    and the windows that are closed because ``ingested_at`` has passed their
    end by two hours.
    """
    folder = storage.job_folder(spark, "stream_hourly_rating_counts", tables_dir)
    hourly = streams.HourlyCounts(spark, folder)
    streams.run_batches(spark, tables_dir, f"{folder}/checkpoint", hourly.add)
    return _or_empty(spark, hourly.counts.read(), "movie_id bigint, window_start timestamp, row_count bigint")



# --- iterative graph algorithms ---------------------------------------------

def connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The connected component (smallest member id) of every member."""
    return iterative.connected_components(_links(spark, tables_dir), _owners(spark, tables_dir))


def friend_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of every member over directed friendship links."""
    return iterative.pagerank(_links(spark, tables_dir), _owners(spark, tables_dir))


def hop_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fewest directed links from the first to the second member of every request."""
    return iterative.hop_distances(_pairs(spark, tables_dir), _links(spark, tables_dir))


def core_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The k-core number of every member of the undirected friendship graph."""
    return iterative.core_numbers(_links(spark, tables_dir), _owners(spark, tables_dir))


def label_propagation_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Friendship communities found by label propagation."""
    return iterative.label_propagation(_links(spark, tables_dir), _owners(spark, tables_dir))


# --- approximate statistics and similarity ----------------------------------

def approx_distinct_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct raters of every movie."""
    return approx.approx_distinct_raters(_ratings(spark, tables_dir))


def approx_rating_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile rating of every movie."""
    return approx.approx_rating_quantiles(_ratings(spark, tables_dir))


def approx_heavy_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies holding at least one percent of all rating rows."""
    return approx.approx_heavy_movies(_ratings(spark, tables_dir))


def approx_two_hop_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct ids within two steps of each owner."""
    return approx.approx_two_hop_reach(_links(spark, tables_dir), _owners(spark, tables_dir))


def similar_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most cosine-similar movies of every rated movie."""
    return ratings.similar_movies(_ratings(spark, tables_dir))


# --- learned models ---------------------------------------------------------

def predict_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted ratings for pairs rated from 2003 on, learned from earlier ratings."""
    return learn.predict_ratings(_ratings(spark, tables_dir))


def recommend_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten unrated catalogue movies recommended to each viewer."""
    return learn.recommend_movies(_ratings(spark, tables_dir), _movies(spark, tables_dir))


def recommend_movies_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten recommendations per panel viewer against what they liked later, beside the ten most popular movies.

    The precision of both is logged.
    """
    folder = storage.run_folder(spark, "recommend_movies_quality", tables_dir)
    judged = _persist(learn.recommend_movies_quality(read_table(spark, tables_dir, "taste_ratings")), f"{folder}/result")
    found = learn.precision(judged).first()
    log.info("precision at ten: %s by the model, %s by popularity", found.model, found.popularity)
    return judged


def predict_friend_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link probability of every non-linked friend-of-friend pair."""
    return learn.predict_friend_links(_sets(spark, tables_dir), _members(spark, tables_dir))


def movie_association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which movies viewers tend to like once they like certain others, with confidence and lift."""
    return rules.movie_association_rules(read_table(spark, tables_dir, "taste_ratings"))


def campaign_seed_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty members who together reach the most people through their friend lists."""
    return coverage.campaign_seed_members(_links(spark, tables_dir), _owners(spark, tables_dir))


def predict_friend_links_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of removed links and of other pairs by a model that saw neither; the areas under the curve go to a report."""
    scored, report = learn.predict_friend_links_quality(_links(spark, tables_dir), _members(spark, tables_dir))
    report = _persist(report, f"{storage.run_folder(spark, 'predict_friend_links_quality', tables_dir)}/report")
    log.info("link model: %s", report.first().asDict())
    return scored


def mutual_friend_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten non-friends with the most mutual friends per user, counting only links that go both ways."""
    return graph.mutual_friend_recommendations(_links(spark, tables_dir))


def movie_mean_before_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rating beside the movie's mean just before it was given."""
    return ratings.movie_mean_before_rating(_ratings(spark, tables_dir))


def export_friend_answers_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes four friend answers as console-style text, each in a folder of its own; returns the lines as written."""
    folder = storage.run_folder(spark, "export_friend_answers_text", tables_dir)
    answers = reports.friend_answer_lines(friends_of_friends(spark, tables_dir), _pairs(spark, tables_dir),
                                          storage.write_round(mutual_friend_profiles(spark, tables_dir)), top_by_whole_friend_age(spark, tables_dir))
    lines = None
    for answer, own in answers.items():
        write_lines(own, f"{folder}/{answer}")
        written = spark.read.text(f"{folder}/{answer}").select(F.lit(answer).alias("answer"), F.col("value").alias("line"))
        lines = written if lines is None else lines.unionByName(written)
    return lines


def export_movie_bags_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the bags of ``ratings_with_movies`` as nested text lines and returns the lines as written."""
    folder = storage.run_folder(spark, "export_movie_bags_text", tables_dir)
    write_lines(reports.movie_bag_lines(ratings.ratings_with_movies(_ratings(spark, tables_dir), _movies(spark, tables_dir))), f"{folder}/lines")
    return spark.read.text(f"{folder}/lines").withColumnRenamed("value", "line")


def mutual_reach_circles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Circles of members who can all reach each other along friend lists."""
    return iterative.mutual_reach_circles(_links(spark, tables_dir), _owners(spark, tables_dir))


def stream_rating_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keeps each viewer's sessions of activity up to date as ratings stream in, late ones included."""
    folder = storage.job_folder(spark, "stream_rating_sessions", tables_dir)
    found = streams.RatingSessions(spark, folder)
    streams.run_batches(spark, tables_dir, f"{folder}/checkpoint", found.add)
    return _or_empty(spark, found.read(), "user_id bigint, session_start timestamp, session_end timestamp, movie_count bigint")


def stream_rating_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records when a viewer's current rating of a movie changed, as ratings stream in; late rows can revise the record."""
    folder = storage.job_folder(spark, "stream_rating_changes", tables_dir)
    table = streams.rating_version_table(spark, f"{folder}/versions")
    streams.run_batches(spark, tables_dir, f"{folder}/checkpoint",
                        lambda batch, number: table.append(table.merge(streams.valid_rating_versions(batch)), number))
    versions = _or_empty(spark, table.read(), "user_id bigint, movie_id bigint, rated_ts bigint, ingested_at timestamp, rating double")
    return streams.rating_changes(versions)


def close_friend_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of members who are all friends with each other, for group chats."""
    return groups.close_friend_groups(_links(spark, tables_dir))


def fair_movie_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movie scores without the leanings of their raters; the leanings are written beside them."""
    folder = storage.run_folder(spark, "fair_movie_scores", tables_dir)
    scores, leanings = fair_scores.fair_movie_scores(learn.current_ratings(_ratings(spark, tables_dir)))
    leanings.write.parquet(f"{folder}/leanings")
    return _persist(scores, f"{folder}/scores")


def viewer_taste_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segments of viewers with like tastes; how well they forecast later ratings, and what each likes, is written beside them."""
    folder = storage.run_folder(spark, "viewer_taste_segments", tables_dir)
    found, errors, described = segments.viewer_taste_segments(read_table(spark, tables_dir, "taste_ratings"), _movies(spark, tables_dir))
    described.write.parquet(f"{folder}/segments")
    log.info("forecast errors: %s", _persist(errors, f"{folder}/errors").first().asDict())
    return found
