import pytest

from amity import building_blocks as blocks
from amity.plans import ratings
from tests.conftest import assert_matches_sql, normalise, tables_dir

CASES = [
    (blocks.filter_field_count, blocks.FILTER_FIELD_COUNT_SQL),
    (blocks.filter_user_pair, blocks.FILTER_USER_PAIR_SQL),
    (blocks.filter_demographic, blocks.FILTER_DEMOGRAPHIC_SQL),
    (blocks.full_match, blocks.FULL_MATCH_SQL),
    (blocks.to_edges, blocks.TO_EDGES_SQL),
    (blocks.project_columns, blocks.PROJECT_COLUMNS_SQL),
    (blocks.enrich_friends, blocks.ENRICH_FRIENDS_SQL),
    (blocks.lookup_with_default, blocks.LOOKUP_WITH_DEFAULT_SQL),
    (blocks.inner_join, blocks.INNER_JOIN_SQL),
    (blocks.exclude_friends, blocks.EXCLUDE_FRIENDS_SQL),
    (blocks.ratings_of, blocks.RATINGS_OF_SQL),
    (blocks.cogroup, blocks.COGROUP_SQL),
    (blocks.mutual_counts, blocks.MUTUAL_COUNTS_SQL),
    (blocks.mean_by_key, blocks.MEAN_BY_KEY_SQL),
    (blocks.truncated_mean, blocks.TRUNCATED_MEAN_SQL),
    (blocks.collect_by_key, blocks.COLLECT_BY_KEY_SQL),
    (blocks.distinct_pairs, blocks.DISTINCT_PAIRS_SQL),
    (blocks.limit_rows, blocks.LIMIT_ROWS_SQL),
    (blocks.intersect_distinct, blocks.INTERSECT_DISTINCT_SQL),
    (blocks.pair_key, blocks.PAIR_KEY_SQL),
    (blocks.parse_number, blocks.PARSE_NUMBER_SQL),
    (blocks.parse_date, blocks.PARSE_DATE_SQL),
    (blocks.age_years, blocks.AGE_YEARS_SQL),
    (blocks.split_tag, blocks.SPLIT_TAG_SQL),
    (blocks.global_sort, blocks.GLOBAL_SORT_SQL),
    (blocks.secondary_sort, blocks.SECONDARY_SORT_SQL),
    (blocks.read_keyed_text, blocks.READ_KEYED_TEXT_SQL),
    (blocks.top_k, blocks.TOP_K_SQL),
    (blocks.lowest_rated, blocks.LOWEST_RATED_SQL),
    (blocks.top_k_per_group, blocks.TOP_K_PER_GROUP_SQL),
    (blocks.keep_empty_groups, blocks.KEEP_EMPTY_GROUPS_SQL),
    (blocks.select_users, blocks.SELECT_USERS_SQL),
    (blocks.tagged_union, blocks.TAGGED_UNION_SQL),
    (blocks.attach_address, blocks.ATTACH_ADDRESS_SQL),
    (blocks.retain_common, blocks.RETAIN_COMMON_SQL),
    (blocks.format_list, blocks.FORMAT_LIST_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_block_matches_sql(spark, job, sql, scale):
    path = tables_dir(scale)
    assert_matches_sql(job(spark, path), sql, path)


def test_blocks_agree_with_their_queries(spark):
    from amity import jobs
    path = tables_dir("odd")
    assert normalise(blocks.retain_common(spark, path).collect()) == \
        normalise(jobs.mutual_friend_labels(spark, path).collect())
    top = normalise(blocks.top_k_per_group(spark, path).collect())
    recs = {r.user_id: r.recommendations for r in jobs.recommend_friends(spark, path).collect()}
    assert {(u, r, c) for u, r, c, _ in top} == {(u, i + 1, c) for u, cs in recs.items() for i, c in enumerate(cs)}
    kept = {r.user_id for r in blocks.keep_empty_groups(spark, path).where("candidate_id is null").collect()}
    fof = {r.user_id for r in jobs.friends_of_friends(spark, path).collect()}
    assert not kept & fof
    assert blocks.lowest_rated(spark, path).count() == 1
    ordered = [r.user_id for r in blocks.global_sort(spark, path).collect()]
    ranked = [r.user_id for r in sorted(jobs.rank_users_by_friend_age(spark, path).collect(), key=lambda r: r["rank"])]
    assert ordered == ranked
    assert normalise(blocks.read_keyed_text(spark, path).collect()) == normalise(blocks.mean_by_key(spark, path).collect())
    assert blocks.write_keyed_text(spark, path).count() == blocks.mean_by_key(spark, path).count()
    assert blocks.render_results(spark, path).count() == jobs.lowest_rated_audience(spark, path).count()
    assert normalise(blocks.attach_address(spark, path).select("rank", "user_id").collect()) == \
        normalise(jobs.rank_users_by_friend_age(spark, path).select("rank", "user_id").collect())
    assert blocks.secondary_sort(spark, path).count() == blocks.mean_by_key(spark, path).count()
    assert blocks.top_k(spark, path).count() == 20
    assert blocks.select_users(spark, path).count() > 0
    kinds = {r.kind for r in blocks.tagged_union(spark, path).select("kind").distinct().collect()}
    assert kinds == {"link", "candidate"}
    assert blocks.split_fields(spark, path).count() == spark.read.parquet(f"{path}/landing_lines.parquet").count()
    assert blocks.format_list(spark, path).count() == jobs.mutual_friend_lists(spark, path).count()
