"""The corpus preparation on small tables of made-up texts."""

import pytest

from corpus_pipeline import STAGES, drop_near_duplicates, drop_shared_lines


def lines(name, count=12, words=8):
    return [" ".join(f"{name}{i}x{j}" for j in range(words)) for i in range(count)]


def write_tables(spark, folder, docs):
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 5 == 0)) for i in range(0, 40)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, " ".join(lines("b0c", 1, 15)))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_rows_that_repeat_an_id_are_judged_by_their_own_text(spark):
    one, two, three = (" ".join(f"{name}{i}" for i in range(40)) for name in "abc")
    docs = [(1, one), (2, one + " end"), (2, two), (3, three), (3, two + " end"), (3, three), (None, one), (4, ""), (5, "")]
    got = drop_near_duplicates(spark, spark.createDataFrame(docs, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, got), key=str) == sorted([(1, one), (2, two), (3, three), (None, one), (4, ""), (5, "")], key=str)


def test_near_copies_go_although_shared_lines_go_first(spark):
    notice, docs = "All rights reserved by the made-up press", []
    for i in range(20):
        own = lines(f"d{i}l")
        docs.append((i, "\n".join([notice, *own])))
        docs.append((100 + i, "\n".join([notice, *own[:i % 12], own[i % 12] + " changed", *own[i % 12 + 1:]])))
        docs.append((200 + i, docs[-2][1]))
    table = spark.createDataFrame(docs, "doc_id long, text string")
    left = drop_shared_lines(spark, table, "")
    texts = {r.doc_id: r.text for r in left.collect()}
    assert {i for i, t in texts.items() if notice in t} == {0, 100, 200}
    assert {r.doc_id for r in drop_near_duplicates(spark, left, "").collect()} == set(range(20))


@pytest.mark.parametrize("empty", [False, True])
def test_all_stages_keep_other_columns_and_take_odd_rows(spark, tmp_path, empty):
    docs = [(i, "\n".join(lines(f"e{i}f", 5)), i, f"a{i}", 7, 0) for i in range(30)]
    docs += [(31, None, 1, None, 7, 0), (32, "", 1, "x", 7, 0), (None, "no id", 1, "y", 7, 0), (33, "before " + " ".join(lines("b0c", 1, 15)) + " after", 33, "z", 7, 0)]
    table = spark.createDataFrame(docs[:0] if empty else docs, "doc_id long, text string, hits int, `n.lines` string, others int, n_chars int")
    write_tables(spark, str(tmp_path), table)
    for name, stage in STAGES[:-1]:
        kept = stage(spark, table, str(tmp_path))
        assert kept.columns == table.columns, name
        kept.write.parquet(f"{tmp_path}/{name}")
        table = spark.read.parquet(f"{tmp_path}/{name}")
    rows = {r.doc_id: r for r in table.collect()}
    if not empty:
        assert len(rows) >= 25 and all(r.others == 7 for r in rows.values())
        assert all(rows[i]["hits"] == i and rows[i]["n.lines"] == f"a{i}" for i in rows if i is not None and i < 30)
        assert rows[33].text == "before  after" and rows[33].n_chars == 13
    packed = STAGES[-1][1](spark, table, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(rows)
