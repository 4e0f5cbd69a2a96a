from celscope.llm import tables
from tests.llm.support import make_corpus_df
from tests.support import make_df, collect_sorted_rows


def test_membership_flag_handles_edge_case_ids(spark, either_path):
    member_ids = [-(2**63), -65, -1, 0, 63, 64, 64, 2**40 + 31, 2**63 - 1]
    non_member_ids = [None, -(2**63) + 1, -64, 1, 31, 32, 127, 2**40 + 63, 2**63 - 2]
    docs = make_corpus_df(
        spark, [(doc_id, None) for doc_id in member_ids + non_member_ids]
    )
    ids_df = make_df(
        spark, "doc_id bigint", [(doc_id,) for doc_id in [*member_ids, None, 5]]
    )
    flagged_df = tables.with_membership_flag(docs, ids_df, "member")
    assert flagged_df.columns == [*docs.columns, "member"]
    rows = collect_sorted_rows(flagged_df, "doc_id", "member")
    assert [doc_id for doc_id, is_member in rows if is_member] == member_ids
    assert [
        doc_id for doc_id, is_member in rows if is_member is False
    ] == non_member_ids


def test_membership_flag_is_false_for_empty_id_table(spark):
    docs = make_corpus_df(spark, [(1, "a")])
    assert collect_sorted_rows(
        tables.with_membership_flag(docs, docs.limit(0), "member"), "member"
    ) == [(False,)]


def test_dense_ids_above_broadcast_threshold_do_not_shuffle_text(
    spark, as_if_large, monkeypatch, capsys
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_KEYS", 10)
    docs = spark.range(640).selectExpr("id AS doc_id", "'a' AS text")
    tables.with_membership_flag(docs, docs, "member").explain()
    assert "hashpartitioning" not in capsys.readouterr().out
