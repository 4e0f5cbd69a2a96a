import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from celscope.llm import queries
from tests.llm.support import CONFLICTING_COLUMNS, generate_text
from tests.support import make_arrow_table, collect_sorted_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_corpus(data_dir, rows, labels):
    docs = make_arrow_table(
        DOCUMENTS_SCHEMA,
        [(doc_id, text, lang, None, len(text or "")) for doc_id, text, lang in rows],
    )
    for name in CONFLICTING_COLUMNS:
        docs = docs.append_column(name, pa.repeat("extra", len(docs)))
    pq.write_table(docs, data_dir / "documents.parquet")
    pq.write_table(
        make_arrow_table("doc_id bigint, quality int, toxic int", labels),
        data_dir / "labels.parquet",
    )
    return docs


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, monkeypatch):
    rng = random.Random(1)
    languages = rng.choices(list(queries.LANGUAGE_WEIGHTS), [7, 1, 1, 1], k=600)
    # "zorgle" is a made-up word that stands in for toxic content.
    rows = [
        (n, generate_text(rng, 60, lang, 300) + " zorgle" * (n % 10 == 0), lang)
        for n, lang in enumerate(languages)
    ]
    edge_case_rows = [
        (600, f" {rows[1][1]}", None),
        (601, f"{rows[2][1]} more", None),
        rows[3],
    ]
    edge_case_rows += [(602, None, None), (603, "", None), (None, "en1", None)]
    docs = write_corpus(
        tmp_path, rows + edge_case_rows, [(n, 1, int(n % 10 == 0)) for n in range(300)]
    )

    stage_inputs = []

    def make_spy(stage):
        return lambda spark, docs, sf_dir: stage_inputs.append(docs.toArrow()) or stage(
            spark, docs, sf_dir
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, make_spy(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    tokenized = corpus_pipeline.run(spark, str(tmp_path)).toArrow()

    assert all(table.column_names == docs.column_names for table in stage_inputs)
    raw_ids, non_toxic_ids, exact_deduped_ids, near_deduped_ids, resampled_ids = (
        table["doc_id"].to_pylist() for table in stage_inputs
    )
    assert set(raw_ids) - set(non_toxic_ids) == set(range(0, 600, 10))
    assert (
        set(non_toxic_ids) - set(exact_deduped_ids),
        exact_deduped_ids.count(3),
    ) == ({1, 603}, 1)
    assert set(exact_deduped_ids) - set(near_deduped_ids) == {601}
    assert set(resampled_ids) < set(near_deduped_ids)
    language_shares = (
        stage_inputs[-1].to_pandas().lang.value_counts(normalize=True).to_dict()
    )
    assert language_shares == pytest.approx(queries.LANGUAGE_WEIGHTS, abs=0.04)
    assert collect_sorted_rows(tokenized, "doc_id") == collect_sorted_rows(
        stage_inputs[-1], "doc_id"
    )
    assert all(tokenized["round_trips"].to_pylist())


def test_empty_corpus(spark, tmp_path):
    write_corpus(tmp_path, [], [])
    assert collect_sorted_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
