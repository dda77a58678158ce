"""End-to-end tests for the corpus pipeline stages. The toxic text and benchmark question are synthetic."""

from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.support import (
    CLASHING_NAMES,
    EDGE_CASE_ROWS,
    generate_text,
    make_documents_df,
)
from tests.support import Crash, crash, append_input_rows
from wardlight.llm.token_files import read_token_files

SYLLABLES = {
    "en": "th er an ing ou",
    "de": "sch ei ung ber ach",
    "fr": "eau oi que ai é",
    "es": "ción ña os ll ez",
}
QUESTION_TEMPLATE = "{} plants {} rows of beans in the garden and waters each of them twice. How many rows are watered?"
N_CLEAN = 400
TOXIC = range(400, 460)
COPIES = range(460, 480)
LEAKS = range(480, 490)


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    def get_language(doc_id):
        return list(SYLLABLES)[max(doc_id % 6 - 2, 0)]

    def make_text(doc_id):
        base_text = generate_text(doc_id, 120, SYLLABLES[get_language(doc_id)])
        if doc_id in COPIES:
            return make_text(doc_id % 6) + " more" * (doc_id % 4)
        leaked_question = QUESTION_TEMPLATE.format("Noor", doc_id)
        return f"{base_text} {'you grobbling snarfy toad' if doc_id in TOXIC else leaked_question if doc_id in LEAKS else ''}"

    data_dir = str(tmp_path_factory.mktemp("corpus"))
    doc_ids = range(LEAKS.stop)
    rows = [
        {
            "doc_id": n,
            "text": make_text(n),
            "lang": get_language(n),
            "source": "web",
            "n_chars": len(make_text(n)),
        }
        for n in doc_ids
    ]
    append_input_rows(data_dir, "documents", pa.Table.from_pylist(rows))
    labelled_ids = [doc_id for doc_id in doc_ids if doc_id % 5]
    is_toxic = pa.array([int(doc_id in TOXIC) for doc_id in labelled_ids], "int32")
    append_input_rows(
        data_dir, "labels", pa.table({"doc_id": labelled_ids, "toxic": is_toxic})
    )
    append_input_rows(
        data_dir,
        "benchmark",
        pa.table({"item_id": [1], "text": [QUESTION_TEMPLATE.format("Lena", 4)]}),
    )
    return data_dir


def test_pipeline_filters_each_stage_and_resumes_after_failure(
    spark, corpus, work, monkeypatch
):
    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*stages[:2], (stages[2][0], crash)])
    with pytest.raises(Crash):
        corpus_pipeline.run(spark, corpus, work)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*((name, crash) for name, _ in stages[:2]), *stages[2:]],
    )
    index = corpus_pipeline.run(spark, corpus, work).orderBy("start").collect()

    stage_outputs = {
        name: spark.read.parquet(f"{work}/{name}").toPandas() for name, _ in stages[:-1]
    }
    assert sorted(stage_outputs["toxicity"].doc_id) == [
        *range(N_CLEAN),
        *COPIES,
        *LEAKS,
    ]
    assert sorted(stage_outputs["near_duplicates"].doc_id) == [*range(N_CLEAN), *LEAKS]
    assert sorted(stage_outputs["decontamination"].doc_id) == [*range(N_CLEAN)]
    assert len(stage_outputs["mixing"]) / N_CLEAN == pytest.approx(0.6, abs=0.07)
    assert list(stage_outputs["mixing"].columns) == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
    ]
    assert [row.doc_id for row in index] == sorted(stage_outputs["mixing"].doc_id)
    assert read_token_files(spark, f"{work}/token_files/version=1").count() == len(
        index
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_handles_edge_cases_and_preserves_columns(
    spark, corpus, odd_documents, no_documents, name, stage
):
    result_df = stage(spark, odd_documents, corpus)
    assert result_df.dtypes == odd_documents.dtypes
    rows = result_df.collect()
    assert all(row[2:] == (None, None, None, *CLASHING_NAMES) for row in rows)
    row_counts = Counter(row[:2] for row in rows)
    if name == "near_duplicates":
        assert row_counts == Counter(set(EDGE_CASE_ROWS) - {(2, ""), (None, None)})
    elif name == "mixing":
        assert row_counts and set(row_counts) <= {
            row for row in EDGE_CASE_ROWS if row[1] and row[1].strip()
        }
    else:
        assert row_counts == Counter(EDGE_CASE_ROWS)

    empty_result_df = stage(spark, no_documents, corpus)
    assert empty_result_df.dtypes == no_documents.dtypes and empty_result_df.isEmpty()


def test_decontamination_without_broadcast_preserves_edge_case_rows(
    spark, corpus, as_if_large
):
    documents_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS, (7, QUESTION_TEMPLATE.format("Noor", 9))]
    )
    result_df = corpus_pipeline.remove_contaminated(spark, documents_df, corpus)
    assert result_df.dtypes == documents_df.dtypes
    assert Counter(row[:2] for row in result_df.collect()) == Counter(EDGE_CASE_ROWS)
