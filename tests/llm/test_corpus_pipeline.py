"""End-to-end tests for the five-stage pipeline. The secret token in the test data is fake."""

import zlib

from pyspark.sql.functions import col, length

import corpus_pipeline
from tests.comparison import rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.llm.test_tokens import BYTES, ids_to_bytes, reference_token_ids
from tillmark.sources.scratch import materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    texts = {
        1: generate_text(3000, 1),
        2: generate_text(3000, 1) + " Tail.",
        3: generate_text(50, 3) + "\nHome | News | Shop",
        4: generate_text(50, 3),
        5: generate_text(50, 5) + " token=" + "made-up-value-" * 2 + " End.",
        6: "BUY!! " * 50,
        7: None,
        8: "",
        None: generate_text(50, 9),
    }
    sources = {1: "large", 2: "large"}
    input_rows = [
        (doc_id, text, None, sources.get(doc_id), None)
        for doc_id, text in texts.items()
    ]
    docs = documents(spark, [*input_rows, input_rows[2]], SCHEMA)
    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs, str(tmp_path)))
        assert result_df.dtypes == docs.dtypes
        assert result_df.filter(~col("n_chars").eqNullSafe(length("text"))).isEmpty()
        doc_ids_by_stage.append([doc_id for (doc_id,) in rows(result_df, "doc_id")])
        docs = result_df
    assert doc_ids_by_stage == [
        [None, 1, 2, 3, 3, 4, 5],
        [None, 1, 3, 5],
        [None, 1, 3, 5],
        [None, None, None, 1, 3, 3, 3, 5, 5, 5],
    ]
    mixed_texts = dict(rows(docs, "doc_id", "text"))
    assert mixed_texts[1] == texts[1] and mixed_texts[3] == texts[4]
    assert mixed_texts[5].endswith("token=[SECRET] End.")

    packed = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    assert sum(piece.piece == 0 for piece in packed) == 10
    assert all(piece.ids_crc32 == zlib.crc32(piece.ids) for piece in packed)
    assert all(piece.offset + piece.length <= 2048 for piece in packed)


def test_tokenizes_edge_case_and_long_documents_without_truncation(spark, tmp_path):
    texts = [*make_edge_case_rows(), (70, generate_text(300_000, 7))]
    input_rows = [(doc_id, text, None, None, None) for doc_id, text in texts]
    documents(spark, input_rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    pieces = rows(corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "piece", "ids")
    assert [doc_id for doc_id, piece, _ in pieces if piece == 0] == [
        None,
        6,
        50,
        51,
        51,
        70,
    ]
    longest_doc_tokens = b"".join(ids for doc_id, _, ids in pieces if doc_id == 70)
    assert longest_doc_tokens == ids_to_bytes(
        reference_token_ids(BYTES, [texts[-1][1]], 0)[0]
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents(spark, [], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
