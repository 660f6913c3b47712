"""Test the pipeline end to end, from raw documents to packed sequences, feeding each stage's output to the next."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
)
from tests.llm.test_packing import expected_pieces
from tests.support import collect_sorted_rows
from tripline.llm.steps import store

QUESTION = generate_text(500, 25)
CLEAN = [(n, generate_text(n, 150 + n)) for n in range(30)] + [
    (30, generate_text(30, 40_000))
]
# The password is a fake test credential.
SECRET_TEMPLATE = f"{generate_text(44, 200)} password: {{}} {generate_text(45, 20)}"
DIRTY_DOCS = [
    (40, generate_text(40, 200).upper()),
    (41, CLEAN[0][1]),
    (42, replace_random_words(CLEAN[1][1], 1, 2)),
    (43, f"{generate_text(43, 200)} {QUESTION}"),
    (44, SECRET_TEMPLATE.format("not-a-real-password")),
    CLEAN[2],
]


@pytest.fixture
def folder(spark, tmp_path):
    documents(spark, [(1, QUESTION)]).toDF("item_id", "text", "lang").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_produces_expected_output(spark, folder):
    docs = documents(
        spark, CLEAN + DIRTY_DOCS + EDGE_CASE_ROWS, clashing=True
    ).withColumn("n_chars", lit(None).cast("long"))
    clean_ids = [doc_id for doc_id, _ in CLEAN]
    dirty_ids_after_stage = [[2, 41, 42, 43, 44], [43, 44], [44], [44]]
    for (_, stage), dirty_ids in zip(corpus_pipeline.STAGES, dirty_ids_after_stage):
        input_docs, docs = docs, store(stage(spark, docs, folder))
        assert docs.dtypes == input_docs.dtypes
        assert [doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")] == sorted(
            clean_ids + dirty_ids
        )

    expected = [*CLEAN, (44, SECRET_TEMPLATE.replace("password: {}", "[SECRET]"))]
    assert collect_sorted_rows(docs, "doc_id", "text", "n_chars") == [
        (doc_id, text, len(text)) for doc_id, text in expected
    ]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert collect_sorted_rows(
        packed, "doc_id", "piece", "start", "length", "ids"
    ) == list(expected_pieces(expected, 2048))


def test_handles_empty_input(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
