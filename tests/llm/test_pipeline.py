"""Per-stage and end-to-end tests for the corpus pipeline. The email address is synthetic."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from idlewatt.llm.__main__ import main
from idlewatt.llm.tokenizing import read_tokenizer
from idlewatt.session import materialize
from tests.llm.corpus import add_conflicting_columns, generate_text, table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = generate_text(30, "item")
ADDRESS = "kalo.12@mail.example.com"
TEXTS = {
    1: generate_text(100, 1),
    2: generate_text(100, 1),
    3: generate_text(100, 1) + " kalo",
    4: generate_text(30_000, 4, "bb"),
    5: f"{generate_text(50, 5)} {ITEM}",
    6: f"{generate_text(50, 6)} {ADDRESS}",
    7: None,
    8: "",
    9: "404 !!",
    None: generate_text(40, "no id"),
}
ROWS = [
    (doc_id, text, {4: "bb", 6: None}.get(doc_id, "aa"), None, None)
    for doc_id, text in TEXTS.items()
]


def make_parquet_corpus(spark, folder, rows):
    docs = add_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "score", "kept", "entities", "length"
    )
    docs.coalesce(2).write.parquet(f"{folder}/documents.parquet")
    table(spark, [(1, ITEM)], "item_id").write.parquet(f"{folder}/benchmark.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    docs = make_parquet_corpus(spark, tmp_path, [*ROWS, ROWS[0]])
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    expected_ids_per_stage = [[1, 1, 2, 3, 4, 5, 6], [1, 4, 5, 6], [1, 4, 6], [1, 4, 6]]
    for (_, stage), expected_ids in zip(
        filter_stages, expected_ids_per_stage, strict=True
    ):
        input_df, docs = docs, materialize(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_df.dtypes
        assert [row.doc_id for row in docs.orderBy("doc_id").collect()] == [
            None,
            *expected_ids,
        ]

    texts = {
        row.doc_id: row.text for row in docs.filter("n_chars = length(text)").collect()
    }
    assert [doc_id for doc_id in texts if texts[doc_id] != TEXTS[doc_id]] == [
        6
    ] and ADDRESS not in texts[6]
    assert (
        docs.filter("score = kept AND kept = entities AND entities = 'mine'").count()
        == 4
    )

    tokenizer = Tokenizer.from_buffer(read_tokenizer("byte_bpe_50k.json"))
    chunks = pack(spark, docs, str(tmp_path)).orderBy("piece").collect()
    for doc_id, text in texts.items():
        *token_ids, eos_id = np.frombuffer(
            b"".join(chunk.ids for chunk in chunks if chunk.doc_id == doc_id), "<u4"
        )
        assert (tokenizer.decode(token_ids), eos_id) == (text, 0)


@pytest.mark.parametrize(("rows", "packed"), [(ROWS, {1, 4, 6, None}), ([], set())])
def test_pipeline_packs_documents_that_pass_all_filters(spark, tmp_path, rows, packed):
    make_parquet_corpus(spark, tmp_path, rows)
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    } == packed


def test_cli_writes_parquet_output(spark, tmp_path):
    make_parquet_corpus(spark, tmp_path, ROWS)
    main(["document_fingerprints", str(tmp_path), str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).count() == len(ROWS)
