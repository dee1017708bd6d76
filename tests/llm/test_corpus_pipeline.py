"""Tests that each pipeline stage's output feeds the next. The low-quality text and the credential are synthetic."""

import os

import numpy as np
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tablewright.llm.packing import assemble_sequences, tokenize_and_split
from tablewright.llm.tokens import TOKEN_DTYPE, Vocabulary
from tablewright.runtime.scratch import materialize
from tablewright.runtime.session import create_local_dataframe
from tablewright.sources.dataset import table_path
from tests.llm.corpus import (
    create_documents_df,
    replace_random_words,
    generate_edge_case_documents,
    generate_text,
)
from tests.support import assert_rows, rows_of


def write_corpus(spark, data_dir, rows, labels):
    df = create_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    df.write.parquet(table_path(str(data_dir), "documents"))
    create_local_dataframe(spark, labels, "doc_id long, quality int").write.parquet(
        table_path(str(data_dir), "labels")
    )
    return df


def test_pipeline_cleans_injected_cases_and_keeps_clean_documents(spark, tmp_path):
    clean = {doc_id: generate_text(doc_id, 150) for doc_id in range(60)}
    low_quality = {
        doc_id: generate_text(doc_id, 80).upper().replace(" ", "!! ")
        for doc_id in range(60, 90)
    }
    injected = {
        100: clean[0],
        101: replace_random_words(clean[1], 0, 2),
        102: f"{generate_text(102, 150)} password=made-up-1",
    }
    rows = [
        (doc_id, text, "ab"[doc_id % 2])
        for doc_id, text in (clean | low_quality | injected).items()
    ]
    docs_df = input_df = write_corpus(
        spark, tmp_path, rows, [(doc_id, int(doc_id < 60)) for doc_id in range(10, 80)]
    )

    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert (
            docs_df.dtypes == input_df.dtypes
            and docs_df.where("n_chars <> length(text)").isEmpty()
        )
        stage_outputs[name] = rows_of(docs_df.select("doc_id", "text"))
    assert dict(stage_outputs["quality"]) == clean | injected
    assert sorted(stage_outputs["near_duplicates"]) == [
        *clean.items(),
        (102, injected[102]),
    ]
    assert dict(stage_outputs["secrets"]) == clean | {
        102: f"{generate_text(102, 150)} password=[SECRET]"
    }
    word_counts = [
        sum(
            len(text.split())
            for doc_id, text in stage_outputs["mixing"]
            if doc_id % 2 == source
        )
        for source in (0, 1)
    ]
    assert word_counts == pytest.approx([9151 / 3, 9151 * 2 / 3], rel=0.01)
    assert_rows(
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id"),
        [row[:1] for row in stage_outputs["mixing"]],
    )


def test_every_stage_handles_edge_case_rows(spark, tmp_path):
    docs_df = write_corpus(spark, tmp_path, generate_edge_case_documents(), [])
    ids_by_stage = {
        name: rows_of(stage(spark, docs_df, str(tmp_path)).select("doc_id"))
        for name, stage in corpus_pipeline.STAGES
    }
    all_ids = {row[:1] for row in generate_edge_case_documents()}
    assert (
        len(ids_by_stage["quality"])
        == len(ids_by_stage["secrets"])
        == len(generate_edge_case_documents())
    )
    assert set(ids_by_stage["near_duplicates"]) == all_ids - {(2,), (3,)}
    assert (
        set(ids_by_stage["mixing"]) <= all_ids - {(1,), (2,), (3,)}
        and ids_by_stage["mixing"].count((5,)) == 3
    )
    assert set(ids_by_stage["packing"]) == all_ids


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert_rows(corpus_pipeline.run(spark, str(tmp_path)), [])


def test_packing_stage_preserves_all_tokens(spark, tmp_path):
    docs_df = create_documents_df(
        spark,
        [
            (1, generate_text(1, 3000), "a"),
            (2, generate_text(2, 40), "a"),
            (2, generate_text(2, 40), "a"),
            (3, None, "b"),
        ],
    )
    vocabulary = Vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1
    )
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, str(tmp_path))
    chunks = [
        (doc_id, token_ids.tobytes())
        for _, doc_ids, lengths, input_ids in rows_of(assemble_sequences(packed_df))
        for doc_id, token_ids in zip(
            doc_ids,
            np.split(np.array(input_ids, TOKEN_DTYPE), np.cumsum(lengths)),
            strict=False,
        )
    ]
    assert_rows(tokenize_and_split(docs_df, vocabulary).select("doc_id", "ids"), chunks)
