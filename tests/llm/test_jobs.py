"""End-to-end tests for the jobs and the corpus pipeline. All credentials are fake test values."""

import runpy
import zlib
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from scoreloom.llm import jobs
from scoreloom.llm.tokenizer_files import BYTE_LEVEL_TOKENIZER, WORD_LEVEL_TOKENIZER
from scoreloom.sources.tables import table_path
from tests.llm.corpus import (
    documents,
    replace_words,
    unpack_token_ids,
    reference_token_ids,
    generate_text,
)
from tests.support import sample_data_dir, collect_sorted


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("job", [*jobs.JOBS, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    for name in ("documents", "embeddings", "labels", "pages"):
        schema = pq.read_schema(table_path(sample_data_dir("sf0.001"), name))
        pq.write_table(schema.empty_table(), table_path(str(tmp_path), name))
    assert job(spark, str(tmp_path)).collect() == []


def test_jobs_return_expected_digests(spark, tmp_path):
    data_dir = str(tmp_path)
    shared_text = "x" * 50
    text = f"é token={'x' * 50}"
    documents(spark, [(1, shared_text), (2, text)]).write.parquet(
        table_path(data_dir, "documents")
    )
    first_doc_ids = reference_token_ids(BYTE_LEVEL_TOKENIZER, shared_text)
    bpe_ids = reference_token_ids(BYTE_LEVEL_TOKENIZER, text)
    word_ids = reference_token_ids(WORD_LEVEL_TOKENIZER, text)

    def get_second_doc_row(job, *columns: str) -> tuple:
        return collect_sorted(
            job(spark, data_dir).filter("doc_id = 2").drop("doc_id"), *columns
        )[0]

    assert get_second_doc_row(jobs.substring_dedup) == (
        59,
        50,
        1,
        sha256("é token=".encode()).hexdigest(),
    )
    assert get_second_doc_row(jobs.token_files) == (
        len(first_doc_ids) + 1,
        len(bpe_ids) + 1,
        zlib.crc32(pack_token_ids([*bpe_ids, 0])),
    )
    assert get_second_doc_row(jobs.retrieval_packing, "length", "ids_crc32") == (
        len(word_ids) + 1,
        zlib.crc32(pack_token_ids([*word_ids, 2])),
    )
    assert get_second_doc_row(jobs.bpe_codec) == (
        len(bpe_ids),
        sha256(pack_token_ids(bpe_ids)).hexdigest(),
        sha256(text.encode()).hexdigest(),
    )
    assert get_second_doc_row(jobs.secret_scan) == (
        1,
        0,
        0,
        sha256(b"assign:2:58").hexdigest(),
        "assign:2:58",
    )


def test_secret_assignment_span_starts_at_key_and_detection_depends_on_value(
    spark, tmp_path
):
    # These credentials are fake test values.
    text = f'😀 API_key": "{"a" * 32}" password=1234567'
    spans = "assign:2:45,hex:13:45"
    documents(spark, [(1, text)]).write.parquet(table_path(str(tmp_path), "documents"))
    assert collect_sorted(jobs.secret_scan(spark, str(tmp_path))) == [
        (1, 1, 0, 1, sha256(spans.encode()).hexdigest(), spans)
    ]


def test_job_runs_from_cli(spark, monkeypatch, capsys):
    monkeypatch.setattr(
        "sys.argv",
        ["scoreloom.llm", "secret_scan", "--data-dir", sample_data_dir("sf0.001")],
    )
    runpy.run_module("scoreloom.llm")
    assert "n_assign" in capsys.readouterr().out


def test_pipeline_applies_all_stages(spark, tmp_path):
    passage = generate_text("passage", 60)
    clean_texts = {
        doc_id: generate_text(doc_id, 80) for doc_id in [*range(10, 20), None]
    }
    rows = [
        (1, f"{generate_text(1, 60)} ({passage})"),
        (2, f"{generate_text(2, 60)} [{passage}]"),
    ]
    rows += [(3, f"{generate_text(3, 60)} token=hunter222")]
    dropped_rows = [
        (4, None),
        (5, "too short"),
        (6, generate_text(6, 80).replace(" ", " | ")),
        (30, replace_words(clean_texts[10], 0)),
    ]
    docs = documents(
        spark, [*rows, *clean_texts.items(), *dropped_rows, (11, clean_texts[11])]
    )
    docs.write.parquet(table_path(str(tmp_path), "documents"))

    token_ids_by_doc = defaultdict(list)
    for segment in (
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
        .orderBy("start")
        .collect()
    ):
        token_ids_by_doc[segment.doc_id] += unpack_token_ids(segment.ids)
    expected = clean_texts | {
        1: rows[0][1],
        2: f"{generate_text(2, 60)} []",
        3: f"{generate_text(3, 60)} token=[REDACTED]",
    }
    assert token_ids_by_doc == {
        doc_id: [*reference_token_ids(WORD_LEVEL_TOKENIZER, text), 2]
        for doc_id, text in expected.items()
    }
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert spark.read.parquet(str(tmp_path / "out" / name)).dtypes == docs.dtypes
