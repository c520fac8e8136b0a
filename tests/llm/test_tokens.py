"""Test BPE, Simple-8b and token files against the `tokenizers` library and with round trips."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scoreloom.llm.bpe import BytePairCodec
from scoreloom.llm.kernels import pieces, simple8b
from scoreloom.llm.kernels.arrays import Ragged
from scoreloom.llm.kernels.byte_pairs import BytePairModel
from scoreloom.llm.kernels.pieces import LibraryEncoder
from scoreloom.llm.kernels.segments import Segment
from scoreloom.llm.token_files import read_token_files, write_token_files
from scoreloom.llm.tokenizer_files import (
    BYTE_LEVEL_TOKENIZER,
    WORD_LEVEL_TOKENIZER,
    tokenizer_path,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    as_lists,
    as_ragged,
    documents,
    unpack_token_ids,
    library,
    reference_token_ids,
    generate_text,
)

TRICKY_CHARS = [*" \n\t\r\x0b\x00\x1c\x85\xa0\u2003.,!'~<Σ\u0301\u0558"]
TRICKY_CHARS += ["'s", "'ll", "the", "aaa", "é", "12", "<|endoftext|>"]
TRICKY_TEXTS = st.lists(
    st.lists(st.sampled_from(TRICKY_CHARS) | st.text(max_size=3), max_size=14).map(
        "".join
    ),
    max_size=5,
)
TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(1, 30_000),
    "a" * 5001,
    generate_text(2, 2000).replace(" ", ""),
    *(generate_text(n, 40) for n in range(30)),
]


@pytest.fixture(scope="module")
def model() -> BytePairModel:
    return BytePairModel(library(BYTE_LEVEL_TOKENIZER).to_str())


@pytest.fixture(scope="module", params=[BYTE_LEVEL_TOKENIZER, WORD_LEVEL_TOKENIZER])
def named_encoder(request) -> tuple[str, LibraryEncoder]:
    return request.param, LibraryEncoder(library(request.param).to_str())


@settings(max_examples=400, deadline=None)
@given(TRICKY_TEXTS)
def test_batched_bpe_encoding_matches_reference_tokenizer(model, texts):
    ids = model.encode(as_ragged(texts))
    assert as_lists(ids) == [
        reference_token_ids(BYTE_LEVEL_TOKENIZER, text) for text in texts
    ]
    assert model.decode(ids).to_pylist() == texts


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_250, 50_260), max_size=8))
def test_decoding_arbitrary_ids_matches_reference_tokenizer(model, ids):
    (text,) = model.decode(
        Ragged.of_lengths(np.array(ids, "<u4"), [len(ids)])
    ).to_pylist()
    assert text == library(BYTE_LEVEL_TOKENIZER).decode(ids, skip_special_tokens=False)


def test_bpe_model_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairModel(library(WORD_LEVEL_TOKENIZER).to_str())


@settings(max_examples=400, deadline=None)
@given(texts=TRICKY_TEXTS)
def test_piecewise_encoding_matches_full_text_encoding(named_encoder, texts):
    name, encoder = named_encoder
    assert as_lists(encoder.encode(pa.array(texts, pa.string()), 9)) == [
        [*reference_token_ids(name, t), 9] for t in texts
    ]


def test_splitting_after_any_character_preserves_token_ids(named_encoder):
    name, encoder = named_encoder
    texts = [
        "{0} a{0} b {0} c{0}\n\nd{0}  ".format(chr(code_point))
        for code_point in range(0x3100)
    ]
    assert as_lists(encoder.encode(pa.array(texts), 9)) == [
        [*reference_token_ids(name, text), 9] for text in texts
    ]


def test_splits_after_accented_letters_but_not_within_whitespace():
    requested_pieces = []

    def encode_pieces(batch: pa.Array) -> Ragged:
        requested_pieces.extend(batch.to_pylist())
        return Ragged.of_lengths(np.full(len(batch), 70_000, "<u4"), [1] * len(batch))

    ids = pieces.PieceCache(encode_pieces, []).encode(
        as_ragged(["café groß à\u2029 x\u00a0 y"])
    )
    assert requested_pieces == ["café", " groß", " à\u2029 x\u00a0 y"]
    assert as_lists(ids) == [[70_000] * 3]


def test_encoding_is_correct_after_full_cache_is_cleared(model, monkeypatch):
    monkeypatch.setattr(pieces, "_CACHE_BYTES", 500)
    for text in TEXTS:
        assert as_lists(model.encode(as_ragged([text]))) == [
            reference_token_ids(BYTE_LEVEL_TOKENIZER, text)
        ]


def test_encoder_falls_back_to_full_text_when_splitting_is_unsupported():
    config = json.loads(library(BYTE_LEVEL_TOKENIZER).to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    ids = LibraryEncoder(json.dumps(config)).encode(pa.array(["one, two"]), 0)
    assert as_lists(ids) == [
        [*reference_token_ids(BYTE_LEVEL_TOKENIZER, " one, two"), 0]
    ]


def test_codec_round_trips_dataframe_column(spark):
    codec = BytePairCodec(spark, tokenizer_path(BYTE_LEVEL_TOKENIZER))
    docs_df = documents(spark, [(None, t) for t in TEXTS * 2])
    encoded_df = docs_df.withColumns(
        {"ids": codec.encode("text"), "both": codec.encode_and_decode("text")}
    )
    rows = encoded_df.withColumn(
        "decoded", codec.decode(F.nullif("ids", F.lit(b"")))
    ).collect()
    assert len(rows) == 2 * len(TEXTS)
    for row in rows:
        assert unpack_token_ids(row.ids) == reference_token_ids(
            BYTE_LEVEL_TOKENIZER, row.text
        )
        assert tuple(row.both) == (row.ids, row.decoded) and row.decoded == (
            row.text or ""
        )


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 32), st.integers(1, 260)), max_size=5),
    st.sampled_from([1, 7, 256, 1024]),
    st.sampled_from([None, 1, 15, 30]),
    st.data(),
)
def test_simple8b_round_trips_any_slice_of_ids(runs, block_size, max_bits, data):
    rng = np.random.default_rng(0)
    ids = np.concatenate(
        [[], *(2**bits - rng.integers(1, 2**bits + 1, n) for bits, n in runs)]
    ).astype("<u4")
    ids = np.append(ids, np.array([2**32 - 1] * (len(ids) % 2), "<u4"))
    segment = Segment(
        pa.array([None, 4]),
        np.array([0, 0, len(ids)]),
        simple8b.pack(ids, block_size, max_bits),
    )
    deserialized = Segment.from_bytes(segment.to_bytes())
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert deserialized.doc_ids.to_pylist() == [None, 4]
    assert np.array_equal(simple8b.unpack(deserialized.ids), ids)
    assert np.array_equal(
        simple8b.unpack(deserialized.ids, start, stop), ids[start:stop]
    )


def test_simple8b_packs_selector_and_slots_and_escapes_large_ids():
    packed = simple8b.pack(np.array([4, 70_000, 0], "<u4"), widest=15)
    assert packed.words.tolist() == [
        13 << 60 | 1 << 40 | 0 << 20 | 5
    ] and packed.escapes.tolist() == [70_000]
    assert len(simple8b.pack(np.zeros(600, "<u4")).words) == 10


def test_token_files_round_trip_all_documents_in_order(spark, tmp_path):
    rows = [
        *((50 - 3 * n, text) for n, text in enumerate(TEXTS)),
        (None, "no id"),
        (99, "twice"),
        (99, "twice"),
    ]
    output_dir = str(tmp_path / "token files")
    write_token_files(
        documents(spark, rows[:3]), output_dir, tokenizer_path(BYTE_LEVEL_TOKENIZER)
    )
    manifest_df = write_token_files(
        documents(spark, rows),
        output_dir,
        tokenizer_path(BYTE_LEVEL_TOKENIZER),
        segment_bytes=600,
    )

    start = 0
    stored_rows = read_token_files(spark, output_dir).collect()
    expected = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    for actual, (doc_id, text) in zip(
        sorted(stored_rows, key=lambda row: row.start), expected, strict=True
    ):
        assert (actual.doc_id, actual.start, unpack_token_ids(actual.ids)) == (
            doc_id,
            start,
            [*reference_token_ids(BYTE_LEVEL_TOKENIZER, text), 0],
        )
        start += len(actual.ids) // 4

    first_segment = manifest_df.orderBy("start").first()
    corrupted = bytearray(
        Path(output_dir, first_segment.file).read_bytes()[: first_segment.n_bytes]
    )
    corrupted[-9] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        Segment.from_bytes(bytes(corrupted))
