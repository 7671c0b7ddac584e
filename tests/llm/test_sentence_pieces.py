"""Tests for encoding and decoding parity with the sentencepiece library, using synthetic texts and toy models."""

from __future__ import annotations

import hashlib
import random
import struct
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from nextpick.llm import jobs
from nextpick.llm.piece_model import BYTE, CONTROL, NORMAL, UNKNOWN, PieceModel, _fields
from nextpick.llm.sentence_pieces import (
    PieceEncoder,
    decode_column,
    decode_ids,
    encode_texts,
)
from tests.helpers import to_multiset, make_df, get_physical_plan
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_edge_case_rows,
    make_documents,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def model():
    return PieceModel.read(jobs.default_tokenizer_path(jobs.PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=jobs.default_tokenizer_path(jobs.PIECE_MODEL_FILE)
    )


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def assert_encoding_matches_library(model, library, texts):
    encoded = PieceEncoder(model).encode(pa.array(texts), [], [])
    expected = library.encode(texts)
    assert [
        text[:80]
        for text, actual, ids in zip(texts, encoded.to_pylist(), expected)
        if actual != packed(ids)
    ] == []
    assert decode_column(model, encoded).to_pylist() == [
        library.decode(ids) if ids else "" for ids in expected
    ]


def field(field_number, value):
    """Serialize a single protobuf field."""

    def encode_varint(n):
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    if isinstance(value, bytes):
        return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return encode_varint(field_number << 3) + encode_varint(value)


def compile_character_map(**rule):
    """Return the precompiled character map that sentencepiece builds for a normalization rule."""
    normalizer_spec = dict(
        _fields(SentencePieceNormalizer(**rule).serialized_model_proto())
    )[3]
    return dict(_fields(normalizer_spec))[2]


def write_model(
    path,
    scores,
    leading_space=1,
    algorithm=2,
    byte_fallback=1,
    remove_spaces=0,
    rule=b"",
):
    pieces = [("<unk>", 0.0, UNKNOWN), ("<s>", 0.0, CONTROL)]
    pieces += [(f"<0x{n:02X}>", 0.0, BYTE) for n in range(256 * byte_fallback)]
    pieces += [(text, float(score), NORMAL) for text, score in scores.items()]
    piece_fields = (
        field(1, field(1, text.encode()) + field(2, score) + field(3, piece_type))
        for text, score, piece_type in pieces
    )
    normalizer_spec = field(2, rule) + field(3, leading_space) + field(4, remove_spaces)
    spec_fields = field(2, field(3, algorithm) + field(35, byte_fallback)) + field(
        3, normalizer_spec
    )
    path.write_bytes(b"".join(piece_fields) + spec_fields)
    return str(path)


def test_matches_library_on_mixed_scripts_and_whitespace(model, library):
    rng = random.Random(1)
    fragments = [
        *"     \n\r\t\x00\xa0▁�aeZéß中梦ж7.=-",
        "the",
        "ing",
        "<s>",
        "<0x41>",
        "\U0001f600",
        "\U0010ffff",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(5000)]
    assert_encoding_matches_library(model, library, texts)


def test_matches_library_on_repeated_characters_and_long_words(model, library):
    rng = random.Random(2)
    lengths = [*range(70), *range(250, 340), 1001]
    texts = [
        template.format(char * length)
        for char in " a="
        for length in lengths
        for template in ("{}", "x{}the")
    ]
    texts += [
        " " * 300_000 + "end",
        "x" * 300_001,
        "ab" * 50_000,
        "".join(rng.choices("acgt", k=50_000)),
    ]
    assert_encoding_matches_library(model, library, texts)


@pytest.mark.parametrize("seed", range(12))
def test_matches_library_with_tied_and_non_monotonic_merge_scores(tmp_path, seed):
    rng = random.Random(seed)
    pieces = ["".join(rng.choices("aab▁é", k=rng.randint(1, 4))) for _ in range(70)]
    scores = {piece: -rng.randrange((2, 5, 1000)[seed % 3]) for piece in pieces}
    path = write_model(tmp_path / "tiny.model", scores, leading_space=seed % 2)
    fragments = [*"ab é中", "aaaa", "abab", "    ", " " * 90]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(400)]
    assert_encoding_matches_library(
        PieceModel.read(path), SentencePieceProcessor(model_file=path), texts
    )


@pytest.mark.parametrize("rule_name", [None, "nmt_nfkc", "nfkc_cf"])
def test_matches_library_across_normalization_whitespace_and_byte_fallback_options(
    tmp_path, rule_name
):
    rng = random.Random(4)
    rule = compile_character_map(rule_name=rule_name) if rule_name else b""
    fragments = [
        *"aAbe    ▁\t\n\x00\x01\xa0\xa8\u0301\u0323\u0302é中ﬁ①ｶﾞ\u1100\u1161\u11a8\ufdfa\u200b",
        "\U0001d400",
    ]
    scores = {
        piece: -rng.randrange(5)
        for piece in [*"▁abéf1", "▁a", "ab", "▁▁", "fi", "é▁", "▁ab"]
    }
    for leading_space, byte_fallback, remove_spaces in product([0, 1], repeat=3):
        path = write_model(
            tmp_path / "tiny.model",
            scores,
            leading_space,
            2,
            byte_fallback,
            remove_spaces,
            rule,
        )
        model = PieceModel.read(path)
        library = SentencePieceProcessor(model_file=path)
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(2000)
        ]
        assert_encoding_matches_library(model, library, texts)
        assert_encoding_matches_library(model, library, [""])
        assert (
            PieceEncoder(model).encode(pa.array([None, ""]), [1], []).to_pylist()
            == [packed([1])] * 2
        )

        token_ids = [0, 1, *map(library.piece_to_id, ["▁", "▁", "<0x20>", *scores])]
        sequences = [rng.choices(token_ids, k=rng.randint(1, 5)) for _ in range(2000)]
        assert decode_column(
            model, pa.array(map(packed, sequences))
        ).to_pylist() == library.decode(sequences)


def test_overlapping_rules_use_leftmost_longest_match(tmp_path):
    (tmp_path / "rules.tsv").write_text("61 61\t78\n61 61 62\t79 20\n62 61\t7A\n63\t\n")
    rule = compile_character_map(rule_tsv=str(tmp_path / "rules.tsv"))
    rng = random.Random(5)
    path = write_model(tmp_path / "tiny.model", {"x": 0, "xx": -1}, rule=rule)
    texts = ["".join(rng.choices("aaabc", k=rng.randrange(20))) for _ in range(2000)]
    assert_encoding_matches_library(
        PieceModel.read(path),
        SentencePieceProcessor(model_file=path),
        [*texts, "a" * 100_001],
    )


def test_decoding_arbitrary_ids_matches_library(model, library):
    rng = random.Random(3)
    token_ids = [
        0,
        1,
        2,
        259,
        264,
        28705,
        *(3 + byte for byte in " A▁é\U0001f600".encode()),
    ]
    sequences = [rng.choices(token_ids, k=rng.randint(1, 7)) for _ in range(5000)]
    assert decode_column(
        model, pa.array(map(packed, sequences))
    ).to_pylist() == library.decode(sequences)
    assert decode_column(
        model, pa.array([None, b"", packed([99_999])])
    ).to_pylist() == ["", "", library.decode([0])]


def test_rejects_unsupported_models(spark, tmp_path):
    with pytest.raises(ValueError, match="another algorithm"):
        PieceModel.read(write_model(tmp_path / "unigram.model", {"a": 0}, algorithm=1))
    with pytest.raises(ValueError, match="end piece"):
        encode_texts(
            make_documents(spark, []),
            PieceModel.read(write_model(tmp_path / "endless.model", {"a": 0})),
        )


def test_round_trips_edge_case_rows_and_preserves_other_columns(
    either_spark, model, library
):
    docs = with_clashing_columns(make_documents(either_spark, make_edge_case_rows()))
    result = decode_ids(encode_texts(docs.withColumn("ids", docs.lang), model), model)
    assert result.columns == [*docs.columns, "ids", "n_tokens", "decoded"]
    expected_ids = [
        library.encode(row[1] or "", add_bos=True, add_eos=True)
        for row in make_edge_case_rows()
    ]
    expected = [
        (*row, packed(token_ids), len(token_ids), row[1] or "")
        for row, token_ids in zip(make_edge_case_rows(), expected_ids)
    ]
    assert to_multiset(
        result.select(*docs.columns[:4], "ids", "n_tokens", "decoded")
    ) == to_multiset(expected)


def test_round_trip_avoids_shuffle_and_handles_empty_input(spark, model):
    docs = make_df(spark, [(1, "a", "en", "web")], DOCUMENTS_SCHEMA)
    assert "Exchange" not in get_physical_plan(
        decode_ids(encode_texts(docs, model), model)
    )
    assert (
        decode_ids(encode_texts(make_documents(spark, []), model), model).collect()
        == []
    )


def test_sample_document_digests_match_library(spark, data_root, library):
    def compute_digests(doc_id, text):
        ids = library.encode(text, add_bos=True, add_eos=True)
        payloads = packed(ids), library.decode(ids).encode()
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    rows = (
        jobs.read_corpus_table(spark, f"{data_root}/sf0.01")
        .select("doc_id", "text")
        .collect()
    )
    assert to_multiset(
        jobs.sentence_piece_digests(spark, f"{data_root}/sf0.01")
    ) == to_multiset([compute_digests(*row) for row in rows])
