"""Test that sequence packing round-trips token IDs exactly and adds little padding."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from nextpick.llm import packing
from nextpick.llm.jobs import (
    default_tokenizer_path,
    packed_pieces,
    packing_manifest,
    training_sequences,
)
from nextpick.llm.packing import (
    assemble_sequences,
    difference,
    pack_documents,
    plan_sequences,
)
from nextpick.llm.tokens import Encoder
from tests.helpers import make_df, get_physical_plan
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_edge_case_rows,
    make_documents,
    prose,
    with_clashing_columns,
)


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


def assert_round_trip(pieces, rows, capacity):
    ids_by_doc = defaultdict(list)
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = ids_by_doc[piece.row_id, piece.doc_id, piece.doc_tokens]
        assert (piece.start, piece.length) == (
            len(token_ids),
            len(unpack_token_ids(piece.ids)),
        ) and piece.length > 0
        token_ids += unpack_token_ids(piece.ids)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity

    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    expected = [
        (row[0], *tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 0)
        for row in rows
    ]
    assert Counter(
        (doc_id, *ids) for (_, doc_id, _), ids in ids_by_doc.items()
    ) == Counter(expected)
    assert all(len(ids) == num_tokens for (*_, num_tokens), ids in ids_by_doc.items())
    return sequence_lengths


def test_packs_each_token_once_with_little_padding(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, prose(rng, int(rng.lognormvariate(3.5, 1)) + 1))
        for doc_id in range(1500)
    ]
    pieces = pack_documents(
        make_documents(spark, rows),
        default_tokenizer_path(),
        capacity=256,
        pool_bytes=1 << 18,
    )
    sequence_lengths = assert_round_trip(pieces.collect(), rows, 256)
    assert sequence_lengths.total() >= 0.98 * 256 * len(sequence_lengths)


def test_edge_case_rows_round_trip(spark):
    pieces = pack_documents(
        with_clashing_columns(make_documents(spark, make_edge_case_rows())),
        default_tokenizer_path(),
    )
    assert_round_trip(pieces.collect(), make_edge_case_rows(), 1024)


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_documents(make_documents(spark, []), default_tokenizer_path()).collect()
        == []
    )


def test_packing_avoids_shuffle_and_manifest_has_checksums(spark):
    pieces = pack_documents(
        make_df(spark, [(1, "Hello world", "en", "web")], DOCUMENTS_SCHEMA),
        default_tokenizer_path(),
    )
    assert "Exchange" not in get_physical_plan(pieces)
    assert packing_manifest(pieces).first().ids_crc32 == zlib.crc32(
        np.array([15496, 995, 0], "<u4")
    )


@pytest.mark.parametrize(
    ("text", "ids"),
    [("a a a a", [64, 257, 257, 257, 0, 9, 9, 9]), ("a a a", [64, 257, 257, 0])],
)
def test_sequences_are_padded_unless_length_is_power_of_two(spark, text, ids):
    pieces = pack_documents(
        make_documents(spark, [(1, text)]), default_tokenizer_path(), capacity=8
    )
    assert [
        unpack_token_ids(row.ids)
        for row in assemble_sequences(pieces, 8, pad_id=9).collect()
    ] == [ids]


def test_manifest_locates_every_piece_in_training_sequences(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    sequences = {
        row.sequence_id: row.ids
        for row in training_sequences(spark, data_dir).collect()
    }
    for piece in packed_pieces(spark, data_dir).collect():
        assert (
            zlib.crc32(
                sequences[piece.sequence_id][4 * piece.offset :][: 4 * piece.length]
            )
            == piece.ids_crc32
        )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_whole_text_tokenization(name):
    path = Path(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(2)
    parts = [
        *"    \n\t\x1c\x85\xa0\u2003aZé中7.'\x00",
        "'s",
        "the",
        ",",
        "#",
        "<|endoftext|>",
        "\U0001f600",
    ]
    texts = [
        None,
        *("".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(5000)),
    ]
    ids, offsets = Encoder(path.read_text(encoding="utf-8")).encode(pa.array(texts))
    expected = Tokenizer.from_file(str(path)).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        encoding.ids for encoding in expected
    ]


@pytest.mark.parametrize(
    ("windows", "sums"), [(2, [14, 16]), (3, [8, 11, 11]), (7, [4, 5, 6, 7, 8])]
)
def test_differencing_on_textbook_example(windows, sums):
    loads = np.bincount(difference([8, 7, 6, 5, 4], windows), [8, 7, 6, 5, 4])
    assert sorted(loads[loads > 0]) == sums


def test_adds_windows_instead_of_splitting_short_documents():
    doc_offsets = np.arange(11) * 60
    piece_offsets, sequence_ids = plan_sequences(doc_offsets, 100, max_piece=100)
    assert (piece_offsets.tolist(), len(set(sequence_ids))) == (
        doc_offsets.tolist(),
        10,
    )


def reference_differencing_sums(lengths, num_windows):
    """Return the sorted nonzero window sums from a naive Karmarkar-Karp that stores each partial partition in full."""
    partitions = [[length] + [0] * (num_windows - 1) for length in lengths]
    while len(partitions) > 1:
        partitions.sort(key=lambda sums: max(sums) - min(sums))
        first, second = sorted(partitions.pop()), sorted(partitions.pop(), reverse=True)
        partitions.append([a + b for a, b in zip(first, second)])
    return sorted(filter(None, partitions[0]))


def test_differencing_matches_reference():
    rng = random.Random(3)
    for _ in range(300):
        lengths = rng.sample(range(1, 10**12), rng.randint(1, 60))
        num_windows = rng.randint(1, 25)
        loads = np.bincount(difference(lengths, num_windows), lengths)
        assert sorted(loads[loads > 0]) == reference_differencing_sums(
            lengths, num_windows
        )


@pytest.mark.parametrize("count", [12, 100, 3000])
def test_window_count_increases_after_each_overflow(monkeypatch, count):
    attempts, num_retries = [], 0

    def record_attempt(lengths, windows):
        assignments = difference(lengths, windows)
        attempts.append(
            (windows, np.bincount(assignments, lengths).max() > 1024, lengths)
        )
        return assignments

    monkeypatch.setattr(packing, "difference", record_attempt)
    for seed in range(6000 // count):
        lengths = np.random.default_rng(seed).lognormal(6, 1, count).astype(int) + 1
        attempts.clear()
        plan_sequences(np.concatenate([[0], np.cumsum(lengths)]), 1024, max_piece=512)
        assert attempts[0][0] == -(-sum(attempts[0][2]) // 1024) and not attempts[-1][1]
        assert all(
            prev[1] and prev[0] < curr[0] and prev[2] == curr[2]
            for prev, curr in pairwise(attempts)
        )
        num_retries += len(attempts) - 1
    assert num_retries


@pytest.mark.parametrize("capacity", [1, 2, 7, 100])
def test_max_piece_of_one_minimizes_sequence_count(capacity):
    rng = np.random.default_rng(capacity)
    for lengths in (
        rng.integers(1, 3 * capacity + 1, 200),
        np.full(50, capacity // 2 + 1),
        [capacity] * 3,
    ):
        doc_offsets = np.concatenate([[0], np.cumsum(lengths)])
        piece_offsets, sequence_ids = plan_sequences(doc_offsets, capacity, max_piece=1)
        loads = np.bincount(sequence_ids, np.diff(piece_offsets))
        assert loads.max() <= capacity and len(loads) == -(-doc_offsets[-1] // capacity)
