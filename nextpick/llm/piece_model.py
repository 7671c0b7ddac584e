"""Load the vocabulary of a SentencePiece BPE model (Kudo and Richardson, 2018) into arrays."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np

# The character that represents a space in pieces.
SPACE_MARK = "▁"

# Piece types, the BPE model type and field numbers from the model file's protobuf schema.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
BPE_MODEL_TYPE = 2
MODEL_FIELDS = {"piece": 1, "trainer": 2, "normalizer": 3, "denormalizer": 5}
PIECE_FIELDS = {"text": 1, "score": 2, "type": 3}
TRAINER_FIELDS = {
    "type": 3,
    "space_as_suffix": 24,
    "byte_fallback": 35,
    "unknown": 44,
    "begin": 46,
    "end": 47,
}
NORMALIZER_FIELDS = {
    "character_map": 2,
    "leading_space": 3,
    "remove_spaces": 4,
    "mark_spaces": 5,
}


class PieceModel(NamedTuple):
    """Lookup tables and settings for encoding and decoding (about 2 MB for 32,000 pieces).

    A *symbol* is a piece id, or the vocabulary size plus the code point for an out-of-vocabulary character. ``pairs``
    packs two symbols into each integer; ``merged`` and ``ranks`` hold each pair's resulting piece and merge rank.
    ``joinable`` flags the byte pairs that are adjacent in at least one piece. ``byte_ids`` is empty without byte
    fallback, and ``trie`` and ``replacements`` are empty without a character map.
    """

    surfaces: list[bytes]
    types: np.ndarray
    characters: dict[int, int]
    pairs: np.ndarray
    merged: np.ndarray
    ranks: np.ndarray
    joinable: np.ndarray
    byte_ids: np.ndarray
    unknown_id: int
    begin_id: int | None
    end_id: int | None
    leading_space: bool
    remove_spaces: bool
    trie: np.ndarray
    replacements: bytes

    @classmethod
    def read(cls, model_file: str) -> PieceModel:
        """Read a BPE model, raising ValueError if it uses a feature that would be encoded or decoded incorrectly."""
        content = Path(model_file).read_bytes()
        specs = _extract_named_fields(content, MODEL_FIELDS)
        trainer = _extract_named_fields(specs.get("trainer", b""), TRAINER_FIELDS)
        normalizer, denormalizer = (
            _extract_named_fields(specs.get(name, b""), NORMALIZER_FIELDS)
            for name in ("normalizer", "denormalizer")
        )
        pieces = [
            _extract_named_fields(value, PIECE_FIELDS)
            for number, value in _fields(content)
            if number == MODEL_FIELDS["piece"]
        ]
        types = np.array([piece.get("type", NORMAL) for piece in pieces], np.uint8)
        character_map = normalizer.get("character_map", b"")
        remove_spaces = bool(normalizer.get("remove_spaces", True))
        trie_end = 4 + int.from_bytes(character_map[:4], "little")
        trie = np.frombuffer(character_map[4:trie_end], "<u4")
        replacements = character_map[trie_end:]
        unsupported = {
            "another algorithm than BPE": trainer.get("type") != BPE_MODEL_TYPE,
            "user-defined or unused pieces": not np.isin(
                types, [NORMAL, UNKNOWN, CONTROL, BYTE]
            ).all(),
            "a rule for decoded text": denormalizer.get("character_map"),
            "a rule that writes extra spaces": remove_spaces and b"  " in replacements,
            "unmarked or trailing spaces": trainer.get("space_as_suffix")
            or not normalizer.get("mark_spaces", True),
        }
        if detected := [feature for feature, present in unsupported.items() if present]:
            raise ValueError(
                f"{model_file} is not supported, as it has {', '.join(detected)}."
            )

        texts = [piece["text"].decode().replace(SPACE_MARK, " ") for piece in pieces]
        vocab, control_vocab, byte_vocab = (
            {texts[idx]: idx for idx in np.flatnonzero(types == kind).tolist()}
            for kind in (NORMAL, CONTROL, BYTE)
        )
        byte_values = range(256 if trainer.get("byte_fallback") else 0)
        byte_ids = np.array(
            [byte_vocab[f"<0x{value:02X}>"] for value in byte_values], np.int32
        )
        special_surfaces = {
            CONTROL: b"",
            UNKNOWN: trainer.get("unknown", " ⁇ ".encode()),
        }
        surfaces = [
            special_surfaces.get(kind, text.encode())
            for text, kind in zip(texts, types.tolist())
        ]
        for value, idx in enumerate(byte_ids):
            surfaces[idx] = bytes([value])

        left, right, merged = (
            np.array(list(_enumerate_merges(vocab, len(pieces))), np.int64)
            .reshape(-1, 3)
            .T
        )
        scores = np.array(
            [struct.unpack("<f", piece.get("score", bytes(4)))[0] for piece in pieces]
        )
        joinable = np.zeros(1 << 16, bool)
        joinable[
            [
                first << 8 | second
                for idx in vocab.values()
                for first, second in pairwise(surfaces[idx])
            ]
        ] = True
        return cls(
            surfaces,
            types,
            {ord(text): idx for text, idx in vocab.items() if len(text) == 1},
            left << 32 | right,
            merged.astype(np.int32),
            np.unique(-scores, return_inverse=True)[1][merged].astype(np.int32),
            joinable,
            byte_ids,
            int(np.argmax(types == UNKNOWN)),
            control_vocab.get(trainer.get("begin", b"<s>").decode()),
            control_vocab.get(trainer.get("end", b"</s>").decode()),
            bool(normalizer.get("leading_space", True)),
            remove_spaces,
            trie,
            replacements,
        )


def _enumerate_merges(
    vocab: dict[str, int], num_pieces: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (left symbol, right symbol, piece id) for every pair of symbols that merges into a piece."""
    symbols = {
        character: num_pieces + ord(character) for character in set("".join(vocab))
    } | vocab
    for text, piece_id in vocab.items():
        for split in range(1, len(text)):
            if text[:split] in symbols and text[split:] in symbols:
                yield symbols[text[:split]], symbols[text[split:]], piece_id


def _extract_named_fields(
    message: bytes, field_numbers: dict[str, int]
) -> dict[str, int | bytes]:
    fields = dict(_fields(message))
    return {
        name: fields[number]
        for name, number in field_numbers.items()
        if number in fields
    }


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and value of each field in a serialised protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value, shift = 0, 0
        while shift == 0 or message[offset - 1] & 0x80:
            value, shift, offset = (
                value | (message[offset] & 0x7F) << shift,
                shift + 7,
                offset + 1,
            )
        return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            length = {1: 8, 5: 4}.get(wire_type) or read_varint()
            offset += length
            yield field_number, message[offset - length : offset]
