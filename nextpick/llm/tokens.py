"""Executor-side tokenization of text columns into token ids."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from nextpick.functions.matrices import counts_to_offsets
from nextpick.llm.words import TOKEN_ID, binary_column, raw_bytes

# Per-task cache limit, enough for the token ids of about a million distinct words.
CACHE_BYTES = 32 << 20
CHUNKS_PER_CALL = 512

# Punctuation that is split from the preceding word, so the word is encoded once regardless of what follows it.
PUNCTUATION = '.,:;!?)"#$%&*'


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return each token's byte length, or None if a token could span a :func:`_chunk_start_mask` boundary."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added = tokenizer.get_added_tokens_decoder()
    vocabulary = tokenizer.get_vocab()
    supports_chunking = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(tokenizer.model, models.BPE)
        and not (
            tokenizer.model.continuing_subword_prefix
            or tokenizer.model.end_of_word_suffix
        )
        and vocabulary.keys() >= set(pre_tokenizer.alphabet())
        and not any(
            set(token.content) & {" ", *PUNCTUATION} or token.content[0].isalpha()
            for token in added.values()
        )
        and not any(
            token.lstrip or token.rstrip or token.single_word
            for token in added.values()
        )
    )
    if not supports_chunking:
        return None
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    lengths[list(added)] = [len(token.content.encode()) for token in added.values()]
    return lengths


def _chunk_start_mask(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of guaranteed token boundaries in concatenated texts, with one entry per byte plus the end.

    A boundary is a ``PUNCTUATION`` character after a letter, or a space that cannot be inside a whitespace run.
    Only an ASCII neighbour can rule out such a run.
    """
    is_visible = data - np.uint8(ord("!")) <= ord("~") - ord("!")
    is_letter = np.append(
        (data | 0x20) - np.uint8(ord("a")) <= ord("z") - ord("a"), False
    )
    is_start = np.zeros(len(data) + 1, bool)
    after_word = np.flatnonzero(is_letter[:-2] & is_visible[1:] & ~is_letter[1:-1]) + 1
    is_start[after_word] = np.isin(data[after_word], list(PUNCTUATION.encode()))
    is_letter[text_offsets] = False
    is_start[:-1] |= (data == ord(" ")) & (
        np.append(False, is_visible)[:-1] | is_letter[1:]
    )
    return is_start


class Encoder:
    """Caching tokenizer wrapper that returns the same ids as encoding whole texts without adding special tokens.

    A byte-level tokenizer encodes each word and its leading space independently, so texts are split into such chunks
    and each distinct chunk is encoded once. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(self._tokenizer)
        self._chunks = self._chunk_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offsets into them. A null text has no tokens."""
        data, text_offsets = raw_bytes(texts)
        if self._token_bytes is None:
            return self._tokenize(data, text_offsets)
        is_boundary = _chunk_start_mask(data, text_offsets)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids, chunk_offsets = raw_bytes(self._ids_of(binary_column(data, boundaries)))
        return (
            ids.view(TOKEN_ID),
            chunk_offsets[np.searchsorted(boundaries, text_offsets)]
            // TOKEN_ID.itemsize,
        )

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        if self._chunks.nbytes + self._chunk_ids.nbytes > CACHE_BYTES:
            self._chunks = self._chunk_ids = pa.array([], pa.binary())
        # Dictionary encoding orders values by first occurrence, so cached chunks keep their indices.
        num_cached = len(self._chunks)
        encoded = pa.concat_arrays([self._chunks, chunks]).dictionary_encode()
        self._chunks = encoded.dictionary
        self._chunk_ids = pa.concat_arrays(
            [self._chunk_ids, self._encode_chunks(encoded.dictionary[num_cached:])]
        )
        return self._chunk_ids.take(encoded.indices[num_cached:])

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Encode chunks as concatenated text, which halves the cost, then split the ids using token byte lengths."""
        data, offsets = raw_bytes(chunks)
        merge_with_previous = _chunk_start_mask(data, offsets)[offsets]
        merge_with_previous[::CHUNKS_PER_CALL] = False
        ids, _ = self._tokenize(data, offsets[~merge_with_previous])
        return binary_column(
            ids, np.searchsorted(counts_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _tokenize(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        ids = [np.empty(0, TOKEN_ID)]
        for start, end in pairwise(offsets.tolist()):
            (encoding,) = self._tokenizer.encode_batch_fast(
                [str(data[start:end], "utf-8")], add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, TOKEN_ID))
        return np.concatenate(ids), np.cumsum([len(text_ids) for text_ids in ids])
