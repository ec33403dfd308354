"""Batch-encode texts using a ``tokenizers`` or ``sentencepiece`` vocabulary file."""

from __future__ import annotations

import os
import re
from abc import ABC, abstractmethod
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from playtally.llm.arrays import (
    byte_lengths,
    texts_to_buffers,
    lengths_to_offsets,
    buffers_to_texts,
)

_PIECES_PER_CALL = 256
_PIECE_CACHE_SIZE = 2**19
_WORD_BOUNDARY_SEARCH_LIMIT = 2**12
# The character SentencePiece uses to represent a space.
_SPACE_MARKER = "\u2581"


class PiecewiseEncoder(ABC):
    """Encodes whole texts to token ids without truncating, padding or inserting special tokens.

    Many tokenizers preserve every byte and never merge across word boundaries. For these, ``token_lengths`` holds
    each token's byte length. Texts are then split at word boundaries and the ids of each piece are cached, which
    yields the same ids several times faster.
    """

    def __init__(self, token_lengths: np.ndarray | None) -> None:
        self._token_bytes = token_lengths
        self._pieces = pa.array([], pa.large_string())
        self._piece_ids = pa.array([], pa.list_(pa.uint32()))

    @abstractmethod
    def spellings(self) -> pa.Array:
        """Return the decoded bytes of each token, indexed by id."""

    @abstractmethod
    def _encode_text(self, text: str) -> list[int]:
        """Encode a single text directly with the underlying library."""

    def word_ends(self, data: np.ndarray, stride: int) -> list[int]:
        """Return offsets about ``stride`` bytes apart, if any, where splitting the UTF-8 data preserves all tokens."""
        starts = () if self._token_bytes is None else range(stride, len(data), stride)
        candidates = (
            start
            + np.flatnonzero(
                _find_safe_split_points(
                    data[start : start + _WORD_BOUNDARY_SEARCH_LIMIT]
                )
            )
            for start in starts
        )
        return [int(offsets[0]) for offsets in candidates if len(offsets)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids and per-text offsets. Texts must be valid UTF-8; null is treated as empty."""
        data, offsets = texts_to_buffers(texts)
        if self._token_bytes is None:
            return self._encode_between(data, offsets)
        is_start = _find_safe_split_points(data)
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        num_cached = len(self._pieces)
        pieces = pa.concat_arrays(
            [self._pieces, buffers_to_texts(data, starts)]
        ).dictionary_encode()
        piece_ids = pa.concat_arrays(
            [self._piece_ids, self._encode_pieces(pieces.dictionary[num_cached:])]
        )
        self._pieces, self._piece_ids = (
            pieces.dictionary[:_PIECE_CACHE_SIZE],
            piece_ids[:_PIECE_CACHE_SIZE],
        )
        ids = piece_ids.take(pieces.indices[num_cached:])
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(starts, offsets)
        ].astype(np.int64)

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode consecutive pieces as one string, then split the tokens back into pieces by byte offset."""
        data, offsets = texts_to_buffers(pieces)
        is_batch_boundary = ~_find_safe_split_points(data)[offsets]
        is_batch_boundary[::_PIECES_PER_CALL] = True
        ids, _ = self._encode_between(data, offsets[is_batch_boundary])
        return pa.ListArray.from_arrays(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets), ids
        )

    def _encode_between(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        texts = (
            data[start:end].tobytes().decode()
            for start, end in pairwise(offsets.tolist())
        )
        encoded = [np.array(self._encode_text(text), np.uint32) for text in texts]
        return np.concatenate([np.empty(0, np.uint32), *encoded]), lengths_to_offsets(
            [len(ids) for ids in encoded]
        )


class HuggingFaceEncoder(PiecewiseEncoder):
    """Encoder backed by the ``tokenizers`` library. ``plain_specials`` treats special token strings as plain text."""

    def __init__(self, tokenizer_json: str, plain_specials: bool = False) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = plain_specials
        vocabulary = self._tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values())
        super().__init__(
            self._byte_lengths(vocabulary)
            if self._encodes_piecewise(vocabulary)
            else None
        )

    def spellings(self) -> pa.Array:
        """Return the decoded bytes of each token, indexed by id.

        Byte-level vocabularies map visible Latin-1 bytes to themselves and the rest to code points starting at U+0100.
        """
        remapped_bytes = [
            byte
            for byte in range(256)
            if not chr(byte).isprintable() or byte == ord(" ")
        ]
        codepoint_to_byte = dict(enumerate(remapped_bytes, start=256))
        id_to_bytes = [b""] * (self.largest_id + 1)
        for token, token_id in self._tokenizer.get_vocab().items():
            id_to_bytes[token_id] = token.translate(codepoint_to_byte).encode(
                "latin-1", errors="replace"
            )
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            id_to_bytes[token_id] = token.content.encode()
        return pa.array(id_to_bytes, pa.large_binary())

    def _encode_text(self, text: str) -> list[int]:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return encoding.ids

    def _encodes_piecewise(self, vocabulary: dict[str, int]) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        model = self._tokenizer.model
        return (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and isinstance(model, BPE)
            and not (
                model.dropout
                or model.continuing_subword_prefix
                or model.end_of_word_suffix
            )
            and all(byte in vocabulary for byte in ByteLevel.alphabet())
            and not any(
                token.lstrip
                or token.rstrip
                or token.single_word
                or re.search(r"[\s.,]", token.content)
                for token in self._tokenizer.get_added_tokens_decoder().values()
            )
        )

    def _byte_lengths(self, vocabulary: dict[str, int]) -> np.ndarray:
        """Return token byte lengths. Byte-level tokens use one character per byte; added tokens are plain text."""
        lengths = np.zeros(self.largest_id + 1, np.int64)
        lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            lengths[token_id] = len(token.content.encode())
        return lengths


class SentencePieceEncoder(PiecewiseEncoder):
    """Encoder backed by SentencePiece. Input texts must include the leading space that the model normally adds."""

    def __init__(self, model: bytes) -> None:
        self._model = SentencePieceProcessor(model_proto=model)
        self._vocabulary = self._model.id_to_piece(list(range(len(self._model))))
        self._line_break = self._model.encode("\n")
        super().__init__(
            byte_lengths(self.spellings()) if self._encodes_piecewise() else None
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Replace literal space markers with spaces and encode, since the model cannot distinguish the two."""
        return super().encode(pc.replace_substring(texts, _SPACE_MARKER, " "))

    def spellings(self) -> pa.Array:
        id_to_bytes = [
            (
                bytes.fromhex(piece[3:5])
                if self._model.is_byte(piece_id)
                else piece.replace(_SPACE_MARKER, " ").encode()
            )
            for piece_id, piece in enumerate(self._vocabulary)
        ]
        return pa.array(id_to_bytes, pa.large_binary())

    def _encode_text(self, text: str) -> list[int]:
        """Encode one text. If it has no leading space, a temporary newline prefix absorbs the one the model adds."""
        if text.startswith(" ") and len(text) > 1:
            return self._model.encode(text[1:])
        return self._model.encode(f"\n{text}")[len(self._line_break) :]

    def _encodes_piecewise(self) -> bool:
        probe_text = (
            " a  "
            + "".join(map(chr, [*range(1, 0xD800), *range(0xE000, 0x20000)]))
            + " "
        )
        boundary_pattern = re.compile(
            f"[^{_SPACE_MARKER}]{_SPACE_MARKER}|\n|[A-Za-z][.,]"
        )
        return (
            self._model.normalize(probe_text)
            == f" {probe_text}".replace(" ", _SPACE_MARKER)
            and sum(map(self._model.is_byte, range(len(self._model)))) == 256
            and not any(map(boundary_pattern.search, self._vocabulary))
        )


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of guaranteed word boundaries over all byte offsets, including the end offset.

    A boundary occurs where a period or comma follows an ASCII letter, or where a space or newline follows a
    visible ASCII character or a two-byte character at or above U+00C0.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    lowercase, next_byte = data[:-1] | 0x20, data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (
        (next_byte == ord(" ")) | (next_byte == ord("\n"))
    )
    is_boundary[1:-1] |= (
        (lowercase >= ord("a"))
        & (lowercase <= ord("z"))
        & ((next_byte == ord(".")) | (next_byte == ord(",")))
    )
    return is_boundary
