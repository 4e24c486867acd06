"""SentencePiece segmentation of a batch of texts by one Viterbi pass over a trie of its words."""

import gc
import re
from array import array
from collections.abc import Callable, Hashable, Iterable, Iterator
from functools import cached_property
from itertools import pairwise
from math import inf
from sys import intern

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tallyard.llm.kernels.arrays import (
    distinct,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    run_start_mask,
)
from tallyard.llm.kernels.words import make_sliced_kernel, slices

SPACE_MARKER = "▁"

_UNKNOWN_PENALTY = 10
_MAX_CACHE_ENTRIES = 300_000
# More text per trie lowers the ratio of distinct words to total words.
_TRIE_TEXT_BYTES = 6 << 20
# Bytes of text held as Python strings at a time; these use up to ten times as much memory.
_STRING_BYTES = 1 << 17
# Protobuf markers in a model file: the tag that starts each piece record, and the field that ends
# the record of a user-defined symbol.
_PIECE_TAG, _USER_DEFINED = b"\x0a", b"\x18\x04"


class _BoundedCache(dict):
    """A dictionary that memoizes a function and clears itself when full."""

    def __init__(self, function: Callable):
        self.function = function

    def __missing__(self, key: Hashable):
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        value = self[key] = self.function(key)
        return value


class Lattice:
    """Viterbi segmentation of words into scored pieces. An unknown character is its own piece.

    For a unigram model, a transition scores its piece's log probability. For a BPE model, it
    scores 0 if applying the merges reproduces the piece and its predecessor, and -inf otherwise.
    Exactly one segmentation has only valid transitions: the one that BPE produces.
    """

    def __init__(self, scores: dict[str, float], is_bpe: bool):
        self.scores = scores
        self.unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self.stems = {piece[:end] for piece in scores for end in range(len(piece) + 1)}
        self.advance = _BoundedCache(self._advance)
        self.step = _BoundedCache(self._merge_step if is_bpe else self._unigram_step)

    def split(self, words: Iterable[str]) -> Iterator[list[str]]:
        """Yield each word's pieces.

        Iterating over sorted words is a depth-first traversal of their trie. `path` is the stack
        and holds the forward score of every prefix, so each trie node is scored only once.
        """
        advance, step = self.advance, self.step
        path, prev_word = [("", 0.0, "")], ""
        for word in words:
            depth = 0
            for word_char, prev_word_char in zip(word, prev_word, strict=False):
                if word_char != prev_word_char:
                    break
                depth += 1
            del path[depth + 1 :]
            piece_prefix = path[-1][0]
            for character in word[depth:]:
                piece_prefix, candidates = advance[piece_prefix + character]
                best_score, best_piece = -inf, character
                for piece in candidates:
                    _, forward_score, prev_piece = path[-len(piece)]
                    score = forward_score + step[prev_piece, piece]
                    if score > best_score:
                        best_score, best_piece = score, piece
                        if score == 0:
                            break
                path.append((piece_prefix, best_score, best_piece))
            pieces, end, prev_word = [], len(word), word
            while end:
                pieces.append(piece := path[end][2])
                end -= len(piece)
            yield pieces[::-1]

    def _advance(self, tail: str) -> tuple[str, list[str]]:
        """Return the longest suffix that prefixes a piece, and the pieces `tail` ends with."""
        suffixes = [tail[start:] for start in range(len(tail) + 1)]
        piece_prefix = next(s for s in suffixes if s in self.stems)
        return intern(piece_prefix), [
            intern(s) for s in suffixes if s in self.scores or len(s) == 1
        ]

    def _unigram_step(self, pair: tuple[str, str]) -> float:
        return self.scores.get(pair[1], self.unknown_score)

    def _merge_step(self, pair: tuple[str, str]) -> float:
        symbols = list("".join(pair))
        while merge_scores := [
            self.scores.get(a + b, -inf) for a, b in pairwise(symbols)
        ]:
            best_idx = merge_scores.index(max(merge_scores))
            if merge_scores[best_idx] == -inf:
                break
            symbols[best_idx : best_idx + 2] = [
                symbols[best_idx] + symbols[best_idx + 1]
            ]
        return 0.0 if symbols == [piece for piece in pair if piece] else -inf


class Codec:
    """Token id encoder and decoder. SentencePiece only reads the model and normalises texts."""

    def __init__(self, model: bytes):
        self.model = model

    @cached_property
    def processor(self) -> SentencePieceProcessor:
        """The loaded SentencePiece model."""
        return SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def vocabulary(self) -> dict[str, int]:
        """Mapping from piece to id, excluding special pieces that cannot match text."""
        model = self.processor
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = list(range(len(model)))
        is_special = np.any([check(ids) for check in special_checks], axis=0)
        regular_ids = np.flatnonzero(~is_special).tolist()
        return dict(zip(model.id_to_piece(regular_ids), regular_ids, strict=True))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids, preserving nulls."""
        words, word_offsets = _split_at_markers(
            make_sliced_kernel(self._normalized, _STRING_BYTES)(texts)
        )
        words = words.dictionary_encode()
        _release_free_memory()
        encoded = self._encode_words(words.dictionary).take(words.indices)
        ids = encoded.values.to_numpy()
        offsets = encoded.offsets.to_numpy()[word_offsets]
        if (is_unknown := ids == self.processor.unk_id()).any():
            keep = ~is_unknown | run_start_mask(ids, offsets_to_row_indices(offsets))
            ids = ids[keep]
            offsets = lengths_to_offsets(row_sums(keep, offsets))
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), ids, mask=texts.is_null()
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode id lists, preserving nulls. Null or out-of-range ids map to the unknown piece."""
        ids = pc.list_flatten(id_lists).fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self.processor.unk_id()
        )
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        surfaces = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), self._surfaces.take(ids)
        )
        prefix = " " if self.processor.normalize("a").startswith(SPACE_MARKER) else ""
        joined = pc.binary_join(surfaces, b"").to_pylist()
        texts = [data.decode(errors="replace").removeprefix(prefix) for data in joined]
        return pc.if_else(id_lists.is_valid(), pa.array(texts, pa.string()), None)

    def encode_checked(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's token ids and whether they round-trip to exactly that text."""
        ids = self.encode(texts)
        decoded = make_sliced_kernel(self.decode)(ids).cast(texts.type)
        round_trips = pc.equal(decoded, texts).fill_null(True)
        return pa.StructArray.from_arrays([ids, round_trips], ["ids", "round_trip"])

    def _normalized(self, texts: pa.Array) -> pa.StringArray:
        normalized = [
            self.processor.normalize(text or "") for text in texts.to_pylist()
        ]
        return pa.array(normalized, pa.string())

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """Encode distinct words as token ids in a single trie traversal."""
        order = pc.sort_indices(words)
        sorted_words = words.take(order)
        word_iter = (
            word
            for rows in slices(sorted_words, _STRING_BYTES)
            for word in sorted_words[rows].to_pylist()
        )
        piece_to_ids = self._ids_of
        ids = array("i")
        offsets = array("i", [0])
        for pieces in self._split(word_iter):
            for piece in pieces:
                ids += piece_to_ids[piece]
            offsets.append(len(ids))
        encoded = pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids))
        return encoded.take(pc.sort_indices(order))

    def _split(self, words: Iterable[str]) -> Iterator[list[str]]:
        """Segment sorted words, keeping user-defined symbols intact (longest match first)."""
        if self._symbols is None:
            return self._lattice.split(words)
        word_parts = [self._symbols.split(word) for word in words]
        non_symbols = sorted({part for parts in word_parts for part in parts[::2]})
        pieces = dict(zip(non_symbols, self._lattice.split(non_symbols), strict=True))
        return (
            [piece for part in parts for piece in pieces.get(part, [part])]
            for parts in word_parts
        )

    @cached_property
    def _symbols(self) -> re.Pattern | None:
        records = enumerate(_iter_piece_records(self.model))
        symbols = [
            self.processor.id_to_piece(i)
            for i, data in records
            if data[-2:] == _USER_DEFINED
        ]
        longest_first = "|".join(map(re.escape, sorted(symbols, key=len, reverse=True)))
        return re.compile(f"({longest_first})") if symbols else None

    @cached_property
    def _lattice(self) -> Lattice:
        scores = self.processor.get_score(list(self.vocabulary.values()))
        return Lattice(
            dict(zip(self.vocabulary, scores, strict=True)), self._works_by_merges()
        )

    def _works_by_merges(self) -> bool:
        """Detect a BPE model by trying n-best encoding, which only unigram models support."""
        try:
            return not self.processor.nbest_encode_as_ids("a", 2)
        except RuntimeError:
            return True

    @cached_property
    def _ids_of(self) -> _BoundedCache:
        model = self.processor
        byte_ids = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]

        def encode_piece(piece: str) -> array:
            if piece in self.vocabulary:
                return array("i", [self.vocabulary[piece]])
            return array("i", [byte_ids[value] for value in piece.encode()])

        return _BoundedCache(encode_piece)

    @cached_property
    def _surfaces(self) -> pa.Array:
        model = self.processor

        def decode_special(piece_id: int) -> bytes:
            if model.is_byte(piece_id):
                return bytes.fromhex(model.id_to_piece(piece_id)[3:-1])
            return model.decode([piece_id]).encode()

        id_to_bytes = {
            i: piece.replace(SPACE_MARKER, " ").encode()
            for piece, i in self.vocabulary.items()
        }
        return pa.array(
            [id_to_bytes.get(i) or decode_special(i) for i in range(len(model))],
            pa.binary(),
        )


def make_stream_encoder(
    model: bytes,
) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    """Return a function that streams a task's batches through `Codec.encode_checked` in slices.

    Python workers are reused across tasks, so it frees its memory before later stages run.
    """

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(model)
        for texts in batches:
            for rows in slices(texts, _TRIE_TEXT_BYTES):
                _release_free_memory()
                yield codec.encode_checked(texts[rows])
        # The caches form reference cycles, so only the garbage collector can free them.
        del codec
        gc.collect()
        _release_free_memory()

    return encode


def _release_free_memory() -> None:
    """Return unused memory to the OS; the Arrow and NumPy allocators cannot reuse each other's."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _iter_piece_records(model: bytes) -> Iterator[bytes]:
    """Yield protobuf piece records in id order; the library does not expose all piece types."""
    offset = 0
    while model.startswith(_PIECE_TAG, offset):
        length = 0
        for byte_idx, byte in enumerate(model[offset + 1 : offset + 6]):
            length |= (byte & 0x7F) << 7 * byte_idx
            if byte < 0x80:
                break
        offset += byte_idx + 2 + length
        yield model[offset - length : offset]


def _split_at_markers(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Split before each run of space markers, returning the words and per-text word offsets."""
    text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    data = np.frombuffer(texts.buffers()[2], np.uint8, text_offsets[-1])
    first, second, third = SPACE_MARKER.encode()
    markers = np.flatnonzero(
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    boundaries = distinct(
        np.concatenate([markers[np.diff(markers, prepend=-4) != 3], text_offsets])
    )
    words = pa.StringArray.from_buffers(
        len(boundaries) - 1,
        pa.py_buffer(boundaries.astype(np.int32)),
        texts.buffers()[2],
    )
    return words, np.searchsorted(boundaries, text_offsets)
