"""Fast exact tokenisation of whole texts with a `tokenizers` vocabulary file.

Byte-pair encoders first cut a text into pieces (words, numbers, runs of
punctuation or white space) and encode each piece on its own.  Corpora repeat
their words, so `PieceEncoder` cuts whole batches of texts with numpy, encodes
each distinct piece once with the library, and copies the remembered ids for
every further occurrence.  The ids equal those of encoding the whole text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_PRINTABLE = np.zeros(256, bool)
_PRINTABLE[33:127] = True

# A slice of texts handled at once, in bytes, so that working arrays stay small.
_SLICE_BYTES = 4_000_000
# New pieces encoded as one text.
_JOINED_PIECES = 10_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in `folder`, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _cuts(data: np.ndarray, special: re.Pattern[bytes] | None) -> np.ndarray:
    """Marks each byte that certainly starts a new piece.

    A piece never runs from a letter into another visible character, nor from
    a visible character into white space.  Where a non-ASCII character could
    itself be white space or a symbol, no cut is made: a longer piece costs
    time, not correctness.
    """
    before, here = data[:-1], data[1:]
    letter = _LETTER[before]
    # Two-byte Latin-1 letters (lead C3, without the signs at 97 and B7) and Cyrillic ones.
    lead = np.zeros(len(before), np.uint8)
    lead[1:] = data[:-2]
    letter |= ((lead == 0xC3) & (before != 0x97) & (before != 0xB7)) | (lead == 0xD0) | (lead == 0xD1)
    cut = np.zeros(len(data), bool)
    cut[1:] = (_SPACE[here] & (letter | _PRINTABLE[before])) | (
        letter & _PRINTABLE[here] & ~_LETTER[here]
    )
    if special is not None:
        for found in special.finditer(data.tobytes()):
            cut[found.start() + 1 : found.end()] = False
    return cut


class PieceEncoder:
    """Encodes texts, remembering the ids of about `max_pieces` distinct pieces."""

    def __init__(self, path: str, max_pieces: int = 400_000) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._max_pieces = max_pieces
        added = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._special = re.compile(b"|".join(re.escape(t.encode()) for t in added)) if added else None
        self._id_bytes = self._bytes_per_id()
        self._reset()

    def _bytes_per_id(self) -> np.ndarray | None:
        """How many bytes of text each id stands for, if the vocabulary spells texts byte by byte."""
        coder = self._tokenizer
        if coder.normalizer is not None or not isinstance(coder.pre_tokenizer, ByteLevel):
            return None
        vocabulary = coder.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        return sizes

    def _reset(self) -> None:
        self._number: dict[str, int] = {}
        self._ids = np.zeros(1 << 16, np.uint32)
        self._start = np.zeros(1 << 16, np.int64)
        self._count = np.zeros(1 << 16, np.int64)
        self._used = 0

    def _store(self, pieces: list[str], ids: np.ndarray, counts: np.ndarray) -> None:
        """Remember the ids of new pieces, given one after another."""
        first, used = len(self._number), self._used + len(ids)
        last = first + len(pieces)
        while used > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        while last > len(self._start):
            self._start = np.concatenate([self._start, np.zeros_like(self._start)])
            self._count = np.concatenate([self._count, np.zeros_like(self._count)])
        self._ids[self._used : used] = ids
        self._start[first:last] = self._used + np.cumsum(counts) - counts
        self._count[first:last] = counts
        self._number.update(zip(pieces, range(first, last), strict=True))
        self._used = used

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces and remember them.

        A call of the library costs more than a short piece.  A piece that begins with
        a space after one that ends in a visible character is certainly cut off from it,
        so such pieces are encoded as one text.
        """
        alone = []
        joined: list[str] = []
        for piece in pieces:
            simple = piece[0] == " " and piece[-1] > " " and piece[-1].isalnum()
            (joined if simple else alone).append(piece)
        if alone:
            found = self._tokenizer.encode_batch_fast(alone, add_special_tokens=False)
            ids = [each.ids for each in found]
            counts = np.fromiter(map(len, ids), np.int64, len(ids))
            self._store(alone, np.fromiter(chain.from_iterable(ids), np.uint32, int(counts.sum())), counts)
        for first in range(0, len(joined), _JOINED_PIECES):
            some = joined[first : first + _JOINED_PIECES]
            self._store(some, *self._encode_joined(some))

    def _encode_joined(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of pieces encoded as one text, and how many each has."""
        if self._id_bytes is None:
            found = self._tokenizer.encode("".join(pieces), add_special_tokens=False)
            ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
            at = np.fromiter(chain.from_iterable(found.offsets), np.int64, 2 * len(found.ids))[::2]
            counts = np.bincount(np.searchsorted(ends, at, side="right"), minlength=len(pieces))
            return np.array(found.ids, np.uint32), counts
        # Each id stands for a fixed run of bytes, so the pieces' ends say which ids are theirs.
        [found] = self._tokenizer.encode_batch_fast(["".join(pieces)], add_special_tokens=False)
        ids = np.array(found.ids, np.uint32)
        ends = np.cumsum(np.fromiter((len(p.encode()) for p in pieces), np.int64, len(pieces)))
        until = np.searchsorted(np.cumsum(self._id_bytes[ids]), ends, side="right")
        return ids, np.diff(until, prepend=0)

    def _recall(self, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of remembered pieces one after another, and how many each has."""
        counts = self._count[number]
        until = np.cumsum(counts)
        source = np.arange(until[-1] if len(until) else 0)
        return self._ids[source + np.repeat(self._start[number] - (until - counts), counts)], counts

    def _forget_all_but(self, pieces: list[str]) -> None:
        number = np.fromiter(map(self._number.__getitem__, pieces), np.int64, len(pieces))
        ids, counts = self._recall(number)
        self._reset()
        self._store(pieces, ids, counts)

    def _encode_slice(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(ends), np.int64)
        special = self._special if self._special and self._special.search(data.tobytes()) else None
        cut = _cuts(data, special)
        cut[0] = True
        cut[ends[ends < len(data)]] = True
        starts = np.flatnonzero(cut)
        bounds = np.append(starts, len(data)).astype(np.int32)
        pieces = pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(data))
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [p for p in distinct if p not in self._number]
        if len(self._number) + len(new) > self._max_pieces:
            # What this slice uses again is what later texts are likely to use.
            self._forget_all_but([p for p in distinct if p in self._number])
        self._learn(new)
        number = np.fromiter(map(self._number.__getitem__, distinct), np.int64, len(distinct))
        each = number[coded.indices.to_numpy(zero_copy_only=False)]
        ids, counts = self._recall(each)
        last_piece = np.searchsorted(starts, ends)
        return ids, np.concatenate([[0], np.cumsum(counts)])[last_piece]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The token ids (uint32) of each text in turn; null is an empty text."""
        texts = texts.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _SLICE_BYTES)) - 1)
            last = min(last, len(texts))
            ends = offsets[first + 1 : last + 1] - offsets[first]
            ids, until = self._encode_slice(data[offsets[first] : offsets[last]], ends)
            begin = 0
            for end in until:
                yield ids[begin:end]
                begin = end
            first = last


_ENCODERS: dict[str, PieceEncoder] = {}


def encoder(path: str) -> PieceEncoder:
    """This process's encoder for a vocabulary file; it keeps its pieces from task to task."""
    if path not in _ENCODERS:
        _ENCODERS[path] = PieceEncoder(path)
    return _ENCODERS[path]
