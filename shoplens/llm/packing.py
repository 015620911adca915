"""Packing tokenised documents into fixed-length training sequences by minimum bin slack.

A document longer than a sequence is cut: its whole sequences are emitted as
they are and the rest joins the other documents' remainders in a window.  Each
sequence is then filled with the set of remainders whose lengths add up
closest to its capacity: a bitset of reachable sums is extended length by
length, and walking back through the bitsets yields how many of each length to
take.  Every pick contains the oldest remainder, so none waits for ever.

Work stays in the partitions of the input: no shuffle, and a corpus written in
mixed order stays mixed.  A window holds a bounded number of remainders, so
memory doesn't grow with the input.  What is left at a partition's end fills
sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from shoplens.llm.tokenizing import encoder
from shoplens.llm.workers import releasing

SEQUENCE_TOKENS = 4096
WINDOW_DOCS = 512
_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def fullest_subset(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many of each length to take so that the total comes closest to `capacity` from below.

    `counts` says how many items there are of each length.  Bit s of the
    bitset after k lengths is set if the first k lengths can total s.
    """
    reach = [1]
    mask = (1 << (capacity + 1)) - 1
    lengths = sorted((n for n in counts if 0 < n <= capacity), reverse=True)
    used: list[int] = []
    for length in lengths:
        bits, left, step = reach[-1], counts[length], 1
        while left and step * length <= capacity:
            take = min(step, left)
            bits |= (bits << (take * length)) & mask
            left, step = left - take, step * 2
        reach.append(bits)
        used.append(length)
        if bits >> capacity & 1:
            break
    total = reach[-1].bit_length() - 1
    taken: dict[int, int] = {}
    for length, before in zip(reversed(used), reversed(reach[:-1]), strict=True):
        n = 0
        while not before >> total & 1:
            total, n = total - length, n + 1
        if n:
            taken[length] = n
    return taken


class _Packer:
    """Packs one partition; `out` collects (doc_id, start, ids, doc_tokens, sequence, offset)."""

    def __init__(self, capacity: int, window: int, first_sequence: int) -> None:
        self.capacity, self.window, self.sequence = capacity, window, first_sequence
        self.by_length: dict[int, deque] = defaultdict(deque)
        self.counts: dict[int, int] = {}
        self.waiting: dict[int, tuple] = {}
        self.arrivals = 0
        self.out: list[tuple] = []

    def _emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            self.out.append((doc_id, start, ids, doc_tokens, self.sequence, offset))
            offset += len(ids)
        self.sequence += 1

    def _take(self, length: int) -> tuple:
        arrival = self.by_length[length].popleft()
        if self.counts[length] == 1:
            del self.counts[length], self.by_length[length]
        else:
            self.counts[length] -= 1
        return self.waiting.pop(arrival)

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        cut = len(ids) - len(ids) % self.capacity
        for start in range(0, cut, self.capacity):
            self._emit([(doc_id, start, ids[start : start + self.capacity], len(ids))])
        if cut < len(ids):
            self.waiting[self.arrivals] = (doc_id, cut, ids[cut:], len(ids))
            length = len(ids) - cut
            self.by_length[length].append(self.arrivals)
            self.counts[length] = self.counts.get(length, 0) + 1
            self.arrivals += 1
            if len(self.waiting) >= self.window:
                self._fill_one()

    def _fill_one(self) -> None:
        oldest = next(iter(self.waiting.values()))
        pieces = [self._take(len(oldest[2]))]
        rest = self.capacity - len(pieces[0][2])
        for length, n in fullest_subset(self.counts, rest).items():
            pieces += [self._take(length) for _ in range(n)]
        self._emit(pieces)

    def finish(self) -> None:
        while sum(length * n for length, n in self.counts.items()) >= self.capacity:
            self._fill_one()
        rest = deque(self.waiting.values())
        total = sum(len(x[2]) for x in rest)
        while total:
            room = 1 << (total.bit_length() - 1)
            total -= room
            pieces = []
            while room:
                doc_id, start, ids, doc_tokens = rest.popleft()
                pieces.append((doc_id, start, ids[:room], doc_tokens))
                if len(ids) > room:
                    rest.appendleft((doc_id, start + room, ids[room:], doc_tokens))
                room -= len(pieces[-1][2])
            self._emit(pieces)
        self.waiting, self.counts = {}, {}


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    window: int = WINDOW_DOCS,
) -> DataFrame:
    """Pack every whole text of `docs` (doc_id, text; more columns are ignored).

    Returns one row per piece: doc_id, start (the document's ids before it),
    length, ids (little-endian unsigned 32-bit integers), doc_tokens (with the
    end id), sequence_id and offset in that sequence.  A null text is empty
    and packs as its end id alone; repeated rows are packed one by one; an
    empty table gives no rows.  `capacity` must be a power of two.
    """
    if capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")

    @releasing
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(capacity, window, TaskContext.get().partitionId() << 36)
        coder = encoder(tokenizer_path)

        def flush() -> pa.RecordBatch:
            rows, packer.out = packer.out, []
            doc_id, start, ids, doc_tokens, sequence, offset = zip(*rows, strict=True)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(doc_id, pa.int64()),
                    pa.array(start, pa.int64()),
                    pa.array([len(x) for x in ids], pa.int64()),
                    pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary()),
                    pa.array(doc_tokens, pa.int64()),
                    pa.array(sequence, pa.int64()),
                    pa.array(offset, pa.int64()),
                ],
                names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )

        for batch in batches:
            names = batch.column("doc_id").to_pylist()
            for doc_id, ids in zip(names, coder.encode(batch.column("text")), strict=True):
                packer.add(doc_id, np.append(ids, np.uint32(end_id)))
                if len(packer.out) >= 2000:
                    yield flush()
        packer.finish()
        if packer.out:
            yield flush()

    return docs.select(docs["doc_id"].cast("long"), docs["text"].cast("string")).mapInArrow(pack, _SCHEMA)
