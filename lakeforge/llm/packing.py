"""Hierarchical packing of documents into fixed-length training sequences.

Documents are routed by length to context-size tiers. Windows of the longest
tier are packed first; gaps in them are filled with documents of shorter tiers,
the last of which is cut to fit, so windows come out full. Sequences of one
tier are then dealt into step groups that hold equally many tokens.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.tokens import encoder, tokenizer_json, with_end

TIERS = (4096, 2048, 1024, 512)

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
          "offset long, window int, step_group long")


class _Pool:
    """Pieces waiting for a window, found by length."""

    def __init__(self):
        self.by_length: dict[int, list] = {}
        self.lengths: list[int] = []
        self.tokens = 0

    def add(self, piece: tuple) -> None:
        n = len(piece[2])
        if n not in self.by_length:
            self.by_length[n] = []
            insort(self.lengths, n)
        self.by_length[n].append(piece)
        self.tokens += n

    def take(self, most: int) -> tuple | None:
        """The longest piece of at most ``most`` tokens."""
        at = bisect_right(self.lengths, most)
        return self._pop(at - 1) if at else None

    def longest(self, most: int) -> int:
        """The length of that piece, 0 if there is none."""
        at = bisect_right(self.lengths, most)
        return self.lengths[at - 1] if at else 0

    def shortest(self) -> tuple:
        return self._pop(0)

    def _pop(self, at: int) -> tuple:
        n = self.lengths[at]
        piece = self.by_length[n].pop()
        if not self.by_length[n]:
            del self.by_length[n], self.lengths[at]
        self.tokens -= n
        return piece


class Packer:
    """Packs a stream of documents; memory is bounded by ``buffer`` tokens and one document."""

    def __init__(self, tiers: Sequence[int] = TIERS, buffer: int = 4_000_000):
        self.tiers, self.buffer = sorted(tiers, reverse=True), buffer
        self.pool = _Pool()

    def add(self, doc: tuple, ids: np.ndarray) -> Iterator[tuple[int, list]]:
        """Take a document; yield ``(window, pieces)`` for the windows it completes."""
        longest, at = self.tiers[0], 0
        while len(ids) - at >= longest:
            yield longest, [(doc, at, ids[at:at + longest])]
            at += longest
        if at < len(ids):
            self.pool.add((doc, at, ids[at:]))
        if self.pool.tokens >= self.buffer:
            yield from self.pack()

    def pack(self) -> Iterator[tuple[int, list]]:
        """Fill windows, the longest tier first, until less than a window is left."""
        for tier, shorter in zip(self.tiers, [*self.tiers[1:], 0], strict=True):
            while self.pool.tokens >= tier and self.pool.longest(tier) > shorter:
                yield tier, self._fill(tier)

    def _fill(self, gap: int) -> list[tuple]:
        """Pieces of ``gap`` tokens together: the longest that fit, then one that is cut."""
        pieces = []
        while gap:
            if (piece := self.pool.take(gap)) is None:
                doc, at, ids = self.pool.shortest()
                piece = doc, at, ids[:gap]
                self.pool.add((doc, at + gap, ids[gap:]))
            pieces.append(piece)
            gap -= len(piece[2])
        return pieces

    def close(self) -> Iterator[tuple[int, list]]:
        """Pack what is left into ever shorter windows, each a power of two, so that nothing is padded."""
        yield from self.pack()
        while self.pool.tokens:
            window = min(self.tiers[0], 1 << (self.pool.tokens.bit_length() - 1))
            yield window, self._fill(window)


def pack(df: DataFrame, doc_id: str = "doc_id", text: str = "text", tiers: Sequence[int] = TIERS,
         end_id: int = 2, group_tokens: int = 65_536, tokenizer: str | None = None) -> DataFrame:
    """One row per piece of a document with its place in a sequence.

    Each partition of ``df`` is packed on its own in one pass, without a
    shuffle; what is left of it fills a few shorter windows. ``step_group`` numbers groups of
    sequences of one window size that hold ``group_tokens`` tokens together.
    NULL texts count as empty and become the end id alone; rows with equal ids
    are separate documents.
    """
    definition = df.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc, packer = encoder(definition.value), Packer(tiers)
        first = TaskContext.get().partitionId() << 33
        dealt, rows, number = Counter(), [], first

        def place(windows: Iterator[tuple[int, list]]) -> None:
            nonlocal number
            for window, pieces in windows:
                group = first + (dealt[window] // max(1, group_tokens // window)) * 64 + window.bit_length()
                dealt[window] += 1
                offset = 0
                for (doc, total), start, ids in pieces:
                    rows.append((doc, start, len(ids), zlib.crc32(ids), total, number, offset, window, group))
                    offset += len(ids)
                number += 1

        def flush() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)
            rows.clear()
            return batch

        schema = pa.schema([(c.split()[0], pa.int32() if c.endswith("int") else pa.int64()) for c in PIECES.split(", ")])
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                ids, ends = with_end(*enc.encode(part.column(1)), end_id)
                for doc, a, b in zip(part.column(0).to_pylist(), ends[:-1].tolist(), ends[1:].tolist(), strict=True):
                    place(packer.add((doc, b - a), ids[a:b].astype("<u4")))
            if len(rows) >= 10_000:
                yield flush()
        place(packer.close())
        if rows:
            yield flush()

    return df.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(run, PIECES)
