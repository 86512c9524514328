"""Pack documents into fixed-length token windows by the sum-of-squares rule.

A level array counts the open windows by fill level. Each document goes where the
sum of the squared counts becomes smallest, so no level collects many windows that
nothing fits, and documents stay whole. What is open at the end is cut to fill
windows to the last token.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.token_files import encoder

#: Windows that a task keeps open, at most; then they are cut to close them.
OPEN = 1024
SEQUENCES = ("sequence_id long, input_ids array<int>, "
             "pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long>>")
#: A part of a document: id, ids of the document before it, its own ids as bytes, and ids of the document.
Piece = tuple[int | None, int, bytes, int]


class Packer:
    """Open windows of one task, and the windows that are ready."""

    def __init__(self, length: int):
        self.length, self.ready = length, []
        #: how many windows are open at each fill level, and which; level 0 is a new window
        self.levels = np.zeros(length + 1, np.int64)
        self.windows: dict[int, list[list[Piece]]] = {}

    def add(self, doc_id: int | None, ids: bytes) -> None:
        """Place a document; one longer than a window fills whole windows first."""
        total, width = len(ids) // 4, 4 * self.length
        whole = len(ids) // width * width
        for at in range(0, whole, width):
            self.ready.append([(doc_id, at // 4, ids[at:at + width], total)])
        if whole < len(ids):
            self._place((doc_id, whole // 4, ids[whole:], total))
        if self.levels.sum() > OPEN:
            self.close(last=False)

    def _place(self, piece: Piece) -> None:
        size = len(piece[2]) // 4
        before, after = self.levels[:self.length - size + 1], self.levels[size:]
        # growth of the sum of squares when a window moves up; full and new windows are not counted
        growth = 2 * (after - before) + 2
        growth[-1] = 1 - 2 * before[-1]
        growth[0] = 2 * after[0] + 1
        growth[1:][before[1:] == 0] = np.iinfo(np.int64).max
        # the fullest of the best windows
        level = len(growth) - 1 - int(growth[::-1].argmin())
        window = self.windows[level].pop() if level else []
        window.append(piece)
        self.levels[level] -= level > 0
        if level + size == self.length:
            self.ready.append(window)
        else:
            self.levels[level + size] += 1
            self.windows.setdefault(level + size, []).append(window)

    def close(self, last: bool = True) -> None:
        """Join the open windows and cut them into full ones.

        The rest stays open, or at the end is cut into windows of a power of two,
        which batches of that size take without padding.
        """
        held = [piece for level in sorted(self.windows, reverse=True) for window in self.windows[level] for piece in window]
        self.windows.clear()
        self.levels[:] = 0
        left = sum(len(ids) for _, _, ids, _ in held) // 4
        held.reverse()
        while left >= self.length or last and left:
            size = self.length if left >= self.length else 1 << left.bit_length() - 1
            self.ready.append(self._cut(held, size))
            left -= size
        if left:
            self.levels[left] = 1
            self.windows[left] = [held[::-1]]

    @staticmethod
    def _cut(held: list[Piece], room: int) -> list[Piece]:
        """Take pieces of ``room`` ids in all from the end of ``held``, the last one in part if need be."""
        window = []
        while room:
            doc_id, start, ids, total = held.pop()
            window.append((doc_id, start, ids[:4 * room], total))
            if len(ids) > 4 * room:
                held.append((doc_id, start + room, ids[4 * room:], total))
            room -= len(window[-1][2]) // 4
        return window


def _sequences(windows: list[list[Piece]], first: int) -> pa.RecordBatch:
    """Finished windows as rows, numbered from ``first``."""
    pieces = [piece for window in windows for piece in window]
    doc_id, start, ids, total = zip(*pieces)
    lengths = [len(data) // 4 for data in ids]
    fields = [pa.array(doc_id, pa.int64()), *(pa.array(c, pa.int64()) for c in (start, lengths, total))]
    in_windows = np.cumsum([0, *map(len, windows)])
    return pa.RecordBatch.from_arrays([
        pa.array(range(first, first + len(windows)), pa.int64()),
        pa.ListArray.from_arrays(pa.array(np.cumsum([0, *lengths])[in_windows], pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4"))),
        pa.ListArray.from_arrays(pa.array(in_windows, pa.int32()), pa.StructArray.from_arrays(fields, ["doc_id", "start", "length", "doc_tokens"])),
    ], ["sequence_id", "input_ids", "pieces"])


def pack(docs: DataFrame, tokenizer_file: str, length: int = 4096, end_id: int = 2) -> DataFrame:
    """Encode ``docs(doc_id, text)`` and pack them into sequences of at most ``length`` ids.

    Every document ends with ``end_id``; a null or empty text has only that. Returns
    ``sequence_id``, ``input_ids`` and ``pieces``, which follow each other in the
    sequence: ``doc_id``, ``start`` (ids of the document before the piece), ``length``
    and ``doc_tokens`` (ids of the document). Each task packs its own documents, so
    nothing is shuffled. Sequences are full, but for a few of each task whose length
    is a power of two. Repeated or null ids count as documents of their own, and no
    documents give no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end, packer = encoder(tokenizer_file), np.array([end_id], "<u4").tobytes(), Packer(length)
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                packer.add(doc_id, words.encode(text.as_py()) + end)
                if len(packer.ready) >= 256:
                    yield _sequences(packer.ready, number)
                    number += len(packer.ready)
                    packer.ready = []
        packer.close()
        if packer.ready:
            yield _sequences(packer.ready, number)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, SEQUENCES)


def piece_digests(sequences: DataFrame) -> DataFrame:
    """One row per piece of the packed ``sequences``: where it lies, and the CRC-32 of its ids.

    The ids count as little-endian unsigned 32-bit integers; ``offset`` is the place in the sequence.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces, ids = batch["pieces"], memoryview(batch["input_ids"].flatten().to_numpy().astype("<u4")).cast("B")
            flat, per_window = pieces.flatten(), np.diff(pieces.offsets.to_numpy())
            doc_id, start, length, total = flat.flatten()
            ends = np.cumsum(length.to_numpy())
            begins = ends - length.to_numpy()
            first = np.repeat(begins[np.cumsum(per_window) - per_window], per_window)
            yield pa.RecordBatch.from_arrays([
                doc_id, start, length, pa.array([zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(begins.tolist(), ends.tolist())], pa.int64()),
                total, pa.array(np.repeat(batch["sequence_id"].to_numpy(), per_window)), pa.array(begins - first)],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    return sequences.mapInArrow(read, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
