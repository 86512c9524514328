"""Token ids and masks in Arrow files that allow zero-copy random access.

Each shard is one Arrow IPC file whose record batches hold two fixed-size-list
columns, ``input_ids`` (uint16, or uint32 for a large vocabulary) and ``mask``
(boolean, false for padding). Sequence
``i`` of a memory-mapped shard is a view into the file. Documents follow each
other without gaps, and only the last sequence of a shard is padded. A second
Arrow file beside each shard lists its documents.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.storage import new_file, open_fs, stored

#: Words of up to this length are remembered, and this many of them per Python worker.
WORD_LENGTH, WORDS_KEPT = 40, 600_000
#: Sequences in a record batch, at least, but for the last.
SEQUENCES = 256
_encoders: dict[str, WordEncoder] = {}


class WordEncoder(dict):
    """Ids of words, as little-endian unsigned 32-bit integers, encoded when first asked for.

    White space separates tokens for the tokenizers this is meant for, so the ids
    of a text are those of its words in order.
    """

    def __init__(self, tokenizer_file: str):
        super().__init__({"": b""})
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = t = Tokenizer.from_file(tokenizer_file)
        # whether a run of letters is one piece for the model, apart from the punctuation after it
        self.plain = bool(t.normalizer and t.pre_tokenizer) and [
            p for p, _ in t.pre_tokenizer.pre_tokenize_str("abcXyz,.")] == ["abcXyz", ",."]
        # characters as the model sees them, and the case it sees plain letters in
        self.seen: dict[str, str] = {}
        self.case = next((f for f in (str.lower, str) if t.normalizer and t.normalizer.normalize_str("AbZ") == f("AbZ")), None)
        self.id_type = np.uint16 if t.get_vocab_size() <= 1 << 16 else np.uint32

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(",.") if self.plain else ""
        if letters != word and letters.lower().isalpha():
            ids = self[letters] + self[word[len(letters):]]
        elif letters.lower().isalpha():
            ids = array("I", [p.id for p in self.tokenizer.model.tokenize(self._seen(letters))]).tobytes()
        else:
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        # forms with punctuation are put together again once the first third is taken
        if len(self) < (WORDS_KEPT if letters == word else WORDS_KEPT // 3) and len(word) <= WORD_LENGTH:
            self[word] = ids
        return ids

    def _seen(self, letters: str) -> str:
        """A run of letters after normalisation, in the characters of the model's vocabulary."""
        if letters.isascii() and self.case:
            return self.case(letters)
        letters, seen = self.tokenizer.normalizer.normalize_str(letters), self.seen
        for c in letters:
            if c not in seen:
                seen[c] = "".join(p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(c))
        return "".join([seen[c] for c in letters])

    def encode(self, text: str | None) -> bytes:
        """The ids of a text; a null text has none."""
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))


def encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of this Python worker for a tokenizer file."""
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = WordEncoder(tokenizer_file)
    return _encoders[tokenizer_file]


def _write_shard(batches: Iterator[pa.RecordBatch], folder: str, tokenizer_file: str,
                 sequence_length: int, end_id: int) -> Iterator[pa.RecordBatch]:
    """Write the documents of one partition; returns one row that describes the shard."""
    path, width, words = new_file(folder, ".arrow"), 4 * sequence_length, encoder(tokenizer_file)
    schema = pa.schema([("input_ids", pa.list_(pa.from_numpy_dtype(words.id_type), sequence_length)),
                        ("mask", pa.list_(pa.bool_(), sequence_length))])
    end, rows, held, total = np.array([end_id], "<u4").tobytes(), [], bytearray(), 0
    filesystem, name = open_fs(path)
    with filesystem.open_output_stream(name) as out, pa.ipc.new_file(out, schema) as writer:

        def put(data: bytes, used: int) -> None:
            mask = np.arange(len(data) // 4) < used
            writer.write_batch(pa.record_batch([
                pa.FixedSizeListArray.from_arrays(pa.array(np.frombuffer(data, "<u4").astype(words.id_type)), sequence_length),
                pa.FixedSizeListArray.from_arrays(pa.array(mask), sequence_length)], schema=schema))

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                data = words.encode(text.as_py())
                rows.append((doc_id.as_py(), total, len(data) // 4 + 1))
                total += len(data) // 4 + 1
                held += data
                held += end
                if len(held) >= SEQUENCES * width:
                    full = len(held) // width * width
                    put(bytes(held[:full]), full // 4)
                    del held[:full]
        if held:
            put(bytes(held) + bytes(-len(held) % width), len(held) // 4)
    if not rows:
        filesystem.delete_file(name)
        return
    ids, starts, sizes = zip(*rows)
    index = pa.table({"doc_id": pa.array(ids, pa.int64()), "start": pa.array(starts, pa.int64()),
                      "n_tokens": pa.array(sizes, pa.int64())})
    with filesystem.open_output_stream(f"{name}.docs") as out, pa.ipc.new_file(out, index.schema) as writer:
        writer.write_table(index)
    yield pa.RecordBatch.from_pydict({"shard": [TaskContext.get().partitionId()], "path": [path],
                                      "n_tokens": [total], "n_docs": [len(rows)]})


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str,
                      sequence_length: int = 2048, end_id: int = 2) -> DataFrame:
    """Encode ``docs(doc_id, text)`` into shards under ``folder``, in ascending ``doc_id`` order.

    Returns one row per shard: ``shard``, ``path``, ``n_tokens``, ``n_docs`` and
    ``start``, the number of ids in all shards before it. A null or empty text
    gives the end id alone; documents without an id come first; rows that share
    an id follow in text order. Only ``doc_id`` and ``text`` are read.
    """
    def write(batches):
        return _write_shard(batches, folder, tokenizer_file, sequence_length, end_id)

    ordered = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    shards = stored(ordered.mapInArrow(write, "shard long, path string, n_tokens long, n_docs long"),
                    "token_shards")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return shards.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def _read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in batch.to_pylist():
            filesystem, name = open_fs(shard["path"])
            with filesystem.open_input_file(f"{name}.docs") as f:
                docs = pa.ipc.open_file(f).read_all()
            sizes, sums = docs["n_tokens"].to_numpy(), np.zeros(docs.num_rows, np.int64)
            doc, left, crc = 0, int(sizes[0]), 0
            with filesystem.open_input_file(name) as f:
                reader = pa.ipc.open_file(f)
                for i in range(reader.num_record_batches):
                    part = reader.get_batch(i)
                    used = part["mask"].flatten().true_count
                    ids, at = part["input_ids"].flatten().to_numpy()[:used].astype("<u4"), 0
                    while at < used:
                        take = min(left, used - at)
                        crc = zlib.crc32(ids[at:at + take], crc)
                        at, left = at + take, left - take
                        if not left:
                            sums[doc], doc, crc = crc, doc + 1, 0
                            left = int(sizes[doc]) if doc < len(sizes) else 0
            yield pa.RecordBatch.from_pydict({
                "doc_id": docs["doc_id"].combine_chunks(), "start": docs["start"].to_numpy() + shard["start"],
                "n_tokens": sizes, "ids_crc32": sums})


def read_token_files(shards: DataFrame) -> DataFrame:
    """One row per document, read from the shards that :func:`write_token_files` returned.

    ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` (with the
    end id) and ``ids_crc32``, the CRC-32 of the ids as little-endian unsigned
    32-bit integers. No shards give no rows.
    """
    return (shards.repartition(max(1, shards.count()))
            .mapInArrow(_read_shards, "doc_id long, start long, n_tokens long, ids_crc32 long"))
