"""Token ids of whole texts from a public tokenizer file, one white-space chunk at a time.

Tokenizers that split at white space give a chunk the same ids wherever it
stands. Each Python worker therefore encodes a chunk once and looks it up
afterwards, which is several times faster than encoding running text.
The tokenizer must also ignore case and separate letters from punctuation.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Chunks a worker remembers before it starts anew; bounds its memory, not the result.
REMEMBERED_CHUNKS = 700_000
MARKS = [b".", b","]

#: By tokenizer file; a Python worker keeps them from task to task.
_KNOWN: dict[str, ChunkIds] = {}


class ChunkIds(dict):
    """Chunk -> its ids as little-endian unsigned 32-bit integers."""

    def __init__(self, encode_batch: Callable[[list], list]):
        super().__init__()
        self._encode_batch = encode_batch

    def joined(self, chunks: list) -> bytes:
        """The ids of ``chunks`` one after the other; new ones are encoded together."""
        ids = list(map(self.get, chunks))
        if None in ids:
            if len(self) > REMEMBERED_CHUNKS:
                self.clear()
                ids = [None] * len(chunks)
            new = list({c for c, known in zip(chunks, ids, strict=True) if known is None})
            self.update(zip(new, self._encode_batch(new), strict=True))
            ids = map(self.__getitem__, chunks)
        return b"".join(ids)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that a worker holds the results of few texts at a time."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def word_encoder(path: str) -> Callable[[list[bytes]], list[bytes]]:
    """Encodes lower-case chunks; plain ASCII words, with or without one mark at the end, go straight to the model."""
    tokenizer = load_tokenizer(path)
    model = tokenizer.model

    def whole(chunks: list[bytes]) -> list[bytes]:
        found = tokenizer.encode_batch_fast([c.decode() for c in chunks], add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    marks = dict(zip(MARKS, whole(MARKS), strict=True)) | {b"": b""}

    def encode(chunks: list[bytes]) -> list[bytes]:
        ids, others = [], []
        for k, chunk in enumerate(chunks):
            mark = chunk[-1:] if chunk[-1:] in marks else b""
            word = chunk[:-1] if mark else chunk
            if word.isalpha():
                ids.append(struct.pack(f"<{len(found := model.tokenize(word.decode()))}I", *[t.id for t in found]) + marks[mark])
            else:
                ids.append(b"")
                others.append(k)
        for k, found in zip(others, whole([chunks[k] for k in others]), strict=True):
            ids[k] = found
        return ids

    return encode


def known_chunks(name: str, load: Callable[[str], Callable[[list], list]]) -> ChunkIds:
    """This worker's chunks for the shared file ``name``; ``load`` makes its batch encoder."""
    if name not in _KNOWN:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        _KNOWN[name] = ChunkIds(load(SparkFiles.get(name)))
    return _KNOWN[name]


def load_tokenizer(path: str):
    """The tokenizer in a ``tokenizers`` JSON file; special tokens in a text are plain text."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


def share_file(df: DataFrame, path: str) -> str:
    """Send the file ``path`` to every executor; returns the name to open it by there."""
    df.sparkSession.sparkContext.addFile(path)
    return path.rsplit("/", 1)[-1]


def tokenize_pieces(docs: DataFrame, tokenizer_path: str, end_id: int = 1,
                    piece_tokens: int = 4096) -> DataFrame:
    """Token ids of every document, cut into pieces of at most ``piece_tokens``.

    A document is the ids of its whole text, by a tokenizer that drops white
    space, followed by ``end_id``. A null or empty text is ``end_id`` alone.
    Only documents longer than ``piece_tokens`` are cut; their last piece may
    be shorter. Further columns of ``docs`` are ignored. Columns: doc_id,
    piece (from 0), start (ids of the document before the piece), length,
    ids (binary, little-endian unsigned 32-bit).
    """
    name = share_file(docs, tokenizer_path)
    end = np.array([end_id], "<u4").tobytes()
    step = 4 * piece_tokens

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = known_chunks(name, word_encoder)
        for batch in small_batches(batches):
            doc_ids, pieces, starts, lengths, ids = [], [], [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                chunks = text.as_buffer().to_pybytes().lower().split() if text.is_valid else []
                whole = known.joined(chunks) + end
                for piece, at in enumerate(range(0, len(whole), step)):
                    part = whole[at:at + step]
                    doc_ids.append(doc_id)
                    pieces.append(piece)
                    starts.append(at // 4)
                    lengths.append(len(part) // 4)
                    ids.append(part)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array(pieces, pa.int32()),
                 pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()),
                 pa.array(ids, pa.binary())],
                ["doc_id", "piece", "start", "length", "ids"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary")
