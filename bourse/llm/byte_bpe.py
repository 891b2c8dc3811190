"""Byte-level BPE: texts to token ids and back, from a file of token ranks.

The rank file is turned into a model of the ``tokenizers`` library. That
library works on characters, so each of the 256 bytes stands for one
printable character. Ids, their bytes and the character at which each token
starts come back, and decoding reverses the byte table. A character may be
split over several tokens; only whole texts are therefore turned back into
characters.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.word_tokens import known_chunks, share_file, small_batches

#: How the public rank files cut a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A single space between words: no match of the split pattern reaches across its left side.
WORD_START = re.compile(r"(?<=\S)(?= \S)")
SPACES = re.compile(r"\s\s")


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else one from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


def read_ranks(path: str) -> list[bytes]:
    """The bytes of every token, by id, from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        ranked = [line.split() for line in lines if line.strip()]
    tokens = [b""] * (1 + max(int(rank) for _, rank in ranked))
    for token, rank in ranked:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


def build_tokenizer(tokens: list[bytes]):
    """A ``tokenizers`` model that merges pairs in the order of their joint token's rank.

    Rank files don't say from which two parts a token is made. Any two
    neighbours that together are a token may merge, so every way to cut a
    token into two tokens becomes a merge rule.
    """
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    characters = byte_characters()
    shown = ["".join(characters[b] for b in token) for token in tokens]
    known = {token: i for i, token in enumerate(shown) if token}
    merges = [(token[:k], token[k:]) for token in shown for k in range(1, len(token))
              if token[:k] in known and token[k:] in known]
    tokenizer = Tokenizer(models.BPE(vocab=known, merges=merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
        pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return tokenizer


def word_chunks(text: str) -> list[str]:
    """Cut a text before single spaces, where its tokens always end."""
    if "\0" in text or SPACES.search(text):
        return WORD_START.split(text)
    return text.replace(" ", "\0 ").split("\0")


def token_starts(text: bytes, sizes: np.ndarray) -> np.ndarray:
    """The character of ``text`` in which each token starts, given the tokens' byte counts."""
    if not len(sizes):
        return np.zeros(0, np.int32)
    begins = (np.frombuffer(text, np.uint8) & 0xC0) != 0x80
    character = np.cumsum(begins) - 1
    return character[np.cumsum(sizes) - sizes].astype(np.int32)


def encode(docs: DataFrame, ranks_path: str, starts: bool = False) -> DataFrame:
    """Token ids of every whole text, without special tokens.

    Columns: doc_id, n_tokens, ids (binary, little-endian unsigned 32-bit)
    and, with ``starts``, the array of the characters at which the tokens
    start; a token that begins inside a character has that character's
    number. A null or empty text has no tokens. Further columns of ``docs``
    are ignored.
    """
    name = share_file(docs, ranks_path)

    def encoder(path: str) -> Callable[[list[str]], list[bytes]]:
        tokenizer = build_tokenizer(read_ranks(path))
        return lambda chunks: [np.array(e.ids, "<u4").tobytes()
                               for e in tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = known_chunks(name, encoder)
        sizes = np.array([len(t) for t in read_ranks(SparkFiles.get(name))]) if starts else None
        for batch in small_batches(batches):
            ids = [known.joined(word_chunks(text)) if text else b"" for text in batch.column(1).to_pylist()]
            columns = [batch.column(0), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())]
            if starts:
                columns.append(pa.array(
                    [token_starts((text or "").encode(), sizes[np.frombuffer(i, "<u4")])
                     for text, i in zip(batch.column(1).to_pylist(), ids, strict=True)], pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids", "starts"][:len(columns)])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_tokens long, ids binary" + ", starts array<int>" * starts)


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the bytes that the column ``ids`` stands for, to every row.

    A column of that name is replaced. Null ids give null bytes. ``decode(decoded, 'UTF-8')`` is the text.
    """
    encoded = encoded.drop("decoded")
    name = share_file(encoded, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = read_ranks(SparkFiles.get(name))
        for batch in small_batches(batches):
            decoded = [None if i is None else b"".join(map(tokens.__getitem__, np.frombuffer(i, "<u4").tolist()))
                       for i in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())],
                                             [*batch.schema.names, "decoded"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{schema}, decoded binary")
