"""Which tokens of two tokenizers stand for the same text.

Both tokenizers read the whole text. Their tokens' byte lengths show where
tokens of both end; between two such places lies a group, and each token in it
is linked with each of the other tokenizer's. Most words occur often, so texts
are cut into windows first: a window begins at a word, with a token of each
tokenizer that starts with its space, and only where both start at the same
byte. A pair of windows with the same ids is aligned once.
"""

from __future__ import annotations

import hashlib
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bourse.llm.byte_bpe import SPLIT_PATTERN, byte_characters
from bourse.llm.scratch import stored
from bourse.llm.word_tokens import load_tokenizer, share_file, small_batches

#: Windows a worker remembers before it starts anew; bounds its memory, not the result.
REMEMBERED_WINDOWS = 500_000
#: Id pairs up to which their counts are broadcast; beyond, the join shuffles.
BROADCAST_PAIRS = 2_000_000
PAIR_SHIFT = 1 << 32
#: Links from which on a group's repeated ids are counted, so that a long run without shared ends stays small.
LONG_GROUP = 100

TOKENS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


def byte_level_tokens(tokenizer) -> list[bytes]:
    """The bytes of every token, by id, of a byte-level model of the ``tokenizers`` library."""
    values = {c: b for b, c in enumerate(byte_characters())}
    tokens = [b""] * tokenizer.get_vocab_size()
    for token, i in tokenizer.get_vocab(with_added_tokens=False).items():
        if all(c in values for c in token):
            tokens[i] = bytes(values[c] for c in token)
    return tokens


def byte_level_encoding(tokens: list[bytes]):
    """The same tokenizer for ``tiktoken``, which is several times faster on running text.

    In such a model, tokens have their ids in the order in which their merges were learnt.
    """
    import tiktoken

    ranks = {token: i for i, token in enumerate(tokens) if token}
    return tiktoken.Encoding("byte level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def piece_tokens(pieces) -> list[bytes]:
    """The bytes of every piece, by id, of a ``sentencepiece`` model."""
    return [bytes([int(pieces.id_to_piece(i)[1:-1], 16)]) if pieces.is_byte(i)
            else pieces.id_to_piece(i).replace("▁", " ").encode() for i in range(pieces.get_piece_size())]


class Side:
    """One tokenizer's tokens: their bytes, lengths, and whether they begin with a space."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.lengths = np.array([len(t) for t in tokens])
        self.spaced = np.array([t.startswith(b" ") for t in tokens])

    def word_starts(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and first bytes of the tokens that begin with a space, without the text's first."""
        places = np.flatnonzero(self.spaced[ids[1:]]) + 1
        return places, np.cumsum(self.lengths[ids])[places - 1]


class Alignments:
    """Aligns texts window by window, and remembers windows by their ids."""

    def __init__(self, a: Side, b: Side):
        self.a, self.b = a, b
        self.lengths = a.lengths.tolist(), b.lengths.tolist()
        #: The ids of a window's tokens -> its groups as text, its linked id pairs, and those of long groups with their numbers.
        self.known: dict[tuple[bytes, bytes], tuple[str, bytes, Counter | None]] = {}

    def window(self, key: tuple[bytes, bytes]) -> tuple[str, bytes, Counter | None]:
        """Walk along both sides, and close a group wherever both have the same length."""
        a, b = array("I", key[0]).tolist(), array("I", key[1]).tolist()
        lengths_a, lengths_b = self.lengths
        texts, pairs, many, i, j = [], [], None, 0, 0
        while i < len(a):
            first_a, first_b, x, y = i, j, a[i], b[j]
            ahead = lengths_a[x] - lengths_b[y]
            i, j = i + 1, j + 1
            if not ahead:
                texts.append(f"{x}|{y}")
                pairs.append(x * PAIR_SHIFT + y)
                continue
            while ahead:
                if ahead < 0:
                    ahead += lengths_a[a[i]]
                    i += 1
                else:
                    ahead -= lengths_b[b[j]]
                    j += 1
            own_a, own_b = a[first_a:i], b[first_b:j]
            texts.append(f"{','.join(map(str, own_a))}|{','.join(map(str, own_b))}")
            if len(own_a) * len(own_b) <= LONG_GROUP:
                pairs += [x * PAIR_SHIFT + y for x in own_a for y in own_b]
            else:
                many, times = many or Counter(), Counter(own_b)
                for x, n in Counter(own_a).items():
                    many.update({x * PAIR_SHIFT + y: n * m for y, m in times.items()})
        found = self.known[key] = ";".join(texts), array("q", pairs).tobytes(), many
        return found

    def align(self, a: np.ndarray, b: np.ndarray) -> tuple[int, str, np.ndarray, np.ndarray]:
        """Number of groups, their digest, and the text's id pairs with their numbers of links."""
        if len(self.known) > REMEMBERED_WINDOWS:
            self.known.clear()
        (places_a, bytes_a), (places_b, bytes_b) = self.a.word_starts(a), self.b.word_starts(b)
        _, both_a, both_b = np.intersect1d(bytes_a, bytes_b, assume_unique=True, return_indices=True)
        cuts_a, cuts_b = ([0, *(4 * p).tolist(), 4 * n] for p, n in ((places_a[both_a], len(a)), (places_b[both_b], len(b))))
        raw_a, raw_b = a.tobytes(), b.tobytes()
        known, windows = self.known, []
        for i, j, k, m in zip(cuts_a, cuts_a[1:], cuts_b, cuts_b[1:], strict=False):
            key = raw_a[i:j], raw_b[k:m]
            windows.append(known.get(key) or self.window(key))
        texts, pairs, many = zip(*windows, strict=True)
        groups = ";".join(texts)
        pairs, links = np.unique(np.frombuffer(b"".join(pairs), np.int64), return_counts=True)
        if any(many):
            total = Counter(dict(zip(pairs.tolist(), links.tolist(), strict=True)))
            for some in filter(None, many):
                total.update(some)
            pairs, links = np.array(list(total), np.int64), np.array(list(total.values()), np.int64)
        return groups.count(";") + 1, hashlib.sha256(groups.encode()).hexdigest(), pairs, links


def align_documents(docs: DataFrame, byte_level_path: str, pieces_path: str) -> DataFrame:
    """The aligned tokens of every whole text.

    ``byte_level_path`` is a byte-level model of the ``tokenizers`` library (A), which reads the text with a space
    before it; ``pieces_path`` a model of ``sentencepiece`` (B), which adds that space itself. Strings of special
    tokens are plain text. Columns: doc_id, n_a, n_b, n_groups, n_links, groups_sha256 (digest of the groups as
    ``a1,a2|b1;a3|b2``) and pairs, an array of (pair, links): ``a * 2^32 + b``, and how often the two are linked. A
    text that is null or empty, or that a tokenizer doesn't reproduce, has no tokens: zeros and an empty digest.
    """
    names = [share_file(docs, path) for path in (byte_level_path, pieces_path)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_file=SparkFiles.get(names[1]))
        a_side, b_side = Side(byte_level_tokens(load_tokenizer(SparkFiles.get(names[0])))), Side(piece_tokens(pieces))
        encoding = byte_level_encoding(a_side.tokens)
        alignments = Alignments(a_side, b_side)
        for batch in small_batches(batches):
            rows, pairs, links = [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                rows.append((doc_id, 0, 0, 0, 0, ""))
                pairs.append(np.zeros(0, np.int64))
                links.append(pairs[-1])
                if not text:
                    continue
                whole = " " + text
                a, b = np.array(encoding.encode_ordinary(whole), "<u4"), np.array(pieces.encode(text), "<u4")
                if any(b"".join(map(side.tokens.__getitem__, ids.tolist())) != whole.encode() for side, ids in ((a_side, a), (b_side, b))):
                    continue
                n_groups, digest, pairs[-1], links[-1] = alignments.align(a, b)
                rows[-1] = (doc_id, len(a), len(b), n_groups, int(links[-1].sum()), digest)
            entries = pa.StructArray.from_arrays([pa.array(np.concatenate(pairs)), pa.array(np.concatenate(links))], ["pair", "links"])
            offsets = np.cumsum([0, *map(len, pairs)]).astype(np.int32)
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int64()] * 5 + [pa.string()], strict=True)]
            yield pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(offsets, entries)],
                                             ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, TOKENS + ", pairs array<struct<pair: long, links: long>>")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair, documents, best``: in how many documents two ids are linked, and whether no other id has more with that A id."""
    counts = aligned.select(F.explode("pairs.pair").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents"))
    of_a = Window.partitionBy(F.shiftright("pair", 32))
    return counts.withColumn("best", F.col("documents") == F.max("documents").over(of_a))


def link_tokens(docs: DataFrame, byte_level_path: str, pieces_path: str) -> DataFrame:
    """Every document's alignment, and how usual its links are in all documents.

    Columns as :func:`align_documents` without ``pairs``, then ``n_best``, the links whose count of documents is the
    highest of their A id, ties included, and ``count_sum``, the sum of the counts over all links. Repeated rows
    count as documents of their own.
    """
    aligned = stored(align_documents(docs, byte_level_path, pieces_path).withColumn("_row", F.monotonically_increasing_id()), "aligned-tokens")
    counts = stored(pair_counts(aligned), "pair-counts")
    if counts.count() <= BROADCAST_PAIRS:
        counts = F.broadcast(counts)
    columns = ["_row", *[c.split()[0] for c in TOKENS.split(", ")]]
    links = aligned.select(*columns, F.explode_outer("pairs").alias("p")).select(*columns, "p.*")
    found = links.join(counts, "pair", "left").groupBy(*columns).agg(
        F.coalesce(F.sum(F.when(F.col("best"), F.col("links"))), F.lit(0)).alias("n_best"),
        F.coalesce(F.sum(F.col("links") * F.col("documents")), F.lit(0)).alias("count_sum"))
    return found.drop("_row")
