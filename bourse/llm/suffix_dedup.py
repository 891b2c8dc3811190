"""Remove text that an earlier document already has, by suffix sorting.

A byte goes if it lies in a string of ``length`` bytes that also starts in a
document with a smaller id. Sorting all suffixes of a corpus would bring equal
strings together, but most text is not repeated. So the corpus is narrowed first,
without losing a match:

* Every string of ``length`` bytes has an anchor, the piece inside it with the
  smallest hash. Equal strings have equal anchors. Only anchors found in
  several documents can belong to repeated strings.
* Neighbouring strings with the same anchor form a stretch. Equal stretches are
  counted once, with their smallest document.

The suffixes of what remains are sorted by the difference-cover method: triples
at two of three positions are sorted and named, the names are sorted
recursively, and the other suffixes are merged in. Neighbours that share a prefix
of ``length`` bytes are equal strings. Strings with the same anchor meet in
one part, so the parts are sorted independently. An anchor with too many different
stretches for one part has its strings grouped one by one instead.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.scratch import passing_tables, stored
from bourse.llm.shingles import BASE, mixed, powers, text_slices

LENGTH = 50
#: Bytes of an anchor: long enough to be rare by chance, short enough to need few in a string of 50 bytes.
ANCHOR = 24
#: Bytes of stretches that are sorted together, on average, and those of a single anchor at most.
PART_BYTES = 500_000

_BYTES = np.random.default_rng(50).integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


class Stretches:
    """Finds anchors; keeps its tables of powers between calls."""

    def __init__(self, length: int):
        self.length = length
        self.anchor = min(ANCHOR, max(1, length // 2))
        self._up = self._down = np.ones(1, np.uint64)

    def find(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For each stretch: its anchor's hash, text number, first string and number of strings."""
        n = len(data) - self.length + 1
        if n < 1:
            return np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3))
        if len(self._up) <= len(data):
            size = 2 * len(data) + 1
            self._up, self._down = powers(BASE, size), powers(pow(BASE, -1, 2**64), size)
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * self._up[:len(data)], out=total[1:])
        least = mixed((total[self.anchor:] - total[:-self.anchor]) * self._down[:len(data) + 1 - self.anchor])
        hashes, where, width = least, np.arange(len(least), dtype=np.int32), 1
        choices = self.length - self.anchor + 1
        while width < choices:  # the smallest of ``width`` pieces from each position on, the first of equal ones
            step = min(width, choices - width)
            left = least[:-step] <= least[step:]
            least, where = np.where(left, least[:-step], least[step:]), np.where(left, where[:-step], where[step:])
            width += step
        text = np.searchsorted(at, np.arange(0, n), "right") - 1 if len(at) > 2 else np.zeros(n, np.int64)
        whole = np.arange(n) + self.length <= at[text + 1]
        begins = whole.copy()
        begins[1:] &= (where[1:n] != where[:n - 1]) | ~whole[:-1] | (text[1:] != text[:-1])
        first = np.flatnonzero(begins)
        count = np.diff(np.concatenate([[0], np.cumsum(whole)])[np.append(first, n)])
        return hashes[where[first]], text[first], first, count


def anchors(docs: DataFrame, length: int) -> DataFrame:
    """The distinct anchors of every document: columns anchor and doc_id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Stretches(length)
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for start, data, at in text_slices(batch.column(1)):
                found, text, _, _ = finder.find(data, at)
                order = np.lexsort((found, text))
                found, text = found[order], text[order]
                new = np.ones(len(found), bool)
                new[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(found[new].view(np.int64)), pa.array(ids[start + text[new]])],
                                                 ["anchor", "doc_id"])

    return docs.select("doc_id", "text").mapInArrow(run, "anchor long, doc_id long")


def repeated_stretches(docs: DataFrame, length: int) -> DataFrame:
    """The stretches of documents whose anchor is in their list ``shared``.

    Columns: anchor, doc_id, at (the first string's position), stretch (its bytes).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Stretches(length)
        for batch in batches:
            ids, shared = batch.column(0).to_numpy(), batch.column(2)
            bounds = shared.offsets.to_numpy()
            wanted = shared.values.to_numpy().view(np.uint64)
            for start, data, at in text_slices(batch.column(1)):
                found, text, first, count = finder.find(data, at)
                low, high = bounds[start], bounds[start + len(at) - 1]
                owner = np.repeat(np.arange(len(at) - 1), np.diff(bounds[start:start + len(at)]))
                own = mixed(np.arange(len(at), dtype=np.uint64))  # sets the anchors of different texts apart
                keep = np.isin(found ^ own[text], wanted[low:high] ^ own[owner])
                found, text, first, count = found[keep], text[keep], first[keep], count[keep]
                raw = data.tobytes()
                parts = [raw[a:a + n] for a, n in zip(first.tolist(), (count + length - 1).tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), pa.array(ids[start + text]), pa.array(first - at[text]), pa.array(parts, pa.binary())],
                    ["anchor", "doc_id", "at", "stretch"])

    return docs.select("doc_id", "text", "shared").mapInArrow(run, "anchor long, doc_id long, at long, stretch binary")


def shared_anchors(docs: DataFrame, length: int) -> DataFrame:
    """doc_id and ``shared``, its anchors that other documents have too; a list is at most as long as its document."""
    with passing_tables(docs.sparkSession):
        every = stored(anchors(docs, length), "anchors")
        common = every.groupBy("anchor").agg(F.min("doc_id").alias("_least"), F.max("doc_id").alias("_most")).where("_least < _most")
        common = stored(common.select("anchor"), "common-anchors")
        return stored(every.join(common, "anchor").groupBy("doc_id").agg(F.collect_list("anchor").alias("shared")), "shared-anchors", lasting=True)


def names(*places: np.ndarray) -> np.ndarray:
    """Order-preserving names, from 1, of tuples given place by place; equal tuples share a name."""
    key = places[0].astype(np.int64)
    for place in places[1:]:
        top = int(place.max(initial=0)) + 1
        if int(key.max(initial=0)) >= 2**62 // top:
            key = np.unique(key, return_inverse=True)[1]
        key = key * top + place
    return np.unique(key, return_inverse=True)[1] + 1


def places_in(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """How many of the sorted ``keys`` are smaller than each value; searched in order, which keeps to the cache."""
    order = np.argsort(values)
    found = np.empty(len(values), np.int64)
    found[order] = np.searchsorted(keys, values[order])
    return found


def suffix_ranks(text: np.ndarray, length: int) -> np.ndarray:
    """A rank for every suffix of ``text`` that orders suffixes by their first ``length`` signs or more.

    ``text`` holds positive numbers. Suffixes that agree beyond that may share a rank.
    """
    n = len(text)
    if length <= 1 or n < 3:
        return text
    t = np.concatenate([text, np.zeros(3 + (-n) % 3, text.dtype)])
    size = len(t) - 3
    one, two, zero = (np.arange(k, size, 3) for k in (1, 2, 0))
    sample = np.concatenate([one, two])
    name = names(t[sample], t[sample + 1], t[sample + 2])
    if name.max() < len(name):
        name = suffix_ranks(name, math.ceil(length / 3))
    rank = np.zeros(size + 3, np.int64)
    rank[sample] = name + 1
    top = int(rank.max()) + 1
    # A suffix from outside the sample meets both kinds inside it by its first signs and a sampled rank.
    short = [t[k] * top + rank[k + 1] for k in (zero, one)]
    double = names(np.concatenate([t[zero], t[two]]), np.concatenate([t[zero + 1], t[two + 1]]))
    long = [double[:len(zero)] * top + rank[zero + 2], double[len(zero):] * top + rank[two + 2]]
    own = np.sort(short[0])
    smaller = np.cumsum(np.bincount(rank[sample], minlength=top + 1))  # sampled suffixes up to each rank
    result = np.empty(size, np.int64)
    result[zero] = places_in(own, short[0]) + places_in(np.sort(short[1]), short[0]) + places_in(np.sort(long[1]), long[0])
    result[one] = smaller[rank[one] - 1] + places_in(own, short[1])
    result[two] = smaller[rank[two] - 1] + places_in(np.sort(long[0]), long[1])
    return result[:n] + 1


def first_documents(stretches: list[bytes], doc_ids: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each string of ``length`` bytes in the stretches occurs first.

    Returns for every string its stretch's number, its place there and the smallest of the
    ``doc_ids`` (one for each stretch) of the stretches that have it.
    """
    sizes = np.array([len(s) for s in stretches])
    data = np.frombuffer(b"".join(stretches) + bytes(2 * length), np.uint8)
    rank = suffix_ranks(data.astype(np.int64) + 1, length)
    strings = sizes - length + 1
    owner = np.repeat(np.arange(len(sizes)), strings)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(strings) - strings, strings)
    start = (np.cumsum(sizes) - sizes)[owner] + place
    order = np.argsort(rank[start], kind="stable")
    ordered = start[order]
    new = np.zeros(len(order), bool)
    new[:1] = True
    if length >= 8:
        eights = np.ndarray((len(data) - 7,), "<u8", data, 0, (1,))
        steps = [*range(0, length - 8, 8), length - 8]
    else:
        eights, steps = data, range(length)
    for k in steps:  # neighbours with the same prefix are the same string
        signs = eights[ordered + k]
        new[1:] |= signs[1:] != signs[:-1]
    first = np.minimum.reduceat(doc_ids[owner[order]], np.flatnonzero(new))
    least = np.empty(len(order), np.int64)
    least[order] = first[np.cumsum(new) - 1]
    return owner, place, least


def runs_by_string(stretches: DataFrame, length: int) -> DataFrame:
    """What sorting finds (anchor, id, least, runs), by grouping every string of the ``stretches``.

    No task has to hold an anchor's stretches, but each is shuffled as up to ``length`` strings.
    """
    places = F.sequence(F.lit(0), F.octet_length("stretch") - length)
    strings = stretches.select("anchor", "id", "first", "last", "stretch", F.explode(places).alias("place")).select(
        "anchor", "id", "first", "last", "place", F.substring("stretch", F.col("place") + 1, F.lit(length)).alias("string"))
    repeated = strings.groupBy("string").agg(F.min("first").alias("least"), F.max("last").alias("_most")).where("least < _most")
    # A stretch has at most ``length`` strings, so any two of them touch, and those with the same document make one run.
    return (strings.join(repeated, "string").where("least < last").groupBy("anchor", "id", "least")
            .agg(F.min("place").cast("long").alias("low"), (F.max("place") + length).cast("long").alias("high"))
            .groupBy("anchor", "id").agg(F.min("least").alias("_first"), F.collect_list(F.struct("low", "high", "least")).alias("runs"))
            .withColumnRenamed("_first", "least"))


def sorted_runs(stretches: DataFrame, length: int) -> DataFrame:
    """The runs of strings that an earlier document has, for each of the ``stretches`` with any: anchor, id, least, runs.

    A run has low, high and its smallest document, least; that of the row is the smallest of all its runs.
    """
    size = stretches.agg(F.sum(F.octet_length("stretch"))).first()[0] or 0
    parts = math.ceil(size / PART_BYTES) or 1

    def sort_part(table: pa.Table) -> pa.Table:
        owner, place, least = first_documents(table["stretch"].to_pylist(), table["first"].to_numpy(), length)
        useful = least < table["last"].to_numpy()[owner]
        begins = np.ones(len(owner), bool)
        begins[1:] = (owner[1:] != owner[:-1]) | (least[1:] != least[:-1])
        run = np.flatnonzero(begins)
        end = np.append(run[1:], len(owner)) - 1
        run, end = run[useful[run]], end[useful[run]]
        which, at = np.unique(owner[run], return_index=True)
        runs = pa.StructArray.from_arrays([pa.array(place[run]), pa.array(place[end] + length), pa.array(least[run])], ["low", "high", "least"])
        return pa.table({"anchor": table["anchor"].to_numpy()[which], "id": table["id"].to_numpy()[which],
                         "least": np.minimum.reduceat(least[run], at) if len(at) else at,
                         "runs": pa.ListArray.from_arrays(pa.array(np.append(at, len(run)), pa.int32()), runs)})

    return (stretches.withColumn("part", F.pmod(F.xxhash64("anchor", F.lit("part")), F.lit(parts))).groupBy("part")
            .applyInArrow(sort_part, "anchor long, id long, least long, runs array<struct<low:bigint,high:bigint,least:bigint>>"))


def shared_stretches(docs: DataFrame, length: int) -> DataFrame:
    """The stretches whose anchor several documents have: anchor, id, doc_id, at and size.

    The hashes of the anchor and the stretch, 128 bits, stand for the bytes wherever these aren't compared.
    """
    with passing_tables(docs.sparkSession):
        found = repeated_stretches(docs.join(shared_anchors(docs, length), "doc_id"), length)
        return stored(found.select("anchor", F.xxhash64("stretch").alias("id"), "doc_id", "at", F.octet_length("stretch").alias("size")),
                      "stretches", lasting=True)


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The spans to remove from each document: doc_id and ``spans``, a list of start and end; they may overlap.

    ``docs`` has doc_id and binary text. It is read several times and never copied, so it should be a stored table.
    """
    with passing_tables(docs.sparkSession):
        found = shared_stretches(docs, length)
        different = found.groupBy("anchor", "id").agg(
            F.min(F.struct("doc_id", "at")).alias("_at"), F.max("doc_id").alias("last"), F.first("size").alias("size"))
        different = stored(different.select("anchor", "id", F.col("_at.doc_id").alias("first"), "_at.at", "last", "size"), "different-stretches")
        by_anchor = different.groupBy("anchor").agg(
            F.count("*").alias("_variants"), F.sum("size").alias("_bytes"), F.min("id").alias("id"), F.min("first").alias("first"),
            F.max("last").alias("last"))
        # An anchor that always stands in the same stretch has nothing to be sorted against.
        alone = by_anchor.where("_variants = 1 and first < last").select(
            "anchor", "id", F.col("first").alias("least"), F.array(F.struct(
                F.lit(0).cast("long").alias("low"), F.col("_bytes").alias("high"), F.col("first").alias("least"))).alias("runs"))
        # Only the others' bytes are fetched, once for each variant, from the first document that has it.
        several = by_anchor.where("_variants > 1").select("anchor", "_bytes")
        wanted = different.join(several, "anchor").groupBy(F.col("first").alias("doc_id")).agg(
            F.collect_list(F.struct("anchor", "id", "last", "at", "size", "_bytes")).alias("_wanted"))
        variants = F.transform("_wanted", lambda w: F.struct(
            w["anchor"].alias("anchor"), w["id"].alias("id"), w["last"].alias("last"), w["_bytes"].alias("_bytes"),
            F.substring("text", (w["at"] + 1).cast("int"), w["size"]).alias("stretch")))
        varied = stored(docs.select("doc_id", "text").join(wanted, "doc_id").select(F.col("doc_id").alias("first"), variants.alias("_all"))
                        .select("first", F.inline("_all")), "varied-stretches")
        runs = sorted_runs(varied.where(F.col("_bytes") <= PART_BYTES), length).unionByName(alone).unionByName(
            runs_by_string(varied.where(F.col("_bytes") > PART_BYTES), length))
        repeated = stored(runs, "repeated")
        # One row for each stretch, so that a passage in many documents isn't joined to each of its runs apart.
        earlier = F.filter("runs", lambda run: run["least"] < F.col("doc_id"))
        spans = found.select("anchor", "id", "doc_id", "at").join(repeated, ["anchor", "id"]).where("least < doc_id").select(
            "doc_id", F.transform(earlier, lambda run: F.struct(
                (F.col("at") + run["low"]).alias("start"), (F.col("at") + run["high"]).alias("end"))).alias("spans"))
        # A list is at most as long as its document.
        return stored(spans.groupBy("doc_id").agg(F.flatten(F.collect_list("spans")).alias("spans")), "repeated-spans", lasting=True)


def without_repeats(docs: DataFrame, length: int = LENGTH, whole_characters: bool = False) -> DataFrame:
    """doc_id, ``kept`` (the remaining bytes), n_removed and n_spans of the documents that lose text.

    A byte is removed if a string of ``length`` bytes around it also starts in a
    document with a smaller id. Overlaps count, and strings are judged on the
    text as given. Null texts and those shorter than ``length`` lose nothing. With
    ``whole_characters`` what a cut leaves of a character goes too, so that ``kept`` is
    valid text. doc_id must be unique.
    """
    docs = docs.where(F.octet_length("text") >= length).select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    spans = repeated_spans(docs, length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, runs = [], [], []
            for text, starts, ends in zip(batch.column(1), batch.column(2), batch.column(3), strict=True):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                depth = np.zeros(len(data) + 1, np.int64)
                np.add.at(depth, starts.values.to_numpy(), 1)
                np.add.at(depth, ends.values.to_numpy(), -1)
                gone = np.cumsum(depth)[:-1] > 0
                left = data[~gone].tobytes()
                kept.append(left.decode(errors="ignore").encode() if whole_characters else left)
                removed.append(int(gone.sum()))
                runs.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()),
                                              pa.array(runs, pa.int64())], ["doc_id", "kept", "n_removed", "n_spans"])

    return docs.join(spans, "doc_id").select("doc_id", "text", "spans.start", "spans.end").mapInArrow(
        cut, "doc_id long, kept binary, n_removed long, n_spans long")
