"""Near-duplicate documents by the exact Jaccard similarity of their word shingles.

Shingles are ordered by their hashes, and this global order is cut into
fragments. Two sets that are similar enough differ in at most d shingles, so
among more than d fragments they agree entirely on at least one. Sets are
therefore brought together by hashes of whole fragments, which, unlike single
shingles, are rarely common to unrelated texts. Sets that meet are compared
exactly, unless other links have joined them already. Sets that are equal
take part once.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bourse.llm.components import components
from bourse.llm.scratch import passing_tables, stored
from bourse.llm.shingles import ShingleHasher, mixed, text_slices

#: Fragments for each one that a similar set may spoil; more allow the small ones to be left out.
FRAGMENTS_PER_SPOILT = 1.25
#: Shingles of one key's sets that are compared in one task; more are split into blocks. A set counts for SET_WEIGHT at least.
BLOCK_SHINGLES, SET_WEIGHT = 1 << 21, 512
#: Fewest tasks that compare sets, and shingles from which on there are more.
TASKS, TASK_SHINGLES = 128, 1 << 21
#: Pairs that a task compares at a time, which bounds its memory.
COMPARED_PAIRS = 1 << 18


def most_different(a: int, b: int, percent: int) -> int:
    """The most shingles by which sets of the sizes ``a`` and ``b`` may differ and still be similar."""
    return (100 - percent) * (a + b) // (100 + percent)


def size_groups(n: int, percent: int) -> list[int]:
    """The largest size in each group whose sets may be the smaller one of a similar pair with a set of ``n``."""
    tops, low = [], 1
    while low <= n:
        top = max(low, low * 7 // 5 - 1)
        if top * 100 >= n * percent:
            tops.append(top)
        low = top + 1
    return tops


def agreement_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two sets share at least one if their similarity is at least ``percent``.

    Sizes are grouped, and both sets use the fragments made for the group of the
    smaller one. If at most d fragments differ, the d + 1 largest fragments of one set
    and of the other have one in common. Should a set have fewer that aren't empty, it adds
    the first shingles of the global order, of which similar sets share one.
    """
    n = len(shingles)
    keys = []
    for top in size_groups(n, percent):
        spoilt = most_different(top, top * 100 // percent, percent)
        fragments = np.uint64(int(FRAGMENTS_PER_SPOILT * spoilt) + 1)
        which = ((shingles >> np.uint64(32)) * fragments) >> np.uint64(32)
        starts = np.flatnonzero(np.concatenate([[True], which[1:] != which[:-1]]))
        sizes = np.diff(np.append(starts, n))
        sums = mixed(np.add.reduceat(mixed(shingles), starts) + which[starts] * np.uint64(0x3C6EF372FE94F82B) + np.uint64(top))
        keys.append(sums[np.argsort(-sizes, kind="stable")[:spoilt + 1]])
        if len(starts) <= spoilt:
            prefix = n - (n * percent + 99) // 100 + 1
            keys.append(mixed(shingles[:prefix] ^ np.uint64(0x5851F42D4C957F2D + top)))
    return np.concatenate(keys) if keys else shingles[:0]


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """At least two bits a shingle, as bytes; two sets differ in at most as many bits as in shingles.

    A bit tells whether the number of shingles that fall on it is odd.
    """
    size = max(256, 1 << (2 * len(shingles) - 1).bit_length()) if len(shingles) else 256
    counts = np.bincount((shingles & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(counts.astype(np.uint8))


def folded(bits: np.ndarray, size: int) -> np.ndarray:
    """The parity bits that the same set has with ``size`` bytes."""
    return np.bitwise_xor.reduce(bits.reshape(-1, size), axis=0)


def differing_bits(parities: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many parity bits the sets at the places ``a`` and ``b`` differ; the longer one of two is folded."""
    sizes = np.array([len(p) for p in parities])
    common = np.minimum(sizes[a], sizes[b])
    counts = np.empty(len(a), np.int64)
    for size in np.unique(common).tolist():
        which = np.flatnonzero(common == size)
        used, at = np.unique(np.concatenate([a[which], b[which]]), return_inverse=True)
        bits = np.stack([folded(parities[k], size) for k in used.tolist()]).view(np.uint64)
        step = max(1, (1 << 24) // size)
        for low in range(0, len(which), step):
            one, other = at[:len(which)][low:low + step], at[len(which):][low:low + step]
            counts[which[low:low + step]] = np.bitwise_count(bits[one] ^ bits[other]).sum(axis=1, dtype=np.int64)
    return counts


def are_similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sets of shingles have a Jaccard similarity of at least ``percent`` hundredths."""
    both = np.sort(np.concatenate([a, b]))
    shared = np.count_nonzero(both[1:] == both[:-1])
    return shared * 100 >= (len(both) - shared) * percent


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, the number of distinct shingles and a hash of the set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ShingleHasher(words)
        for batch in batches:
            sizes, ids = [], []
            for _, data, at in text_slices(batch.column(1)):
                for found in hasher.sets(data, at):
                    sizes.append(len(found))
                    ids.append(mixed(found + np.uint64(1)).sum(dtype=np.uint64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(np.array(ids, np.uint64).view(np.int64))],
                ["doc_id", "n_shingles", "set_id"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_shingles long, set_id long")


def keyed_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """A row (key, set_id) for every agreement key of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ShingleHasher(words)
        for batch in batches:
            for _, data, at in text_slices(batch.column(0)):
                keys, ids = [], []
                for found in hasher.sets(data, at):
                    keys.append(agreement_keys(found, percent))
                    ids.append(mixed(found + np.uint64(1)).sum(dtype=np.uint64))
                owners = np.repeat(np.array(ids, np.uint64), [len(k) for k in keys])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)), pa.array(owners.view(np.int64))], ["key", "set_id"])

    return docs.select(F.col("text").cast("string")).mapInArrow(run, "key long, set_id long")


def whole_sets(docs: DataFrame, words: int) -> DataFrame:
    """set_id and the sorted shingles of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ShingleHasher(words)
        for batch in batches:
            for first, data, at in text_slices(batch.column(1)):
                found = list(hasher.sets(data, at))
                ends = np.cumsum([0, *map(len, found)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(found)),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found).view(np.int64)))],
                    ["set_id", "shingles"])

    return docs.select("set_id", F.col("text").cast("string")).mapInArrow(run, "set_id long, shingles array<bigint>")


def joint_keys(shared: DataFrame) -> DataFrame:
    """key and set_id of the sets that share a key with others, with few keys for each set.

    Similar sets share most of their keys, and would meet once for each. So all keys whose sets have
    the same one first, in an order by hashes, become one: sets that shared a key still do.
    """
    of_key = Window.partitionBy("key")
    order = F.xxhash64("set_id")
    return (shared.withColumn("_first", F.min(order).over(of_key)).withColumn("_last", F.max(order).over(of_key))
            .where("_first <> _last").select(F.col("_first").alias("key"), "set_id").distinct())


def links_between(keyed: DataFrame, whole: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between similar sets, enough to join all that similar sets with a common key join.

    ``keyed`` is a stored table with the columns key, set_id and n_shingles, and ``whole`` has the shingles. The sets of
    a key are compared in blocks, first by parity bits and then by their shingles. A task leaves out sets that its
    links have joined already, so it returns fewer links than it has sets, however many of them are similar. A key
    with more than BLOCK_SHINGLES is spread over a task for every two blocks.
    """
    weight = F.sum(F.greatest("n_shingles", F.lit(SET_WEIGHT)))
    tasks = max(TASKS, math.ceil((keyed.agg(weight).first()[0] or 0) / TASK_SHINGLES))
    blocks = F.ceil(weight.over(Window.partitionBy("key")) / BLOCK_SHINGLES).cast("int")
    own = F.pmod(F.xxhash64("set_id"), F.col("_blocks")).cast("int")
    spread = keyed.withColumn("_blocks", blocks).withColumn("_own", own).withColumn(
        "_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    group = F.xxhash64("key", F.least("_own", "_other"), F.greatest("_own", "_other"))
    rows = spread.select(group.alias("_group"), "set_id").join(whole, "set_id").withColumn("_task", F.pmod("_group", F.lit(tasks)))

    def compare(table: pa.Table) -> pa.Table:
        order = np.argsort(table["_group"].to_numpy(), kind="stable")
        groups = table["_group"].to_numpy()[order]
        ids, number = np.unique(table["set_id"].to_numpy()[order], return_inverse=True)
        lists = table["shingles"].combine_chunks()
        at, values = lists.offsets.to_numpy(), lists.values.to_numpy().view(np.uint64)
        sets = [values[at[k]:at[k + 1]] for k in order.tolist()]
        size = np.diff(at)[order].astype(np.int64)
        parities = [parity_bits(found) for found in sets]
        bits = np.stack([folded(parity, 32) for parity in parities]).view(np.uint64)
        joined = np.arange(len(ids))  # for each set the one that stands for all it is linked with
        links = []
        for low, high in itertools.pairwise([0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(sets)]):
            step = max(1, COMPARED_PAIRS // (high - low))
            for row in range(low, high, step):
                now = joined[number[row:high]]
                if (now == now[0]).all():
                    break
                part, rest = slice(row, min(high, row + step)), slice(row, high)
                mine, other = size[part, None], size[rest]
                flipped = np.bitwise_count(bits[part, None] ^ bits[rest]).sum(axis=2, dtype=np.int64)
                fits = ((now[:part.stop - row, None] != now) & (flipped * (100 + percent) <= (mine + other) * (100 - percent))
                        & (np.minimum(mine, other) * 100 >= np.maximum(mine, other) * percent))
                a, b = np.nonzero(np.triu(fits))
                a, b = row + a, row + b
                close = differing_bits(parities, a, b) * (100 + percent) <= (size[a] + size[b]) * (100 - percent)
                for x, y in zip(a[close].tolist(), b[close].tolist(), strict=True):
                    one, two = joined[number[x]], joined[number[y]]
                    if one != two and are_similar(sets[x], sets[y], percent):
                        joined[joined == two] = one
                        links.append((ids[number[x]], ids[number[y]]))
        found = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    return rows.groupBy("_task").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    Words are separated by ASCII white space, and A-Z count as a-z. Documents
    link if the Jaccard similarity of their sets of distinct shingles is at least
    ``percent`` hundredths. component_id is the smallest doc_id reachable over
    links. A text with fewer words than a shingle is one shingle; null, empty and blank
    texts have none and link with nothing. doc_id must be unique; further columns
    are ignored.

    All sets that share a key are compared unless links have joined them already, so
    no link that matters is missed, but a large group of copies isn't listed in all pairs.

    The result is stored, and the tables that led to it are removed.
    """
    with passing_tables(docs.sparkSession):
        return stored(grouped_documents(docs.select("doc_id", "text"), words, percent), "near-duplicates", lasting=True)


def grouped_documents(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The work of :func:`near_duplicates`."""
    every = stored(shingle_sets(docs, words), "shingle-sets")
    firsts = every.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    sets = stored(every.join(firsts, ["set_id", "doc_id"]), "distinct-sets")
    of_key = Window.partitionBy("key")
    shared = stored(keyed_sets(docs, words, percent).withColumn("_least", F.min("set_id").over(of_key))
                    .withColumn("_most", F.max("set_id").over(of_key)).where("_least <> _most")
                    .select("key", "set_id").distinct(), "shared-keys")
    keyed = stored(joint_keys(shared).join(sets.select("set_id", "n_shingles"), "set_id"), "joint-keys")
    members = keyed.select("set_id").distinct().join(sets.select("set_id", "doc_id"), "set_id")
    whole = whole_sets(docs.join(members, "doc_id"), words)
    links = stored(links_between(keyed, whole, percent), "similar")

    ids = sets.select("set_id", "doc_id")
    by_doc = (links.join(ids.toDF("a", "_doc_a"), "a").join(ids.toDF("b", "_doc_b"), "b")
              .select(F.col("_doc_a").alias("a"), F.col("_doc_b").alias("b")))
    grouped = components(by_doc).select(F.col("id").alias("_first"), "component")
    return (every.join(ids.withColumnRenamed("doc_id", "_first"), "set_id", "left")
            .withColumn("_first", F.when(F.col("n_shingles") > 0, F.col("_first")).otherwise(F.col("doc_id")))
            .join(grouped, "_first", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "_first").alias("component_id")))
