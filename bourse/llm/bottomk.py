"""Bottom-k sketches: the k smallest hashes of a document's word shingles.

Sketches of parts merge into the sketch of the whole, and two sketches
estimate resemblance (Jaccard similarity), containment and the number of
distinct shingles. Every function is a column expression or DataFrame
operation; nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

WORDS = 5
K = 256


def sketch(text: Column, k: int = K, words: int = WORDS) -> Column:
    """The ``k`` smallest distinct hashes of the text's shingles of ``words`` words, ascending.

    Words are what white space separates. A text with fewer words is one
    shingle; null, empty and blank texts have an empty sketch.
    """
    tokens = F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda w: w != "")

    def shingles(h: Column) -> Column:
        last = F.size(h) - words
        every = F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
                            lambda i: F.xxhash64(*(F.get(h, i + j) for j in range(words))))
        return F.when(F.size(h) == 0, F.array().cast("array<bigint>")).otherwise(every)

    # The one-element array binds the word hashes once, instead of once for each use.
    hashes = F.array(F.transform(tokens, lambda w: F.xxhash64(w)))
    return F.slice(F.sort_array(F.array_distinct(F.get(F.transform(hashes, shingles), F.lit(0)))), 1, k)


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated Jaccard similarity of two documents from their sketches; 1 for two empty ones."""
    smallest = F.slice(F.sort_array(F.array_union(a, b)), 1, k)
    shared = F.size(F.array_intersect(smallest, F.array_intersect(a, b)))
    return F.when(F.size(smallest) == 0, 1.0).otherwise(shared / F.size(smallest))


def distinct_shingles(a: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles: exact below ``k``."""
    reach = (F.element_at(a, -1).cast("double") + 2.0 ** 63) / 2.0 ** 64
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / reach)


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of the first document's shingles that the second has too; 1 for an empty first."""
    alike, of_a, of_b = resemblance(a, b, k), distinct_shingles(a, k), distinct_shingles(b, k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), alike / (1 + alike) * (of_a + of_b) / of_a))


def merge_sketches(parts: DataFrame, key: str, column: str = "sketch", k: int = K) -> DataFrame:
    """One sketch per ``key`` from the sketches of its parts.

    Only the ``k`` smallest hashes of a key leave each task, so a key with
    very many parts stays small. A key whose parts are all empty has none.
    """
    hashes = parts.select(F.col(key), F.explode(column).alias("_hash")).distinct()
    smallest = (hashes.withColumn("_rank", F.row_number().over(Window.partitionBy(key).orderBy("_hash")))
                .where(F.col("_rank") <= k))
    return smallest.groupBy(key).agg(F.sort_array(F.collect_list("_hash")).alias(column))


def as_text(a: Column) -> Column:
    """A sketch as a string of 16 hexadecimal digits a hash."""
    return F.lower(F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), ""))
