"""Document quality without hand labels.

Simple rules vote good, poor or nothing on every document. No rule is right
everywhere, but they overlap, so expectation maximisation can tell from their
agreement how accurate each is, and how likely a document with given votes is
to be good. Those likelihoods are the labels for a linear scorer on hashed word
shapes, which then judges every document, including those on which the rules
are silent or split.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.shingles import ShingleHasher, text_slices

POOR, SILENT, GOOD = 0, 1, 2
#: What each rule looks at, in the order of the votes.
RULES = ("repeated neighbours", "distinct words", "symbols", "capitals", "lone symbols", "word length", "letters")
#: Texts with fewer words get no votes on word statistics.
FEWEST_WORDS = 20
#: Buckets for hashed features.
BUCKETS = 512
#: Documents the scorer is fitted on, about, at most.
TRAINING_DOCUMENTS = 20_000

_ALL = np.arange(256)
UPPER = (_ALL >= ord("A")) & (_ALL <= ord("Z"))
LETTER = UPPER | ((_ALL >= ord("a")) & (_ALL <= ord("z"))) | (_ALL >= 0xC0)
CONTINUED = (_ALL & 0xC0) == 0x80
SYMBOL = np.isin(_ALL, list(b"!#$%&*+/<=>@[\\]^_`{|}~"))
#: Letters by case and digits become one sign each; other bytes stay as they are.
SHAPE = np.where(UPPER, ord("A"), np.where(LETTER | CONTINUED, ord("b"), np.where((_ALL >= 48) & (_ALL <= 57), ord("0"), _ALL))).astype(np.uint8)


def _vote(value: np.ndarray, good: np.ndarray, poor: np.ndarray, heard: np.ndarray) -> np.ndarray:
    """POOR or GOOD where ``value`` is on the far side of a limit, and ``heard`` holds."""
    return np.where(~heard, SILENT, np.where(poor, POOR, np.where(good, GOOD, SILENT))) + 0 * value.astype(np.int64)


def votes(data: np.ndarray, at: np.ndarray, words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each text's votes as one number in base 3, from its bytes and word hashes."""

    def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])

    n = np.diff(first)
    some = np.maximum(n, 1)
    characters = np.maximum(per_text(~CONTINUED[data], at), 1)
    same = np.zeros(len(words), bool)
    same[1:] = words[1:] == words[:-1]
    same[first[:-1][n > 0]] = False
    repeated = per_text(same, first) / some
    distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(first[:-1], first[1:], strict=True)]) / some
    symbols = per_text(SYMBOL[data], at) / characters
    letters = per_text(LETTER[data], at)
    capitals = per_text(UPPER[data], at) / np.maximum(letters, 1)
    alone = SYMBOL[data].copy()
    alone[1:] &= data[:-1] == 32
    alone[:-1] &= data[1:] == 32
    lone = per_text(alone, at) / some
    length = characters / some
    enough = n >= FEWEST_WORDS
    every = [
        _vote(repeated, repeated < 0.1, repeated > 0.3, enough),
        _vote(distinct, distinct > 0.4, distinct < 0.25, enough & (n < 5000)),
        _vote(symbols, symbols < 0.02, symbols > 0.05, n > 0),
        _vote(capitals, capitals < 0.15, capitals > 0.4, enough & (letters > 0)),
        _vote(lone, lone < 0.05, lone > 0.25, enough),
        _vote(length, (length > 4) & (length < 7.5), (length < 2.5) | (length > 8.2), enough),
        _vote(letters, letters > 0.72 * characters, letters < 0.6 * characters, enough),
    ]
    return sum(vote * 3 ** k for k, vote in enumerate(every))


def shape_features(data: np.ndarray, at: np.ndarray, hasher: ShingleHasher) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each text's features, and where its features begin, with the end last.

    A feature is the shapes of two neighbouring words, such as ``Ab b,``, with runs of one
    sign shortened, or the fact that a word is, or isn't, the same as the one before.
    """
    words, first = hasher.word_hashes(data, at)
    shape = SHAPE[data]
    keep = np.ones(len(data), bool)
    keep[1:] = shape[1:] != shape[:-1]
    keep[at[:-1][np.diff(at) > 0]] = True
    shapes, _ = hasher.word_hashes(shape[keep], np.concatenate([[0], np.cumsum(keep)])[at])
    # Separators keep their bytes, so there are as many shapes as words.
    before = np.concatenate([[np.uint64(0)], shapes[:-1]])
    same = np.zeros(len(words), np.int64)
    same[1:] = words[1:] == words[:-1]
    starts = first[:-1][np.diff(first) > 0]
    before[starts], same[starts] = 0, 0
    pairs = 2 + ((shapes * np.uint64(3) + before) >> np.uint64(20)) % np.uint64(BUCKETS - 2)
    return np.stack([pairs.astype(np.int64), same], axis=1).ravel(), 2 * first


def estimate(patterns: dict[int, int], rounds: int = 100) -> dict[int, float]:
    """For each pattern of votes the probability that a document with it is good.

    ``patterns`` counts documents. Each rule's chances to vote good or poor, if it votes, on good
    and on poor documents and the share of good documents are fitted in turn with the probabilities.
    """
    if not patterns:
        return {}
    codes, counts = np.array(list(patterns)), np.array(list(patterns.values()), float)
    cast = codes[:, None] // 3 ** np.arange(len(RULES)) % 3
    # Rules rarely find fault with good documents by chance, so two of them are believed at first.
    good = np.array([0.98, 0.6, 0.02])[np.minimum((cast == POOR).sum(axis=1), 2)]
    for _ in range(rounds):
        share = (good @ counts + 1) / (counts.sum() + 2)
        odds = np.full(len(codes), np.log(share / (1 - share)))
        for rule in range(len(RULES)):
            one = np.bincount(cast[:, rule], good * counts, 3) * [1, 0, 1] + [0.1, 0, 1]
            other = np.bincount(cast[:, rule], (1 - good) * counts, 3) * [1, 0, 1] + [1, 0, 0.1]
            weight = np.log(np.maximum(one, 1e-9) / one.sum()) - np.log(np.maximum(other, 1e-9) / other.sum())
            odds += np.where(cast[:, rule] == SILENT, 0.0, weight[cast[:, rule]])
        good = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return dict(zip(codes.tolist(), good.tolist(), strict=True))


def cast_votes(docs: DataFrame) -> DataFrame:
    """doc_id and the pattern of votes of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ShingleHasher(1)
        for batch in batches:
            found = [votes(data, at, *hasher.word_hashes(data, at)) for _, data, at in text_slices(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate([np.zeros(0, np.int64), *found]))],
                                             ["doc_id", "votes"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, votes long")


def train(docs: DataFrame, most: int = TRAINING_DOCUMENTS) -> tuple[np.ndarray, float]:
    """Weights for the features and a constant, from the votes on all documents.

    The weights are fitted on about ``most`` documents, chosen by a hash of their ids.
    """
    counts = {r["votes"]: r["count"] for r in cast_votes(docs).groupBy("votes").count().collect()}  # at most 3**7 rows
    good = estimate(counts)
    total = sum(counts.values())
    poor_share = sum(n * (1 - good[v]) for v, n in counts.items()) / max(total, 1)
    if poor_share * total < 0.5 or poor_share > 1 - 0.5 / max(total, 1):
        return np.zeros(BUCKETS), 5.0 if poor_share < 0.5 else -5.0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ShingleHasher(1)
        for batch in batches:
            for _, data, at in text_slices(batch.column(0)):
                found, first = shape_features(data, at, hasher)
                labels = [good[v] for v in votes(data, at, *hasher.word_hashes(data, at)).tolist()]
                shares = [np.bincount(found[a:b], minlength=BUCKETS) / max(1, (b - a) // 2)
                          for a, b in zip(first[:-1], first[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(shares, pa.list_(pa.float64())), pa.array(labels, pa.float64())],
                                                 ["shares", "good"])

    part = int(min(1.0, most / total) * 1_000_000)
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < part).select(F.col("text").cast("string"))
    rows = sample.mapInArrow(run, "shares array<double>, good double").select(array_to_vector("shares").alias("features"), "good")
    both = rows.select("features", F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("good").alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (1 - F.col("good")).alias("weight")))).alias("_as")).select("features", "_as.*")
    model = LogisticRegression(weightCol="weight", maxIter=60, regParam=1e-3).fit(both.where("weight > 0.001"))
    return model.coefficients.toArray(), float(model.intercept)


def score(docs: DataFrame, weights: np.ndarray, constant: float, name: str = "quality") -> DataFrame:
    """Add the column ``name``, a quality from 0 (poor) to 1 (good), to every document.

    A null, empty or blank text has the quality 0. Other columns are carried along;
    one called ``name`` is replaced.
    """
    docs = docs.drop(name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ShingleHasher(1)
        for batch in batches:
            found = [np.zeros(0)]
            for _, data, at in text_slices(batch.column("text")):
                features, first = shape_features(data, at, hasher)
                total = np.diff(np.concatenate([[0.0], np.cumsum(weights[features])])[first])
                words = np.diff(first) // 2
                found.append(np.where(words > 0, 1 / (1 + np.exp(-np.clip(constant + total / np.maximum(words, 1), -30, 30))), 0.0))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(found))], [*batch.schema.names, name])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{schema}, `{name}` double")


def good_documents(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents whose quality is at least ``threshold``, with their own columns."""
    name = "_quality"
    while name in map(str.lower, docs.columns):
        name = "_" + name
    return score(docs, *train(docs), name).where(F.col(name) >= threshold).select(*docs.columns)
