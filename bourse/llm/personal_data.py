"""Personal data in texts: by its form, and by the words that usually stand around it.

Addresses, card numbers and phone numbers in a plain form are found by
patterns of characters. They are the seeds: the words around them make lexical
patterns such as "call me on". Other numbers and addresses that stand in the
same patterns are scored on the graph of patterns and instances, round by
round, and those that keep the company of the seeds are personal data too.
"""

from __future__ import annotations

import bisect
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.scratch import stored
from bourse.llm.word_tokens import small_batches

KINDS = ["email", "ip", "card", "phone"]
# Runs that can't begin a match are passed over whole, so that very long ones take linear time.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+)?")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")
#: What else could identify somebody: longer numbers, and words with an at sign.
NUMBER = re.compile(r"(?<![\w.+])\(?[0-9]++(?:[\x20()./-]{1,2}[0-9]++)*+(?!\w)")
ADDRESS = re.compile(r"(?<!\S)[^\s@]++@[^\s@]*[\w](?!\w)")
FEWEST_DIGITS, MOST_DIGITS, LONGEST_ADDRESS = 7, 19, 100
WORD = re.compile(r"\w+")
CONTEXT = 60  # characters on each side in which the words around are looked for

#: A pattern counts from this many different instances of one kind on, and if they are this share of all it holds.
FEWEST_SEEDS, TRUSTED = 5, 0.8
ROUNDS = 3


def passes_luhn(digits: str) -> bool:
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end of what has the plain form of an email or IP address, card or phone number."""
    spans = []
    if "@" in text:
        spans += [(0, *m.span()) for m in EMAIL.finditer(text) if m[1]]
    if "." in text:
        for m in IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
                spans.append((1, *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = NOT_DIGIT.sub("", m[0])
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append((2, *m.span()))
    if "+" in text:
        spans += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(NOT_DIGIT.sub("", m[0])) <= 15]
    return spans


def other_spans(text: str, plain: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Further numbers and addresses that overlap none of the plain ones."""
    found = [m.span() for m in NUMBER.finditer(text)
             if m.end() - m.start() >= FEWEST_DIGITS and FEWEST_DIGITS <= len(NOT_DIGIT.sub("", m[0])) <= MOST_DIGITS]
    if "@" in text:
        found += [m.span() for m in ADDRESS.finditer(text) if m.end() - m.start() <= LONGEST_ADDRESS]
    taken = []
    for _, s, e in sorted(plain, key=lambda span: span[1:]):
        if taken and s < taken[-1][1]:
            taken[-1][1] = max(e, taken[-1][1])
        else:
            taken.append([s, e])
    free = []
    for s, e in sorted(found):
        after = bisect.bisect_right(taken, s, key=lambda span: span[1])  # the first that ends after s
        if (after == len(taken) or taken[after][0] >= e) and (not free or free[-1][1] <= s):
            free.append((s, e))
    return free


def patterns_around(text: str, start: int, end: int) -> list[str]:
    """The two words before a span, and the word on each side of it; none where a word is lacking."""
    before = WORD.findall(text[max(0, start - CONTEXT):start].lower())[-2:]
    after = WORD.findall(text[end:end + CONTEXT].lower())[:1]
    patterns = [" ".join(before) + " _"] if len(before) == 2 else []
    return patterns + ([f"{before[-1]} _ {after[0]}"] if before and after else [])


def as_text(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for k, s, e in spans)


MENTION = "struct<kind: int, start: int, end: int, instance: string, patterns: array<string>>"


def find_mentions(docs: DataFrame) -> DataFrame:
    """doc_id, the numbers of plain spans of each kind, base_sha256, base_spans, and all mentions with their patterns.

    A mention of no plain form has kind null. Offsets are characters, and a null text is an empty one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        type_ = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()),
                                    ("instance", pa.string()), ("patterns", pa.list_(pa.string()))]))
        for batch in small_batches(batches):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                text = text or ""
                plain = plain_spans(text)
                mentions = [(k, s, e, text[s:e], patterns_around(text, s, e)) for k, s, e in
                            [*plain, *[(None, s, e) for s, e in other_spans(text, plain)]]]
                spans = as_text(plain)
                rows.append((doc_id, *[sum(k == kind for k, *_ in plain) for kind in range(4)],
                             hashlib.sha256(spans.encode()).hexdigest(), spans, [dict(zip(("kind", "start", "end", "instance", "patterns"), m, strict=True)) for m in mentions]))
            types = [pa.int64()] * 5 + [pa.string()] * 2 + [type_]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                                             ["doc_id", *[f"n_{k}" for k in KINDS], "base_sha256", "base_spans", "mentions"])

    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, f"doc_id long, {counts}, base_sha256 string, base_spans string, mentions array<{MENTION}>")


def trusted_patterns(edges: DataFrame, scores: DataFrame) -> DataFrame:
    """``pattern, kind, confidence`` of the patterns whose instances are nearly all of one kind.

    ``edges`` are the different pairs of pattern and instance, ``scores`` how surely an instance is of a kind.
    """
    scored = edges.join(scores, "instance", "left")
    # A score stands in one row for each kind; an instance counts once.
    totals = [F.sum(F.when(F.col("kind") == k, F.col("score"))).alias(str(k)) for k in range(len(KINDS))]
    patterns = scored.groupBy("pattern").agg(F.count("*").alias("instances"), *totals)
    best = F.greatest(*[F.struct(F.coalesce(F.col(str(k)), F.lit(0.0)).alias("total"), F.lit(-k).alias("kind")) for k in range(len(KINDS))])
    return patterns.withColumn("best", best).select(
        "pattern", (-F.col("best.kind")).alias("kind"), (F.col("best.total") / F.col("instances")).alias("confidence"), "best.total").where(
        (F.col("total") >= FEWEST_SEEDS) & (F.col("confidence") >= TRUSTED)).drop("total")


def discover(mentions: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``instance, kind, score`` of instances without a plain form that trusted patterns hold.

    ``mentions`` has ``kind``, ``instance`` and ``patterns``. In each round, patterns are scored by their
    instances and instances by their patterns: an instance is no personal data only if all its trusted
    patterns err. What a round finds counts as much as its score in the next.
    """
    edges = stored(mentions.select("instance", F.explode("patterns").alias("pattern")).distinct(), "pattern-instances")
    seeds = mentions.where(F.col("kind").isNotNull()).groupBy("instance").agg(F.min("kind").alias("kind")).withColumn("score", F.lit(1.0))
    seeds = stored(seeds, "seeds")
    unseen = stored(edges.join(seeds, "instance", "left_anti"), "unseen-instances")
    found, n_found = seeds.limit(0), 0
    for _ in range(rounds):
        trusted = trusted_patterns(edges, seeds.unionByName(found))
        doubt = F.exp(F.sum(F.log1p(-F.least(F.col("confidence"), F.lit(0.999)))))
        scored = unseen.join(trusted, "pattern").groupBy("instance", "kind").agg((1 - doubt).alias("score"))
        best = scored.groupBy("instance").agg(F.max(F.struct("score", (-F.col("kind")).alias("kind"))).alias("best"))
        found = stored(best.select("instance", (-F.col("best.kind")).alias("kind"), "best.score"), "discovered")
        before, n_found = n_found, found.count()
        if n_found == before:
            break
    return found


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every whole text.

    Columns: doc_id; n_email, n_ip, n_card, n_phone, how many have a plain form; base_sha256, the digest of their
    ``kind:start:end``, joined by commas; and ``spans``, the same text with what the patterns discovered. Spans are
    ordered by kind and start, in characters, and the end is exclusive. A null or empty text has none. Repeated
    rows are documents of their own; further columns are ignored.
    """
    found = stored(find_mentions(docs).withColumn("_row", F.monotonically_increasing_id()), "mentions")
    mentions = found.where(F.size("mentions") > 0).select("_row", F.explode("mentions").alias("m")).select("_row", "m.*")
    new = mentions.where(F.col("kind").isNull()).drop("kind").join(discover(mentions).select("instance", "kind"), "instance")
    plain = mentions.where(F.col("kind").isNotNull()).join(new.select("_row").distinct(), "_row", "left_semi")
    columns = ["_row", "kind", "start", "end"]
    changed = new.select(*columns).unionByName(plain.select(*columns)).groupBy("_row").agg(
        F.sort_array(F.collect_list(F.struct("kind", "start", "end"))).alias("all"))
    changed = changed.select("_row", F.concat_ws(",", F.transform("all", lambda s: F.concat_ws(
        ":", F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string")))).alias("spans"))
    return found.join(changed, "_row", "left").select(
        "doc_id", *[f"n_{k}" for k in KINDS], "base_sha256", F.coalesce("spans", "base_spans").alias("spans"))
