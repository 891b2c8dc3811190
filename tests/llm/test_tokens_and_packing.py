import os
import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from bourse.llm import byte_bpe, packing, word_tokens

TEXTS = [None, "", "  \n ", "It's 12ab, (x).. OK!", "Σας ΟΔΟΣ é.", "a  b\n\n c \x1c\x0b d", "<|endoftext|>", "漢字😀 words" * 3, "word " * 9000]


def test_pieces_are_the_tokenizers_ids(documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    tokenizer = word_tokens.load_tokenizer(path)
    rows = word_tokens.tokenize_pieces(documents(TEXTS), path).orderBy("doc_id", "piece").collect()
    for doc_id, text in enumerate(TEXTS):
        own = [r for r in rows if r["doc_id"] == doc_id]
        ids = np.concatenate([np.frombuffer(r["ids"], "<u4") for r in own]).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [r["length"] for r in own[:-1]] == [4096] * (len(own) - 1)
        assert [r["start"] for r in own] == [4096 * k for k in range(len(own))]


def test_packing_is_gapless_and_tight(spark):
    rnd = random.Random(5)
    lengths = [min(100, 1 + int(rnd.expovariate(0.03))) for _ in range(3000)] + [100] * 50
    pieces = spark.createDataFrame([(k, 0, n, f"p{k}") for k, n in enumerate(lengths)], "doc_id long, piece int, length long, offset_ string")
    rows = packing.pack(pieces, capacity=100).collect()
    assert sorted((r["doc_id"], r["length"], r["offset_"]) for r in rows) == [(k, n, f"p{k}") for k, n in enumerate(lengths)]
    end = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == end.get(r["sequence_id"], 0)
        end[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(end.values()) <= 100
    assert len(end) <= -(-sum(lengths) // 100) * 1.01 + 1


def test_packing_nothing(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, piece int, length long")).collect() == []


def test_byte_bpe_equals_tiktoken_and_round_trips(documents, tokenizer_dir):
    import tiktoken

    path = os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    ranks = {token: k for k, token in enumerate(byte_bpe.read_ranks(path))}
    encoding = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rnd = random.Random(2)
    texts = TEXTS + ["".join(rnd.choice(" \n\té1'sA漢.-") for _ in range(60)) for _ in range(200)]
    rows = byte_bpe.decode(byte_bpe.encode(documents(texts), path, starts=True), path).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r["doc_id"]] or ""
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert ids == encoding.encode_ordinary(text)
        assert bytes(r["decoded"]).decode() == text
        before = [b"".join(encoding.decode_tokens_bytes(ids[:k])) for k in range(min(len(ids), 40))]
        # A token that starts inside a character counts for that character.
        assert r["starts"][:40] == [len(b.decode(errors="ignore")) for b in before]


def test_checksums_follow_from_ids(documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    row = word_tokens.tokenize_pieces(documents(["some text"]), path).withColumn("crc", F.crc32("ids")).first()
    assert row["crc"] == zlib.crc32(row["ids"])
