import hashlib
import os
import random
from collections import defaultdict

from bourse.llm import token_alignment
from bourse.llm.word_tokens import load_tokenizer

TEXTS = [None, "", " ", "a", "The quick brown fox, isn't it?", "the  quick\n\nbrown   fox ", "▁ looks like a space", "Ünïcödé naïve 漢字😀 x",
         "<|endoftext|> <s> <0x41> </s>", "1234567 89 " * 5, "aaaaaaaaaaaaaaaaaaaaaaa" * 9, "\x00 \t b c \x85", "The quick brown fox", "word " * 3000]


def brute(texts, a_path, b_path):
    """A plain statement: (n_a, n_b, n_groups, n_links, n_best, count_sum, digest) of each text."""
    from sentencepiece import SentencePieceProcessor

    tokenizer, pieces = load_tokenizer(a_path), SentencePieceProcessor(model_file=b_path)
    a_bytes, b_bytes = token_alignment.byte_level_tokens(tokenizer), token_alignment.piece_tokens(pieces)
    groups = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids
        b = pieces.encode(text or "")
        groups.append([])
        if not text or b"".join(a_bytes[i] for i in a) != whole or b"".join(b_bytes[i] for i in b) != whole:
            continue
        own_a, own_b, length = [], [], 0
        b = iter(b)
        for i in a:
            own_a.append(i)
            length += len(a_bytes[i])
            while length > 0:
                own_b.append(next(b))
                length -= len(b_bytes[own_b[-1]])
            if length == 0:
                groups[-1].append((own_a, own_b))
                own_a, own_b = [], []
    links = [[(i, j) for own_a, own_b in g for i in own_a for j in own_b] for g in groups]
    counts, best = defaultdict(int), defaultdict(int)
    for pairs in links:
        for pair in set(pairs):
            counts[pair] += 1
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    return [(sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), len(pairs), sum(counts[p] == best[p[0]] for p in pairs),
             sum(counts[p] for p in pairs),
             hashlib.sha256(";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in g).encode()).hexdigest() if g else "")
            for g, pairs in zip(groups, links, strict=True)]


def test_equals_a_plain_alignment(documents, tokenizer_dir, monkeypatch):
    paths = [os.path.join(tokenizer_dir, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    rnd = random.Random(6)
    texts = TEXTS + ["".join(rnd.choice([" ", " ", "the", "ing", "é", "漢", "12", ".", "\n", "'s", "Qu", "́"]) for _ in range(50)) for _ in range(150)]
    want = brute(texts, *paths)
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    for limit in (token_alignment.BROADCAST_PAIRS, 0):  # both ways to join the counts
        monkeypatch.setattr(token_alignment, "BROADCAST_PAIRS", limit)
        rows = token_alignment.link_tokens(documents(texts), *paths).collect()
        assert {r["doc_id"]: tuple(r[c] for c in columns) for r in rows} == dict(enumerate(want))
    assert sum(w[0] > 0 for w in want) > 150


def test_no_documents(documents, tokenizer_dir):
    paths = [os.path.join(tokenizer_dir, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    assert token_alignment.link_tokens(documents([]), *paths).collect() == []
