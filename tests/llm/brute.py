"""Plain statements of what operators compute, for small inputs."""

import itertools
import re


def shingle_set(text, words):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    found = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if len(found) < words:
        return {tuple(found)} if found else set()
    return {tuple(found[k:k + words]) for k in range(len(found) - words + 1)}


def near_duplicates(texts, words, percent):
    """doc_id -> (number of shingles, smallest doc_id reachable)."""
    sets = [shingle_set(t, words) for t in texts]
    first = list(range(len(texts)))

    def root(k):
        while first[k] != k:
            k = first[k]
        return k

    for a, b in itertools.combinations(range(len(texts)), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
            a, b = sorted((root(a), root(b)))
            first[b] = a
    return {k: (len(s), root(k)) for k, s in enumerate(sets)}


def without_repeats(texts, length):
    """doc_id -> (remaining bytes, removed bytes, removed runs)."""
    seen, result = {}, {}
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - length + 1):
            if seen.setdefault(data[k:k + length], doc_id) < doc_id:
                gone[k:k + length] = b"\1" * length
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        result[doc_id] = (kept, sum(gone), len(re.findall(b"\1+", bytes(gone))))
    return result
