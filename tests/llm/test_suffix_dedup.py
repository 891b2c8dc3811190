import random

import numpy as np
import pytest

from bourse.llm import suffix_dedup
from bourse.llm.suffix_dedup import suffix_ranks, without_repeats
from tests.llm import brute


@pytest.mark.parametrize("length", [50, 200, 5])
def test_removes_what_brute_force_removes(documents, length):
    rnd = random.Random(length)
    # Made-up texts: shared passages that overlap, copies, periodic text and odd rows.
    passages = ["".join(rnd.choice("abcdé  ") for _ in range(rnd.randint(length - 2, 3 * length))) for _ in range(6)]
    texts = [None, "", "short", "ab" * length, "ab" * length + "c", "a" * (length * 5)]
    for _ in range(30):
        parts = ["".join(rnd.choice("efghü ") for _ in range(rnd.randint(0, 80))) for _ in range(3)]
        texts.append(parts[0] + rnd.choice(passages) + parts[1] + rnd.choice(passages)[rnd.randint(0, 9):] + parts[2])
    texts += texts[10:13]
    want = {k: v for k, v in brute.without_repeats(texts, length).items() if v[1]}
    rows = without_repeats(documents(texts), length).collect()
    assert {r["doc_id"]: (bytes(r["kept"]), r["n_removed"], r["n_spans"]) for r in rows} == want


def test_no_task_sorts_all_contexts_of_a_passage(documents, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "PART_BYTES", 2000)
    sort = suffix_dedup.first_documents

    def small_sort(stretches, doc_ids, length):
        assert sum(map(len, stretches)) <= 10_000
        return sort(stretches, doc_ids, length)

    monkeypatch.setattr(suffix_dedup, "first_documents", small_sort)
    rnd = random.Random(4)
    passage = "".join(rnd.choice("abcdefgh") for _ in range(70))
    # Made-up texts: the passage stands between different ones, some of which share a few signs next to it.
    texts = ["".join(rnd.choice("xyz") for _ in range(40)) + passage + "".join(rnd.choice("uvw") for _ in range(40)) for _ in range(300)]
    want = {k: v for k, v in brute.without_repeats(texts, 50).items() if v[1]}
    rows = without_repeats(documents(texts), 50).collect()
    assert {r["doc_id"]: (bytes(r["kept"]), r["n_removed"], r["n_spans"]) for r in rows} == want


def test_whole_characters_leave_valid_text(documents):
    texts = ["x" * 60 + "é", "x" * 60 + "è"]  # the last characters share their first byte
    kept = without_repeats(documents(texts), 50, whole_characters=True).collect()
    assert [bytes(r["kept"]).decode() for r in kept] == [""]


def test_nothing_repeated(documents):
    assert without_repeats(documents(["a" * 99, None])).collect() == []
    assert without_repeats(documents([])).collect() == []


def test_suffix_order():
    rnd = np.random.default_rng(1)
    for _ in range(100):
        length = int(rnd.integers(1, 30))
        text = np.append(rnd.integers(1, int(rnd.integers(2, 6)), 150), np.ones(2 * length, int))
        rank = suffix_ranks(text, length)
        prefixes = [tuple(text[k:k + length]) for k in np.argsort(rank[:150], kind="stable")]
        assert prefixes == sorted(prefixes)


def test_places_of_repeated_values():
    rnd = np.random.default_rng(6)
    keys, values = np.sort(rnd.integers(0, 50, 200)), rnd.integers(-2, 53, 300)
    assert suffix_dedup.places_in(keys, values).tolist() == [int((keys < v).sum()) for v in values]


def test_stores_no_copy_of_the_texts(documents, monkeypatch):
    tables = []
    store = suffix_dedup.stored

    def listed(df, purpose, lasting=False):
        tables.append(df.columns)
        return store(df, purpose, lasting)

    monkeypatch.setattr(suffix_dedup, "stored", listed)
    passage = "the same passage of more than fifty bytes stands in both texts"
    rows = without_repeats(documents(["a " + passage, "b " + passage + " c"]), 50).collect()
    assert [(r["doc_id"], bytes(r["kept"])) for r in rows] == [(1, b"b c")]
    assert tables and not any("text" in columns for columns in tables)
