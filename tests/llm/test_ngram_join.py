import os
import random

import numpy as np
import pytest

from bourse.llm import ngram_join
from bourse.llm.components import components
from bourse.llm.ngram_join import agreement_keys, near_duplicates
from tests.llm import brute


def edited(text, rate, rnd):
    return " ".join(rnd.choice("abcdefgh") * 3 if rnd.random() < rate else w for w in text.split())


@pytest.mark.parametrize(("words", "percent"), [(5, 80), (4, 85), (1, 60)])
def test_groups_equal_brute_force(documents, words, percent):
    rnd = random.Random(words)
    # Made-up texts: families of edited copies, which may link in chains, and odd rows.
    texts = [None, "", " \t\n", "one", "ONE", "two words", "Two words", "x " * 3000]
    for size in (6, 15, 40, 130, 400):
        base = " ".join(rnd.choice("abcdefghijklmnop") * rnd.randint(1, 4) for _ in range(size))
        texts += [base, base, *(edited(base, rate, rnd) for rate in (0.01, 0.02, 0.03, 0.05, 0.1, 0.3))]
    rnd.shuffle(texts)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(documents(texts), words, percent).collect()}
    assert got == brute.near_duplicates(texts, words, percent)


def test_large_family_of_long_near_copies(documents):
    rnd = random.Random(9)
    # Made-up texts of over 1,000 shingles; two families that share a third of their text, with many copies on the border.
    common = [rnd.choice("abcdefghijklmnop") * rnd.randint(1, 9) for _ in range(500)]
    bases = [" ".join(common + [rnd.choice("abcdefghijklmnop") * rnd.randint(1, 9) for _ in range(900)]) for _ in range(2)]
    texts = [edited(base, rnd.choice([0.002, 0.01, 0.02, 0.03]), rnd) for base in bases for _ in range(40)]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(documents(texts), 5, 80).collect()}
    assert got == brute.near_duplicates(texts, 5, 80)


def test_many_near_copies_make_few_rows(documents):
    rnd = random.Random(4)
    # Made-up near copies of one text, nearly all of them similar to each other.
    base = " ".join(rnd.choice("abcdefghijklmnop") * rnd.randint(1, 9) for _ in range(300))
    docs = documents([edited(base, 0.01, rnd) for _ in range(150)])
    shared = ngram_join.keyed_sets(docs, 5, 80).distinct()
    sets = ngram_join.shingle_sets(docs, 5)
    keyed = ngram_join.joint_keys(shared).join(sets.select("set_id", "n_shingles").distinct(), "set_id").localCheckpoint()
    whole = ngram_join.whole_sets(docs.join(sets, "doc_id"), 5).dropDuplicates(["set_id"])
    links = ngram_join.links_between(keyed, whole, 80)
    assert keyed.count() < shared.count() / 4
    assert 149 <= links.count() < keyed.count()


def test_sets_of_a_key_are_compared_in_blocks(documents, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", 10 * ngram_join.SET_WEIGHT)
    monkeypatch.setattr(ngram_join, "COMPARED_PAIRS", 16)
    rnd = random.Random(7)
    base = " ".join(rnd.choice("abcdefghijklmnop") * rnd.randint(1, 9) for _ in range(120))
    texts = [edited(base, rnd.choice([0.005, 0.02, 0.04]), rnd) for _ in range(60)]  # made-up near copies
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(documents(texts), 5, 80).collect()}
    assert got == brute.near_duplicates(texts, 5, 80)


def test_only_the_result_stays_on_disk(spark, documents):
    folder = spark.conf.get("spark.checkpoint.dir")
    before = set(os.listdir(folder))
    groups = near_duplicates(documents(["a b c d e f g"] * 3))
    assert [name.rsplit("-", 1)[0] for name in set(os.listdir(folder)) - before] == ["near-duplicates"]
    assert groups.count() == 3


def test_no_documents(documents):
    assert near_duplicates(documents([])).collect() == []


def test_similar_sets_share_a_key():
    rnd = np.random.default_rng(3)
    for _ in range(400):
        n = int(rnd.integers(1, 300))
        common = rnd.integers(0, 2**63, n, np.uint64)
        extra = rnd.integers(0, 2**63, int(rnd.integers(0, n // 9 + 1)), np.uint64)
        cut = int(rnd.integers(0, len(extra) + 1))
        a, b = np.unique(np.append(common, extra[:cut])), np.unique(np.append(common, extra[cut:]))
        if 100 * n >= 85 * (n + len(extra)):
            assert np.intersect1d(agreement_keys(a, 85), agreement_keys(b, 85)).size


def test_components_of_chains_stars_and_loops(spark):
    chain = [(k, k + 1) for k in range(100, 160)]
    star = [(500, k) for k in range(501, 540)]
    links = [*chain, *star, (7, 9), (9, 7), (9, 8), (3, 3)]
    got = {r["id"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {k: 100 for k in range(100, 161)} | {k: 500 for k in range(500, 540)} | {7: 7, 8: 7, 9: 7}
