import hashlib
import random
import re

from bourse.llm.personal_data import KINDS, find_personal_data, passes_luhn, plain_spans

PLAIN = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def brute(text):
    spans = []
    for kind, pattern in enumerate(PLAIN):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m[0].split(".")) or kind == 3 and 8 <= len(digits) <= 15
                    or kind == 2 and 16 <= len(digits) <= 19 and passes_luhn(digits)):
                spans.append((kind, *m.span()))
    return spans


def test_luhn():
    assert passes_luhn("4111111111111111") and passes_luhn("79927398713")
    assert not passes_luhn("4111111111111112") and not passes_luhn("79927398710")


def test_plain_forms_equal_their_definition():
    rnd = random.Random(8)
    # Random strings in which made-up addresses and numbers are frequent.
    parts = ["a@b.c", "@", "x.y", ".", "-", "+", "4111 1111 1111 1111", "4111111111111111", "+1 (555) 010-9999", "10.0.0.1", "256", "007", " ", " ", "é", "7", "1.2"]
    texts = ["".join(rnd.choice(parts) for _ in range(rnd.randrange(40))) for _ in range(3000)]
    found = [plain_spans(t) for t in texts]
    assert found == [brute(t) for t in texts]
    assert {k for spans in found for k, *_ in spans} == {0, 1, 2, 3}


def test_very_long_runs_take_linear_time():
    n = 200_000
    assert plain_spans("a" * n + "@" + "1" * n) == []
    assert plain_spans("1." * n + "@" + "+ " * n) == plain_spans("1." * n)


def test_patterns_discover_unseen_identifiers(documents):
    # Made-up numbers; the phrase before them is what they have in common.
    texts = [f"Please call me on +44 20 7946 0{k:03d} tonight." for k in range(20)]
    texts += [f"The form number is {7000000 + k} this year." for k in range(20)] + ["The form number is 10.1.2.3 here."]
    texts += ["Please call me on 020 7946 0958 tonight.", "My line is 020 7946 0958.", None, "", "x" * 100_000, texts[0]]
    rows = {r["doc_id"]: r for r in find_personal_data(documents(texts)).collect()}
    assert len(rows) == len(texts)
    for k, r in rows.items():
        plain = brute(texts[k] or "")
        base = ",".join(f"{KINDS[kind]}:{s}:{e}" for kind, s, e in plain)
        assert r["base_sha256"] == hashlib.sha256(base.encode()).hexdigest()
        assert [r[f"n_{kind}"] for kind in KINDS] == [sum(k == n for k, *_ in plain) for n in range(4)]
        if k not in (41, 42):
            assert r["spans"] == base
    assert rows[41]["spans"] == "phone:18:31" and rows[42]["spans"] == "phone:11:24"


def test_no_documents(documents):
    assert find_personal_data(documents([])).collect() == []
