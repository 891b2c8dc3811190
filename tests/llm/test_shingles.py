import pyarrow as pa

from bourse.llm.shingles import text_slices


def test_slices_are_small_and_cover_every_text():
    texts = ["x" * 1000] * 500 + [None, "y" * 300_000, ""]  # one text is longer than a slice
    slices = list(text_slices(pa.array(texts)))
    assert [first for first, _, _ in slices] == [0, *(first + len(at) - 1 for first, _, at in slices)][:-1]
    assert b"".join(data.tobytes() for _, data, _ in slices) == "".join(t or "" for t in texts).encode()
    assert all(len(data) <= 1 << 17 or len(at) == 2 for _, data, at in slices)
