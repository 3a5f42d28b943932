import random

import numpy as np
import pytest

from tickerlake.llm import forest
from tickerlake.llm.queries import similar_documents


def shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    return {tuple(words[i : i + 4]) for i in range(len(words) - 3)} or ({tuple(words)} if words else set())


def plain(rows):
    """Components by comparing every pair of texts."""
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {(i, len(sets[i]), find(i), find(i) == i) for i in sets}


def near_copies(count, seed=6):
    """Texts around a few originals, with similarities on both sides of the threshold."""
    rng = random.Random(seed)
    originals = [[f"w{rng.randrange(3000)}" for _ in range(rng.choice([12, 60, 200]))] for _ in range(9)]
    rows = []
    for i in range(count):
        words = list(originals[i % 9])
        for _ in range(rng.randrange(1 + len(words) // 25)):
            words[rng.randrange(len(words))] = f"v{rng.randrange(10**6)}"
        rows.append((100 + i, " ".join(words)))
    return rows


def test_query_equals_brute_force(spark, documents, odd_rows, tmp_path):
    rows = odd_rows + near_copies(400)
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    got = similar_documents(spark, str(tmp_path)).collect()
    want = plain([r for r in rows if r[0] is not None])
    assert len(got) == len(rows)
    assert {tuple(r) for r in got if r.doc_id is not None} == want
    assert [r.component_id for r in got if r.doc_id is None] == [5]
    assert 50 < sum(not kept for *_, kept in want) < 350


def test_crowded_regions_and_large_families_lose_no_link(documents, monkeypatch):
    rows = near_copies(500, seed=8)
    frame = documents(rows)
    want = {i: c for i, _, c, _ in plain(rows)}
    whole = {r.doc_id: r.component_id for r in forest.similar_texts(frame, 4).collect()}
    monkeypatch.setattr(forest, "FAMILY_ROWS", 20)
    monkeypatch.setattr(forest.candidates, "__defaults__", (12,))
    split = {r.doc_id: r.component_id for r in forest.similar_texts(frame, 4).collect()}
    assert whole == split == want


def test_pairs_equal_set_arithmetic():
    rng = np.random.default_rng(2)
    sets = [np.unique(rng.integers(0, 12, rng.integers(1, 12)).astype(np.uint64)) for _ in range(80)]
    a, b = forest.similar_pairs(sets, 80)
    want = {
        (i, j)
        for i in range(80)
        for j in range(i + 1, 80)
        if 100 * len(set(sets[i]) & set(sets[j])) >= 80 * len(set(sets[i]) | set(sets[j]))
    }
    assert set(zip(a.tolist(), b.tolist())) == want


def test_empty_table_and_low_thresholds(documents):
    assert forest.similar_texts(documents([])).collect() == []
    assert [r.kept for r in forest.similar_texts(documents([(1, None), (2, None)])).collect()] == [True, True]
    with pytest.raises(ValueError):
        forest.similar_texts(documents([]), percent=70)
