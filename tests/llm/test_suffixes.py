import random

from tickerlake.llm import suffixes
from tickerlake.llm.suffixes import drop_repeated_bytes, merge_runs


def expected(rows):
    """Looks every 50-byte string up among those of documents with smaller ids."""
    last = 2**63 - 1
    texts = [(last if i is None else i, (t or "").encode()) for i, t in rows]
    first = {}
    for i, b in texts:
        for p in range(len(b) - 49):
            first[b[p : p + 50]] = min(i, first.get(b[p : p + 50], i))
    out = []
    for (i, b), (doc_id, _) in zip(texts, rows):
        gone = bytearray(len(b))
        for p in range(len(b) - 49):
            if first[b[p : p + 50]] < i:
                gone[p : p + 50] = b"\1" * 50
        spans = sum(1 for k, g in enumerate(gone) if g and (not k or not gone[k - 1]))
        out.append((doc_id, len(b), sum(gone), spans, bytes(x for x, g in zip(b, gone) if not g)))
    return sorted(out, key=str)


def check(documents, rows):
    got = drop_repeated_bytes(documents(rows)).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept").collect()
    got = sorted(((*r[:4], bytes(r[4])) for r in got), key=str)
    want = expected(rows)
    assert len(got) == len(want)
    assert [g for g, w in zip(got, want) if g != w][:3] == []


def test_removed_bytes_equal_brute_force(documents, odd_rows):
    rng = random.Random(1)
    words = [f"{rng.choice(['é', 'th', 'on', 'x'])}{i % 37}" for i in range(300)]
    passages = [" ".join(rng.choices(words, k=rng.randrange(5, 40))) for _ in range(12)]
    rows = [(i, t if t is None or len(t) < 9000 else t[:3000]) for i, t in odd_rows]
    for i in range(160):
        parts = [rng.choice(passages) if rng.random() < 0.5 else " ".join(rng.choices(words, k=15)) for _ in range(4)]
        text = list(" ".join(parts))
        for _ in range(rng.randrange(3)):
            text[rng.randrange(len(text))] = "#"
        rows.append((rng.randrange(100, 10_000), "".join(text)))
    check(documents, rows + [(20_000 + i, rows[-1][1]) for i in range(20)])


def test_texts_longer_than_a_piece(documents, monkeypatch):
    rng = random.Random(2)
    text = "".join(rng.choices("abcdefgh ", k=3000))
    found = suffixes._anchors
    monkeypatch.setattr(suffixes, "PIECE_BITS", 9)
    pieces = found(suffixes.np.frombuffer(text.encode(), "u1"))
    covered = {p - o for p, _, a, b in zip(*pieces) for o in range(a, b + 1)}
    assert covered == set(range(3000 - 49))


def test_runs_merge_in_order():
    rng = random.Random(3)
    np, width = suffixes.np, suffixes._WIDTH
    strings = [bytes(rng.choices(b"ab", k=width)) for _ in range(300)]
    strings += [s[:40] + bytes(width - 40) for s in strings[:100]]
    runs = []
    for k in range(5):
        own = sorted(set(strings[k::5] + strings[:50]))
        ids = np.full(len(own), k, "<i8")
        runs.append(suffixes._front_coded(np.frombuffer(b"".join(own), "u1").reshape(-1, width), ids, ids))
    merged = list(merge_runs(runs))
    assert [m[0] for m in merged] == sorted(s for k in range(5) for s in set(strings[k::5] + strings[:50]))
    for (a, *_), (b, shared, *_) in zip(merged, merged[1:]):
        assert shared == next((i for i in range(width) if a[i] != b[i]), width)


def test_many_texts_in_one_partition(documents):
    rng = random.Random(6)
    passages = ["".join(rng.choices("abcdefgh ", k=60)) for _ in range(40)]
    check(documents, [(i, f"{i} " + f" {i % 7} ".join(rng.sample(passages, rng.randrange(3)))) for i in range(4400)])


def test_empty_table(documents):
    assert drop_repeated_bytes(documents([])).collect() == []


def test_fingerprints_of_anchors_fill_the_map_evenly():
    np = suffixes.np
    text = np.random.default_rng(4).integers(97, 123, 400_000).astype(np.uint8)
    hashes = np.unique(suffixes._anchors(text)[1])
    keys = suffixes.spread(hashes, 4)
    # Anchors have the smallest hashes around; a sixteenth of the map holds a sixteenth of them all the same.
    assert np.bincount((keys >> np.uint64(48)).astype(int), minlength=16).max() < 1.2 * len(keys) / 16
