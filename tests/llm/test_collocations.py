import random
import re
from collections import Counter, defaultdict

import numpy as np

from tickerlake.llm.collocations import collocations, frequent_prefixes
from tickerlake.llm.queries import document_collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, a int"


def plain(rows, least, best):
    """All phrases counted one by one."""
    counts = defaultdict(Counter)
    for text, lang in rows:
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            for k in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    found = set()
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        frequent = {p: c for p, c in f.items() if len(p) > 1 and c >= least}
        inside = {
            p[i : i + k]
            for p, c in frequent.items()
            for k in range(2, len(p))
            for i in range(len(p) - k + 1)
            if 100 * c >= 80 * f[p[i : i + k]]
        }
        ranked = []
        for p in frequent.keys() - inside:
            score, k = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:best], 1):
            found.add((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return found


def invented(seed, count):
    rng = random.Random(seed)
    words = ["a", "B", "Éa", "the", "of", "x-1", "\x00", "ß", "new", "York"]
    rows = [(None, None), ("", "en"), (" \t. ,\n", None), ("one", "en"), ("the  the\tthe the the the", "fr")]
    for _ in range(count):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", "!", "\r\n"]) for _ in range(60))
        rows.append((text + "New York city hall", rng.choice(["en", "fr", None])))
    return rows + rows[-20:] + [("long time no see " * 20_000, "de")]


def test_query_equals_brute_force(spark, tmp_path):
    rows = invented(4, 900)
    frame = spark.createDataFrame([(i, t, l, "x", 1) for i, (t, l) in enumerate(rows)], SCHEMA).repartition(5)
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    got = {tuple(r) for r in document_collocations(spark, str(tmp_path)).collect()}
    assert got == plain(rows, 30, 2000) and len(got) > 100


def test_ranks_are_cut_and_low_counts_stay_exact(spark):
    rows = invented(5, 120)
    frame = spark.createDataFrame([(i, t, l, "x", 1) for i, (t, l) in enumerate(rows)], SCHEMA).repartition(5)
    got = {tuple(r) for r in collocations(frame, least=2, best=7).collect()}
    assert got == plain(rows, 2, 7)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_prefixes_equal_counting():
    rng = np.random.default_rng(3)
    rows = rng.integers(0, 4, (400, 4))
    rows[np.arange(4) >= rng.integers(1, 5, 400)[:, None]] = -1
    weights = rng.integers(1, 5, 400)
    want = Counter()
    for row, weight in zip(rows.tolist(), weights.tolist()):
        for k in range(1, 5):
            if row[k - 1] >= 0:
                want[tuple(row[:k])] += weight
    got = [(tuple(rows[at][:k].tolist()), w) for k, at, w in frequent_prefixes(rows, weights, 9)]
    assert len(got) == len(dict(got)) and dict(got) == {p: w for p, w in want.items() if w >= 9}
