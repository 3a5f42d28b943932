import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickerlake.llm import lm
from tickerlake.llm.text import LOWER_BYTES


def tokens(text):
    return (text or "").encode().translate(LOWER_BYTES).split() + [None]


@pytest.mark.parametrize("frequent", [1_000_000, 5])
def test_exact_scores_equal_brute_force(documents, odd_rows, monkeypatch, frequent):
    monkeypatch.setattr(lm, "FREQUENT_WORDS", frequent)
    rng = random.Random(1)
    rows = odd_rows + [(100 + i, " ".join(f"w{int(rng.paretovariate(1))}" for _ in range(30))) for i in range(200)]
    held = lambda i: i is None or i % 4 == 0
    train = Counter(t for i, x in rows if not held(i) for t in tokens(x))
    n, v = sum(train.values()), len(train)
    got = lm.score_texts(documents(rows), F.coalesce(F.col("doc_id"), F.lit(0)) % 4 == 0).collect()
    assert len(got) == len(rows)
    texts = dict(rows)
    for r in got:
        own = tokens(texts[r.doc_id])
        want = sum(math.log10((train[t] + 0.1) / (n + 0.1 * (v + 1))) for t in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in train for t in own), n)
        assert abs(r.base_score - want) < 1e-6 * abs(want) and r.held_out == held(r.doc_id)


def test_scores_equal_a_plain_model_of_all_pairs(documents, odd_rows):
    rng = random.Random(5)
    rows = odd_rows + [(100 + i, " ".join(f"w{int(rng.paretovariate(1))}" for _ in range(30))) for i in range(100)]
    # The filter reads all whole numbers between two powers of 1.5 as their mean.
    ranges = [[n for n in range(1, 3000) if 1.5**k <= n < 1.5 ** (k + 1)] for k in range(19)]
    read = lambda n: next(sum(r) / len(r) for r in [[0], *ranges] if n in r)
    ordinary = [(i, x) for i, x in rows if i not in (9, 10)]  # two texts of one endlessly repeated word
    held = lambda i: i is None or i % 4 == 0
    words, pairs = Counter(), Counter()
    for i, x in ordinary:
        if not held(i):
            words.update(tokens(x))
            pairs.update(zip(["start", *tokens(x)], tokens(x)))
    words_n, v = sum(words.values()), len(words)
    texts_n = sum(not held(i) for i, _ in ordinary)
    weight = (words_n - sum(n == 1 for n in pairs.values()) + 1) / (words_n + 2)

    def probability(before, word):
        alone = (words[word] + 0.1) / (words_n + 0.1 * (v + 1))
        known = texts_n if before == "start" else words[before]
        return weight * min(1, read(pairs[before, word]) / max(known, 1)) + (1 - weight) * alone

    texts = dict(ordinary)
    for r in lm.score_texts(documents(ordinary), F.coalesce(F.col("doc_id"), F.lit(0)) % 4 == 0).collect():
        own = tokens(texts[r.doc_id])
        want = sum(math.log10(probability(a, b)) for a, b in zip(["start", *own], own))
        assert abs(r.score - want) < 1e-6 * abs(want), r


def test_held_out_texts_with_structure_score_better_than_by_words_alone(documents):
    rng = random.Random(2)
    follows = {i: rng.sample(range(100), 3) for i in range(100)}

    def text():
        w, out = rng.randrange(100), []
        for _ in range(60):
            out.append(f"w{w}")
            w = rng.choice(follows[w])
        return " ".join(out)

    got = lm.score_texts(documents([(i, text()) for i in range(400)]), F.col("doc_id") % 5 == 0).where("held_out").collect()
    assert sum(r.score for r in got) > 0.8 * sum(r.base_score for r in got)


def test_scores_do_not_depend_on_the_size_of_the_word_table(documents, monkeypatch):
    rng = random.Random(3)
    often = [f"w{i} x{i} y{i}" for i in range(40)]
    rows = [(i, " ".join([*rng.choices(often, k=9), f"once{i}", f"then{i}", *rng.choices(often, k=4)])) for i in range(120)]
    rows += [(7, rows[7][1]), (None, rows[8][1])]

    def scores(most):
        monkeypatch.setattr(lm, "FREQUENT_WORDS", most)
        got = lm.score_texts(documents(rows), F.coalesce(F.col("doc_id"), F.lit(0)) % 10 == 0).collect()
        return sorted((r.doc_id or -1, r.score) for r in got)

    whole = scores(1_000_000)
    for most in (50, 0):
        assert np.allclose(scores(most), whole, rtol=1e-9)


def test_scores_do_not_depend_on_the_slices_of_the_filter(documents, monkeypatch):
    rng = random.Random(4)
    texts = [" ".join(f"w{rng.randrange(3000)}" for _ in range(150)) for _ in range(150)]
    rows = [(i, texts[i % 150]) for i in range(300)]
    rows += [(5, texts[5]), (300, " ".join(f"w{rng.randrange(3000)}" for _ in range(5000)))]
    held = F.col("doc_id") == 300
    monkeypatch.setattr(lm, "FREQUENT_WORDS", 1000)
    scores = lambda: sorted((r.doc_id, r.score) for r in lm.score_texts(documents(rows), held).collect())
    whole = scores()
    monkeypatch.setattr(lm, "SLICE_BLOCKS", 1)
    assert np.allclose(scores(), whole, rtol=1e-9)


def test_filter_reads_levels_back(spark):
    frame = spark.range(1, 20001).select((F.xxhash64("id")).alias("gram"), (F.col("id") % 50 + 1).alias("n"))
    stored = lm.build_filter(frame)
    rows = frame.toPandas()
    got = stored.counts(rows.gram.to_numpy())
    n = rows.n.to_numpy()
    assert ((got / n < 1.5) & (got / n > 1 / 1.5)).mean() > 0.95 and (got > 0).all()
    assert (got[n <= 3] == n[n <= 3]).mean() > 0.95
    absent = stored.counts(np.arange(1, 20001, dtype=np.int64) * 977)
    assert (absent > 0).mean() < 0.05


def test_nothing_to_train_on(documents):
    assert lm.score_texts(documents([]), F.lit(True)).collect() == []
    assert lm.score_texts(documents([(1, "a b")]), F.lit(True)).first().n_known == 0


def test_packed_counts_take_less_space_and_lose_nothing(spark, monkeypatch):
    monkeypatch.setattr(lm, "_PACKED", 70_000)
    frame = spark.range(0, 200_000, 1, 2).select(F.xxhash64("id").alias("gram"), (F.col("id") % 9 + 1).alias("n"))
    rows = lm.packed_counts(frame).collect()
    assert sum(len(r.grams) + len(r.each) for r in rows) < 8 * 200_000
    assert sum(r.once for r in rows) == frame.where("n = 1").count()
    grams, levels = (np.concatenate(x) for x in zip(*(lm._unpacked(r["size"], r.grams, r.each) for r in rows)))
    want = frame.toPandas()
    assert dict(zip(grams.tolist(), levels.tolist())) == dict(zip(want.gram, lm._levels(want.n.to_numpy())))
    assert sum(r.levels for r in rows) == levels.sum()
