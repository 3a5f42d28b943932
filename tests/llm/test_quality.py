import re
from collections import Counter

from tickerlake.llm.quality import judge_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered), failed)


def judged(spark, docs, trusted):
    frame = judge_quality(docs, spark.createDataFrame([(i,) for i in trusted], "doc_id long"))
    return {r.doc_id: r.quality for r in frame.collect()}


def test_counts_equal_brute_force(spark, documents, odd_rows):
    many = " ".join(f"v{i}" for i in range(300))
    rows = odd_rows + [
        (20, many + " tail " + many), (21, many + " v1 v2 v3 v4 v9"), (22, "#a $b <|> %& * x\n#a\n y \n y \ny"),
        (23, "a b a b a b a b x y z"), (24, many),
    ]
    got = judged(spark, documents(rows), [24])
    for doc_id, text in rows:
        q = got[doc_id]
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words, q.base_failed) == plain_counts(text), doc_id


def test_junk_goes_and_clean_texts_stay(spark, documents):
    import random

    rng = random.Random(1)
    clean = [(i, " ".join(rng.choices([f"word{k}" for k in range(200)], k=120))) for i in range(300)]
    junk = [(1000 + i, " ".join(rng.choices([f"%%{k}" for k in range(100)], k=120))) for i in range(300)]
    got = judged(spark, documents(clean + junk), range(0, 200))
    assert all(got[i].kept for i, _ in clean)
    assert not any(got[i].kept for i, _ in junk)


def test_no_rows_and_no_trusted_text(spark, documents):
    assert judged(spark, documents([]), []) == {}
    assert not judged(spark, documents([(1, None)]), [])[1].kept
