import random

from pyspark.sql import functions as F

from tickerlake.llm.mixing import document_sizes, mix_sources, source_targets


def plain_targets(sizes, share=1.5, weights=(5, 2, 1), most=2):
    """Cut targets at the limit and share the excess again until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    target, free, left = {}, list(order), share * sum(sizes.values())
    while free:
        level = left / sum(weight[s] for s in free)
        over = [s for s in free if level * weight[s] >= most * sizes[s]]
        if not over:
            return target | {s: level * weight[s] for s in free}
        for s in over:
            target[s] = most * sizes[s]
            left -= target[s]
            free.remove(s)
    return target


def rows(n=4000, seed=1):
    rng = random.Random(seed)
    names = ["hot"] * 6 + ["a", "b", "Z", "é", "", None, "c", "d"]
    return [(i, "w " * rng.choice([1, 5, 20, 60]), rng.choice(names)) for i in range(n)]


def test_targets_equal_repeated_sharing(documents):
    docs = documents(rows())
    sizes = {r.source: r.n for r in document_sizes(docs).groupBy("source").agg(F.sum("size").alias("n")).collect()}
    got = {r.source: r.target for r in source_targets(document_sizes(docs), 1.5, (5, 2, 1), 2).collect()}
    want = plain_targets(sizes)
    assert got.keys() == want.keys() and all(abs(got[s] - want[s]) < 1e-6 * want[s] for s in want)


def test_words_taken_come_near_the_targets(documents):
    docs = documents(rows())
    mixed = mix_sources(docs).withColumn("n", F.size(F.split(F.trim("text"), " ")))
    assert set(docs.columns) < set(mixed.columns)
    by = mixed.groupBy("source").agg(F.sum(F.col("copies") * F.col("n")).alias("taken"), F.first("target").alias("t"), F.max("copies").alias("most"))
    for r in by.collect():
        assert abs(r.taken - r.t) <= 30 and r.most <= 2, r


def test_reruns_agree_whatever_the_partitions(documents):
    docs = documents(rows())
    key = lambda frame: sorted((r.doc_id, r.copies) for r in mix_sources(frame).select("doc_id", "copies").collect())
    assert key(docs) == key(docs.repartition(7, "text"))


def test_odd_rows(documents, odd_rows):
    mixed = mix_sources(documents(odd_rows)).collect()
    assert len(mixed) == len(odd_rows) and all(r.copies in (0, 1, 2) for r in mixed)
    assert mix_sources(documents([])).collect() == []
    assert [r.copies for r in mix_sources(documents([(1, None, None), (2, "", None)])).collect()] == [0, 0]
