import hashlib

import numpy as np
from pyspark.sql import functions as F

from tickerlake.llm import quotient
from tickerlake.llm.exact import exact_duplicates
from tickerlake.llm.text import LOWER_BYTES


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault((text or "").encode().translate(LOWER_BYTES), []).append(doc_id)
    out = []
    for body, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        out += [(i, keep, len(ids), i == keep, hashlib.sha256(body).hexdigest()) for i in ids]
    return sorted(out, key=str)


def test_groups_equal_brute_force(documents, odd_rows):
    rows = odd_rows + [(100 + i, ["Same", "same", "SAME", "sAme ", "other"][i % 5]) for i in range(200)]
    got = exact_duplicates(documents(rows)).collect()
    assert sorted(map(tuple, got), key=str) == expected(rows)


def test_empty_table(documents):
    assert exact_duplicates(documents([])).collect() == []


def test_filters_merge_without_loss():
    rng = np.random.default_rng(1)
    bucket, size = 77, 5
    keys = (np.uint64(bucket) << np.uint64(8 + 8 * size)) | rng.integers(0, 2**20, 5000).astype(np.uint64) << np.uint64(28)
    parts = [quotient.merge(p, np.ones(len(p), np.int64)) for p in np.array_split(keys, 7)]
    decoded = [quotient.decode(bucket, quotient.encode(k, c, size), size) for k, c in parts]
    merged = quotient.merge(*(np.concatenate(x) for x in zip(*decoded)))
    want = np.unique(keys, return_counts=True)
    assert np.array_equal(merged[0], want[0]) and np.array_equal(merged[1], want[1])


def test_repeated_fingerprints(spark):
    frame = spark.range(0, 3000, 1, 6).select(F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.shiftleft("id", 40)).alias("k"))
    frame = frame.union(spark.range(5).select(F.lit(1 << 40)))
    got = {r[0] for r in quotient.repeated_fingerprints(frame, 5).collect()}
    assert got == {7, 1 << 40}


def test_map_grows_with_the_repeated_fingerprints(spark, monkeypatch):
    monkeypatch.setattr(quotient, "LEAST_MAP_BITS", 3)
    keys = quotient.spread(np.random.default_rng(5).integers(0, 2**63, 120_000, np.uint64), 4).astype(np.int64)
    frame = spark.createDataFrame([(int(k),) for k in np.concatenate([keys[:60_000], keys[:60_000], keys[60_000:]])], "key long")
    found = quotient.repeated_map(frame, 4)
    assert found.test(keys[:60_000]).all()
    assert found.test(keys[60_000:]).mean() < 0.15
