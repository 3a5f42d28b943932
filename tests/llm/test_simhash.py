import random

import xxhash
from pyspark.sql import functions as F

from tickerlake.llm.components import connected_components
from tickerlake.llm.simhash import near_duplicates, near_links
from tickerlake.llm.text import LOWER_BYTES


def plain_fingerprint(text):
    words = (text or "").encode().translate(LOWER_BYTES).split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {n: find(n) for n in nodes}


def test_components_equal_brute_force(documents, odd_rows):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    base = [rng.choices(vocabulary, k=300) for _ in range(8)]
    rows = [r for r in odd_rows if r[0] is not None]
    for i in range(150):
        words = list(base[i % 8])
        for _ in range(i % 5):
            words[rng.randrange(300)] = rng.choice(vocabulary)
        rows.append((100 + i, " ".join(words)))
    prints = {i: plain_fingerprint(t) for i, t in rows}
    want = components(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    got = near_duplicates(documents(rows)).collect()
    assert len(got) == len(rows)
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in got} == {
        (i, f"{prints[i]:016x}", want[i]) for i in prints
    }
    assert len(set(want.values())) < len(want)


def test_large_groups_are_split_without_losing_links(spark):
    rng = random.Random(5)
    base = rng.getrandbits(64)
    found = {base}
    while len(found) < 600:
        found.add(rng.choice(sorted(found)[:50]) ^ (1 << rng.randrange(40)) ^ (1 << rng.randrange(64)))
    prints = sorted(found)
    signed = [(p - (1 << 64) if p >> 63 else p, i) for i, p in enumerate(prints)]
    frame = spark.createDataFrame(signed, "fingerprint long, node long")
    want = components(range(600), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    for rows in (40, 20_000):
        got = {r.node: r.component for r in connected_components(near_links(frame, 3, group_rows=rows)).collect()}
        assert {n: got.get(n, n) for n in want} == want


def test_long_chain_is_one_component(spark):
    edges = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    got = connected_components(edges).collect()
    assert len(got) == 301 and {r.component for r in got} == {0}


def test_empty_table(documents):
    assert near_duplicates(documents([])).collect() == []


def test_null_ids_get_the_component_of_their_text(documents):
    got = near_duplicates(documents([(3, "a b c d"), (None, "A b c d"), (5, "a b c d")])).collect()
    assert {(r.doc_id, r.component_id) for r in got} == {(3, 3), (None, 3), (5, 3)}
