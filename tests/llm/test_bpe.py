import os
import random

import pytest

from tickerlake.llm.bpe import TokenAutomaton, decode, encode

tokenizers = pytest.importorskip("tokenizers")
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def test_ids_and_texts_equal_the_tokenizers_library(documents, odd_rows):
    rng = random.Random(2)
    pieces = [" ", " ", "\n", "\t", "\x85", "\xa0", "\x1c", "a", "B", "é", "中", "1", "²", "'s", "ing", ",", "<|endoftext|>", "🙂"]
    rows = [r for r in odd_rows if r[0] is not None and r[0] != 6]
    rows += [(100 + i, "".join(rng.choices(pieces, k=rng.randrange(60)))) for i in range(1500)]
    rows += [(5000, "qz" * 4000), (5001, " " * 3000 + "x"), (5002, "aaaaaaaaab" * 300)]
    library = tokenizers.Tokenizer.from_file(TOKENIZER)
    got = {r.doc_id: r for r in decode(encode(documents(rows), TOKENIZER), TOKENIZER).collect()}
    assert len(got) == len(rows)
    for doc_id, text in rows:
        want = library.encode(text or "", add_special_tokens=False).ids
        assert got[doc_id].ids == want, repr(text)[:80]
        assert got[doc_id].text == (text or "") == library.decode(want, skip_special_tokens=False)


def test_automaton_equals_merging_in_order():
    """Small vocabularies with overlapping and repeated letters."""
    rng = random.Random(4)
    letters = [chr(b) for b in range(33, 127)] + [chr(b) for b in range(161, 173)] + [chr(b) for b in range(174, 256)]
    letters += [chr(256 + i) for i in range(256 - len(letters))]
    for _ in range(60):
        vocabulary = {c: i for i, c in enumerate(letters)}
        tokens, merges = ["a", "b", "c"], []
        for _ in range(12):
            a, b = rng.choice(tokens), rng.choice(tokens)
            if a + b not in vocabulary:
                vocabulary[a + b] = len(vocabulary)
                merges.append((a, b))
                tokens.append(a + b)
        automaton = TokenAutomaton(vocabulary, merges, {})
        for _ in range(60):
            word = "".join(rng.choices("abc", k=rng.randrange(1, 14)))
            parts = list(word)
            for a, b in merges:
                done, i = [], 0
                while i < len(parts):
                    pair = parts[i : i + 2] == [a, b]
                    done.append(a + b if pair else parts[i])
                    i += 2 if pair else 1
                parts = done
            assert automaton.encode_word(word.encode()) == [vocabulary[p] for p in parts], (merges, word)


def test_empty_table(documents):
    assert encode(documents([]), TOKENIZER).collect() == []
