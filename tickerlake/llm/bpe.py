"""Byte-level BPE encoding and decoding with a tokenization automaton.

The automaton reads token sequences and accepts exactly those that BPE makes.
At first it has one state with an arc to itself for every byte.  Each merge
(u, v) changes it by one gadget: the state that u leads to is copied without
its arc v, arcs u lead to the copy, and every state with an arc u gains an arc uv
to where v leads.  All arcs of one label lead to the same state, so a state is known by the last
token and the merge after which it was made, and copies need not be stored:
whether a state has an arc follows from the merges that made the state and the label.

Because the automaton is deterministic, a word has one accepted sequence, and
every start of an accepted sequence is accepted.  Encoding follows arcs whose labels
spell the word, longest first, and returns from dead ends.  Decoding
writes out the labels of the arcs.
"""

from __future__ import annotations

import json
import os
import re
import sys
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickerlake.llm.text import in_slices, texts_by_id



def _characters(kind: str) -> str:
    """The characters of a general category (``L`` letters, ``N`` numbers), as
    ranges for a character class."""
    own = [unicodedata.category(chr(c))[0] == kind for c in range(sys.maxunicode + 1)]
    edges = np.flatnonzero(np.diff(np.array([False, *own, False], np.int8)))
    return "".join(f"\\U{a:08x}-\\U{b - 1:08x}" for a, b in edges.reshape(-1, 2))


def split_pattern() -> re.Pattern:
    """Contractions, letters, numbers, other characters, and white space: how the
    byte-level tokenizer format splits a text into words."""
    letters, numbers = _characters("L"), _characters("N")
    # White space by the Unicode property; Python's own class also has four control characters.
    space = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
    return re.compile(
        rf" ?[{letters}]+|'s|'t|'re|'ve|'m|'ll|'d| ?[{numbers}]+| ?[^{space}{letters}{numbers}]+"
        rf"|[{space}]+(?![^{space}])|[{space}]+"
    )


# Words that a worker remembers.
_REMEMBERED_WORDS = 140_000
# Places in the table of arcs (8 bytes each), a prime.
_ARC_PLACES = 1_048_573


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: printable
    Latin-1 characters stand for themselves, the others for 256 and up."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenAutomaton:
    """The automaton of a list of merges, with the token ids as labels."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], special: dict[str, int]):
        letters = _byte_letters()
        self.labels = {i: bytes(letters[c] for c in token) for token, i in vocabulary.items()}
        self.labels |= {i: token.encode() for token, i in special.items()}
        self.special = special
        self.parts: dict[int, tuple[int, int]] = {}
        self.made = {i: 0 for token, i in vocabulary.items() if len(token) == 1}
        self.removed: dict[tuple[int, int], int] = {}
        for step, (a, b) in enumerate(merges, 1):
            u, v, merged = vocabulary[a], vocabulary[b], vocabulary[a + b]
            if merged in self.made:
                raise ValueError(f"two merges make the token {a + b!r}")
            if u in self.made and v in self.made and self._has_arc(u, v, step - 1):
                self.made[merged], self.parts[merged], self.removed[u, v] = step, (u, v), step
        self.spelled = {self.labels[i]: i for i in self.made}
        if len(self.spelled.keys() & {bytes([b]) for b in range(256)}) < 256:
            raise ValueError("the vocabulary lacks a byte")
        # Lengths of the tokens by their first three bytes, longest first.
        starts: dict[bytes, set[int]] = {}
        for token in self.spelled:
            starts.setdefault(token[:3], {1, 2}).add(len(token))
        self.lengths = {s: tuple(sorted(n, reverse=True)) for s, n in starts.items()}
        # Arcs met so far: at a place found from both tokens, the pair and whether the automaton has the arc.
        self.arcs = array("q", bytes(8 * _ARC_PLACES))

    def _has_arc(self, last: int, label: int, step: int) -> bool:
        """Whether the state that ``last`` leads to after ``step`` merges has
        an arc ``label``."""
        while True:
            if self.removed.get((last, label), step + 1) <= step:
                return False
            made = self.made[label]
            if made and made >= self.made[last]:
                # The gadget gave this arc to the states with an arc for its first part.
                step, label = made, self.parts[label][0]
            elif self.made[last]:
                # The merged token leads to where its second part led just before.
                step, last = self.made[last] - 1, self.parts[last][1]
            else:
                return True

    def encode_word(self, word: bytes) -> list[int]:
        arcs, spelled, lengths, end = self.arcs, self.spelled, self.lengths.get, len(word)
        ids: list[int] = []
        dead: set[int] = set()
        at, limit = 0, end
        while at < end:
            for length in lengths(word[at : at + 3], (2, 1)):
                if length > limit:
                    continue
                label = spelled.get(word[at : at + length])
                if label is None or at + length in dead:
                    continue
                if not ids:
                    break
                arc = (ids[-1] << 32 | label) + 1  # an empty place is no arc
                place = arc % _ARC_PLACES
                if arcs[place] >> 1 != arc:
                    arcs[place] = arc << 1 | self._has_arc(ids[-1], label, len(self.labels))
                if arcs[place] & 1:
                    break
            else:  # a dead end: back before the last token, and on with a shorter one
                dead.add(at)
                limit = len(self.labels[ids.pop()])
                at -= limit
                limit -= 1
                continue
            ids.append(label)
            at += length
            limit = end - at
        return ids


def spell(labels: dict[int, bytes], ids: list[int]) -> str:
    """The labels of the ids in a row; ids without a label are skipped."""
    return b"".join(map(labels.get, ids, repeat(b""))).decode(errors="replace")


class _Remembered(dict):
    """What a function returned for the strings met lately: when full, those not
    met again before it fills once more are forgotten."""

    def __init__(self, make: Callable[[str], bytes], room: int):
        self.make, self.room, self.earlier = make, room, {}

    def __missing__(self, text: str) -> bytes:
        found = self.earlier.get(text)
        if found is None:
            found = self.make(text)
        if len(text) < 64:
            if len(self) >= self.room:
                self.earlier = dict(self)
                self.clear()
            self[text] = found
        return found


class Encoder:
    """Encodes texts to ids packed as 32-bit integers, remembering words."""

    def __init__(self, automaton: TokenAutomaton):
        self.special = automaton.special
        self.marks = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.split = split_pattern().findall
        self.word = _Remembered(lambda w: array("i", automaton.encode_word(w.encode())).tobytes(), _REMEMBERED_WORDS // 2).__getitem__
        # A word never runs on past a space that follows another character, so a
        # text can be cut before such spaces first, which is much cheaper than the pattern.
        self.after_space = _Remembered(lambda part: self.words(" " + part), _REMEMBERED_WORDS).__getitem__
        self.uneven = re.compile(r"\s[ ]|[ ]\Z").search

    def words(self, text: str) -> bytes:
        return b"".join(map(self.word, self.split(text)))

    def plain(self, text: str) -> bytes:
        if self.uneven(text):
            return self.words(text)
        first, *others = text.split(" ")
        return self.words(first) + b"".join(map(self.after_space, others))

    def __call__(self, text: str) -> bytes:
        if not self.special or not self.marks.search(text):
            return self.plain(text)
        return b"".join(
            self.special[part].to_bytes(4, "little") if part in self.special else self.plain(part)
            for part in self.marks.split(text)
        )


def read_automaton(path: str) -> TokenAutomaton:
    """The automaton of a byte-level BPE tokenizer file (JSON).

    Files with a normaliser, another splitting rule, or special tokens that
    take in the white space around them are refused."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, split = spec["model"], spec["pre_tokenizer"] or {}
    odd = [k for k in ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges") if model.get(k)]
    plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    if odd or not plain or spec["normalizer"] or any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"]):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    return TokenAutomaton({t: i for t, i in model["vocab"].items() if t not in special}, merges, special)


def _tokenizer_path(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and token ``ids`` (array of int) of every row.

    The text of a special token becomes that token.  Null and empty texts give
    an empty array.  ``tokenizer`` is a tokenizer file read on the driver; by
    default the 50k byte-level one in the folder TOKENIZER_DIR names.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_automaton(_tokenizer_path(tokenizer)))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = Encoder(shared.value)
        for batch in in_slices(batches):
            found = [ids_of(t) for t in batch.column(1).to_pylist()]
            ends = np.cumsum([0, *(len(f) // 4 for f in found)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), "<i4")))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["doc_id", "ids"])

    return texts_by_id(docs, id_col, text_col).mapInArrow(encoded, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` and the decoded ``text`` of rows that :func:`encode`
    returned; a null array decodes to an empty text, and bytes that are not UTF-8
    to U+FFFD."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_automaton(_tokenizer_path(tokenizer)).labels)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            ids = batch.column(1).fill_null([])
            # All ids of the batch at once, a slice of them per text.
            flat, ends = ids.flatten().to_numpy().tolist(), [0, *np.cumsum(ids.value_lengths().to_numpy()).tolist()]
            texts = [spell(shared.value, flat[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id long, ids array<int>, text string")
