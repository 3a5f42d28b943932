"""Secrets in texts: known forms, and random strings told by their tokens.

A tokenizer's vocabulary spells words in few tokens and random characters in many.
A long string with few characters per token is therefore reported as random,
unless its form says that it is a digest or an identifier, which are random but public.
In a path or a compound name, ordinary words around a secret would hide it, so
the parts of such a string are judged too.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from tickerlake.llm.text import texts_by_id

ASSIGN = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ASSIGN_LENGTH = 6
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# Hexadecimal MD5, SHA-1, SHA-224, SHA-256, SHA-384 and SHA-512 digests, prefixed
# base64 digests of lock files, and UUIDs.
PUBLIC = re.compile(
    r"(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
    r"|sha(1|224|256|384|512)-[a-z0-9+/]+=*|[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12})"
)
# The same as parts of a longer string, where a digest ends by its length.
PUBLIC_PART = re.compile(
    r"(?i:(?<![a-z0-9])([0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
    r"|sha(1-[a-z0-9+/]{27}|224-[a-z0-9+/]{38}|256-[a-z0-9+/]{43}|384-[a-z0-9+/]{64}|512-[a-z0-9+/]{86})={0,2}"
    r"|[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12})(?![a-z0-9]))"
)
PART = re.compile(r"[A-Za-z0-9]+")
LEAST_LENGTH = 20
# Characters per token below which a string counts as random.
RANDOM_RATIO = 2.0
KINDS = ("assign", "access", "hex", "random")
# How rank files split a text into words.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Span(NamedTuple):
    start: int
    kind: int
    end: int


def known_spans(text: str) -> list[Span]:
    """Spans of the known forms, leftmost first and without overlap within a kind."""
    found = [Span(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_LENGTH]
    found += [Span(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    return found + [Span(m.start(), 2, m.end()) for m in HEX.finditer(text)]


def random_parts(text: str, start: int, end: int, count_tokens) -> Iterator[tuple[int, int]]:
    """Neighbouring parts of a string that are random together.  A part weighs what its
    tokens exceed those of ordinary words by; a stretch ends where it weighs most."""
    parts = [(*m.span(), RANDOM_RATIO * count_tokens(m[0]) - len(m[0])) for m in PART.finditer(text, start, end)]
    first = 0
    while first < len(parts):
        weight, most, last = 0.0, 0.0, first
        for i in range(first, len(parts)):
            weight += parts[i][2]
            if weight <= 0:
                break
            if weight > most:
                most, last = weight, i
        if most and parts[last][1] - parts[first][0] >= LEAST_LENGTH:
            yield parts[first][0], parts[last][1]
        first = last + 1


def random_spans(text: str, known: list[Span], count_tokens) -> list[Span]:
    """Long strings with few characters per token, or such parts of them, apart from
    public forms and from what a known form already covers."""
    found = []
    for m in CANDIDATE.finditer(text):
        a, b = m.span()
        if PUBLIC.fullmatch(m[0]):
            continue
        covered = [(s.start, s.end) for s in known if s.start < b and a < s.end]
        covered += [p.span() for p in PUBLIC_PART.finditer(text, a, b)]
        if not covered and b - a < RANDOM_RATIO * count_tokens(m[0]):
            found.append(Span(a, 3, b))
            continue
        for start, end in sorted([*covered, (b, b)]):
            if start - a >= LEAST_LENGTH:
                found += [Span(x, 3, y) for x, y in random_parts(text, a, start, count_tokens)]
            a = max(a, end)
    return found


def _ranks_path(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def scan_secrets(docs: DataFrame, ranks: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``spans`` of every row: an array of ``kind``, ``start``, ``end``
    in code points, ordered by start and then by kind.

    ``ranks`` is a tiktoken rank file read on the driver.  Null and empty texts have no
    spans; repeated rows are scanned alike; other columns are ignored."""
    with open(_ranks_path(ranks), "rb") as file:
        table = {base64.b64decode(t): int(n) for t, n in map(bytes.split, file)}
    shared = docs.sparkSession.sparkContext.broadcast(table)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=shared.value, special_tokens={})
        count = lambda s: len(encoding.encode_ordinary(s))
        for batch in batches:
            found = []
            for text in batch.column(1).to_pylist():
                known = known_spans(text)
                spans = sorted(known + random_spans(text, known, count))
                found.append([{"kind": KINDS[s.kind], "start": s.start, "end": s.end} for s in spans])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["doc_id", "spans"])

    return texts_by_id(docs, id_col, text_col).mapInArrow(
        scan, "doc_id long, spans array<struct<kind: string, start: int, end: int>>"
    )
