"""Secret scans: known patterns, and strings that look random.

Fixed patterns find assigned passwords and tokens, access keys and long
hexadecimal strings.  Two character Markov models find the rest: one of random
strings, trained on the secrets that the patterns find, and one of ordinary
words and identifiers, trained on what the patterns leave.  A string whose
likelihood under the first exceeds that under the second by far is a secret.
Both models are sums of counts over all documents.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkdw.llm.tables import read_table

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ASSIGN_NAMES = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

#: Characters of keys and identifiers; all others end a string.
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_N = len(LETTERS) + 1  # 0 stands before and after a string
_CODE = np.zeros(256, dtype=np.int64)
_CODE[np.frombuffer(LETTERS.encode(), np.uint8)] = np.arange(1, _N)
#: Strings to learn ordinary text from, and strings to judge.  Neither is a part of a word.
ORDINARY = re.compile(r"(?<!\w)[A-Za-z0-9+/_=-]{8,}(?!\w)")
CANDIDATE = re.compile(r"(?<!\w)[A-Za-z0-9+/_=-]{16,}(?!\w)")
#: Kinds of characters; a random string is taken to use all of those of its kinds alike.
ALPHABETS = tuple((re.compile(f"[{chars}]"), n) for chars, n in (("a-z", 26), ("A-Z", 26), ("0-9", 10), ("+/_=-", 5)))
#: Characters that ordinary names use alike: either case of a letter, digits, and
#: whatever separates words.
_FOLDED = [" ", *("0" if c.isdigit() else c.lower() if c.isalpha() else " " for c in LETTERS)]
_ALIKE = np.array([[x == y for y in sorted(set(_FOLDED))] for x in _FOLDED], dtype=float)
#: Share of each character's followers that ordinary text takes from all characters,
#: seen together or not.  As a share, it weighs the same in a corpus of any size.
UNSEEN = 0.02
#: Random by a factor of e to this power at least, per character.
LEAST_RATIO = 1.25


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind's number, end) of all pattern matches, by start, then kind."""
    found = []
    lower = text.lower()
    if any(name in lower for name in ASSIGN_NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _pairs(strings: list[str]) -> np.ndarray:
    """How often each character follows each other one in ``strings``."""
    codes = _CODE[np.frombuffer((" " + " ".join(strings) + " ").encode(), np.uint8)]
    return np.bincount(codes[:-1] * _N + codes[1:], minlength=_N * _N)


def _values(text: str, spans: list[tuple[int, int, int]]) -> list[str]:
    """The secrets in pattern matches, without the names that they are assigned to."""
    return [re.split(r"[:=]\x20*[\"']?", text[a:b], maxsplit=1)[-1] if kind == 0 else text[a:b] for a, kind, b in spans]


def labelled_samples(text: str) -> tuple[list[str], list[str]]:
    """Secrets and ordinary strings of a text, as its pattern matches label them."""
    spans, at, plain = base_spans(text), 0, []
    for a, _, b in spans:
        plain += ORDINARY.findall(text[at:a])
        at = max(at, b)
    return _values(text, spans), plain + ORDINARY.findall(text[at:])


def train(docs: DataFrame) -> np.ndarray:
    """How likely each character follows each other one in ordinary strings and in
    secrets, from the whole texts of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, _N * _N), dtype=np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                secrets, ordinary = labelled_samples(text or "")
                counts[0] += _pairs(ordinary)
                if secrets:
                    counts[1] += _pairs(secrets)
        full = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(counts.ravel()[full])], ["pair", "n"])

    rows = docs.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = np.zeros(2 * _N * _N)
    for pair, n in rows.collect():  # at most one row per class and pair of characters
        counts[pair] += n
    ordinary, secret = counts.reshape(2, _N, _N)
    usual = (ordinary.sum(axis=0) + 1) / (ordinary.sum() + _N)
    # A character seldom seen is taken to be followed as all are.
    ordinary = (ordinary + 5 * usual) / (ordinary.sum(axis=1, keepdims=True) + 5)
    # Names in capitals or joined by lines are made of the same words as others.
    alike = _ALIKE.T @ counts[: _N * _N].reshape(_N, _N) @ _ALIKE + 1
    alike = _ALIKE @ (alike / alike.sum(axis=1, keepdims=True)) @ (_ALIKE / _ALIKE.sum(axis=0)).T
    ordinary = (1 - UNSEEN) * (ordinary + alike) / 2 + UNSEEN * (usual + 1 / _N) / 2
    secret = (secret + 1) / (secret.sum(axis=1, keepdims=True) + _N)
    return np.stack([ordinary, secret])


def randomness(word: str, model: np.ndarray) -> float:
    """Log-likelihood ratio per character of ``word``, random against ordinary.

    Half of the model of random strings holds all characters of the word's kinds
    equally likely, so it knows other alphabets than those of the secrets found.
    """
    codes = _CODE[np.frombuffer(f" {word} ".encode(), np.uint8)]
    ordinary, secret = model[:, codes[:-1], codes[1:]]
    size = 1 + sum(n for kind, n in ALPHABETS if kind.search(word))
    return float(np.log((secret + 1 / size) / 2 / ordinary).sum()) / len(word)


def random_spans(text: str, model: np.ndarray, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Strings outside the ``known`` spans that are random by ``LEAST_RATIO``.
    Strings without a letter are numbers or lines, not secrets."""
    return [
        (m.start(), 3, m.end()) for m in CANDIDATE.finditer(text)
        if re.search("[A-Za-z]", m[0]) and randomness(m[0], model) >= LEAST_RATIO
        and not any(a < m.end() and m.start() < b for a, _, b in known)
    ]


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{a}:{b}" for a, kind, b in spans)


def scanned(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """Per document the secrets of its whole text: n_assign, n_access, n_hex and
    n_random, ``base_sha256`` of the pattern matches and all ``spans``, both as
    kind:start:end in code points, comma-joined.  A null text has none."""
    names = ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                base = base_spans(text or "")
                spans = sorted(base + random_spans(text or "", model, base))
                n = [sum(s[1] == k for s in spans) for k in range(len(KINDS))]
                rows.append((*n, hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(spans)))
            columns = [pa.array(c) for c in zip(*rows)] if rows else [pa.array([], t) for t in (pa.int64(),) * 4 + (pa.string(),) * 2]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, " + ", ".join(f"{n} long" for n in names[1:5]) + ", base_sha256 string, spans string"
    return docs.select("doc_id", "text").mapInArrow(scan, schema)


def find_secrets(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Train on all documents, then scan them all."""
    docs = read_table(spark, feed_dir, "documents").select("doc_id", "text")
    return scanned(docs, train(docs))
