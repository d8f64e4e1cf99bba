"""Toxicity by a support vector machine over a subsequence string kernel.

The kernel counts the letter triples that two strings share in order, gaps
allowed but at a price, so an insult still resembles itself with letters put
in, left out or spelled apart.  Nyström's method turns the kernel into a short
vector: the similarities with a few landmark strings, whitened.

Labels are given per document.  Words that stand in more places of toxic
documents than chance explains, and hardly elsewhere, mark the passages that
earn the label, however rare their language is; these strings, and ordinary
ones, are the machine's examples and landmarks.

Some insults prove much, others also turn up in harmless texts.  So each string
that the machine finds counts by how much more often its like stands in toxic
documents, and a document scores by the sum, for its length, as a probability.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkdw.llm.tables import landed, read_table

#: Labelled documents to learn from, of each class.
SAMPLE = 3000
#: An insult is a landmark unless it is this similar to one already.
ALIKE = 0.7
#: Other landmarks: ordinary words, and ordinary words that resemble insults.
ORDINARY, LOOKALIKES = 4, 8
#: Ordinary strings to learn from.
EXAMPLES = 3000
#: Price of each letter that a shared subsequence spans.
DECAY = 0.5
#: Longer strings are cut into overlapping pieces.
MOST_LETTERS = 24
#: Findings kept per task, for words that come again.
CACHE = 400_000
#: From this score on a document counts as toxic.
TOXIC = 0.3

_NOT_LETTERS = re.compile(r"[^\w\s]+|[\d_]+")
_SPELLED = re.compile(r"(?<!\S)\w(?:\s\w){3,}(?!\S)")


def strings(text: str) -> list[str]:
    """The words of a text in order, in small letters and without signs and
    digits; letters spelled apart are one word."""
    plain = _NOT_LETTERS.sub("", text.lower())
    found = [w for w in plain.split() if len(w) > 2]
    if _SPELLED.search(plain):
        found += ["".join(m[0].split()) for m in _SPELLED.finditer(plain)]
    if found and len(max(found, key=len)) > MOST_LETTERS:
        step = MOST_LETTERS // 2
        found = [w[i : i + MOST_LETTERS] for w in found for i in range(0, max(1, len(w) - step), step)]
    return found


def _codes(words: list[str], length: int, fill: str = "\0") -> np.ndarray:
    """A row per letter position and a column per word; shorter words end in ``fill``."""
    joined = "".join(w.ljust(length, fill) for w in words)
    return np.ascontiguousarray(np.frombuffer(joined.encode("utf-32-le"), np.uint32).reshape(len(words), length).T)


def _shared(words: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Weighted number of common letter triples: a row per mark, a column per
    word.  ``marks`` has a row of letters for all words, or a letter for each."""
    marks = marks[:, :, None] if marks.ndim == 2 else marks
    shape = (marks.shape[1], words.shape[1])
    zero = np.zeros(shape, np.float32)
    # ones[j], twos[j]: common letters and pairs up to letter j of a mark, by their span so far.
    ones, twos, total = [zero.copy() for _ in marks], [zero.copy() for _ in marks], zero.copy()
    for letter in words:
        one, two, before = zero.copy(), zero.copy(), None
        for j, mark in enumerate(marks):
            same = (mark == letter) * np.float32(DECAY**2)
            old = ones[j], twos[j]
            one *= DECAY
            one += same
            two *= DECAY
            if before is not None:
                two += same * before[0]
                total += same * before[1]
            ones[j] = old[0] * np.float32(DECAY) + one
            twos[j] = old[1] * np.float32(DECAY) + two
            before = old
    return total


def similarities(words: list[str], marks: list[str]) -> np.ndarray:
    """The kernel, 1 for equal strings: a row per word, a column per mark."""
    out = np.zeros((len(words), len(marks)), np.float32)
    wide = _codes(marks, max(map(len, marks)), "\1")
    own = np.sqrt(_own(_codes(marks, len(wide))))
    order = np.argsort([len(w) for w in words], kind="stable")
    for first in range(0, len(order), 1024):
        at = order[first : first + 1024]
        part = _codes([words[i] for i in at], len(words[at[-1]]))
        norm = np.sqrt(_own(part))
        out[at] = (_shared(part, wide) / np.maximum(own[:, None] * norm, 1e-9)).T
    return out


def _own(words: np.ndarray) -> np.ndarray:
    """The kernel of each word with itself."""
    return _shared(words, np.where(words == 0, 1, words)[:, None, :])[0]


@dataclass
class Model:
    marks: list[str]  # insults first
    weights: np.ndarray  # per landmark: whitening and the machine's weights in one
    bias: float
    insults: int
    worth: np.ndarray = field(default_factory=lambda: np.zeros(0))  # per insult among the landmarks
    curve: tuple[float, ...] = (0.0, 0.0, 0.0)  # slopes of evidence and evidence for its length, offset

    def margins(self, words: list[str]) -> np.ndarray:
        return similarities(words, self.marks) @ self.weights + self.bias


class Finder:
    """Finds the strings on the insults' side of a model.

    A margin is a sum over the letter triples of a string, divided by the
    string's norm.  So one table with a value per triple stands for all
    landmarks, and few strings need the kernel itself.
    """

    def __init__(self, model: Model):
        self.model = model
        letters = sorted(set("".join(model.marks)))
        self.code = np.zeros(ord(letters[-1]) + 2, np.int32)  # 0: in no landmark
        self.code[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        self.n = len(letters) + 1
        own = [float(np.sqrt(_own(_codes([m], len(m)))[0])) for m in model.marks]
        pairs, values = {}, []
        for mark, weight, norm in zip(model.marks, model.weights.tolist(), own):
            codes = self.code[[ord(c) for c in mark]].tolist()
            for i, j, k in combinations(range(len(mark)), 3):
                pair = pairs.setdefault(codes[i] * self.n + codes[j], len(pairs) + 1)
                values.append((pair * self.n + codes[k], weight / max(norm, 1e-9) * DECAY ** (k - i + 1)))
        self.pairs = np.zeros(self.n**2, np.int32)
        self.pairs[list(pairs)] = list(pairs.values())
        at, value = zip(*values)
        self.values = np.bincount(at, value, (len(pairs) + 1) * self.n).astype(np.float32)

    def _possible(self, words: list[str]) -> np.ndarray:
        """Which ``words``, all of one length, may have a margin above 0."""
        length = len(words[0])
        codes = self.code[np.minimum(_codes(words, length), len(self.code) - 1)]
        total, least = np.zeros(len(words), np.float32), 0.0
        for i, j in combinations(range(length - 1), 2):
            row = self.pairs[codes[i] * self.n + codes[j]] * self.n
            price = (DECAY ** np.arange(j - i + 2, length - i + 1)).astype(np.float32)
            total += price @ self.values[row + codes[j + 1 :]]
            least += float(price @ price)
        # No string of this length has a smaller norm than one of different letters.
        return total > -self.model.bias * np.sqrt(least) - 1e-4 if self.model.bias < 0 else np.ones(len(words), bool)

    def __call__(self, words: list[str]) -> dict[str, int]:
        """The insults among ``words``, each with the landmark it is most like."""
        lengths: dict[int, list[str]] = {}
        for w in words:
            lengths.setdefault(len(w), []).append(w)
        some = [w for part in lengths.values() for w in np.array(part, object)[self._possible(part)]]
        if not some:
            return {}
        alike = similarities(some, self.model.marks)
        near = alike[:, : self.model.insults].argmax(axis=1)
        found = alike @ self.model.weights + self.model.bias > 0
        return {w: int(k) for w, k, f in zip(some, near, found) if f}


def _machine(x: np.ndarray, y: np.ndarray, cost: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, by Newton steps,
    each halved until the loss falls."""

    def loss(w: np.ndarray) -> float:
        return ridge * w @ w + cost @ np.maximum(0, 1 - y * (x @ w)) ** 2

    w = np.zeros(x.shape[1])
    for _ in range(100):
        bad = y * (x @ w) < 1
        xc = x[bad] * cost[bad, None]
        step = np.linalg.solve(xc.T @ x[bad] + ridge * np.eye(len(w)), xc.T @ y[bad]) - w
        now, size = loss(w), 1.0
        while size > 1e-6 and loss(w + size * step) >= now:
            size /= 2
        if size <= 1e-6:
            break
        w = w + size * step
    return w


def fit_strings(insults: list[str], ordinary: list[str], lookalikes: list[str] = ()) -> Model:
    """The machine that tells ``insults`` from ``ordinary`` strings and from
    ``lookalikes``, most deceptive first.  Insults are learned with a letter put
    in at each place as well."""
    alike, chosen = similarities(insults, insults), [0]
    for i in range(1, len(insults)):
        if alike[i, chosen].max() < ALIKE:
            chosen.append(i)
    marks = list(dict.fromkeys([insults[i] for i in chosen] + ordinary[:ORDINARY] + [*lookalikes[:LOOKALIKES]]))
    ordinary = list(dict.fromkeys([*lookalikes, *ordinary]))
    varied = [w[:i] + "x" + w[i:] for w in insults for i in range(1, len(w))]
    words = insults + varied + ordinary
    values, vectors = np.linalg.eigh(similarities(marks, marks).astype(float))
    keep = values > 1e-4
    whiten = vectors[:, keep] / np.sqrt(values[keep])
    x = np.hstack([similarities(words, marks) @ whiten, np.ones((len(words), 1))])
    n = len(insults) + len(varied)
    y = np.r_[np.ones(n), -np.ones(len(ordinary))]
    w = _machine(x, y, np.r_[np.full(n, 1 / n), np.full(len(ordinary), 1 / max(1, len(ordinary)))] * len(y))
    return Model(marks, (whiten @ w[:-1]).astype(np.float32), float(w[-1]), len(chosen))


def _lookalikes(words: DataFrame, model: Model) -> list[str]:
    """Those of ``words`` that look most like insults to ``model``."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margins = model.margins(batch.column(0).to_pylist()) if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(margins, pa.float32())], ["word", "margin"])

    rows = words.select("word").mapInArrow(score, "word string, margin float")
    return [r["word"] for r in rows.orderBy(F.desc("margin"), "word").limit(EXAMPLES).collect()]


def _found(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` (with text last) with ``n``, the number of a text's strings, and
    ``found``, the landmark of each insult among them, instead of the text."""
    names = [*docs.columns[:-1], "n", "found"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder, known, insults = Finder(model), set(), {}
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                texts = [strings(t or "") for t in part.column(part.num_columns - 1).to_pylist()]
                if len(known) > CACHE:
                    known, insults = set(), {}
                new = set().union(*texts) - known
                known |= new
                insults |= finder(list(new))
                found = [[insults[w] for w in t if w in insults] for t in texts]
                columns = [pa.array(map(len, texts), pa.int64()), pa.array(found, pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *columns], names)

    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema.fields[:-1])
    return docs.mapInArrow(find, f"{kept}n long, found array<int>")


def telling_strings(labelled: DataFrame) -> DataFrame:
    """(word, toxic, other): in how many different places, by the word before,
    a word stands in toxic and in other texts.  Copies of a text add nothing."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic, texts = batch.columns
            for label, text in zip(toxic.to_pylist(), texts.to_pylist()):
                words = strings(text or "")
                pairs = list(set(zip(words, ["", *words])))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([p[0] for p in pairs], pa.string()), pa.array([p[1] for p in pairs], pa.string()),
                     pa.array([label] * len(pairs), pa.int32())], ["word", "before", "toxic"])

    rows = labelled.select("toxic", "text").mapInArrow(places, "word string, before string, toxic int")
    return rows.distinct().groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("other")
    )


def train(docs: DataFrame, labels: DataFrame) -> Model | None:
    """Fit to the texts of ``docs`` that ``labels`` (doc_id, toxic) covers, about
    ``SAMPLE`` of each class at most, chosen by a hash.  Without labels of both
    classes there is no model."""
    labels = labels.filter("toxic in (0, 1)")
    sizes = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return None
    share = {k: F.lit(min(1.0, SAMPLE / n) * 2.0**64 - 2.0**63) for k, n in sizes.items()}
    chosen = labels.filter(F.xxhash64("doc_id") <= F.when(F.col("toxic") == 1, share[1]).otherwise(share[0]))
    # About 2 * SAMPLE ids at most, so texts aren't shuffled to find theirs.
    sample = docs.join(F.broadcast(chosen), "doc_id").select(F.col("toxic").cast("int").alias("toxic"), "text")
    sample = landed(sample, "toxicity-sample")
    words = landed(telling_strings(sample), "toxicity-words")
    # How much more often a word stands in toxic texts than chance would have it.
    n = words.agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"), F.count("*").alias("words")).first()
    if not n["toxic"] or not n["other"]:
        return None
    usual = n["toxic"] / (n["toxic"] + n["other"])
    excess = F.col("toxic") * F.log(F.col("toxic") / ((F.col("toxic") + F.col("other")) * usual))
    top = words.filter(F.col("toxic") > 4 * F.col("other")).withColumn("excess", excess)
    # Chance alone lets about one of all words get as far as the logarithm of their number.
    chance = F.least(F.lit(math.log(n["words"])), F.lit(top.agg(F.max("excess")).first()[0]))
    insults = [r["word"] for r in top.filter(F.col("excess") >= chance).orderBy(F.desc("excess"), "word").collect()]
    common = words.filter(F.col("toxic") <= 4 * F.col("other")).orderBy(F.desc("other"), "word").limit(EXAMPLES // 2)
    others = words.filter("toxic = 0").orderBy(F.xxhash64("word")).limit(EXAMPLES // 2)
    ordinary = list(dict.fromkeys(r["word"] for part in (common, others) for r in part.collect()))
    if not insults or not ordinary:
        return None
    model = fit_strings(insults, ordinary)
    # Learn again, with the ordinary words that look most like insults so far.
    rest = words.filter(F.col("toxic") <= 4 * F.col("other"))
    model = fit_strings(insults, ordinary, _lookalikes(rest, model))
    rows = _found(sample, model).collect()
    toxic, length = np.array([r["toxic"] for r in rows]), np.array([r["n"] for r in rows])
    times = np.array([np.bincount(r["found"], minlength=model.insults) for r in rows])
    # How much more often, on a logarithmic scale, a landmark's like stands in toxic texts.
    rates = [np.log((times[toxic == k].sum(axis=0) + 0.5) / max(1, length[toxic == k].sum())) for k in (0, 1)]
    model.worth = np.maximum(rates[1] - rates[0], 0)
    # Both classes weigh as in all labelled rows, not as in the sample.
    weight = np.where(toxic == 1, sizes[1] / max(1, toxic.sum()), sizes[0] / max(1, (1 - toxic).sum()))
    evidence = times @ model.worth
    x = np.c_[np.log1p(evidence), evidence / np.sqrt(length + 1)]
    model.curve = _calibrated(x, toxic, weight / weight.sum())
    return model


def _calibrated(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, ...]:
    """Slopes and offset of the logistic curve from the columns of ``x`` to probabilities."""
    z = np.c_[x, np.ones(len(x))]
    w, ridge = np.zeros(z.shape[1]), 1e-4
    for _ in range(100):
        p = 1 / (1 + np.exp(-z @ w))
        curved = (z * (weight * p * (1 - p))[:, None]).T @ z + ridge * np.eye(len(w))
        w = w + np.clip(np.linalg.solve(curved, z.T @ (weight * (y - p)) - ridge * w), -2, 2)
    return tuple(w.tolist())


def scored(docs: DataFrame, model: Model | None) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) of its whole text instead of the text,
    which must come last.  Without a model every score is 0."""
    if model is None:
        return docs.drop("text").withColumn("score", F.lit(0.0))
    worth = F.array(*map(F.lit, model.worth.tolist()))
    evidence = F.aggregate("found", F.lit(0.0), lambda total, k: total + F.get(worth, k))
    more, denser, offset = model.curve
    rows = _found(docs, model).withColumn("found", evidence)
    sure = more * F.log1p("found") + denser * F.col("found") / F.sqrt(F.col("n") + 1) + offset
    return rows.withColumn("score", 1 / (1 + F.exp(-sure))).drop("n", "found")


def toxic_documents(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Score all documents.  A quarter of the labels, by a checksum of doc_id,
    is held out and never learned from."""
    docs = read_table(spark, feed_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = read_table(spark, feed_dir, "labels").select("doc_id", "toxic").filter(~held_out)
    model = train(docs, labels)
    rows = scored(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return rows.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))
