"""Benchmark decontamination by pigeonhole edit matching.

A test item may occur in a document with a few typing differences.  If it is
cut into one piece more than there may be errors, at least one piece occurs
exactly.  All pieces are searched at once in a single pass over a text; around
each hit, Myers' bit-parallel edit distance finds the best occurrence.

Letter case A to Z and kinds of white space don't count.  The benchmark is
taken in blocks of bounded size, each in a pass over all documents, so it may
be of any length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkdw.llm.tables import landed, read_table

#: Errors allowed per character of an item.
ERROR_RATE = 0.08
#: Shorter items must not begin or end within longer words.
LEAST_CHARS = 30
#: Characters of the items searched in one pass.
BLOCK_CHARS = 1_000_000

_PLAIN = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_PLAIN = _PLAIN.translate(bytes.maketrans(b"\t\n\v\f\r", b"     "))


def plain(text: str) -> str:
    """``text`` with small letters and blanks, character by character."""
    return text.encode().translate(_PLAIN).decode()


def best_match(item: str, text: str, most: int) -> tuple[int, int] | None:
    """(errors, end) of the occurrence of ``item`` in ``text`` with the fewest
    errors, ``most`` at most; of equal ones the first."""
    n = len(item)
    where: dict[str, int] = defaultdict(int)
    for i, c in enumerate(item):
        where[c] |= 1 << i
    full, top = (1 << n) - 1, 1 << (n - 1)
    # One bit per row of the distance table: is it above or below the row before?
    above, below, errors, best = full, 0, n, None
    for at, c in enumerate(text, 1):
        same = where.get(c, 0)
        diagonal = (((same & above) + above) ^ above) | same | below
        right_up = below | (full & ~(diagonal | above))
        right_down = above & diagonal
        if right_up & top:
            errors += 1
        elif right_down & top:
            errors -= 1
        right_up, right_down = right_up << 1 & full, right_down << 1 & full
        same |= below
        above, below = right_down | (full & ~(same | right_up)), right_up & same
        if errors <= most and (best is None or errors < best[0]):
            best = errors, at
    return best


def _whole_words(text: str, start: int, end: int) -> bool:
    """Whether no word of ``text`` goes on across ``start`` or ``end``."""
    return not any(text[max(0, i - 1) : i].isalnum() and text[i : i + 1].isalnum() for i in (start, end))


class Items:
    """A block of test items, ready to be searched for."""

    def __init__(self, items: list[tuple[int, str]], rate: float = ERROR_RATE):
        self.items = [(key, text, int(len(text) * rate)) for key, text in items]
        pieces = defaultdict(list)
        for i, (_, text, most) in enumerate(self.items):
            cuts = [len(text) * j // (most + 1) for j in range(most + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces[text[a:b]].append((i, a))
        self.search = ahocorasick.Automaton()
        for piece, uses in pieces.items():
            self.search.add_word(piece, (len(piece), uses))
        self.search.make_automaton()

    def matches(self, text: str) -> list[tuple[int, int, int, int]]:
        """(item, errors, start, end) of each item that occurs in ``text``: its
        best occurrence, in code points."""
        text = plain(text)
        begins = defaultdict(set)
        for last, (length, uses) in self.search.iter(text):
            for i, offset in uses:
                begins[i].add(last + 1 - length - offset)
        found = []
        for i, places in begins.items():
            key, item, most = self.items[i]
            short = len(item) < LEAST_CHARS
            best, window = None, None
            for place in [*sorted(places), None]:
                if window and (short or place is None or place - most > window[1]):
                    hit = self._hit(item, text, max(0, window[0]), window[1], most)
                    if hit and (best is None or hit[0] < best[0]) and (not short or _whole_words(text, *hit[1:])):
                        best = hit
                    window = None
                if place is not None:
                    # Hits near each other share a window.
                    window = (window or (place - most,))[0], place + len(item) + most
            if best:
                found.append((key, *best))
        return sorted(found)

    @staticmethod
    def _hit(item: str, text: str, a: int, b: int, most: int) -> tuple[int, int, int] | None:
        """(errors, start, end) of the best occurrence between ``a`` and ``b``."""
        hit = best_match(item, text[a:b], most)
        if hit is None:
            return None
        errors, end = hit[0], a + hit[1]
        a = max(0, end - len(item) - errors)
        return errors, end - best_match(item[::-1], text[a:end][::-1], errors)[1], end


def blocks(benchmark: DataFrame, chars: int = BLOCK_CHARS) -> Iterator[list[tuple[int, str]]]:
    """The items (item_id, text) in blocks of about ``chars`` characters; the
    driver holds one block at a time."""
    block, n = [], 0
    for key, text in benchmark.select("item_id", "text").filter(F.col("text").rlike(r"\S")).toLocalIterator():
        block.append((key, plain(text)))
        n += len(text)
        if n >= chars:
            yield block
            block, n = [], 0
    if block:
        yield block


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, errors, start, end) for every test item that occurs in
    a document, at its best occurrence.  Null and blank items never match."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, item_id long, errors long, start long, end long"
    found = docs.sparkSession.createDataFrame([], schema)
    for block in blocks(benchmark):

        def search(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            items = Items(block)
            for batch in batches:
                ids, hits = [], []
                for i, text in enumerate(batch.column(1).to_pylist()):
                    new = items.matches(text or "")
                    ids += [i] * len(new)
                    hits += new
                columns = [pa.array([h[k] for h in hits], pa.int64()) for k in range(4)]
                keys = batch.column(0).take(pa.array(ids, pa.int64()))
                yield pa.RecordBatch.from_arrays([keys, *columns], ["doc_id", "item_id", "errors", "start", "end"])

        found = found.union(landed(docs.select("doc_id", "text").mapInArrow(search, schema), "leaks"))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no test item occurs, as they are."""
    for block in blocks(benchmark):

        def keep(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            items = Items(block)
            for batch in batches:
                texts = batch.column(batch.schema.get_field_index("text")).to_pylist()
                yield batch.filter(pa.array([not items.matches(t or "") for t in texts], pa.bool_()))

        docs = landed(docs.mapInArrow(keep, docs.schema), "clean-documents")
    return docs


def benchmark_leaks(spark: SparkSession, feed_dir: str) -> DataFrame:
    """All documents against all test items."""
    return find_leaks(read_table(spark, feed_dir, "documents"), read_table(spark, feed_dir, "benchmark"))
