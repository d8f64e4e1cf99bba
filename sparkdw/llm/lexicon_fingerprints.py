"""Document fingerprints by I-Match: hashes of the words that tell texts apart.

Words that are in very many documents say little about one, and rare ones may
be slips.  The lexicon keeps those between: words whose inverse document
frequency lies within a band.  A fingerprint takes a document's distinct
lexicon words, sorted, and hashes those that are in each of many random subsets
of the lexicon, so an edit changes only the hashes of subsets that its words
are in.

The subsets come in several densities, as a long text needs sparser ones than
a short text to keep some of its hashes.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkdw.llm.words import words

#: A word of the lexicon is in one of so many documents at least, ...
RAREST = 1000
#: ... and in one of so many at most.
COMMONEST = 10
#: Bits of a word's hash that tell its subset; there are 2 ** SUBSET_BITS in each density.
SUBSET_BITS = 5
#: Densities: all lexicon words, then a random quarter of those before.
DENSITIES = 5
#: Hexadecimal digits of a subset's hash in a fingerprint.
DIGITS = 4
#: Lists in which the lexicon's words are looked up.
LISTS = 1 << 14


def _bound(value: Column, use) -> Column:
    """``use(value)``, with ``value`` worked out once."""
    return F.transform(F.array(value), use)[0]


def lexicon(docs: DataFrame) -> Column:
    """The lexicon of ``docs`` (text), for `fingerprint`.

    All words of all texts count.  A word in one document only is never in the
    lexicon.  As each of its words is in a thousandth of the documents, the
    lexicon has at most a thousand times as many words as a document has
    distinct ones on average, however many documents there are; so it can be
    sent along with the tasks.
    """
    found = docs.select(F.explode(F.array_distinct(words(F.col("text")))).alias("word"))
    counts = found.groupBy(F.xxhash64("word").alias("word")).agg(F.count("*").alias("n"))
    total = docs.count()
    own = counts.where((F.col("n") > 1) & (F.col("n") * RAREST >= total) & (F.col("n") * COMMONEST <= total))
    lists = [[] for _ in range(LISTS)]
    for row in own.select("word").toLocalIterator():
        lists[row["word"] % LISTS].append(row["word"])
    return F.from_json(F.lit(json.dumps(lists)), "array<array<bigint>>")


def fingerprint(text: Column, known: Column) -> Column:
    """One hash per subset and density, null where the text has none of its words.

    ``known`` is a `lexicon`.  A text without lexicon words is known by all of
    its words instead, and an empty or null text by having none.
    """
    listed = lambda h: F.array_contains(F.get(known, F.pmod(h, F.lit(LISTS)).cast("int")), h)
    every = F.array_distinct(F.transform(words(text), lambda w: F.xxhash64(w)))
    own = _bound(every, lambda e: _bound(
        F.filter(e, listed), lambda f: F.sort_array(F.when(F.size(f) > 0, f).otherwise(e))))
    half = 1 << (SUBSET_BITS - 1)
    subsets = F.sequence(F.lit(-half).cast("long"), F.lit(half - 1).cast("long"))

    def hashes(terms: Column) -> Column:
        # The first bits tell the subset, so its words lie together.
        def one(of: Column, subset: Column) -> Column:
            first = F.array_position(of, subset)
            count = F.size(of) - F.size(F.array_remove(of, subset))
            return F.when(first > 0, F.xxhash64(F.slice(terms, first.cast("int"), count)))

        return _bound(F.transform(terms, lambda h: F.shiftright(h, 64 - SUBSET_BITS)),
                      lambda of: F.transform(subsets, lambda s: one(of, s)))

    def from_density(terms: Column, level: int) -> Column:
        if level == DENSITIES - 1:
            return hashes(terms)
        sparser = F.filter(terms, lambda h: F.shiftright(h, 20 + 2 * level).bitwiseAND(F.lit(3)) == 0)
        return F.concat(hashes(terms), _bound(sparser, lambda t: from_density(t, level + 1)))

    return _bound(own, lambda terms: from_density(terms, 0))


def fingerprint_text(hashes: Column) -> Column:
    """A fingerprint as text: hexadecimal digits, dashes for subsets without words."""
    digits = lambda h: F.right(F.lpad(F.hex(h), 16, "0"), F.lit(DIGITS))
    return F.array_join(F.transform(hashes, lambda h: F.coalesce(digits(h), F.lit("-" * DIGITS))), "")


def likeness(a: Column, b: Column) -> Column:
    """About the share of words that two fingerprinted documents have in common.

    Equal fingerprints give 1, those without a common hash 0.  Between them
    counts, of the subsets in which either document has words, the share with
    equal hashes.  Densities whose subsets nearly all have words are left out,
    unless all are like that, as one strange word in each hides what is common.
    """
    size = 1 << SUBSET_BITS
    pairs = F.arrays_zip(a.alias("a"), b.alias("b"))

    def density(level: int) -> Column:
        own = F.slice(pairs, level * size + 1, size)
        used = F.size(F.filter(own, lambda p: p["a"].isNotNull() | p["b"].isNotNull()))
        return F.struct(used.alias("used"), F.size(F.filter(own, lambda p: p["a"] == p["b"])).alias("same"))

    def share(all_: Column) -> Column:
        roomy = F.filter(all_, lambda d: d["used"] <= 0.75 * size)
        some = F.when(F.exists(roomy, lambda d: d["used"] > 0), roomy).otherwise(all_)
        total = lambda name: F.aggregate(some[name], F.lit(0), lambda x, y: x + y)
        return F.when(a == b, 1.0).when(total("used") > 0, total("same") / total("used")).otherwise(0.0)

    return _bound(F.array(*map(density, range(DENSITIES))), share)
