"""Fingerprints against the same subsets worked out in Python."""

import random

from pyspark.sql import functions as F

from sparkdw.llm import lexicon_fingerprints as prints


def test_lexicon_and_subsets(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [" ".join(["the"] + rng.choices(vocabulary, k=rng.randint(0, 40)) + [f"once{i}"]) for i in range(300)]
    texts += [None, "", " \n", "lonely", texts[0], texts[0] + "\n the  the"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    known = prints.lexicon(docs)
    got = {r.doc_id: r.f for r in docs.select("doc_id", prints.fingerprint(F.col("text"), known).alias("f")).collect()}

    spoken = [set((t or "").split()) for t in texts]
    hashes = {r.w: r.h for r in spark.createDataFrame([(w,) for w in set().union(*spoken)], "w string").select("w", F.xxhash64("w").alias("h")).collect()}
    n = {w: sum(w in s for s in spoken) for w in hashes}
    band = {w for w in hashes if n[w] > 1 and n[w] * 1000 >= len(texts) and n[w] * 10 <= len(texts)}
    assert "the" not in band and "once1" not in band and len(band) > 300
    for i, own in enumerate(spoken):
        left = {hashes[w] for w in (own & band or own)}
        filled = []
        for level in range(prints.DENSITIES):
            filled += [any(h >> 59 == s for h in left) for s in range(-16, 16)]
            left = {h for h in left if h >> (20 + 2 * level) & 3 == 0}
        assert [h is not None for h in got[i]] == filled
    assert got[304] == got[305] == got[0] and got[300] == got[301] == got[302]
    assert any(got[303]) and got[303] != got[302]


def test_likeness(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(3000)]
    for size in (20, 200, 1500):
        own = [rng.sample(vocabulary, size) for _ in range(20)]
        half = [a[: size // 2] + b[: size // 2] for a, b in zip(own, own[1:] + own[:1])]
        rows = [(" ".join(a), " ".join(h), " ".join(b)) for a, h, b in zip(own, half, own[1:] + own[:1])]
        df = spark.createDataFrame(rows, "a string, half string, other string")
        f = lambda name: prints.fingerprint(F.col(name), F.array(F.array().cast("array<bigint>")))
        like = lambda x, y: F.avg(prints.likeness(f(x), f(y)))
        same, near, far = df.select(like("a", "a"), like("a", "half"), like("a", "other")).first()
        assert same == 1 and 0.2 < near and far < near
        text = df.select(prints.fingerprint_text(f("a"))).first()[0]
        assert len(text) == 32 * prints.DENSITIES * prints.DIGITS
