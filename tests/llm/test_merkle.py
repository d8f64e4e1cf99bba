"""The manifest's proofs against a tree built node by node."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from sparkdw.llm import merkle


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The root over ``nodes`` and each one's (before, after) siblings."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            start = i // 8 * 8
            path.append(("".join(nodes[start:i]), "".join(nodes[i + 1 : start + 8])))
        nodes, at = [digest(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)], [i // 8 for i in at]
    return nodes[0], paths


@pytest.mark.parametrize("block", [8, 64, 4096])
def test_proofs_match_a_whole_tree(spark, block):
    # Numbers of records around full blocks and subtrees, one record, and a null language.
    sizes = {None: 9, "de": 1, "en": 600, "fr": 64, "it": 65}
    rows = [(lang, i, digest(f"{lang}{i}")) for lang, n in sizes.items() for i in range(n)]
    found = lambda lang, i, leaf: "changed" if i % 5 == 0 else leaf
    df = spark.createDataFrame([(*r, found(*r), i) for i, r in enumerate(rows)], "lang string, doc_id long, leaf string, found string, n long")
    got = sorted(map(tuple, merkle.audited(df.repartition(5), block).collect()))

    trees = {lang: tree([leaf for own, _, leaf in rows if own == lang]) for lang in sizes}
    root, upper = tree([trees[lang][0] for lang in sizes])
    want = []
    for (subroot, paths), above in zip(trees.values(), upper):
        lang = [k for k in sizes if trees[k][0] == subroot][0]
        for (_, i, leaf), path in zip([r for r in rows if r[0] == lang], paths):
            node = found(lang, i, leaf)
            for before, after in path + above:
                node = digest(before, node, after)
            want.append((i, leaf, subroot, root, digest(*(b + a for b, a in path + above)), node, node == root))
    assert got == sorted(want)


def test_odd_records(spark):
    schema = "lang string, doc_id long, leaf string, found string"
    assert merkle.audited(spark.createDataFrame([], schema)).count() == 0
    same = merkle.audited(spark.createDataFrame([("en", None, "x", "x")] * 20, schema)).collect()
    assert len(same) == 20 and all(r.verified for r in same)
    one = merkle.audited(spark.createDataFrame([("en", 1, "x", "x")], schema)).first()
    assert (one.root, one.subroot, one.proof_sha256, one.verified) == ("x", "x", digest(), True)


def test_record_digest_tells_null_from_empty(spark):
    df = spark.createDataFrame([(1, None), (1, ""), (1, "é")], "a int, b string")
    got = [r[0] for r in df.select(merkle.record_digest(F.col("a"), F.col("b"))).collect()]
    assert got == [digest("1:1-"), digest("1:10:"), digest("1:12:é")]
