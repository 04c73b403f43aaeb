"""The manifest against a tree built step by step in plain Python, on small rows made up for the test."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter, defaultdict

from placelens.llm import manifest, queries

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def grown(nodes):
    """The root over ``nodes``, and each one's siblings on the way: those before it and those after it."""
    below, ways = [[k] for k in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        runs = [nodes[k:k + 3] for k in range(0, len(nodes), 3)]
        for k, members in enumerate(below):
            run, at = runs[k // 3], k % 3
            for m in members:
                ways[m].append((run[:at], run[at + 1:]))
        below = [sum(below[k:k + 3], []) for k in range(0, len(below), 3)]
        nodes = [digest(*run) for run in runs]
    return nodes[0], ways


def expected(rows):
    by_source = defaultdict(list)
    for r in rows:
        by_source[r[1]].append(r)
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = [grown([leaf(r) for r in sorted(by_source[s], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))]) for s in names]
    root, upper = grown([t[0] for t in trees])
    out = []
    for s, (subroot, ways), above in zip(names, trees, upper):
        for r, way in zip(sorted(by_source[s], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))), ways):
            lost = r[0] is not None and zlib.crc32(str(r[0]).encode()) % 2 == 0 and r[4] is not None
            folded = leaf((*r[:4], r[4].replace("\n", ""))) if lost else leaf(r)
            for before, after in way + above:
                folded = digest(*before, folded, *after)
            proof = digest(*(x for before, after in way + above for x in before + after))
            out.append((r[0], leaf(r), subroot, root, proof, folded, folded == root))
    return Counter(out)


def checked(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    return Counter(tuple(r) for r in queries.checked_manifest(spark, folder).collect())


def test_every_row_is_checked_against_the_root(spark, scratch):
    rows = [(i, "large", "en", i, f"line {i}\nnext") for i in range(250)]  # more than two stored levels
    rows += [(300 + i, s, None, None, t) for i, (s, t) in enumerate(
        [(None, None), ("", ""), ("é", "\n"), ("Z", "no feed"), ("large", "a\n" * 30_000), (None, "x\ny")])]
    rows += [(5000 + i, f"s{i}", "en", 1, "\nx") for i in range(90)]  # more sources than one stored row holds
    rows += [rows[0], rows[0], (None, "large", None, None, "no key\n")]
    got = checked(spark, rows, scratch)
    assert got == expected(rows) and {k[-1] for k in got} == {True, False}


def test_one_row_is_its_own_root(spark, scratch):
    row = (1, None, None, None, "text")
    got = checked(spark, [row], scratch)
    assert got == expected([row]) == Counter([(1, leaf(row), leaf(row), leaf(row), digest(), leaf(row), True)])


def test_empty_tables_and_other_columns(spark):
    docs = spark.createDataFrame([(1, "a", "t", 2, 3)], "doc_id long, source string, text string, slot int, pos int")
    assert manifest.climb(manifest.build(docs, docs.columns)).count() == 1
    assert manifest.climb(manifest.build(docs.limit(0), docs.columns)).count() == 0
