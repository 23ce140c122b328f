"""Manifests against trees that are built level by level in plain Python."""

from hashlib import sha256

from pyspark.sql import functions as F

from tabrisk.llm import manifest


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and each node's siblings on the way to it."""
    places, siblings = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for own, i in zip(siblings, places):
            start = i - i % 8
            own += nodes[start:i] + nodes[i + 1 : start + 8]
        nodes = [digest("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
        places = [i // 8 for i in places]
    return nodes[0], siblings


def expected(rows: list[tuple]) -> tuple[str, dict]:
    groups = {}
    for group, key, leaf in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1], r[2])):
        groups.setdefault(group, []).append((key, leaf))
    trees = {g: tree([leaf for _, leaf in members]) for g, members in groups.items()}
    root, above = tree([subroot for subroot, _ in trees.values()])
    proofs = {}
    for (group, members), rest in zip(groups.items(), above):
        for (key, _), own in zip(members, trees[group][1]):
            proofs[group, key] = trees[group][0], digest("".join(own + rest))
    return root, proofs


def test_roots_and_proofs_equal_whole_trees(spark):
    sizes = {None: 70, "": 1, "a": 4200, "B": 8, "é": 9, "zz": 65} | {f"g{i}": 1 for i in range(5)}
    rows = [(g, 3 * i - 40, digest(f"{g} {i}")) for g, n in sizes.items() for i in range(n)]
    frame = spark.createDataFrame(rows, "lang string, id long, leaf string").withColumns({"root": F.lit("old"), "extra": F.col("id") + 1})
    made = manifest.build_manifest(frame.repartition(7), "lang", "id")
    root, proofs = expected(rows)
    assert made.root() == root
    found = made.proofs().withColumns({"siblings": manifest.proof_digest(), "folded": manifest.folded_root("leaf"), "wrong": manifest.folded_root(F.sha2("leaf", 256))}).collect()
    assert {(r["lang"], r["id"]): (r["subroot"], r["siblings"]) for r in found} == proofs and len(found) == len(rows)
    assert {(r["root"], r["folded"]) for r in found} == {(root, root)}
    assert root not in {r["wrong"] for r in found}
    assert all(r["extra"] == r["id"] + 1 for r in found)


def test_one_row_repeated_rows_and_no_rows(spark):
    def proofs(rows):
        made = manifest.build_manifest(spark.createDataFrame(rows, "lang string, id long, leaf string"), "lang", "id")
        return made.root(), made.proofs().withColumn("folded", manifest.folded_root("leaf")).collect()

    root, found = proofs([("x", None, "aa")])
    assert root == "aa" and [(r["subroot"], r["proof"], r["folded"]) for r in found] == [("aa", [], "aa")]
    root, found = proofs([("x", 1, "aa")] * 3)
    assert root == digest("aaaaaa") and [r["folded"] for r in found] == [root] * 3
    assert proofs([]) == (None, [])


def test_row_digests_tell_nulls_and_values_apart(spark):
    rows = spark.createDataFrame([(1, None, "é"), (None, "", "x:-")], "a long, b string, c string")
    found = [r[0] for r in rows.select(manifest.row_digest("a", "b", "c")).collect()]
    assert found == [digest("1:1-2:é"), digest("-0:3:x:-")]
