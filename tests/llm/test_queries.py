"""The jobs over whole tables against plain versions of what they return.

The tables are the smallest given ones with odd rows added; all added texts are
made up for these tests.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from functools import partial

import pytest
from pyspark.sql import functions as F

from cinesift.llm import infilling, manifest, queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


@pytest.fixture(scope="module")
def documents(spark, sf001, tmp_path_factory):
    """The folder of the tables, and its documents as rows."""
    folder = str(tmp_path_factory.mktemp("tables"))
    given = spark.read.parquet(f"{sf001}/documents.parquet")
    odd = [
        (-1, None, None, None, None), (-2, "", "en", "web", 0), (-3, "\n\n \n", "en", "", 4),
        (-4, "a <P> b\nc", "de", "web", 9), (-5, "é漢🙂\r\nx\n", None, "Ünï", 7), (-6, "word\n" * 30_000, "en", "lone", 1),
        (-7, "12 34", "fr", None, 5), (-8, "12 34", "fr", None, 5),
    ]
    docs = given.unionByName(spark.createDataFrame(odd, "doc_id long, text string, lang string, source string, n_chars long"))
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.read.parquet(f"{sf001}/labels.parquet").write.parquet(f"{folder}/labels.parquet")
    return folder, docs.collect()


@pytest.fixture(scope="module")
def no_documents(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "labels"):
        spark.read.parquet(f"{sf001}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _value(value: object) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def _tree(nodes: list[str]) -> tuple[str, list[str]]:
    """The root and, for each leaf, its siblings from the lowest level up."""
    proofs, owners = ["" for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        higher, held = [], []
        for at in range(0, len(nodes), 3):
            run = nodes[at : at + 3]
            for slot in range(len(run)):
                for leaf in owners[at + slot]:
                    proofs[leaf] += "".join(n for i, n in enumerate(run) if i != slot)
            higher.append(sha("".join(run)))
            held.append(sum(owners[at : at + 3], []))
        nodes, owners = higher, held
    return nodes[0], proofs


@pytest.mark.parametrize("builder_levels", [1, 2, manifest.BUILDER_LEVELS])
def test_manifest_equals_trees_built_level_by_level(spark, documents, monkeypatch, builder_levels):
    prove = partial(manifest.prove, builders=manifest.Builders(builder_levels))
    monkeypatch.setattr(manifest, "prove", prove)
    folder, docs = documents
    by_source: dict = {}
    for d in sorted(docs, key=lambda d: d["doc_id"]):
        by_source.setdefault(d["source"], []).append(d)
    leaves = {d["doc_id"]: sha("".join(_value(d[c]) for c in ("doc_id", "source", "lang", "n_chars", "text"))) for d in docs}
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: _tree([leaves[d["doc_id"]] for d in by_source[name]]) for name in names}
    root, tops = _tree([trees[name][0] for name in names])
    got = {r["doc_id"]: r for r in queries.verify_documents(spark, folder).collect()}
    assert len(got) == len(docs)
    for name, top in zip(names, tops):
        for d, below in zip(by_source[name], trees[name][1]):
            row = got[d["doc_id"]]
            assert row["leaf"] == leaves[d["doc_id"]]
            assert (row["subroot"], row["root"]) == (trees[name][0], root)
            assert row["proof_sha256"] == sha(below + top)
            broken = zlib.crc32(str(d["doc_id"]).encode()) % 2 == 0 and "\n" in (d["text"] or "")
            assert row["verified"] == (row["folded_root"] == root) == (not broken)


def test_log_positions_follow_completion_order():
    for leaves in (1, 2, 3, 4, 9, 10, 26, 28):
        tall = 4
        log = manifest.append_nodes([sha(str(n)) for n in range(leaves)], tall)
        assert manifest.position(leaves - 1, tall) == len(log) - 1
        for leaf in range(leaves):
            assert log[manifest.position(leaf, 0)] == sha(str(leaf))
            assert manifest.fold(sha(str(leaf)), *manifest.path("".join(log), leaf, leaves, tall)) == log[-1]


def test_infilling_equals_a_plain_version(spark, documents):
    folder, docs = documents
    got = {r["doc_id"]: r for r in queries.fill_in_middle(spark, folder).collect()}
    assert len(got) == len(docs)
    for d in docs:
        text, row = d["text"] or "", got[d["doc_id"]]
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        drawn = sha(f"7:{d['doc_id']}")
        h1, h2, _, h4 = (int(drawn[at : at + 8], 16) for at in range(0, 32, 8))
        low, high = sorted((h1 % (len(lines) + 1), h2 % (len(lines) + 1)))
        prefix, middle, suffix = ("".join(part) for part in (lines[:low], lines[low:high], lines[high:]))
        if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")):
            want = ("plain", None, None, text)
        elif h4 % 100 < 50:
            want = ("spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            want = ("psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert (row["n"], row["form"], row["prefix_chars"], row["middle_chars"]) == (len(lines), *want[:3])
        assert (row["output_sha256"], row["restored_sha256"]) == (sha(want[3]), sha(text))


def test_mix_comes_near_its_targets(spark, documents):
    folder, docs = documents
    rows = queries.mix_sources(spark, folder).collect()
    assert sorted(rows) == sorted(queries.mix_sources(spark, folder).collect())
    got = {r["doc_id"]: r for r in rows}
    sizes: dict = {}
    for d in docs:
        own = len(WORD.findall(d["text"] or ""))
        assert got[d["doc_id"]]["size"] == own
        sizes[d["source"]] = sizes.get(d["source"], 0) + own
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    full: dict = {}
    while True:
        left = sum(sizes.values()) - sum(full.values())
        others = {n: left * weights[n] / sum(w for m, w in weights.items() if m not in full) for n in names if n not in full}
        above = {n: 3 * sizes[n] for n, target in others.items() if target > 3 * sizes[n]}
        if not above:
            break
        full |= above
    targets = full | others
    for name in names:
        own = [got[d["doc_id"]] for d in docs if d["source"] == name]
        assert {r["source_size"] for r in own} == {sizes[name]}
        assert all(abs(r["target"] - targets[name]) < 1e-6 * max(1, targets[name]) for r in own)
        assert all(r["taken"] in (0, r["size"], 2 * r["size"], 3 * r["size"]) for r in own)
        assert abs(sum(r["taken"] for r in own) - targets[name]) <= 2 * max(r["size"] for r in own)


@pytest.mark.parametrize("job", [queries.verify_documents, queries.fill_in_middle, queries.mix_sources])
def test_tables_without_rows_give_none(spark, no_documents, job):
    assert job(spark, no_documents).count() == 0


def test_infilled_texts_are_restored_by_plain_searches(spark):
    # Made up for the test: markers that would mean something in a pattern.
    markers = infilling.Markers(r"\E(", r"\Q", "[|")
    texts = ["one\ntwo\nthree\n", "no line break", "a | b (\n\n[c", "", "keeps [| as it is\n"]
    rows = spark.createDataFrame([(n, texts[n % 5]) for n in range(40)], "doc_id long, text string")
    moved = rows.select("text", infilling.fill_in_middle("text", "doc_id", markers=markers).alias("moved"))
    restored = infilling.restore(F.col("moved.output"), F.col("moved.form"), markers)
    got = moved.select("text", "moved.form", restored.alias("restored")).collect()
    assert [r["restored"] for r in got] == [r["text"] for r in got]
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}
