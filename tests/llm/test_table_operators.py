"""Vector search, url filters and web archives against brute force and hand-worked cases."""

from __future__ import annotations

import hashlib

import numpy as np

from cinesift.llm import topk, urls, warc


def test_search_equals_brute_force_with_ties_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(topk, "TREE_ROWS", 150)
    monkeypatch.setattr(topk, "QUERY_ROWS", 20)
    drawn = np.random.default_rng(4).integers(-9, 10, (700, 6))
    drawn[::7] = drawn[0]
    vectors = dict(enumerate(drawn.tolist()))
    rows = [*vectors.items(), (9001, None), (9002, [1, None, 2, 3, 4, 5])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = {}
    for r in topk.top_k(table, table.where("vec_id % 10 = 0"), 5).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    scores = drawn @ drawn.T
    for query in range(0, 700, 10):
        order = sorted((-s, i) for i, s in enumerate(scores[query].tolist()) if i != query)[:5]
        assert got[query] == {n: (i, -s) for n, (s, i) in enumerate(order, 1)}
    assert set(got) == set(range(0, 700, 10))


def test_search_with_fewer_rows_than_asked_for(spark):
    table = spark.createDataFrame([(0, [1]), (1, [2])], "vec_id long, vector array<long>")
    assert [tuple(r) for r in topk.top_k(table, table.where("vec_id = 0"), 5).collect()] == [(0, 1, 1, 2)]
    assert topk.top_k(table.limit(0), table.limit(0), 5).count() == 0


def test_repeated_query_rows_are_answered_once(spark):
    table = spark.createDataFrame([(i, [i]) for i in range(1, 9)], "vec_id long, vector array<long>")
    asked = table.where("vec_id = 1")
    got = topk.top_k(table, asked.unionByName(asked), 4).orderBy("rank").collect()
    assert [r["vec_id"] for r in got] == [8, 7, 6, 5]


def test_queries_go_down_a_tree_together():
    """However many queries a block holds, each page is read once at most, and all find their best rows."""
    vectors = np.random.default_rng(5).integers(-99, 100, (1500, 16)).astype(float)
    ids, pivot = np.arange(len(vectors)), vectors.mean(axis=0)
    root, read = topk.build(ids, vectors, pivot), []

    class Counted(topk.Search):
        def _visit(self, node, asking, at_pivot):
            read.append(id(node))
            super()._visit(node, asking, at_pivot)

    query_ids, row_ids, found = Counted(ids[:300], vectors[:300], 5).run(root, pivot)
    assert len(read) == len(set(read))
    scores = vectors[:300] @ vectors.T
    scores[ids[:300], ids[:300]] = -np.inf
    best = np.array([np.lexsort((ids, -own))[:5] for own in scores])
    assert query_ids.tolist() == np.repeat(ids[:300], 5).tolist()
    assert row_ids.tolist() == best.ravel().tolist()
    assert found.tolist() == np.take_along_axis(scores, best, axis=1).ravel().tolist()


def test_hosts_are_blocked_for_most_of_their_pages_or_their_neighbours(spark):
    """A host with one blocked page of 50 is allowed; a mostly blocked one and its neighbours are not."""
    addresses = ["shop.net/es/1"] + [f"shop.net/{i}" for i in range(49)]
    addresses += [f"farm.net/fr/{i}" for i in range(30)] + ["farm.net/a", "m.a.farm.net/b", "m.a.shop.net/c", "m.a.other.net/d"]
    rows = [(f"http://{address}", "") for address in addresses] + [("http://friend.org/", "<a href='//farm.net/'>")]
    judged = urls.judge(spark.createDataFrame(rows, "url string, html string"))
    got = {r["url"].partition("://")[2]: r["verdict"] for r in judged.collect()}
    assert {address for address, verdict in got.items() if verdict == "block"} == {
        "shop.net/es/1", *(f"farm.net/fr/{i}" for i in range(30)), "farm.net/a", "m.a.farm.net/b", "friend.org/"
    }


def test_tables_without_pages(spark):
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert urls.judge(empty).count() == 0
    folder = warc.write(empty.withColumnRenamed("html", "payload"))
    assert warc.read(spark, folder).count() == 0


def test_records_stay_whole_if_files_are_split_anew_and_headers_are_long(spark, tmp_path):
    """The archive and its servers' headers are made up for this test."""
    payloads = [f"{i} " * 300 + warc._GAP for i in range(300)]
    rows = []
    for i, payload in enumerate(payloads):
        block = f"HTTP/1.1 200 OK\r\nCookie: {'x' * 10_000}{warc._GAP}{payload}"
        head = f"WARC-Type: response\r\nWARC-Record-ID: <urn:page:{i}>\r\nContent-Length: {len(block)}"
        rows.append(f"{warc.OPENING}{head}{warc._GAP}{block}{warc._GAP}")
    (tmp_path / "one.warc").write_bytes("".join(rows).encode())
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    try:
        spark.conf.set(size, "100000")
        records = warc.read(spark, str(tmp_path))
        spark.conf.set(size, "270000")
        got = records.collect()
    finally:
        spark.conf.set(size, before)
    assert sorted((r["page_id"], bytes(r["payload"]).decode()) for r in got) == list(enumerate(payloads))


def test_rules_and_link_neighbourhood(spark):
    bad = '<a href="https://farm.org/x">'
    rows = [
        (1, "http://A.Example.com/en/1?x", ""),
        (2, "http://www.example.com/en/", ""),
        (3, "https://shop.net/es/1", ""),
        (4, "http://shop.com", ""),
        (5, None, None),
        (6, "no address", ""),
        (7, "http://friend.org/", "<a HREF='//shop.net/es/'>"),
        (8, "http://other.org/", bad),
        (9, "x://y.com/a\n://z.net/es/", ""),
    ]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in urls.judge(table).collect()}
    assert got == {
        1: ("a.example.com", "/en/1", "example.com/en/", "block"),
        2: ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        3: ("shop.net", "/es/1", "net/es/", "block"),
        4: ("shop.com", "", None, "allow"),
        5: ("", "", None, "allow"),
        6: ("", "", None, "allow"),
        7: ("friend.org", "/", None, "block"),
        8: ("other.org", "/", None, "allow"),
        9: ("y.com", "/a\n://z.net/es/", "com/", "allow"),
    }


def test_archives_round_trip_with_openings_inside_payloads(spark):
    fake = warc.OPENING + "Content-Length: 7\r\n\r\nabc"
    payloads = ["", None, "x" * 50, "x" * 50, "y" * 200, "y" * 200, fake, fake * 9, "é\r\n\r\n" * 90]
    payloads += [f"{i} " * 400 + (warc.OPENING * (i % 3)) for i in range(300)]
    rows = [(i, f"http://h.org/{i}\r\n", p) for i, p in enumerate(payloads)]
    table = spark.createDataFrame(rows, "page_id long, url string, payload string").repartition(2)
    folder = warc.write(table)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")  # many parts to a file
    try:
        got = {r["page_id"]: r for r in warc.read(spark, folder).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(got) == len(rows)
    for i, _, payload in rows:
        data, row = (payload or "").encode(), got[i]
        assert row["payload_bytes"] == len(data)
        assert row["payload_digest"] == hashlib.sha256(data).hexdigest()
        assert (row["record_type"], row["refers_to"]) == (("revisit", 4) if i == 5 else ("response", None))
        assert row["payload"] == (None if i == 5 else data)
