"""Near-duplicates, components, sketches, neighbours, url rules and licences against plain versions."""

from __future__ import annotations

import hashlib
import re
import textwrap

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

from weatherlens.llm import licences, neighbours, simhash, sketches, url_rules
from weatherlens.operators.components import connected_components


def _plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _least_reachable(nodes: np.ndarray, near: np.ndarray) -> np.ndarray:
    label = nodes.copy()
    while True:
        following = np.where(near, label[None, :], nodes.max() + 1).min(axis=1)
        if (following == label).all():
            return label
        label = following


def test_simhash_components_equal_all_pairs(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    texts = docs.select("doc_id", "text").toPandas().sort_values("doc_id")
    prints = np.array([_plain_fingerprint(t) for t in texts["text"]], np.uint64)
    want = _least_reachable(texts["doc_id"].to_numpy(), np.bitwise_count(prints[:, None] ^ prints[None, :]) <= simhash.MAX_BITS)
    found = simhash.near_duplicates(docs).toPandas().sort_values("doc_id")
    assert found["fingerprint"].tolist() == [f"{p:016x}" for p in prints]
    assert found["component_id"].tolist() == want.tolist()


def test_dense_and_chained_fingerprints_lose_no_link(spark):
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 63, 40, np.uint64)
    prints = np.unique(np.concatenate([base, *[base ^ np.uint64(1 << int(b)) for b in rng.integers(0, 63, 12)], np.array([0, (1 << 64) - 1], np.uint64)]))
    nodes = np.arange(len(prints))
    want = _least_reachable(nodes, np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 2)
    classes = spark.createDataFrame([(int(p), int(n)) for p, n in zip(prints.view(np.int64), nodes, strict=True)], "fingerprint long, node long")
    found = {r["node"]: r["component"] for r in connected_components(simhash.links_within(classes)).collect()}
    assert [found.get(n, n) for n in nodes.tolist()] == want.tolist()


def test_sketches_estimate_and_merge():
    rng = np.random.default_rng(2)
    words = [f"w{i}" for i in rng.integers(0, 5000, 6000)]
    one, other = " ".join(words[:4000]), " ".join(words[2000:])
    a, b = (sketches.shingle_hashes(t) for t in (one, other))
    sa, sb = sketches.bottom_k(a), sketches.bottom_k(b)
    exact = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
    assert abs(sketches.resemblance(sa, sb) - exact) < 0.12 and sketches.resemblance(sa, sa) == 1
    assert abs(sketches.containment(sa, sb) - len(np.intersect1d(a, b)) / len(np.unique(a))) < 0.2
    assert abs(sketches.distinct_shingles(sa) / len(np.unique(a)) - 1) < 0.25
    assert (sketches.merge(sa, sb) == sketches.bottom_k(np.concatenate([a, b]))).all()
    assert (sketches.from_text(sketches.to_text(sa)) == sa).all()
    assert sketches.resemblance(sketches.bottom_k(sketches.shingle_hashes("")), sketches.bottom_k(sketches.shingle_hashes(None))) == 1


def test_next_document_follows_by_id_and_wraps_round(spark):
    texts = {i: f"text {i} " * (i + 1) for i in (3, 9, 10, 500, 501, 7000)}
    found = {r["doc_id"]: r for r in sketches.compare_with_next(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    order = sorted(texts)
    for i, following in zip(order, order[1:] + order[:1], strict=True):
        half = len(texts[i]) // 2
        changed = texts[i][: len(texts[i]) - half] + texts[following][:half]
        own, new, other = (sketches.bottom_k(sketches.shingle_hashes(text)) for text in (texts[i], changed, texts[following]))
        assert (found[i]["n_chars"], found[i]["edited_sha256"]) == (len(texts[i]), hashlib.sha256(changed.encode()).hexdigest())
        assert (found[i]["fingerprint"], found[i]["edited_fingerprint"]) == (sketches.to_text(own), sketches.to_text(new))
        assert (found[i]["near_edited"], found[i]["near_next"]) == (sketches.resemblance(own, new), sketches.resemblance(own, other))


def test_neighbours_recall_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((3000, 16)) * rng.uniform(0.5, 2, (3000, 1))
    vectors[100:200] = vectors[100]  # a group of copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(5000, None), (5001, []), (5002, [0.0] * 16), (5003, [float("nan")] + [1.0] * 15), (5004, [None] + [1.0] * 15), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 100 = 0"), k=10).toPandas()
    hits = 0
    for query, near in found.groupby("query_id"):
        scores = np.round(vectors @ vectors[query], 9)
        want = [i for i in np.lexsort((np.arange(3000), -scores)) if i != query][:10]
        assert near["rank"].tolist() == list(range(1, 11)) and np.allclose(near["score"], scores[near["vec_id"]])
        hits += len({*want} & {*near["vec_id"]})
    assert found["query_id"].nunique() == 30 and hits >= 0.95 * 300


def test_neighbours_are_found_across_many_index_parts(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PART_ROWS", 300)
    vectors = np.random.default_rng(6).standard_normal((2000, 12))
    table = spark.createDataFrame([(i, v.tolist(), 1.0, 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, score double, part int")
    found = neighbours.nearest_neighbours(table.union(table.where("vec_id < 50")), table.where("vec_id % 20 = 0"), k=10).toPandas()  # some rows are repeated
    hits = sum(len({*near["vec_id"]} & {*[i for i in np.argsort(-vectors @ vectors[query]) if i != query][:10]}) for query, near in found.groupby("query_id"))
    assert len(found) == 1000 and hits >= 0.9 * 1000


def test_queries_visit_only_parts_that_may_hold_neighbours(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PART_ROWS", 100)
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((40, 24))
    vectors = np.repeat(centres / np.linalg.norm(centres, axis=1, keepdims=True), 50, axis=0) + rng.normal(0, 0.01, (2000, 24))
    vectors[:700] = vectors[0]  # a third of all rows are copies
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    queries = table.where("vec_id % 20 = 0")
    found = neighbours.nearest_neighbours(table, queries, k=10).toPandas()
    hits = 0
    for query, near in found.groupby("query_id"):
        scores = np.round(vectors @ vectors[query], 9)
        hits += len({*near["vec_id"]} & {*[i for i in np.lexsort((np.arange(2000), -scores)) if i != query][:10]})
    assert len(found) == 1000 and hits >= 0.9 * 1000

    longest = np.linalg.norm(vectors, axis=1).max() * (1 + 1e-9)
    cells = neighbours.Cells(table.withColumnRenamed("embedding", "vector"), 2000, longest)
    assert cells.pieces.sum() >= 20 and cells.pieces.max() >= 7
    own = vectors[700::20]
    least = np.sort(own @ vectors.T, axis=1)[:, -11]
    visited = [len(parts) for parts in cells.open_parts(pa.array(own.tolist()), least)]
    assert np.mean(visited) < cells.pieces.sum() / 3


def test_url_rules_equal_a_scan_of_all_rules(spark):
    labels, paths = ["a", "b", "com", "www", "x"], ["/", "/en/", "/en/a", "", "/EN/"]
    rng = np.random.default_rng(5)
    host = lambda: ".".join(rng.choice(labels, rng.integers(1, 5)))
    rules = sorted({(host(), str(rng.choice(paths))): str(rng.choice(["allow", "block"])) for _ in range(40)}.items())
    urls = [f"http://{host()}{rng.choice(['', '/', '/en/', '/en/a/b?q=/x', '#t', '/EN/x'])}" for _ in range(400)] + [None, "", "a.com/en/", "HTTP://WWW.COM/en/"]

    def plain(url: str | None) -> tuple:
        match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        name, path = (match[1].lower(), match[2]) if match else ("", "")
        fitting = [(len(h), len(p), h + p, verdict) for (h, p), verdict in rules if ("." + name).endswith("." + h) and path.startswith(p)]
        return (name, path, *(max(fitting)[2:] if fitting else (None, "allow")))

    table = spark.createDataFrame([(v, h, p) for (h, p), v in rules], url_rules.RULE_SCHEMA)
    # Every page twice, beside columns named like the operator's own.
    pages = spark.createDataFrame([(i, url, "own", "own") for i, url in enumerate(urls)] * 2, "page_id long, url string, host string, rule string")
    found = url_rules.judge_urls(pages, table).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in found] == [plain(u) for u in urls for _ in range(2)]


def test_a_host_may_have_any_number_of_path_rules(spark):
    rules = [("allow", "a.com", "/")] + [("block", "a.com", f"/{i}/") for i in range(3000)] + [("allow", "a.com", "/7/open/")]
    urls = ["http://a.com/7/x", "http://w.a.com/7/open/", "http://a.com/3000/", "http://a.com/2999/" + "x" * 30_000, "http://b.com/7/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_rules.judge_urls(pages, spark.createDataFrame(rules, url_rules.RULE_SCHEMA)).orderBy("page_id").collect()
    assert [r["rule"] for r in found] == ["a.com/7/", "a.com/7/open/", "a.com/", "a.com/2999/", None]
    assert [r["verdict"] for r in found] == ["block", "allow", "allow", "block", "allow"]


def test_licence_texts_and_notices(spark):
    mit = licences.TEXTS[0][1]
    rows = [
        (1, "The MIT License (MIT)\n\nCopyright (c) 2001 Somebody\n\n" + mit.replace(", ", ",\n   ").upper()),
        (2, "Prose.\nLicenced under the apache license v2.0!\r\nMore prose."), (3, mit + " And more."), (4, "We are licensed under water."),
    ]
    found = licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string"), licences.known_licences(spark)).orderBy("doc_id")
    assert [(r["whole_text"], r["notices"]) for r in found.collect()] == [("MIT", []), (None, ["Apache-2.0"]), (None, []), (None, [])]


def test_line_breaks_hide_no_licence(spark):
    holders = ["Copyright (c) 2001 Somebody", "Copyright 2001, 2004 Somebody", "Copyright The Somebody Authors", "(c) Somebody 2001", "© Somebody"]
    texts = {licence: text for licence, text in licences.TEXTS if text.startswith("Permission")}
    wrapped = [(licence, holders[width % 5] + "\n\n" + "\n".join(textwrap.fill(part, width) for part in text.split("\n"))) for licence, text in texts.items() for width in range(20, 110)]
    found = licences.scan_licences(spark.createDataFrame([(i, text) for i, (_, text) in enumerate(wrapped)], "doc_id long, text string"), licences.known_licences(spark))
    assert [r["whole_text"] for r in found.orderBy("doc_id").collect()] == [licence for licence, _ in wrapped]


def test_whole_licences_as_projects_copy_them(spark):
    stored = dict(licences._stored_texts())
    assert set(stored) == {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0"}
    bsd = "BSD 3-Clause License\n\nCopyright (c) 2001, Somebody\nAll rights reserved.\n\n" + stored["BSD-3-Clause"].replace("the University", "Some Body, Inc.").replace("3. ", "* ").replace("2. ", "* ").replace("1. ", "* ")
    filled = stored["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2001 Somebody")
    short = stored["GPL-3.0"].split("How to Apply These Terms")[0]
    rows = [*stored.items(), ("BSD-3-Clause", bsd.replace("REGENTS", "COPYRIGHT HOLDERS", 1).replace("REGENTS", "COPYRIGHT HOLDER")), ("Apache-2.0", filled), ("GPL-3.0", short)]
    found = licences.scan_licences(spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string"), licences.known_licences(spark))
    assert [r["whole_text"] for r in found.orderBy("doc_id").collect()] == [licence for licence, _ in rows]


def test_reserved_rights_are_a_notice(spark):
    rows = [
        (1, "Prose.\nAll rights reserved.\nMore prose."), (2, "Prose.\r\n© 2001 Somebody. ALL RIGHTS RESERVED\r\n"), (3, "Prose.\nCopyright (c) 2001 Somebody\nMore."),
        (4, "All rights reserved."), (5, "Copyright 2001 Somebody. All rights reserved.\n\n" + licences.TEXTS[0][1]), (6, "Not all rights reserved here."),
    ]
    found = licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string"), licences.known_licences(spark)).orderBy("doc_id")
    reserved = "All-rights-reserved"
    assert [(r["whole_text"], r["notices"]) for r in found.collect()] == [(None, [reserved]), (None, [reserved]), (None, []), (reserved, [reserved]), ("MIT", [reserved]), (None, [])]


def test_every_known_text_is_found_whatever_words_it_holds(spark):
    added = [("Own-1", "Redistribution and use in source and binary forms are permitted."), ("Own-2", "Do as you like.")]
    notices = [(licence, form.format(name)) for licence, names in licences.NAMES for name in names for form in licences.NOTICES]
    texts = licences.TEXTS + notices + added
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(texts)], "doc_id long, text string")
    found = licences.scan_licences(docs, licences.known_licences(spark, added)).orderBy("doc_id").collect()
    assert [r["whole_text"] for r in found] == [licence for licence, _ in texts]
    assert [r["notices"] for r in found[len(licences.TEXTS) :]] == [[licence] for licence, _ in notices + added]


def test_usual_headers_expressions_and_texts_within_others(spark):
    stored, mit = dict(licences._stored_texts()), licences.TEXTS[0][1]
    apache = textwrap.fill("".join(licences._APACHE_HEADER[:1]).format("Licensed under"), 70) + "\n\n    http://www.apache.org/licenses/LICENSE-2.0\n\n" + textwrap.fill(licences._APACHE_HEADER[2], 70)
    gpl = "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\nthe Free Software Foundation, either version 3 of the License, or\n(at your option) any later version."
    readme = "# Tool\n\nIt does\nthings.\n\n## License\n\nCopyright (c) 2001 Somebody\n\n" + "\n\n".join(textwrap.fill(part, 72) for part in mit.split("\n"))
    cases = [
        ("#!/bin/sh\n#\n" + textwrap.indent("Copyright 2001 Somebody\n\n" + apache, "# ", lambda line: True) + "\n#\necho", ["Apache-2.0"], []),
        ("/*\r\n * Tool\r\n *\r\n" + textwrap.indent(gpl, " * ").replace("\n", "\r\n") + "\r\n */\r\nint x;", ["GPL-3.0"], []),
        ("// SPDX-License-Identifier: GPL-3.0-or-later\nint x;", ["GPL-3.0"], []), ("/* SPDX-License-Identifier: (MIT OR Apache-2.0) */\nint x;", ["Apache-2.0", "MIT"], []),
        ("SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0", ["GPL-2.0"], []), (readme, [], ["MIT"]),
        ("Foo\n\n" + stored["BSD-3-Clause"] + "\n\nBar", [], ["BSD-3-Clause"]), ("Foo\n\n" + stored["BSD-2-Clause"], [], ["BSD-2-Clause"]), ("Terms:\n\n" + stored["GPL-3.0"].split("How to Apply")[0], [], ["GPL-3.0"]),
        ("The MIT license lets you copy software.\n\nPermission is hereby granted, it says,\nfree of charge.\n\nSPDX lists licences.", [], []), (readme[: len(readme) // 2], [], []),
    ]
    found = licences.scan_licences(spark.createDataFrame([(i, case[0]) for i, case in enumerate(cases)], "doc_id long, text string"), licences.known_licences(spark)).orderBy("doc_id").collect()
    assert [(r["notices"], r["contained"]) for r in found] == [case[1:] for case in cases]
