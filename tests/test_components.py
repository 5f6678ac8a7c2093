"""Connected components of awkward link tables."""

from __future__ import annotations

from weatherlens.operators.components import connected_components


def test_components_of_chains_stars_and_odd_links(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 90)] + [(5, 5), (None, 3), (3, None), (6, 5), (6, 5)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 5 for i in range(5, 90)}
