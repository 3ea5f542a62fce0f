"""Chain families and family splits, on rows made up for the tests."""

from __future__ import annotations

from rescon.operators import pairs
from rescon.sources.similarity import chain_links

LINES = [
    "# query\tmatch\tidentity", "b\ta\t30.0", "b\tx \t 99", "x\tc\t40.5\r", "d\te\t29.9", "d\te\t?", "d\te", "", "d\td\t100.0",
    "D\td\t50\textra", "?\td\t80", "\td\t80", "d\tE\t3e1", "b\ta\t30.0",
]


def test_families_follow_links_through_other_chains(spark):
    links = chain_links(spark.createDataFrame([(t,) for t in LINES], "line string"))
    chains = spark.createDataFrame([(c,) for c in "bcdeDb"], "chain_id string")
    got = {(r.chain_id, r.family, r.chains) for r in pairs.chain_families(chains, links).collect()}
    assert got == {("b", "a", 2), ("c", "a", 2), ("d", "d", 1), ("e", "e", 1), ("D", "D", 1)}


def test_family_split_uses_both_sides(spark):
    split = lambda n: [r.split for r in pairs.family_split(spark.range(n).selectExpr("CAST(id AS STRING) AS family")).collect()]
    assert split(0) == [] and split(1) == ["train"] and sorted(split(2)) == ["test", "train"]
    assert 0.75 <= split(2000).count("train") / 2000 <= 0.85
