"""Places in a total order, found in sorted ranges."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from rescon.operators.ranking import ranked


def test_places_follow_the_order_across_ranges(spark):
    chance = random.Random(2)
    rows = [(k, chance.choice([None, 1, 1, 1, 2, 3])) for k in range(5000)]
    frame = spark.createDataFrame(rows, "id int, score int").repartition(7)
    got = ranked(frame, F.col("score").desc(), F.col("id"), name="place")
    want = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert [(r.id, r.score) for r in sorted(got.collect(), key=lambda r: r.place)] == want
    assert sorted(r.place for r in got.collect()) == list(range(1, 5001))


def test_an_empty_table_has_no_places(spark):
    assert ranked(spark.createDataFrame([], "id int"), F.col("id")).collect() == []
