"""Landing a feed again after it stopped between its rows and their markers."""

from __future__ import annotations

from staffweave.session import new_workspace
from staffweave.streaming import landing


def test_a_stopped_landing_is_not_counted_twice(spark):
    root = new_workspace(spark, "test-landing")
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "key string, value int")
    landing.write_attempt(rows, root, "key")  # stops here, before the markers
    landing.land_units(rows, root, "key")
    landing.land_units(rows.unionByName(spark.createDataFrame([("c", 4)], rows.schema)), root, "key")
    units = landing.landed_units(spark, root)
    schema = rows.drop("key").schema
    assert sorted(r.value for r in landing.unit_rows(spark, root, units, schema).collect()) == [1, 2, 3, 4]
    assert [r.value for r in landing.unit_rows(spark, root, units.where("unit = 'b'"), schema).collect()] == [3]
