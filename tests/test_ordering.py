"""Range lookup and global positions: checked against a sorted list and a plain numbering."""

import bisect
import random

import pytest
from pyspark.sql import functions as F

from tidecast.operators.ordering import _range_of, global_position


@pytest.mark.parametrize("n_bounds", [0, 1, 2, 3, 7, 50])
def test_range_lookup_is_a_binary_search(spark, n_bounds):
    rng = random.Random(n_bounds)
    bounds = sorted({(rng.randint(0, 100), f"u{rng.randint(0, 9)}") for _ in range(n_bounds)})
    rows = [(rng.randint(-5, 105), f"u{rng.randint(0, 9)}") for _ in range(300)] + list(bounds)
    df = spark.createDataFrame(rows, "a int, b string") \
              .withColumn("_key", F.struct(F.col("a").alias("_k0"), F.col("b").alias("_k1")))
    fields = list(df.schema["_key"].dataType.fields)
    got = [r.r for r in df.select(_range_of(F.col("_key"), fields, bounds).alias("r")).collect()]
    assert got == [bisect.bisect_right(bounds, r) for r in rows]


def test_global_position_numbers_rows_in_order(spark):
    rng = random.Random(5)
    # many repeats of one value: a hot key spread over ranges by its tie-breaker
    rows = [(rng.choice([1, 1, 1, 2, 3, None]), f"k{i:04d}") for i in range(2000)]
    df = spark.createDataFrame(rows, "v int, k string")
    got = {r.k: r.position for r in global_position(df, ["v", "k"], ranges=16).collect()}
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] if r[0] is not None else 0, r[1]))
    assert got == {k: i + 1 for i, (_, k) in enumerate(ordered)}
