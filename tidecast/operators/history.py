"""Tables as they were known on past days.

A value is known from the day it was loaded until the day a correction
replaces it. Both days are stored as day numbers (days since 1970), the
second one exclusive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.functions.dates import utc_day
from tidecast.operators.feeds import readings_by_day
from tidecast.operators.timeseries import column_name, forward_fill, metric_cells

# Day numbers stay below 2**LEVELS, which is in the year 2328.
LEVELS = 17
STILL_KNOWN = 1 << LEVELS


def daily_versions(readings: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Every state that an asset's day of metrics has been in.

    Output: asset_id, date, one column per metric with the mean known then,
    ``known_from`` and ``known_until``. Readings are clustered once by asset
    and date. A day has one version for each day on which some of its readings
    were loaded, and a reading counts in the versions between its own delivery
    and the next one of the same key. Readings that count in the same versions
    are summed first, so that a day's work depends on how many days its
    deliveries took, not on how many readings it has.
    """
    clean = readings_by_day(readings, metrics).withColumn("known", F.unix_date(utc_day("loaded_at")))
    group = ["asset_id", "date", "metric"]
    delivered = clean.groupBy(*group, "ts", "known").agg(
        F.max(F.struct("loaded_at", F.col("value").isNotNull().alias("has_value"), "value")).alias("_best"))
    replaced = F.lead("known", 1, STILL_KNOWN).over(Window.partitionBy(*group, "ts").orderBy("known"))
    sums = delivered.withColumn("_until", replaced).groupBy(*group, "known", "_until").agg(
        F.sum("_best.value").alias("_sum"), F.count("_best.value").alias("_n"))
    versions = F.collect_set("known").over(Window.partitionBy(*group))
    counted = sums.withColumn("_versions", versions).withColumn("known_from", F.explode(F.filter(
        "_versions", lambda v: (v >= F.col("known")) & (v < F.col("_until")))))
    means = counted.groupBy(*group, "known_from").agg(F.try_divide(F.sum("_sum"), F.sum("_n")).alias("mean"))
    # A mean that became null again still replaces the earlier one, since its cell is there.
    wide = metric_cells(means, ["asset_id", "date", "known_from"], metrics, "mean")
    filled = forward_fill(wide, ["asset_id", "date"], metrics, order="known_from")
    until = F.lead("known_from", 1, STILL_KNOWN).over(Window.partitionBy("asset_id", "date").orderBy("known_from"))
    return filled.select("asset_id", "date", "known_from", until.alias("known_until"),
                         *[F.col(f"`{m}`")["value"].alias(column_name(m)) for m in metrics])


def _blocks(first: str, end: str) -> Column:
    """The days ``first`` to ``end`` (exclusive) as at most two aligned blocks of 2**level days per level."""
    def at(level: int) -> list[Column]:
        low = F.shiftright(F.col(first) + F.lit((1 << level) - 1), level)
        high = F.shiftright(F.col(end), level)
        block = lambda number: F.struct(F.shiftleft(number, level).alias("first"), F.lit(1 << level).alias("days"))
        return [F.when((low < high) & (low % 2 != 0), block(low)), F.when((low < high) & (high % 2 != 0), block(high - 1))]
    return F.array_compact(F.array(*[block for level in range(LEVELS + 1) for block in at(level)]))


def until_outdated(versions: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """``versions`` whose ``known_until`` ends once later dates have a lasting value for all that they hold.

    A column's value lasts from the day since which its date has had one
    without a break. From then on no earlier date can be the latest for it.
    """
    date = Window.partitionBy(key, "date")
    later = Window.partitionBy(key).orderBy("_back").rangeBetween(Window.unboundedPreceding, -1)
    before = F.lag("known_until").over(date.orderBy("known_from"))
    rows = (versions.withColumn("_back", -F.unix_date("date"))
            .withColumn("_start", F.when(before.isNull() | (before != F.col("known_from")), F.col("known_from"))))
    withdrawn = F.col("date").isNull() | (F.max("known_until").over(date) < STILL_KNOWN)
    since = F.when(withdrawn, STILL_KNOWN).otherwise(F.max("_start").over(date))
    lasting = {"_since": since} | {f"_since{i}": F.greatest(since, F.max(F.when(F.col(c).isNull(), F.col("known_until"))).over(date))
                                   for i, c in enumerate(columns)}
    outdated = {name: F.coalesce(F.min(name).over(later), F.lit(STILL_KNOWN)) for name in lasting}
    needed = F.greatest(F.col("_since"), *[F.when(F.col(c).isNotNull(), F.col(f"_since{i}")) for i, c in enumerate(columns)])
    return (rows.withColumns(lasting).withColumns(outdated)
            .withColumn("known_until", F.least("known_until", needed)).where("known_from < known_until")
            .select(*versions.columns))


def latest_as_known(versions: DataFrame, days: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Each column's latest value by ``date`` among the versions known on each (``key``, ``as_of``) of ``days``.

    Also returns the latest date itself. Days without any known version are
    left out; a column without a value is null.

    A version may be known for thousands of days, so pairing the two would
    grow with the square of a series' length. Most versions are outdated by
    the next date's within days and count only until then. What is left goes
    to the few aligned blocks of days that make up its span, each block keeps
    its latest values and hands them to its days.
    """
    asked = days.groupBy(key).agg((F.max(F.unix_date("as_of")) + 1).alias("_end"))
    current = (until_outdated(versions, key, columns).join(asked, key)
               .withColumn("known_until", F.least("known_until", "_end")))
    # max_by over plain columns keeps the grouping in hash tables
    own = [F.when(F.col(c).isNotNull(), F.col("date")) for c in columns]
    blocks = (current.withColumn("_b", F.explode(_blocks("known_from", "known_until")))
              .groupBy(key, "_b.first", "_b.days").agg(
                  F.max("date").alias("date"), *[F.max(d).alias(f"_date{i}") for i, d in enumerate(own)],
                  *[F.max_by(c, d).alias(c) for c, d in zip(columns, own)]))
    number = F.explode(F.sequence(F.col("first"), F.col("first") + F.col("days") - 1))
    found = (blocks.withColumn("_day", number).withColumn("as_of", F.date_from_unix_date("_day")).groupBy(key, "as_of").agg(
        F.max("date").alias("date"), *[F.max_by(c, f"_date{i}").alias(c) for i, c in enumerate(columns)]))
    return found.join(days, [key, "as_of"], "left_semi").select(key, "as_of", "date", *columns)
