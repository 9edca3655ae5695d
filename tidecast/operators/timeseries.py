"""Per-series time-series operators on daily tables.

A step is a *row*, not a calendar day: fills, labels, windows and splits all
order each series by date and move by rows. Every operator takes ``keys``
(for example ``["asset_id"]``) and partitions its windows by them, so work
spreads across series. Daily tables hold at most one row per series and day,
so one series' partition is bounded by its calendar length however many raw
readings fed it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def column_name(metric: str) -> str:
    """Catalogue metric name to a column name: hyphens become underscores."""
    return metric.replace("-", "_")


def series_window(keys: Sequence[str], order: str = "date") -> Window:
    return Window.partitionBy(*keys).orderBy(order)


def metric_cells(df: DataFrame, keys: Sequence[str], metrics: Sequence[str], value: str) -> DataFrame:
    """One row per ``keys`` with a cell per metric: a struct of its ``value``, or null where the metric has no row."""
    has = [F.max(F.when(F.col("metric") == m, True)).alias(f"_has{i}") for i, m in enumerate(metrics)]
    held = [F.max(F.when(F.col("metric") == m, F.col(value))).alias(f"_held{i}") for i, m in enumerate(metrics)]
    return df.groupBy(*keys).agg(*has, *held).select(*keys, *[
        F.when(F.col(f"_has{i}"), F.struct(F.col(f"_held{i}").alias("value"))).alias(m) for i, m in enumerate(metrics)])


def align_metrics(daily: DataFrame, metrics: Sequence[str], keys: Sequence[str] = ("asset_id",),
                  value: str = "value_mean", tasks: int | None = None) -> DataFrame:
    """One wide row per series and day, one column per metric.

    Every day from a metric's first to its last day is covered for that
    series; the rows are the union of those ranges over the series' metrics.
    The metrics of a day are laid side by side first, so that a series is
    sorted as one row per day. A row then also stands for the days up to the
    next row if one of the metrics seen so far goes on after it. ``tasks`` is the
    number of tasks that share the series.
    """
    keys = list(keys)
    wide = metric_cells(daily, [*keys, "date"], metrics, value)
    if tasks:
        wide = wide.repartition(tasks, *keys)
    series = Window.partitionBy(*keys)
    seen = [F.when(F.col(f"`{m}`").isNotNull(), F.col("date")) for m in metrics]
    last = [F.when(day.isNotNull(), F.max(day).over(series)) for day in seen]
    following = F.lead("date").over(series.orderBy("date"))
    open_until = F.max("_last").over(series.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    days = F.when((F.col("_open_until") > F.col("date")) & (F.col("_next") > F.col("date")),
                  F.sequence(F.col("date"), F.date_sub("_next", 1), F.expr("INTERVAL 1 DAY"))).otherwise(F.array("date"))
    covered = (wide.withColumn("_last", F.array_max(F.array(*last)))
                   .withColumns({"_next": following, "_open_until": open_until})
                   .withColumn("_own", F.col("date")).withColumn("date", F.explode(days)))
    return covered.select(*keys, "date", *[
        F.when(F.col("date") == F.col("_own"), F.col(f"`{m}`")["value"]).alias(column_name(m)) for m in metrics])


def drop_missing(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Rows with every column of ``subset`` present."""
    return df.na.drop(subset=list(subset))


def forward_fill(df: DataFrame, keys: Sequence[str], cols: Sequence[str], order: str = "date") -> DataFrame:
    """Carry each column's last non-null value forward within a series, without limit."""
    w = series_window(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.select(*[F.last(c, ignorenulls=True).over(w).alias(c) if c in cols else F.col(c)
                       for c in df.columns])


def fill_constant(df: DataFrame, cols: Sequence[str], value: float = 0.0) -> DataFrame:
    """Replace the nulls left in ``cols`` by a constant."""
    return df.na.fill(value, subset=list(cols))


def direction_label(df: DataFrame, keys: Sequence[str], price: str = "market_price",
                    order: str = "date", out: str = "signal") -> DataFrame:
    """1 when the next row's price is strictly higher, else 0; last row dropped."""
    nxt = F.lead(price).over(series_window(keys, order))
    return (df.withColumn("_next", nxt)
              .where(F.col("_next").isNotNull())
              .withColumn(out, (F.col("_next") > F.col(price)).cast("int"))
              .drop("_next"))


def moving_average(df: DataFrame, keys: Sequence[str], col: str, sizes: Sequence[int],
                   order: str = "date", prefix: str = "ma") -> DataFrame:
    """Trailing means over ``n`` rows for each n, partial windows allowed."""
    base = series_window(keys, order)
    return df.select("*", *[F.avg(col).over(base.rowsBetween(1 - n, 0)).alias(f"{prefix}{n}")
                            for n in sizes])


def price_change(df: DataFrame, keys: Sequence[str], price: str = "market_price",
                 order: str = "date") -> DataFrame:
    """Previous price and relative change; each series' first row dropped."""
    prev = F.lag(price).over(series_window(keys, order))
    return (df.withColumn("prev_price", prev)
              .where(F.col("prev_price").isNotNull())
              .withColumn("change", F.try_divide(F.col(price), F.col("prev_price")) - F.lit(1.0)))


DECAY_BLOCK = 500  # rows
DECAY_END = 1e-12  # weights below this are left out


def exponential_average(df: DataFrame, keys: Sequence[str], col: str, spans: Sequence[int],
                        order: str = "date", prefix: str = "ema") -> DataFrame:
    """Adjusted exponentially weighted means: sum r^k x[t-k] / sum r^k, r = 1 - 2/(span+1), for non-null ``col``.

    Each series is cut into blocks of rows. Within a block one running sum of
    values over falling weights gives the weighted sum; the totals of earlier
    blocks are added with their decay until it no longer counts.
    """
    keys = list(keys)
    number = F.row_number().over(series_window(keys, order)) - 1
    rows = df.select(*keys, order, F.col(col).cast("double").alias("_x"), number.alias("_n")) \
             .withColumn("_block", F.floor(F.col("_n") / DECAY_BLOCK)).withColumn("_at", F.col("_n") % DECAY_BLOCK)
    block = Window.partitionBy(*keys, "_block").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    blocks = Window.partitionBy(*keys).orderBy("_block")
    sums, means = {}, {}
    for span in spans:
        r = 1.0 - 2.0 / (span + 1)
        if span < 3:
            raise ValueError("spans start at 3: weights of shorter ones leave the range of a double")
        fall = lambda n: F.pow(F.lit(r), n)
        sums[f"_s{span}"] = F.sum(F.col("_x") * fall(-F.col("_at"))).over(block) * fall(F.col("_at"))
        reach = math.ceil(math.log(DECAY_END) / (DECAY_BLOCK * math.log(r)))
        total = F.when(F.col("_at") == DECAY_BLOCK - 1, F.col(f"_s{span}"))
        value = F.col(f"_s{span}")
        for back in range(1, reach + 1):
            earlier = F.coalesce(F.sum(total).over(blocks.rangeBetween(-back, -back)), F.lit(0.0))
            value += earlier * fall(F.col("_at") + 1 + DECAY_BLOCK * (back - 1))
        means[f"{prefix}{span}"] = value * (1 - r) / (1 - fall(F.col("_n") + 1))
    return rows.withColumns(sums).select(*keys, order, *[c.alias(n) for n, c in means.items()])


def latest_rows(df: DataFrame, keys: Sequence[str], n: int = 5, order: str = "date",
                rank_col: str = "rank") -> DataFrame:
    """The ``n`` latest rows of each series, ranked 1 for the latest."""
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def missing_dates(present: DataFrame, series: DataFrame, keys: Sequence[str],
                  start: str, end: str, date_col: str = "date") -> DataFrame:
    """Calendar days in ``[start, end]`` on which a series has no row."""
    keys = list(keys)
    calendar = series.select(*keys).distinct().select(
        *keys, F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)),
                                    F.expr("INTERVAL 1 DAY"))).alias(date_col))
    return calendar.join(present.select(*keys, date_col).distinct(), keys + [date_col], "left_anti")


def tail_split(df: DataFrame, keys: Sequence[str], look_back: int = 5, predictions: int = 5,
               test_size: int | None = None, order: str = "date", out: str = "part") -> DataFrame:
    """Mark each series' last ``L + P + 1`` rows (or ``test_size``) 'test', the rest 'train'.

    Windowing a part of ``L + P + 1`` rows yields exactly ``P`` test windows.
    """
    size = test_size if test_size is not None else look_back + predictions + 1
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return df.withColumn(out, F.when(F.row_number().over(w) <= size, "test").otherwise("train"))


def lookback_windows(df: DataFrame, keys: Sequence[str], features: Sequence[str], target: str,
                     look_back: int = 5, horizon: int = 2, order: str = "date",
                     carry: Sequence[str] = ()) -> DataFrame:
    """Sample i holds rows i..i+L-1 as features and row i+L-1+horizon's target.

    Rows are numbered from 1 per ``keys`` partition (include the split column
    in ``keys`` to window each part on its own). Only full windows with a
    target are kept, so a partition of n rows gives max(n - L - horizon + 1, 0)
    samples. Output: keys, sample, start_date, target_date, features
    (array of per-row arrays), target, and each ``carry`` column taken from
    the target row.
    """
    keys = list(keys)
    w = series_window(keys, order)
    ahead = look_back - 1 + horizon
    rows = F.array(*[F.col(c).cast("double") for c in features])
    framed = df.select(
        *keys,
        F.row_number().over(w).alias("sample"),
        F.col(order).alias("start_date"),
        F.lead(order, ahead).over(w).alias("target_date"),
        F.collect_list(rows).over(w.rowsBetween(0, look_back - 1)).alias("features"),
        F.lead(target, ahead).over(w).alias("target"),
        *[F.lead(c, ahead).over(w).alias(c) for c in carry],
    )
    return framed.where(F.col("target_date").isNotNull() & (F.size("features") == look_back))


def validation_split(df: DataFrame, keys: Sequence[str], fraction: float = 0.1,
                     sample: str = "sample", out: str = "role") -> DataFrame:
    """Samples numbered above floor(n * (1 - fraction)) validate; the others fit."""
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    cut = F.floor(n * F.lit(1.0 - fraction))
    return df.withColumn(out, F.when(F.col(sample) > cut, "validation").otherwise("fit"))


def average_ranks(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Replace each column by its rank within ``keys`` (from 1), ties taking the mean rank.

    The mean rank of a tie group is (rank() + count of values at or below) / 2:
    rank() is 1 + the values below, and the default RANGE frame of an
    ordered window counts the values at or below. Both use one window spec
    per column, partitioned by ``keys`` only, so no column adds a shuffle.
    """
    out = df
    for c in cols:
        w = Window.partitionBy(*keys).orderBy(c)
        out = out.withColumn(c, (F.rank().over(w) + F.count(F.lit(1)).over(w)).cast("double") / 2.0)
    return out


def pairwise_correlation(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Pearson r and n for every ordered pair (a before b) of ``cols``, per ``keys``.

    Each row is unpivoted into one (pair, x, y) row per pair, then one narrow
    grouped aggregation (count, population covariance and spreads, combined
    map side) gives every pair's r. A wide aggregation of hundreds of
    buffers would fall out of generated code; this stays inside it. r is
    null below two rows or for a constant column.
    """
    keys = list(keys)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    # One array of the row's values and a constant list of pair positions:
    # the generated code stays small (an array of one struct per pair built
    # from the columns would outgrow the method limit and turn code
    # generation off for the whole stage).
    values = F.array(*[F.col(c).cast("double") for c in cols])
    first = F.array(*[F.lit(cols.index(a) + 1) for a, _ in pairs])
    second = F.array(*[F.lit(cols.index(b) + 1) for _, b in pairs])
    long = (df.select(*keys, values.alias("_v"), F.posexplode(first).alias("_pair", "_a"))
              .select(*keys, "_pair", F.element_at("_v", F.col("_a")).alias("_x"),
                      F.element_at("_v", F.element_at(second, F.col("_pair") + 1)).alias("_y"))
              .where(F.col("_x").isNotNull() & F.col("_y").isNotNull()))
    stats = long.groupBy(*keys, "_pair").agg(
        F.count(F.lit(1)).alias("n"), F.covar_pop("_x", "_y").alias("_c"),
        F.stddev_pop("_x").alias("_sx"), F.stddev_pop("_y").alias("_sy"))
    # ANSI-safe: a constant column (zero spread) or fewer than two rows give null
    r = F.when(F.col("n") >= 2, F.try_divide(F.col("_c"), F.col("_sx") * F.col("_sy")))
    names_a = F.array(*[F.lit(a) for a, _ in pairs])
    names_b = F.array(*[F.lit(b) for _, b in pairs])
    return stats.select(*keys, F.element_at(names_a, F.col("_pair") + 1).alias("metric_a"),
                        F.element_at(names_b, F.col("_pair") + 1).alias("metric_b"), "n", r.alias("r"))


def reshape_windows(col: str, layout: str = "LF"):
    """A window (array of L rows of F values) in the layout a model reads; values keep their order.

    ``LF``: as stored; ``LF1``: each value in its own array; ``1LF``: one
    extra outer level; ``L11F``: each row wrapped twice; ``flat``: one
    time-major array (rows one after another).
    """
    c = F.col(col)
    if layout == "LF":
        return c
    if layout == "LF1":
        return F.transform(c, lambda row: F.transform(row, lambda v: F.array(v)))
    if layout == "1LF":
        return F.array(c)
    if layout == "L11F":
        return F.transform(c, lambda row: F.array(F.array(row)))
    if layout == "flat":
        return F.flatten(c)
    raise ValueError(f"unknown window layout {layout!r}")


def sort_by_date(df: DataFrame, tiebreak: Sequence[str] = (), date: str = "date") -> DataFrame:
    """Rows in ascending date order, ties broken by ``tiebreak`` columns."""
    return df.orderBy(date, *tiebreak)


def first_rows(df: DataFrame, keys: Sequence[str], n: int = 5, order: str = "date",
               rank_col: str = "rank") -> DataFrame:
    """The ``n`` earliest rows of each series, ranked 1 for the earliest."""
    w = Window.partitionBy(*keys).orderBy(F.col(order))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def union_batches(batches: Sequence[DataFrame]) -> DataFrame:
    """Append batches by column name, keeping repeated rows."""
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out
