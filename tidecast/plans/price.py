"""Price ingest jobs: feed rows to the raw and processed daily tables.

Raw daily table: readings of catalogued metrics, de-duplicated (latest
delivery wins), averaged per UTC day and aligned wide per asset over every
day each metric covers. Processed daily table: days without a price
dropped, each metric carried forward within its asset, and what is still
missing set to 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.catalogue import DEFAULT_METRICS, METRIC_COLUMNS, PRICE
from tidecast.functions.dates import utc_day
from tidecast.functions.numeric import nan_to_null
from tidecast.operators.feeds import (backfill_merge, daily_metric_means, feed_tasks,
                                      normalize_metric, validate_feed)
from tidecast.operators.history import daily_versions, latest_as_known
from tidecast.operators.timeseries import (align_metrics, column_name, direction_label,
                                           drop_missing, exponential_average, fill_constant,
                                           forward_fill, latest_rows, missing_dates,
                                           moving_average, price_change)
from tidecast.plans.context import Context, context

FEED_SPAN = ("2019-01-01", "2021-12-31")


# ---------------------------------------------------------------- stages

def build_raw_daily(ctx: Context) -> DataFrame:
    t = ctx.tables
    daily = daily_metric_means(t.feed_readings, ctx.metrics())
    return align_metrics(daily, ctx.metrics(), ["asset_id"], tasks=feed_tasks(t.feed_readings))


def raw_daily_table(ctx: Context, refresh: bool = False) -> DataFrame:
    return ctx.cached("raw_daily", lambda: build_raw_daily(ctx), refresh)


def build_processed_daily(ctx: Context) -> DataFrame:
    raw = raw_daily_table(ctx)
    price = column_name(ctx.price_metric())
    cols = [column_name(m) for m in ctx.metrics()]
    kept = drop_missing(raw, [price]).repartition(feed_tasks(ctx.tables.feed_readings), "asset_id")
    filled = forward_fill(kept, ["asset_id"], [c for c in cols if c != price])
    return fill_constant(filled, cols, 0.0)


def processed_daily_table(ctx: Context, refresh: bool = False) -> DataFrame:
    return ctx.cached("processed_daily", lambda: build_processed_daily(ctx), refresh)


# ---------------------------------------------------------------- jobs

def price_data_retrieve(spark: SparkSession, location: str, refresh: bool = False) -> DataFrame:
    """Raw daily table: one wide row per asset and day, each metric's daily mean.

    The table is saved to the stage store and reused unless ``refresh``.
    """
    return raw_daily_table(context(spark, location), refresh)


def price_data_prepare(spark: SparkSession, location: str, refresh: bool = False) -> DataFrame:
    """Processed daily table: priced days only, metrics carried forward, then zero-filled."""
    ctx = context(spark, location)
    if refresh:
        raw_daily_table(ctx, refresh=True)
    return processed_daily_table(ctx, refresh)


def price_data_as_known(spark: SparkSession, location: str) -> DataFrame:
    """Each asset's latest processed row as it was known at the end of every past day.

    A backtest that reads the row of its own day uses no value that was
    delivered or corrected later. Days run from an asset's first to its last
    delivery; those on which no price was known yet have no row.
    """
    ctx = context(spark, location)
    readings, metrics = ctx.tables.feed_readings, ctx.metrics()
    columns = [column_name(m) for m in metrics]
    priced = daily_versions(readings, metrics).where(F.col(column_name(ctx.price_metric())).isNotNull())
    loaded = utc_day("loaded_at")
    days = (readings.where(normalize_metric("metric").isin(*metrics)).groupBy("asset_id")
            .agg(F.explode(F.sequence(F.min(loaded), F.max(loaded))).alias("as_of")))
    priced = priced.repartition(feed_tasks(readings), "asset_id")
    return fill_constant(latest_as_known(priced, days, "asset_id", columns), columns, 0.0)


def feed_validation(spark: SparkSession, location: str) -> DataFrame:
    """Every delivered feed row with its verdict: 'ok' or the reason it is rejected.

    The classified rows are written once, partitioned by reason, so the
    quarantine (every reason but 'ok') and the accepted readings are two
    partition-pruned reads of the same table.
    """
    ctx = context(spark, location)
    classified = validate_feed(ctx.tables.feed_readings, ctx.metrics())
    stored = ctx.write("feed_validation", classified, partition_by=["reason"])
    return stored.select("asset_id", "metric", "ts", "value", "feed_file", "loaded_at",
                         "reason", "lag_days")


def quarantined_readings(spark: SparkSession, location: str) -> DataFrame:
    """Rejected feed rows with their reason, from the last validation run."""
    ctx = context(spark, location)
    return spark.read.parquet(ctx.path("feed_validation")).where(F.col("reason") != "ok")


def accepted_readings(spark: SparkSession, location: str) -> DataFrame:
    """Accepted feed rows from the last validation run."""
    ctx = context(spark, location)
    return spark.read.parquet(ctx.path("feed_validation")).where(F.col("reason") == "ok")


def feed_backfill_merge(spark: SparkSession, location: str) -> DataFrame:
    """Back-fill patch rows merged into the yearly feed rows on all columns, with the date."""
    readings = context(spark, location).tables.feed_readings
    cut = readings.select("asset_id", "metric", "ts", nan_to_null("value").alias("value"),
                          F.col("feed_file").startswith("patch/").alias("_patch"))
    base = cut.where(~F.col("_patch")).drop("_patch")
    patch = cut.where(F.col("_patch")).drop("_patch")
    merged = backfill_merge(base, patch)
    return merged.withColumn("date", utc_day("ts"))


def missing_price_days(spark: SparkSession, location: str,
                       start: str = FEED_SPAN[0], end: str = FEED_SPAN[1]) -> DataFrame:
    """Days in ``[start, end]`` on which an asset has no usable price reading."""
    ctx = context(spark, location)
    t = ctx.tables
    priced = (t.feed_readings
              .where((normalize_metric("metric") == F.lit(ctx.price_metric()))
                     & nan_to_null("value").isNotNull())
              .select("asset_id", utc_day("ts").alias("date")))
    return missing_dates(priced, t.assets, ["asset_id"], start, end)


def daily_metric_profile(spark: SparkSession, location: str) -> DataFrame:
    """Row count and each column's type and non-null count of the raw daily table."""
    raw = raw_daily_table(context(spark, location))
    counts = raw.agg(F.count(F.lit(1)).alias("_n"),
                     *[F.count(F.col(c)).alias(c) for c in raw.columns])
    types = {f.name: f.dataType.simpleString() for f in raw.schema.fields}
    stacked = counts.select(
        F.col("_n").alias("n_rows"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                     F.lit(types[c]).alias("data_type"),
                                     F.col(c).alias("non_null")) for c in raw.columns])).alias("_c"))
    return stacked.select("_c.column_name", "_c.data_type", "_c.non_null", "n_rows")


def latest_price_days(spark: SparkSession, location: str, n: int = 5) -> DataFrame:
    """Each asset's last ``n`` processed days with their price; rank 1 is the latest."""
    processed = processed_daily_table(context(spark, location))
    return latest_rows(processed.select("asset_id", "date", PRICE), ["asset_id"], n) \
        .withColumn("rank", F.col("rank").cast("int"))


def direction_labels(spark: SparkSession, location: str) -> DataFrame:
    """Per asset and processed day: 1 when the next row's price is strictly higher."""
    processed = processed_daily_table(context(spark, location))
    return direction_label(processed.select("asset_id", "date", PRICE), ["asset_id"], PRICE)


def direction_balance(spark: SparkSession, location: str) -> DataFrame:
    """Class balance of the direction task per asset: labelled days, up days, down days, up share.

    One grouped count over the direction labels, combined map side; it
    shows how far a direction classifier's accuracy must rise above the
    share of the larger class to mean anything.
    """
    labels = direction_labels(spark, location)
    return labels.groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.count_if(F.col("signal") == 1).alias("n_up"),
        F.count_if(F.col("signal") == 0).alias("n_down")) \
        .withColumn("up_share", F.col("n_up") / F.col("n_days"))


def price_moving_average(spark: SparkSession, location: str,
                         sizes: tuple[int, ...] = (10, 50, 200)) -> DataFrame:
    """Trailing simple moving averages of the processed price over 10, 50 and 200 rows."""
    processed = processed_daily_table(context(spark, location))
    return moving_average(processed.select("asset_id", "date", PRICE), ["asset_id"], PRICE, sizes) \
        .drop(PRICE)


def price_exponential_average(spark: SparkSession, location: str,
                              spans: tuple[int, ...] = (10, 50, 200)) -> DataFrame:
    """Adjusted exponentially weighted averages of the processed price."""
    processed = processed_daily_table(context(spark, location))
    return exponential_average(processed, ["asset_id"], PRICE, spans)


def price_change_table(spark: SparkSession, location: str) -> DataFrame:
    """Previous processed price and the relative change from it; first rows dropped."""
    processed = processed_daily_table(context(spark, location))
    return price_change(processed.select("asset_id", "date", PRICE), ["asset_id"], PRICE)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables registered as views under their own
# names, stating what the jobs above return.

_PIVOT = ",\n  ".join(
    f"max(CASE WHEN d.metric = '{m}' THEN d.v END) AS {c}"
    for m, c in zip(DEFAULT_METRICS, METRIC_COLUMNS))

RAW_DAILY_SQL = f"""
WITH r AS (
  SELECT asset_id, lower(trim(metric)) AS metric, ts, loaded_at,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM feed_readings
  WHERE lower(trim(metric)) IN (SELECT metric FROM metric_defs)
), w AS (
  SELECT *, row_number() OVER (PARTITION BY asset_id, metric, ts
                               ORDER BY loaded_at DESC, value DESC NULLS LAST) AS rn
  FROM r
), d AS (
  SELECT asset_id, metric, CAST(timezone('UTC', ts) AS DATE) AS date, avg(value) AS v
  FROM w WHERE rn = 1
  GROUP BY asset_id, metric, CAST(timezone('UTC', ts) AS DATE)
), rg AS (
  SELECT asset_id, metric, min(date) AS lo, max(date) AS hi FROM d GROUP BY asset_id, metric
), cal AS (
  SELECT DISTINCT asset_id, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP),
                                                 INTERVAL 1 DAY)) AS DATE) AS date
  FROM rg
)
SELECT cal.asset_id, cal.date,
  {_PIVOT}
FROM cal LEFT JOIN d ON cal.asset_id = d.asset_id AND cal.date = d.date
GROUP BY cal.asset_id, cal.date
"""

_FILL = ",\n  ".join(
    f"coalesce(last_value({c} IGNORE NULLS) OVER w, 0) AS {c}" if c != PRICE else c
    for c in METRIC_COLUMNS)

PROCESSED_DAILY_SQL = f"""
WITH raw AS ({RAW_DAILY_SQL})
SELECT asset_id, date,
  {_FILL}
FROM raw
WHERE market_price IS NOT NULL
WINDOW w AS (PARTITION BY asset_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

_LATEST_KNOWN = ",\n  ".join(f"coalesce(arg_max({c}, date) FILTER ({c} IS NOT NULL), 0) AS {c}" for c in METRIC_COLUMNS)

PRICE_AS_KNOWN_SQL = f"""
WITH r AS (
  SELECT asset_id, lower(trim(metric)) AS metric, ts, loaded_at, CAST(timezone('UTC', ts) AS DATE) AS date,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM feed_readings
  WHERE lower(trim(metric)) IN (SELECT metric FROM metric_defs)
), days AS (
  SELECT asset_id, CAST(unnest(generate_series(date_trunc('day', timezone('UTC', min(loaded_at))),
                                               timezone('UTC', max(loaded_at)), INTERVAL 1 DAY)) AS DATE) AS as_of
  FROM r GROUP BY asset_id
), w AS (
  SELECT r.*, as_of, row_number() OVER (PARTITION BY r.asset_id, as_of, metric, ts
                                        ORDER BY loaded_at DESC, value DESC NULLS LAST) AS rn
  FROM days JOIN r ON r.asset_id = days.asset_id AND CAST(timezone('UTC', loaded_at) AS DATE) <= as_of
), d AS (
  SELECT asset_id, as_of, metric, date, avg(value) AS v FROM w WHERE rn = 1 GROUP BY asset_id, as_of, metric, date
), wide AS (
  SELECT asset_id, as_of, date, {_PIVOT}
  FROM d GROUP BY asset_id, as_of, date
)
SELECT asset_id, as_of, max(date) AS date,
  {_LATEST_KNOWN}
FROM wide WHERE market_price IS NOT NULL
GROUP BY asset_id, as_of
"""

FEED_VALIDATION_SQL = """
WITH r AS (
  SELECT f.*, lower(trim(f.metric)) AS m,
         CASE WHEN isnan(f.value) THEN NULL ELSE f.value END AS v,
         lower(trim(f.metric)) IN (SELECT metric FROM metric_defs) AS known
  FROM feed_readings f
), k AS (
  SELECT *,
    rank() OVER (PARTITION BY asset_id, m, ts ORDER BY loaded_at DESC, v DESC NULLS LAST) AS rk,
    row_number() OVER (PARTITION BY asset_id, m, ts, loaded_at, v ORDER BY feed_file, metric) AS cp
  FROM r
)
SELECT asset_id, metric, ts, value, feed_file, loaded_at,
  CASE WHEN NOT known THEN 'unknown_metric'
       WHEN cp > 1 THEN 'duplicate'
       WHEN rk > 1 THEN 'superseded'
       WHEN v IS NULL THEN 'missing_value'
       ELSE 'ok' END AS reason,
  CAST(floor((epoch_us(loaded_at) - epoch_us(ts)) / 86400000000.0) AS INTEGER) AS lag_days
FROM k
"""

FEED_BACKFILL_MERGE_SQL = """
WITH c AS (
  SELECT asset_id, metric, ts, CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
         starts_with(feed_file, 'patch/') AS patch
  FROM feed_readings
), b AS (SELECT asset_id, metric, ts, value FROM c WHERE NOT patch),
   p AS (SELECT asset_id, metric, ts, value FROM c WHERE patch)
SELECT coalesce(b.asset_id, p.asset_id) AS asset_id, coalesce(b.metric, p.metric) AS metric,
       coalesce(b.ts, p.ts) AS ts, coalesce(b.value, p.value) AS value,
       CAST(timezone('UTC', coalesce(b.ts, p.ts)) AS DATE) AS date
FROM b FULL OUTER JOIN p
  ON b.asset_id IS NOT DISTINCT FROM p.asset_id AND b.metric IS NOT DISTINCT FROM p.metric
 AND b.ts IS NOT DISTINCT FROM p.ts AND b.value IS NOT DISTINCT FROM p.value
"""

MISSING_PRICE_DAYS_SQL = """
WITH cal AS (
  SELECT a.asset_id, CAST(g.d AS DATE) AS date
  FROM assets a,
       (SELECT unnest(generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2021-12-31', INTERVAL 1 DAY)) AS d) g
), p AS (
  SELECT DISTINCT asset_id, CAST(timezone('UTC', ts) AS DATE) AS date
  FROM feed_readings
  WHERE lower(trim(metric)) = 'market-price' AND value IS NOT NULL AND NOT isnan(value)
)
SELECT cal.asset_id, cal.date FROM cal
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.asset_id = cal.asset_id AND p.date = cal.date)
"""

_PROFILE_ROWS = "\nUNION ALL ".join(
    [f"SELECT 'asset_id' AS column_name, 'bigint' AS data_type, count(asset_id) AS non_null, count(*) AS n_rows FROM raw",
     "SELECT 'date', 'date', count(date), count(*) FROM raw"]
    + [f"SELECT '{c}', 'double', count({c}), count(*) FROM raw" for c in METRIC_COLUMNS])

DAILY_METRIC_PROFILE_SQL = f"""
WITH raw AS ({RAW_DAILY_SQL})
{_PROFILE_ROWS}
"""

LATEST_PRICE_DAYS_SQL = f"""
WITH p AS ({PROCESSED_DAILY_SQL}),
r AS (SELECT asset_id, date, market_price,
             CAST(row_number() OVER (PARTITION BY asset_id ORDER BY date DESC) AS INTEGER) AS rank
      FROM p)
SELECT * FROM r WHERE rank <= 5
"""

DIRECTION_LABELS_SQL = f"""
WITH p AS ({PROCESSED_DAILY_SQL}),
n AS (SELECT asset_id, date, market_price,
             lead(market_price) OVER (PARTITION BY asset_id ORDER BY date) AS nxt FROM p)
SELECT asset_id, date, market_price, CAST(nxt > market_price AS INTEGER) AS signal
FROM n WHERE nxt IS NOT NULL
"""

DIRECTION_BALANCE_SQL = f"""
WITH d AS ({DIRECTION_LABELS_SQL})
SELECT asset_id, count(*) AS n_days, count(*) FILTER (WHERE signal = 1) AS n_up,
       count(*) FILTER (WHERE signal = 0) AS n_down,
       count(*) FILTER (WHERE signal = 1) / count(*) AS up_share
FROM d GROUP BY asset_id
"""

MOVING_AVERAGE_SQL = f"""
WITH p AS ({PROCESSED_DAILY_SQL})
SELECT asset_id, date,
  avg(market_price) OVER (PARTITION BY asset_id ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS ma10,
  avg(market_price) OVER (PARTITION BY asset_id ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS ma50,
  avg(market_price) OVER (PARTITION BY asset_id ORDER BY date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) AS ma200
FROM p
"""

PRICE_CHANGE_SQL = f"""
WITH p AS ({PROCESSED_DAILY_SQL}),
l AS (SELECT asset_id, date, market_price,
             lag(market_price) OVER (PARTITION BY asset_id ORDER BY date) AS prev_price FROM p)
SELECT asset_id, date, market_price, prev_price,
       CASE WHEN prev_price = 0 THEN NULL ELSE market_price / prev_price - 1 END AS change
FROM l WHERE prev_price IS NOT NULL
"""
