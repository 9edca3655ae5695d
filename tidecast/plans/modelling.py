"""The modelling table and the supervised datasets cut from it.

Modelling table: each asset's processed daily metrics with that day's
provider sentiment share, days with both only. From it: the tail hold-out
split, look-back windows, validation marks, min-max scaling, and the
dormant indicators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecast.catalogue import FEATURE_COLUMNS, METRIC_COLUMNS, PRICE
from tidecast.operators import news as N
from tidecast.operators import timeseries as TS
from tidecast.operators.scaling import apply_minmax, fit_minmax
from tidecast.plans.context import Context, context
from tidecast.plans.news import ARTICLES_SQL as _ARTICLES_SQL
from tidecast.plans.news import DAILY_SENTIMENT_SQL as _DAILY_SQL
from tidecast.plans.news import article_table, provider_sentiment
from tidecast.plans.price import PROCESSED_DAILY_SQL as _PROCESSED_SQL
from tidecast.plans.price import processed_daily_table

LOOK_BACK = 5
HORIZON = 2
PREDICTIONS = 5
DIRECTION_PREDICTIONS = 15
SENTIMENT_CUTS = (0.55, 0.75)


def sentiment_level(polarity: str = "polarity", cut: float = SENTIMENT_CUTS[1]):
    """The price loader's effective sentiment level: 2 above the upper cut, else 1."""
    return F.when(F.col(polarity) > cut, 2).otherwise(1)


# ---------------------------------------------------------------- stages

def with_ticker(ctx: Context, df: DataFrame) -> DataFrame:
    """Attach each asset's ticker (assets is a dimension; Catalyst sizes the join)."""
    return df.join(ctx.tables.assets.select("asset_id", "ticker"), "asset_id")


def modelling_stage(ctx: Context, refresh: bool = False) -> DataFrame:
    def build() -> DataFrame:
        processed = with_ticker(ctx, processed_daily_table(ctx))
        sentiment = provider_sentiment(ctx).select("ticker", "date", "polarity")
        joined = processed.join(sentiment, ["ticker", "date"], "inner")
        return joined.select("asset_id", "date", *METRIC_COLUMNS, "polarity")
    return ctx.cached("modelling", build, refresh)


def split_modelling(ctx: Context, look_back: int = LOOK_BACK, predictions: int = PREDICTIONS) -> DataFrame:
    table = modelling_stage(ctx).withColumn("level", sentiment_level())
    return TS.tail_split(table, ["asset_id"], look_back, predictions)


def windows(ctx: Context, look_back: int = LOOK_BACK, predictions: int = PREDICTIONS,
            horizon: int = HORIZON, with_sentiment: bool = True) -> DataFrame:
    """Regression windows of both parts; features are the 14 non-price metrics (+ level)."""
    split = split_modelling(ctx, look_back, predictions)
    features = list(FEATURE_COLUMNS) + (["level"] if with_sentiment else [])
    return TS.lookback_windows(split, ["asset_id", "part"], features, PRICE, look_back, horizon)


def direction_rows(ctx: Context) -> DataFrame:
    """Modelling rows that have a direction signal (from the processed table)."""
    processed = processed_daily_table(ctx).select("asset_id", "date", PRICE)
    signal = TS.direction_label(processed, ["asset_id"], PRICE).select("asset_id", "date", "signal")
    return modelling_stage(ctx).join(signal, ["asset_id", "date"], "inner")


def direction_window_table(ctx: Context, look_back: int = LOOK_BACK,
                           predictions: int = DIRECTION_PREDICTIONS, horizon: int = HORIZON,
                           with_sentiment: bool = True) -> DataFrame:
    rows = direction_rows(ctx).withColumn("level", sentiment_level())
    split = TS.tail_split(rows, ["asset_id"], look_back, predictions)
    features = list(METRIC_COLUMNS) + (["level"] if with_sentiment else [])
    return TS.lookback_windows(split, ["asset_id", "part"], features, "signal", look_back, horizon)


# ---------------------------------------------------------------- jobs

def modelling_table(spark: SparkSession, location: str) -> DataFrame:
    """Processed metrics joined with the provider sentiment share on ticker and day; written."""
    return modelling_stage(context(spark, location))


def join_articles_metrics(spark: SparkSession, location: str) -> DataFrame:
    """Each labelled article beside its asset's processed price of that day."""
    ctx = context(spark, location)
    arts = article_table(ctx).where(F.col("sentiment").isin("Positive", "Negative")) \
        .select("ticker", "news_url", "date", N.polarity("sentiment").alias("polarity"))
    assets = ctx.tables.assets.select("asset_id", "ticker")
    prices = processed_daily_table(ctx).select("asset_id", "date", PRICE)
    return arts.join(assets, "ticker").join(prices, ["asset_id", "date"]) \
               .select("asset_id", "news_url", "date", "polarity", PRICE)


def sentiment_moving_average(spark: SparkSession, location: str, n: int = 10) -> DataFrame:
    """Trailing ten-row mean of each asset's daily sentiment share."""
    table = modelling_stage(context(spark, location)).select("asset_id", "date", "polarity")
    return TS.moving_average(table, ["asset_id"], "polarity", [n])


def sentiment_price_lead(spark: SparkSession, location: str, leads: tuple[int, ...] = (0, 1, 2, 3)) -> DataFrame:
    """Does sentiment lead price? Per asset and lead k, Pearson r of a day's sentiment share
    and the relative price change k rows later, over the modelling table.

    The change of a row is its price over the previous row's, minus one
    (null after a zero price). Lead 0 pairs a day's share with that day's
    own change. r is null below two pairs or when either side is constant.
    The windows run per asset over at most one row per day, and all leads
    are unpivoted into one narrow aggregation.
    """
    table = modelling_stage(context(spark, location)).select("asset_id", "date", "polarity", PRICE)
    w = Window.partitionBy("asset_id").orderBy("date")
    prev = F.lag(PRICE).over(w)
    changes = table.withColumn("_change", F.when(prev != 0, F.col(PRICE) / prev - 1))
    ahead = changes.select("asset_id", "polarity", *[F.lead("_change", k).over(w).alias(f"_y{k}") for k in leads])
    pairs = F.array(*[F.struct(F.lit(k).alias("lead_rows"), F.col("polarity").cast("double").alias("_x"),
                               F.col(f"_y{k}").alias("_y")) for k in leads])
    long = ahead.select("asset_id", F.inline(pairs)).where(F.col("_x").isNotNull() & F.col("_y").isNotNull())
    stats = long.groupBy("asset_id", "lead_rows").agg(
        F.count(F.lit(1)).alias("n"), F.covar_pop("_x", "_y").alias("_c"),
        F.stddev_pop("_x").alias("_sx"), F.stddev_pop("_y").alias("_sy"))
    r = F.when(F.col("n") >= 2, F.try_divide(F.col("_c"), F.col("_sx") * F.col("_sy")))
    return stats.select("asset_id", F.col("lead_rows").cast("int").alias("lead_rows"), "n", r.alias("r"))


def tail_split(spark: SparkSession, location: str, look_back: int = LOOK_BACK,
               predictions: int = PREDICTIONS) -> DataFrame:
    """Each asset's last L + P + 1 modelling rows are 'test', the rest 'train'."""
    return split_modelling(context(spark, location), look_back, predictions) \
        .select("asset_id", "date", "part")


def lookback_windows(spark: SparkSession, location: str, look_back: int = LOOK_BACK,
                     predictions: int = PREDICTIONS) -> DataFrame:
    """Look-back windows per asset and part; target is the price two rows after the window."""
    w = windows(context(spark, location), look_back, predictions)
    return w.select("asset_id", "part", F.col("sample").cast("int").alias("sample"), "start_date",
                    "target_date", "features", F.col("target").cast("double").alias("target"))


def validation_split(spark: SparkSession, location: str, fraction: float = 0.1) -> DataFrame:
    """The last tenth of each asset's training windows validates; the rest fits."""
    train = windows(context(spark, location)).where(F.col("part") == "train")
    return TS.validation_split(train, ["asset_id"], fraction) \
        .select("asset_id", F.col("sample").cast("int").alias("sample"), "role")


def minmax_scale(spark: SparkSession, location: str) -> DataFrame:
    """Features, price and level scaled per asset to their training range; statistics saved."""
    ctx = context(spark, location)
    split = split_modelling(ctx)
    cols = list(METRIC_COLUMNS) + ["level"]
    stats = ctx.write("scaler_stats", fit_minmax(split.where(F.col("part") == "train"), ["asset_id"], cols))
    scaled = apply_minmax(split, stats, ["asset_id"], cols)
    return scaled.select("asset_id", "date", "part", *cols)


def direction_windows(spark: SparkSession, location: str) -> DataFrame:
    """Direction-task windows: all fifteen metrics and level as features, the signal as target."""
    w = direction_window_table(context(spark, location))
    return w.select("asset_id", "part", F.col("sample").cast("int").alias("sample"), "start_date",
                    "target_date", "features", F.col("target").cast("int").alias("target"))


def metric_pearson(spark: SparkSession, location: str) -> DataFrame:
    """Pearson correlation of every metric pair per asset over the processed table."""
    processed = processed_daily_table(context(spark, location))
    return TS.pairwise_correlation(processed, ["asset_id"], list(METRIC_COLUMNS))


def metric_spearman(spark: SparkSession, location: str) -> DataFrame:
    """Spearman rank correlation of every metric pair per asset over the processed table.

    The processed table has no missing values, so every pair uses all of an
    asset's rows and one ranking per column serves all pairs.
    """
    processed = processed_daily_table(context(spark, location))
    ranked = TS.average_ranks(processed.select("asset_id", *METRIC_COLUMNS), ["asset_id"],
                              list(METRIC_COLUMNS))
    return TS.pairwise_correlation(ranked, ["asset_id"], list(METRIC_COLUMNS))


# ---------------------------------------------------------------- reference SQL


_COLS = ", ".join(METRIC_COLUMNS)

MODELLING_TABLE_SQL = f"""
WITH p AS ({_PROCESSED_SQL}), s AS ({_DAILY_SQL})
SELECT p.asset_id, p.date, {", ".join("p." + c for c in METRIC_COLUMNS)}, s.polarity
FROM p JOIN assets a ON a.asset_id = p.asset_id JOIN s ON s.ticker = a.ticker AND s.date = p.date
"""

JOIN_ARTICLES_METRICS_SQL = f"""
WITH a AS ({_ARTICLES_SQL}), p AS ({_PROCESSED_SQL})
SELECT s.asset_id, a.news_url, a.date, CAST(CASE a.sentiment WHEN 'Positive' THEN 1 ELSE 0 END AS INTEGER) AS polarity,
       p.market_price
FROM a JOIN assets s ON s.ticker = a.ticker JOIN p ON p.asset_id = s.asset_id AND p.date = a.date
WHERE a.sentiment IN ('Positive', 'Negative')
"""

SENTIMENT_MOVING_AVERAGE_SQL = f"""
WITH m AS ({MODELLING_TABLE_SQL})
SELECT asset_id, date, polarity,
       avg(polarity) OVER (PARTITION BY asset_id ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS ma10
FROM m
"""

SENTIMENT_PRICE_LEAD_SQL = f"""
WITH m AS ({MODELLING_TABLE_SQL}),
c AS (SELECT asset_id, date, polarity,
             CASE WHEN lag({PRICE}) OVER w <> 0 THEN {PRICE} / lag({PRICE}) OVER w - 1 END AS chg
      FROM m WINDOW w AS (PARTITION BY asset_id ORDER BY date)),
l AS (SELECT asset_id, CAST(polarity AS DOUBLE) AS x, chg AS y0, lead(chg, 1) OVER w AS y1,
             lead(chg, 2) OVER w AS y2, lead(chg, 3) OVER w AS y3
      FROM c WINDOW w AS (PARTITION BY asset_id ORDER BY date)),
u AS (SELECT asset_id, 0 AS lead_rows, x, y0 AS y FROM l UNION ALL
      SELECT asset_id, 1, x, y1 FROM l UNION ALL
      SELECT asset_id, 2, x, y2 FROM l UNION ALL
      SELECT asset_id, 3, x, y3 FROM l),
s AS (SELECT asset_id, lead_rows, count(*) AS n, covar_pop(x, y) AS cv, stddev_pop(x) AS sx, stddev_pop(y) AS sy
      FROM u WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY asset_id, lead_rows)
SELECT asset_id, CAST(lead_rows AS INTEGER) AS lead_rows, n,
       CASE WHEN n >= 2 AND sx * sy <> 0 THEN cv / (sx * sy) END AS r
FROM s
"""

_SPLIT_SQL = f"""
SELECT *, CASE WHEN polarity > 0.75 THEN 2 ELSE 1 END AS level,
       CASE WHEN row_number() OVER (PARTITION BY asset_id ORDER BY date DESC) <= 11 THEN 'test' ELSE 'train' END AS part
FROM ({MODELLING_TABLE_SQL})
"""

TAIL_SPLIT_SQL = f"SELECT asset_id, date, part FROM ({_SPLIT_SQL})"

_FEATURE_LIST = "[" + ", ".join(f"CAST({c} AS DOUBLE)" for c in FEATURE_COLUMNS) + ", CAST(level AS DOUBLE)]"

LOOKBACK_WINDOWS_SQL = f"""
WITH s AS ({_SPLIT_SQL}),
n AS (SELECT asset_id, part, date, {_FEATURE_LIST} AS f, market_price,
             row_number() OVER (PARTITION BY asset_id, part ORDER BY date) AS rn,
             count(*) OVER (PARTITION BY asset_id, part) AS cnt FROM s),
w AS (SELECT asset_id, part, CAST(rn AS INTEGER) AS sample, date AS start_date,
             lead(date, 6) OVER (PARTITION BY asset_id, part ORDER BY date) AS target_date,
             list(f) OVER (PARTITION BY asset_id, part ORDER BY date ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS features,
             lead(market_price, 6) OVER (PARTITION BY asset_id, part ORDER BY date) AS target, rn, cnt FROM n)
SELECT asset_id, part, sample, start_date, target_date, features, target FROM w WHERE rn <= cnt - 6
"""

VALIDATION_SPLIT_SQL = f"""
WITH w AS (SELECT * FROM ({LOOKBACK_WINDOWS_SQL}) WHERE part = 'train'),
c AS (SELECT *, count(*) OVER (PARTITION BY asset_id) AS n FROM w)
SELECT asset_id, sample, CASE WHEN sample > floor(n * (1 - 0.1)) THEN 'validation' ELSE 'fit' END AS role FROM c
"""

_SCALE_COLS = list(METRIC_COLUMNS) + ["level"]

MINMAX_SCALE_SQL = f"""
WITH s AS ({_SPLIT_SQL}),
st AS (SELECT asset_id, {", ".join(f"min({c}) AS {c}_lo, max({c}) AS {c}_hi" for c in _SCALE_COLS)}
       FROM s WHERE part = 'train' GROUP BY asset_id)
SELECT s.asset_id, s.date, s.part,
  {", ".join(f"(s.{c} - st.{c}_lo) / CASE WHEN st.{c}_hi = st.{c}_lo THEN 1 ELSE st.{c}_hi - st.{c}_lo END AS {c}" for c in _SCALE_COLS)}
FROM s LEFT JOIN st USING (asset_id)
"""

_DIR_FEATURES = "[" + ", ".join(f"CAST({c} AS DOUBLE)" for c in METRIC_COLUMNS) + ", CAST(level AS DOUBLE)]"

DIRECTION_WINDOWS_SQL = f"""
WITH p AS ({_PROCESSED_SQL}),
sig AS (SELECT asset_id, date, CAST(lead(market_price) OVER (PARTITION BY asset_id ORDER BY date) > market_price AS INTEGER) AS signal,
               lead(market_price) OVER (PARTITION BY asset_id ORDER BY date) AS nxt FROM p),
m AS (SELECT m.*, sig.signal FROM ({MODELLING_TABLE_SQL}) m JOIN sig USING (asset_id, date) WHERE sig.nxt IS NOT NULL),
s AS (SELECT *, CASE WHEN polarity > 0.75 THEN 2 ELSE 1 END AS level,
             CASE WHEN row_number() OVER (PARTITION BY asset_id ORDER BY date DESC) <= 21 THEN 'test' ELSE 'train' END AS part
      FROM m),
n AS (SELECT asset_id, part, date, {_DIR_FEATURES} AS f, signal,
             row_number() OVER (PARTITION BY asset_id, part ORDER BY date) AS rn,
             count(*) OVER (PARTITION BY asset_id, part) AS cnt FROM s),
w AS (SELECT asset_id, part, CAST(rn AS INTEGER) AS sample, date AS start_date,
             lead(date, 6) OVER (PARTITION BY asset_id, part ORDER BY date) AS target_date,
             list(f) OVER (PARTITION BY asset_id, part ORDER BY date ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS features,
             lead(signal, 6) OVER (PARTITION BY asset_id, part ORDER BY date) AS target, rn, cnt FROM n)
SELECT asset_id, part, sample, start_date, target_date, features, CAST(target AS INTEGER) AS target FROM w WHERE rn <= cnt - 6
"""

_PAIRS = [(a, b) for i, a in enumerate(METRIC_COLUMNS) for b in METRIC_COLUMNS[i + 1:]]


def _correlation_sql(source: str) -> str:
    parts = [f"""SELECT asset_id, '{a}' AS metric_a, '{b}' AS metric_b, count(*) AS n,
       CASE WHEN count(*) < 2 OR var_pop({a}) = 0 OR var_pop({b}) = 0 THEN NULL ELSE corr({a}, {b}) END AS r
FROM src GROUP BY asset_id""" for a, b in _PAIRS]
    return f"WITH src AS ({source})\n" + "\nUNION ALL\n".join(parts)


METRIC_PEARSON_SQL = _correlation_sql(_PROCESSED_SQL)

_RANKED = f"""
SELECT asset_id, {", ".join(f"rank() OVER (PARTITION BY asset_id ORDER BY {c}) + (count(*) OVER (PARTITION BY asset_id, {c}) - 1) / 2.0 AS {c}" for c in METRIC_COLUMNS)}
FROM ({_PROCESSED_SQL})
"""

METRIC_SPEARMAN_SQL = _correlation_sql(_RANKED)

EXPONENTIAL_AVERAGE_SQL = f"""
WITH p AS (SELECT asset_id, date, market_price AS x,
                  row_number() OVER (PARTITION BY asset_id ORDER BY date) AS rn FROM ({_PROCESSED_SQL})),
pr AS (SELECT t.asset_id, t.date, t.rn - j.rn AS k, j.x FROM p t JOIN p j ON j.asset_id = t.asset_id AND j.rn <= t.rn)
SELECT asset_id, date,
  sum(pow(1 - 2 / 11.0, k) * x) / sum(pow(1 - 2 / 11.0, k)) AS ema10,
  sum(pow(1 - 2 / 51.0, k) * x) / sum(pow(1 - 2 / 51.0, k)) AS ema50,
  sum(pow(1 - 2 / 201.0, k) * x) / sum(pow(1 - 2 / 201.0, k)) AS ema200
FROM pr GROUP BY asset_id, date
"""
