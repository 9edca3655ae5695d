"""tidecast: news-sentiment time-series forecasting on Spark.

The package turns raw metric feeds, paged news API dumps, downloaded article
pages and model-search logs into daily modelling tables, trains and tunes
price and direction models per asset, and evaluates them, all as DataFrame
operators that partition across assets and articles.

Layout:
    sources    readers for the raw tables and files, and the stage store
    functions  column expressions (dates, text, numerics)
    operators  DataFrame -> DataFrame building blocks
    learning   per-asset networks and the text classifier
    plans      end-to-end jobs, one function per published table
    streaming  incremental versions of the daily aggregates
"""

__version__ = "0.1.0"
