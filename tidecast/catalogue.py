"""Names fixed by the workload: the daily metrics and the price column."""

# The fifteen daily metrics of the feed catalogue in column order, as the
# feeds name them; the price, the forecast target, comes last.
DEFAULT_METRICS = (
    "blocks-size", "avg-block-size", "n-transactions-total", "hash-rate",
    "difficulty", "transaction-fees-usd", "n-unique-addresses", "n-transactions",
    "my-wallet-n-users", "utxo-count", "n-transactions-excluding-popular",
    "estimated-transaction-volume-usd", "trade-volume", "total-bitcoins",
    "market-price",
)

PRICE_METRIC = "market-price"
PRICE = "market_price"
METRIC_COLUMNS = tuple(m.replace("-", "_") for m in DEFAULT_METRICS)
FEATURE_COLUMNS = tuple(c for c in METRIC_COLUMNS if c != PRICE)
