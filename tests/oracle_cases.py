"""(job, reference SQL, key columns) for every job that a DuckDB statement states."""

from tidecast.plans import evaluation as E
from tidecast.plans import merge as G
from tidecast.plans import modelling as M
from tidecast.plans import news as N
from tidecast.plans import price as P
from tidecast.plans import search as R
from tidecast.plans import studies as S

CASES = {
    "price_data_retrieve": (P.price_data_retrieve, P.RAW_DAILY_SQL, ["asset_id", "date"]),
    "price_data_prepare": (P.price_data_prepare, P.PROCESSED_DAILY_SQL, ["asset_id", "date"]),
    "price_data_as_known": (P.price_data_as_known, P.PRICE_AS_KNOWN_SQL, ["asset_id", "as_of"]),
    "feed_validation": (P.feed_validation, P.FEED_VALIDATION_SQL, None),
    "feed_backfill_merge": (P.feed_backfill_merge, P.FEED_BACKFILL_MERGE_SQL, None),
    "feed_upsert_latest": (G.feed_upsert_latest, G.FEED_UPSERT_LATEST_SQL, ["asset_id", "metric", "ts"]),
    "missing_price_days": (P.missing_price_days, P.MISSING_PRICE_DAYS_SQL, None),
    "daily_metric_profile": (P.daily_metric_profile, P.DAILY_METRIC_PROFILE_SQL, ["column_name"]),
    "latest_price_days": (P.latest_price_days, P.LATEST_PRICE_DAYS_SQL, ["asset_id", "date"]),
    "direction_labels": (P.direction_labels, P.DIRECTION_LABELS_SQL, ["asset_id", "date"]),
    "sentiment_price_lead": (M.sentiment_price_lead, M.SENTIMENT_PRICE_LEAD_SQL, ["asset_id", "lead_rows"]),
    "direction_balance": (P.direction_balance, P.DIRECTION_BALANCE_SQL, ["asset_id"]),
    "moving_average": (P.price_moving_average, P.MOVING_AVERAGE_SQL, ["asset_id", "date"]),
    "exponential_average": (P.price_exponential_average, M.EXPONENTIAL_AVERAGE_SQL, ["asset_id", "date"]),
    "price_change": (P.price_change_table, P.PRICE_CHANGE_SQL, ["asset_id", "date"]),
    "news_data_retrieve": (N.news_data_retrieve, N.ARTICLES_SQL, ["ticker", "news_url"]),
    "daily_sentiment_provider": (N.daily_sentiment_provider, N.DAILY_SENTIMENT_SQL, ["ticker", "date"]),
    "low_sentiment_days": (N.low_sentiment_days, N.LOW_SENTIMENT_DAYS_SQL, ["ticker", "date"]),
    "bucket_sentiment": (N.bucket_sentiment, N.BUCKET_SENTIMENT_SQL, ["ticker", "date"]),
    "polarity_histogram": (N.polarity_histogram, N.POLARITY_HISTOGRAM_SQL, ["bin"]),
    "news_page_audit": (N.news_page_audit, N.NEWS_PAGE_AUDIT_SQL, None),
    "news_article_counts": (N.news_article_counts, N.NEWS_ARTICLE_COUNTS_SQL, ["ticker", "date"]),
    "news_sentiment_counts": (N.news_sentiment_counts, N.NEWS_SENTIMENT_COUNTS_SQL, None),
    "filter_sources": (N.filter_sources, N.FILTER_SOURCES_SQL, ["ticker", "news_url"]),
    "label_news_articles": (N.label_news_articles, N.LABEL_NEWS_ARTICLES_SQL, ["news_url"]),
    "normalize_news_text": (N.normalize_news_text, N.NORMALIZE_NEWS_TEXT_SQL, ["news_url"]),
    "chronological_corpus_split": (N.chronological_corpus_split, N.CHRONOLOGICAL_SPLIT_SQL, ["news_url"]),
    "fit_vocabulary": (N.fit_vocabulary, N.FIT_VOCABULARY_SQL, ["word"]),
    "encode_token_sequences": (N.encode_token_sequences, N.ENCODE_TOKENS_SQL, ["news_url"]),
    "article_fetch_status": (N.article_fetch_status, N.ARTICLE_FETCH_STATUS_SQL, ["url"]),
    "forecast_mape": (E.forecast_mape, E.FORECAST_MAPE_SQL, ["trial_id"]),
    "forecast_binary_metrics": (E.forecast_binary_metrics, E.FORECAST_BINARY_METRICS_SQL, ["trial_id"]),
    "forecast_losses": (E.forecast_losses, E.FORECAST_LOSSES_SQL, ["trial_id"]),
    "classification_report": (E.classification_report, E.CLASSIFICATION_REPORT_SQL, ["trial_id", "class"]),
    "roc_curve": (E.roc_curve, E.ROC_CURVE_SQL, ["trial_id", "point"]),
    "roc_auc": (E.roc_auc, E.ROC_AUC_SQL, ["trial_id"]),
    "forecast_table": (E.forecast_table, E.FORECAST_TABLE_SQL, ["forecast_id"]),
    "best_trial": (R.best_trial, R.BEST_TRIAL_SQL, ["study"]),
    "select_checkpoint": (R.select_checkpoint, R.SELECT_CHECKPOINT_SQL, ["trial_id"]),
    "trial_parameters": (R.trial_parameters, R.TRIAL_PARAMETERS_SQL, ["trial_id", "name"]),
    "trial_metrics": (R.trial_metrics, R.TRIAL_METRICS_SQL, ["trial_id", "name"]),
    "read_study_results": (S.read_study_results, S.READ_STUDY_RESULTS_SQL, ["study"]),
    "best_per_config": (S.best_per_config, S.BEST_PER_CONFIG_SQL, None),
    "compare_configs": (S.compare_configs, S.COMPARE_CONFIGS_SQL, None),
    "mape_grouped_histogram": (S.mape_grouped_histogram, S.MAPE_GROUPED_HISTOGRAM_SQL, None),
    "mape_kernel_density": (S.mape_kernel_density, S.MAPE_KERNEL_DENSITY_SQL, ["sentiment", "point"]),
    "mape_moments": (S.mape_moments, S.MAPE_MOMENTS_SQL, None),
    "study_sentiment_pairs": (S.study_sentiment_pairs, S.STUDY_SENTIMENT_PAIRS_SQL, None),
    "modelling_table": (M.modelling_table, M.MODELLING_TABLE_SQL, ["asset_id", "date"]),
    "join_articles_metrics": (M.join_articles_metrics, M.JOIN_ARTICLES_METRICS_SQL, ["asset_id", "news_url"]),
    "sentiment_moving_average": (M.sentiment_moving_average, M.SENTIMENT_MOVING_AVERAGE_SQL, ["asset_id", "date"]),
    "tail_split": (M.tail_split, M.TAIL_SPLIT_SQL, ["asset_id", "date"]),
    "lookback_windows": (M.lookback_windows, M.LOOKBACK_WINDOWS_SQL, ["asset_id", "part", "sample"]),
    "validation_split": (M.validation_split, M.VALIDATION_SPLIT_SQL, ["asset_id", "sample"]),
    "minmax_scale": (M.minmax_scale, M.MINMAX_SCALE_SQL, ["asset_id", "date"]),
    "direction_windows": (M.direction_windows, M.DIRECTION_WINDOWS_SQL, ["asset_id", "part", "sample"]),
    "metric_pearson": (M.metric_pearson, M.METRIC_PEARSON_SQL, ["asset_id", "metric_a", "metric_b"]),
    "metric_spearman": (M.metric_spearman, M.METRIC_SPEARMAN_SQL, ["asset_id", "metric_a", "metric_b"]),
}
