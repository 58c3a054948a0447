"""Name -> job table used by the command-line runner and the tests."""

from ludex.plans import catalog, evaluation, features, image_map, modeling, models, popularity, profiles, reports, reviews, sentiment, text

QUERIES = {
    "ingest_app_details": catalog.ingest_app_details,
    "quarantine_app_details": catalog.quarantine_app_details,
    "incremental_catalog_ingest": catalog.incremental_catalog_ingest,
    "price_band": catalog.price_bands,
    "price_band_counts": catalog.price_band_counts,
    "launch_window": catalog.launch_windows,
    "reviews_30d_target": catalog.reviews_30d_target,
    "creator_history": catalog.creator_history,
    "creator_price_history": catalog.creator_price_history,
    "mutual_fill_history": catalog.mutual_fill_history,
    "lookup_history": catalog.lookup_history,
    "label_flags": catalog.label_flags,
    "review_tiers": reviews.review_tiers,
    "explode_reviews": reviews.explode_reviews,
    "describe_columns": profiles.describe_columns,
    "threshold_shares": profiles.threshold_shares,
    "target_histogram": profiles.target_histogram,
    "median_target_by_year": profiles.median_target_by_year,
    "box_stats_by_band": profiles.box_stats_by_band,
    "null_profile": profiles.null_profile,
    "cardinality_profile": profiles.cardinality_profile,
    "rare_flags": profiles.rare_flags,
    "label_coverage": profiles.label_coverage,
    "band_genre_crosstab": profiles.band_genre_crosstab,
    "top_genres_per_band": profiles.top_genres_per_band,
    "shape_profile": profiles.shape_profile,
    "normality_test": profiles.normality_test,
    "top_items_by_reviews": profiles.top_items_by_reviews,
    "quota_sample_by_price": profiles.quota_sample_by_price,
    "cohort_filter": profiles.cohort_filter,
    "trim_outliers": profiles.trim_outliers,
    "summarize_flags": profiles.summarize_flags,
    "genre_combinations": profiles.genre_combinations,
    "launch_rivals": profiles.launch_rivals,
    "search_catalog": profiles.search_catalog,
    "spearman_matrix": profiles.spearman_matrix,
    "target_correlation": profiles.target_correlation,
    "variance_inflation": profiles.variance_inflation,
    "distribution_curves": profiles.distribution_curves,
    "popularity_features": features.popularity_features,
    "price_features": features.price_features,
    "assemble_feature_tables": features.assemble_feature_tables,
    "strip_review_text": text.strip_review_text,
    "detect_review_language": text.detect_review_language,
    "clean_reviews": text.clean_reviews,
    "tokenize_reviews": text.tokenize_reviews,
    "normalize_tokens": text.normalize_tokens,
    "content_words": text.content_words,
    "term_frequencies": text.term_frequencies,
    "count_vectorize": text.count_vectorize,
    "tfidf_weights": text.tfidf_weights,
    "distinctive_terms": text.distinctive_terms,
    "review_length_profile": text.review_length_profile,
    "lexicon_sentiment": text.lexicon_sentiment,
    "verdict_mismatch": text.verdict_mismatch,
    "item_strengths": text.item_strengths,
    "review_topics": text.review_topics,
    "topic_summary": text.topic_summary,
    "stratified_split": modeling.stratified_split,
    "stratified_folds": modeling.stratified_folds,
    "target_strata": modeling.target_strata,
    "class_weights": modeling.class_weights,
    "constant_baselines": modeling.constant_baselines,
    "standard_scale": modeling.standard_scale,
    "minmax_scale": modeling.minmax_scale,
    "power_transform": modeling.power_transform,
    "quantile_normalize": modeling.quantile_normalize,
    "preprocess_by_role": modeling.preprocess_by_role,
    "graph_embedding": image_map.graph_embedding,
    "place_new_images": image_map.place_new_images,
    "popularity_linear_regression": models.popularity_linear_regression,
    "forward_select": models.forward_select,
    "popularity_knn_regress": models.popularity_knn_regress,
    "knn_grid_search": models.knn_grid_search,
    "popularity_boosted_trees": models.popularity_boosted_trees,
    "feature_importance": models.feature_importance,
    "popularity_tweedie": models.popularity_tweedie,
    "popularity_fusion": models.popularity_fusion,
    "price_logistic": models.price_logistic,
    "price_boosted_classify": models.price_boosted_classify,
    "price_mlp_classify": models.price_mlp_classify,
    "sentiment_logistic": models.sentiment_logistic,
    "sentiment_naive_bayes": models.sentiment_naive_bayes,
    "sampled_search": models.sampled_search,
    "fit_or_load_model": models.fit_or_load_model,
    "mispriced_items": reports.mispriced_items,
    "item_report": reports.item_report,
    "regression_metrics": evaluation.regression_metrics,
    "confusion_matrix": evaluation.confusion_matrix,
    "classification_metrics": evaluation.classification_metrics,
    "model_leaderboard": evaluation.model_leaderboard,
    "incremental_review_totals": catalog.incremental_review_totals,
    "popularity_model_table": features.popularity_model_table,
    "score_new_popularity": popularity.score_new_popularity,
    "popularity_backtest": popularity.popularity_backtest,
    "score_item_reviews": sentiment.score_item_reviews,
}
