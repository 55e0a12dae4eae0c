"""Compare every named query that can be expressed in SQL against its reference SQL run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ranksmith.errors import SingleClassError, SingularFitError
from ranksmith.plans import (
    classification,
    classification_sql,
    merges,
    merges_sql,
    ranking,
    ranking_sql,
    regression,
    regression_sql,
    search,
    search_sql,
    streams,
    streams_sql,
    text,
    text_sql,
    wiki,
    wiki_sql,
)
from ranksmith.runtime.session import session_settings
from tests.support import (
    LARGE_SCALE_CONF,
    assert_matches_sql,
    get_physical_plan,
    watching_checkpoints,
)

REFERENCE_SQL = {
    text.corpus_ingest: text_sql.FILE_SIZES,
    text.tokenize_corpus: text_sql.TOKENS,
    text.word_count_job: text_sql.WORD_COUNTS,
    text.word_count_cased: text_sql.CASED_WORD_COUNTS,
    text.term_frequency_job: text_sql.TERM_FREQUENCIES,
    text.tfidf_job: text_sql.TFIDF,
    text.inverse_document_frequency: text_sql.VOCABULARY,
    text.documents_tfidf: text_sql.DOCUMENT_TFIDF,
    text.document_keywords: text_sql.KEYWORDS,
    text.topic_classifier: text_sql.TOPICS,
    search.keyword_search_job: search_sql.EXAMPLE_SCORES,
    search.documents_search: search_sql.DOCUMENT_SCORES,
    search.saved_index_search: search_sql.SAVED_QUERY_SCORES,
    search.search_top_ten: search_sql.TOP_FILES,
    search.search_match_details: search_sql.MATCH_DETAILS,
    search.search_length_normalized: search_sql.TOP_FILES_LENGTH_NORMALIZED,
    search.phrase_search: search_sql.PHRASE_MATCHES,
    search.unmatched_query_words: search_sql.UNMATCHED_WORDS,
    wiki.parse_wiki_pages: wiki_sql.PARSED_LINES,
    wiki.wiki_page_count: wiki_sql.LINE_AUDIT,
    wiki.extract_links: wiki_sql.LINKS,
    wiki.backlink_index_job: wiki_sql.BACKLINKS,
    wiki.backlink_pages: wiki_sql.BACKLINK_PAGES,
    wiki.link_degrees: wiki_sql.DEGREES,
    wiki.resolve_redirects: wiki_sql.REDIRECTS,
    wiki.link_components: wiki_sql.COMPONENTS,
    wiki.link_distance: wiki_sql.DISTANCES,
    ranking.initial_ranks: ranking_sql.INITIAL_RANKS,
    ranking.pagerank_job: ranking_sql.RANKS,
    ranking.pagerank_resume: ranking_sql.RANKS_AT_FOUR_AND_TEN,
    ranking.pagerank_step_trace: ranking_sql.ITERATION_METRICS,
    ranking.rank_contributions: ranking_sql.CONTRIBUTIONS,
    ranking.top_pages: ranking_sql.TOP_PAGES,
    ranking.pagerank_normalized: ranking_sql.NORMALIZED_RANKS,
    ranking.pagerank_resolved_links: ranking_sql.ARTICLE_RANKS,
    ranking.query_biased_pagerank: ranking_sql.PERSONALIZED_RANKS,
    ranking.hubs_and_authorities: ranking_sql.HUBS_AND_AUTHORITIES,
    ranking.wiki_search_ranked: ranking_sql.RANKED_PAGE_SEARCH,
    regression.xy_csv_ingest: regression_sql.FIELD_PROFILES,
    regression.normal_equations: regression_sql.NORMAL_EQUATIONS,
    regression.regression_job: regression_sql.DATASET_COEFFICIENTS,
    regression.regression_summary: regression_sql.FIT_SUMMARY,
    regression.regression_by_series: regression_sql.SERIES_COEFFICIENTS,
    regression.regression_scoring: regression_sql.SCORED_OBSERVATIONS,
    regression.regression_holdout: regression_sql.HOLDOUT_ERRORS,
    regression.ridge_cross_validation: regression_sql.RIDGE_ERRORS,
    regression.collinearity_report: regression_sql.COLLINEARITY,
    classification.application_csv_ingest: classification_sql.APPLICATION_RECORDS,
    classification.classifier_comparison_job: classification_sql.MODEL_ACCURACIES,
    classification.label_and_bucket: classification_sql.CASES,
    classification.category_dictionary: classification_sql.CATEGORY_IDS,
    classification.encode_features: classification_sql.ONE_HOT_POSITIONS,
    classification.train_test_split: classification_sql.SPLIT_ASSIGNMENTS,
    classification.class_priors: classification_sql.CLASS_PRIORS,
    classification.feature_class_counts: classification_sql.CATEGORY_COUNTS,
    classification.presence_bayes_model: classification_sql.PRESENCE_MODEL,
    classification.multinomial_bayes_model: classification_sql.MULTINOMIAL_MODEL,
    classification.presence_bayes_predictions: classification_sql.HOLDOUT_PREDICTIONS,
    classification.multinomial_bayes_scoring: classification_sql.SCORED_UPDATES,
    classification.classifier_confusion: classification_sql.CONFUSION_MATRIX,
    classification.classifier_auc: classification_sql.RANKING_QUALITY,
    classification.smoothing_cross_validation: classification_sql.SMOOTHING_ACCURACIES,
    classification.bayes_yearly_backtest: classification_sql.YEARLY_ACCURACIES,
    merges.index_merge_changes: merges_sql.MERGED_INDEX,
    merges.link_table_merge_edits: merges_sql.MERGED_LINKS,
    merges.pagerank_after_edits: merges_sql.REFRESHED_RANKS,
    merges.application_upsert: merges_sql.MERGED_REGISTER,
    streams.stream_term_statistics: streams_sql.TERM_STATISTICS,
    streams.stream_search_requests: streams_sql.REQUEST_RESULTS,
    streams.stream_saved_query_alerts: streams_sql.ALERTS,
    streams.stream_query_word_counts: streams_sql.HOURLY_WORD_COUNTS,
    streams.stream_backlink_counts: streams_sql.BACKLINK_COUNTS,
    streams.stream_regression: streams_sql.MONTHLY_COEFFICIENTS,
    streams.stream_bayes_model: streams_sql.CURRENT_PRESENCE_MODEL,
    streams.stream_application_scoring: streams_sql.DAILY_ACCURACY,
}

# Queries that raise on empty tables because they cannot fit a model without training rows.
EXPECTED_ERRORS = {
    regression.regression_summary: SingularFitError,
    regression.regression_scoring: SingularFitError,
    regression.regression_holdout: SingularFitError,
    classification.classifier_comparison_job: SingleClassError,
    classification.presence_bayes_model: SingleClassError,
    classification.multinomial_bayes_model: SingleClassError,
    classification.presence_bayes_predictions: SingleClassError,
    classification.multinomial_bayes_scoring: SingleClassError,
    classification.classifier_confusion: SingleClassError,
    classification.classifier_auc: SingleClassError,
    streams.stream_application_scoring: SingleClassError,
}

NON_UTC_TIMEZONE_CONF = {"spark.sql.session.timeZone": "America/New_York"}

# Maps each run name to its dataset and session config.
RUN_CONFIGS = {
    "sample tables": ("sample", {}),
    "awkward tables": ("awkward", NON_UTC_TIMEZONE_CONF),
    "awkward tables, large-scale plans": (
        "awkward",
        NON_UTC_TIMEZONE_CONF | LARGE_SCALE_CONF,
    ),
    "empty tables": ("empty", {}),
}


def assert_scales(plan):
    assert not [
        operator
        for operator in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BatchEvalPython",
        )
        if operator in plan
    ]


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, awkward_dir, empty_dir):
    """Run the selected comparisons concurrently in separate sessions, since a single one leaves most cores idle."""
    data_dirs = {
        "sample": str(data_root / "sf0.01"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }

    def compare(query, run):
        dataset, conf = RUN_CONFIGS[run]
        session = spark.newSession()
        with session_settings(session, conf):
            if dataset == "empty" and query in EXPECTED_ERRORS:
                with pytest.raises(EXPECTED_ERRORS[query]):
                    query(session, data_dirs[dataset])
            else:
                result = query(session, data_dirs[dataset])
                assert_scales(get_physical_plan(result))
                assert_matches_sql(result, data_dirs[dataset], REFERENCE_SQL[query])

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with watching_checkpoints(assert_scales), ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            (case["query"], case["run"]): pool.submit(compare, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("run", RUN_CONFIGS)
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query, run):
    comparisons[query, run].result()
