"""Tests for the physical plan properties that determine how the jobs scale."""

import pytest
from pyspark.sql.functions import lit

from ranksmith.operators.graph.pagerank import rank_flow
from ranksmith.plans import classification, inputs, regression, search, text, wiki
from ranksmith.runtime.session import session_settings
from tests.support import get_physical_plan, watching_checkpoints


def count_shuffles(plan):
    return plan.count("Exchange hashpartitioning") + plan.count(
        "Exchange SinglePartition"
    )


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (text.tokenize_corpus, 0),
        (wiki.extract_links, 0),
        (classification.presence_bayes_predictions, 2),
        (text.word_count_cased, 1),
        (text.documents_tfidf, 1),
        (text.frequent_terms, 1),
        (classification.wage_quantiles, 1),
    ],
)
def test_queries_have_expected_shuffle_count_and_no_python_udfs(
    spark, awkward_dir, query, expected
):
    checkpoint_plans = []
    with watching_checkpoints(checkpoint_plans.append):
        plan = get_physical_plan(query(spark, awkward_dir)) + "".join(checkpoint_plans)
    assert count_shuffles(plan) == expected
    assert "Python" not in plan and "Arrow" not in plan


def test_title_regex_is_evaluated_once_per_dump_line(spark, awkward_dir):
    assert (
        get_physical_plan(wiki.extract_links(spark, awkward_dir)).count("<title>") == 1
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 2000}):
        plan = get_physical_plan(regression.regression_by_series(spark, awkward_dir))
    assert "LessThan(x6,Infinity)" in plan and "IsNotNull(series_id)" in plan
    assert "observed_at" not in plan
    assert count_shuffles(plan) == 1


def test_hit_counts_reuse_score_exchange(spark, awkward_dir):
    result = search.search_top_ten(spark, awkward_dir)
    result.collect()
    assert "ReusedExchange [query_id" in get_physical_plan(result)


@pytest.mark.parametrize(
    ("hot_key_rows", "expected"),
    [(1000, (3, 2)), (8, (6, 3))],
    ids=["even", "hot source"],
)
def test_pagerank_step_shuffles_and_sorts_ranks_but_not_edges(
    spark, awkward_dir, hot_key_rows, expected
):
    """The initial ranks are already partitioned and sorted, unless a hot source key requires salting them."""
    conf = {
        "spark.ranksmith.partitionRows": 50,
        "spark.ranksmith.hotKeyRows": hot_key_rows,
    }
    with session_settings(spark, conf), rank_flow(
        inputs.load_wiki_graph(spark, awkward_dir).edges
    ) as graph:
        plan = get_physical_plan(graph.steps(graph.start(lit(1)), 3))
    assert (count_shuffles(plan), plan.count(" Sort [")) == expected
