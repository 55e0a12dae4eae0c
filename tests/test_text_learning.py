"""Tests for topic classification, clustering, nearest neighbours and LSA, checked against dense matrices."""

import random
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from ranksmith.errors import ConvergenceError
from ranksmith.operators.text import clusters, concepts, neighbours
from ranksmith.operators.text.clusters import cluster_documents
from ranksmith.operators.text.neighbours import find_similar_documents
from ranksmith.operators.text.search import tokenize_queries
from ranksmith.operators.text.tfidf import tfidf
from ranksmith.operators.text.topics import classify_topics
from ranksmith.operators.text.vectors import DocumentVectors
from ranksmith.plans import inputs, search, text, text_sql
from ranksmith.runtime.scratch import measure
from tests.support import collect_as_dict, frame, collect_rows, run_sql

SUBJECTS = ("sea", "farm", "law")


class DenseCorpus:
    """An L2-normalized document-term matrix built from ``(term, doc, weight)`` rows."""

    def __init__(self, index):
        self.docs = sorted({doc for _, doc, _ in index})
        self.row = {doc: row for row, doc in enumerate(self.docs)}
        self.column = {
            term: column
            for column, term in enumerate(sorted({term for term, _, _ in index}))
        }
        self.matrix = np.zeros((len(self.row), len(self.column)))
        for term, doc, weight in index:
            self.matrix[self.row[doc], self.column[term]] = weight
        self.matrix /= np.linalg.norm(self.matrix, axis=1, keepdims=True)


def build_vectors_and_dense_corpus(spark, texts):
    docs = frame(spark, "doc string, text string", texts.items())
    return DocumentVectors.of(docs), DenseCorpus(collect_rows(tfidf(docs)))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)

    def generate_text(subject):
        return " ".join(
            [f"{subject}{rng.randrange(25)}" for _ in range(12)]
            + rng.choices(["the", "of", "a"], k=4)
        )

    return {
        f"{subject}-{number}": generate_text(subject)
        for subject in SUBJECTS
        for number in range(20)
    } | {
        "copy-1": "twin words",
        "copy-2": "words twin",
        "hermit": "alone",
        "empty": None,
    }


def assert_converged(rows, dense, k):
    assert sorted(doc for doc, _, _ in rows) == dense.docs
    _, assignments, similarities = map(np.array, zip(*sorted(rows), strict=True))
    assert set(assignments) == set(range(k))
    centroids = np.array(
        [dense.matrix[assignments == cluster].mean(axis=0) for cluster in range(k)]
    )
    cosines = dense.matrix @ centroids.T / np.linalg.norm(centroids, axis=1)
    assigned_cosines = cosines[np.arange(len(rows)), assignments]
    assert similarities == pytest.approx(assigned_cosines)
    assert np.mean(assigned_cosines >= cosines.max(axis=1) - 1e-6) >= 0.95


def validate_and_sum_neighbour_cosines(rows, dense):
    """Validate neighbour ranks and scores, and return each document's actual and exact top-5 cosine sums."""
    cosines = dense.matrix @ dense.matrix.T
    np.fill_diagonal(cosines, 0)
    neighbours_by_doc = defaultdict(list)
    for doc, rank, neighbour, cosine in sorted(rows):
        assert cosine > 0 and cosine == pytest.approx(
            cosines[dense.row[doc], dense.row[neighbour]]
        )
        neighbours_by_doc[doc].append((-round(cosine, 9), neighbour))
        assert rank == len(neighbours_by_doc[doc]) <= 5
    assert all(ranked == sorted(set(ranked)) for ranked in neighbours_by_doc.values())
    actual_sums = np.array(
        [-sum(cosine for cosine, _ in neighbours_by_doc[doc]) for doc in dense.docs]
    )
    return actual_sums, np.sort(cosines, axis=1)[:, -5:].sum(axis=1)


def test_predicts_topics_for_unlabelled_documents(spark, texts):
    labels = [
        (f"{subject}-{number}", subject) for subject in SUBJECTS for number in range(10)
    ]
    docs = frame(spark, "doc string, text string", texts.items())
    topics = collect_as_dict(
        classify_topics(docs, frame(spark, "doc string, topic string", labels)).select(
            "doc", "topic"
        )
    )
    assert all(
        topics[f"{subject}-{number}"] == subject
        for subject in SUBJECTS
        for number in range(10, 20)
    )
    assert topics["empty"] == min(SUBJECTS)


def test_clustering_converges_and_assigns_duplicates_to_same_cluster(
    spark, texts, any_plans
):
    vectors, dense = build_vectors_and_dense_corpus(spark, texts)
    rows = collect_rows(cluster_documents(vectors))
    assert_converged(rows, dense, 8)
    assert len({cluster for doc, cluster, _ in rows if doc.startswith("copy")}) == 1


def test_clusters_do_not_depend_on_partitioning(spark, texts):
    vectors, _ = build_vectors_and_dense_corpus(spark, texts)
    baseline_df = cluster_documents(vectors, k=3)
    repartitioned_df = cluster_documents(
        replace(vectors, entries=vectors.entries.view(lambda df: df.repartition(5))),
        k=3,
    )
    assert collect_as_dict(baseline_df.drop("similarity")) == collect_as_dict(
        repartitioned_df.drop("similarity")
    )


def test_cluster_count_is_capped_at_distinct_vector_count(spark):
    vectors, dense = build_vectors_and_dense_corpus(
        spark, {"a": "x", "b": "x x", "c": "y", "d": "y", "e": "x y"}
    )
    assert_converged(collect_rows(cluster_documents(vectors)), dense, 3)


def test_empty_cluster_is_reseeded(spark, monkeypatch):
    vectors, dense = build_vectors_and_dense_corpus(
        spark, {"a": "x", "b": "x x x x u", "c": "y", "d": "y y y y v", "e": "u v"}
    )
    # Cluster 2 starts with two documents that are each closer to another centroid.
    initial_df = frame(
        spark,
        "name string, cluster int",
        [("a", 0), ("c", 1), ("b", 2), ("d", 2), ("e", 3)],
    )
    assignments = measure(
        initial_df.select(vectors.docs.of("name"), xxhash64("name"), "cluster").toDF(
            "doc", "fingerprint", "cluster"
        )
    )
    reseeded, original_reseed = [], clusters._reseed
    monkeypatch.setattr(clusters, "_seed", lambda *_: (assignments, 4))
    monkeypatch.setattr(
        clusters,
        "_reseed",
        lambda rows, cluster: reseeded.append(cluster)
        or original_reseed(rows, cluster),
    )
    assert_converged(collect_rows(cluster_documents(vectors, k=4)), dense, 4)
    assert reseeded == [2]


def test_clustering_raises_when_not_converged(spark, texts):
    with pytest.raises(ConvergenceError):
        cluster_documents(build_vectors_and_dense_corpus(spark, texts)[0], max_passes=1)


def test_clustering_converges_on_corpus_table(spark, data_dir):
    assert_converged(
        collect_rows(text.document_clusters(spark, data_dir)),
        DenseCorpus(run_sql(data_dir, text_sql.TFIDF)[1]),
        8,
    )


def test_approximate_neighbours_are_close_to_exact(spark, texts, any_plans):
    vectors, dense = build_vectors_and_dense_corpus(
        spark, texts | {f"clone-{number}": "the same old text" for number in range(30)}
    )
    actual, exact = validate_and_sum_neighbour_cosines(
        collect_rows(find_similar_documents(vectors)), dense
    )
    assert actual.sum() >= 0.85 * exact.sum()
    assert all(actual >= exact / 2)


def test_neighbour_search_is_exact_with_zero_tolerance(spark, texts):
    vectors, dense = build_vectors_and_dense_corpus(
        spark,
        {
            doc: text
            for doc, text in texts.items()
            if not doc.startswith(("law", "farm"))
        },
    )
    actual, exact = validate_and_sum_neighbour_cosines(
        collect_rows(find_similar_documents(vectors, tolerance=0)), dense
    )
    assert actual == pytest.approx(exact)


def test_neighbour_search_on_corpus_table(spark, data_dir):
    dense = DenseCorpus(run_sql(data_dir, text_sql.TFIDF)[1])
    actual, exact = validate_and_sum_neighbour_cosines(
        collect_rows(text.similar_documents(spark, data_dir)), dense
    )
    assert actual.sum() >= 0.85 * exact.sum()
    assert np.mean(actual >= exact / 2) >= 0.9


def test_lsa_matches_full_svd(spark, texts, any_plans):
    vectors, dense = build_vectors_and_dense_corpus(spark, texts)
    model = concepts.fit_lsa(vectors, rank=3)
    assert model.strengths == pytest.approx(
        np.linalg.svd(dense.matrix, compute_uv=False)[:3], rel=0.005
    )

    basis = np.array(
        [vector for _, vector in sorted(collect_rows(vectors.terms.named(model.terms)))]
    )
    doc_embeddings = np.array(
        [
            vector
            for _, vector in sorted(collect_rows(vectors.docs.named(model.documents)))
        ]
    )
    assert basis.T @ basis == pytest.approx(np.eye(3), abs=1e-9)
    assert doc_embeddings == pytest.approx(dense.matrix @ basis, abs=1e-9)


def test_lsa_search_finds_documents_without_query_term(spark, texts, monkeypatch):
    monkeypatch.setattr(concepts, "_QUERIES_PER_SCAN", 1)
    vectors, _ = build_vectors_and_dense_corpus(spark, texts)
    queries = [*(f"{subject}1" for subject in SUBJECTS), "unheard", None]
    query_terms = tokenize_queries(
        frame(spark, "query_id bigint, query_text string", enumerate(queries))
    )
    rows = collect_rows(
        concepts.search_lsa(concepts.fit_lsa(vectors, rank=4), query_terms, k=15)
    )

    assert Counter(query_id for query_id, *_ in rows) == {0: 15, 1: 15, 2: 15}
    for query_id, _, doc, _, shared_words in rows:
        assert doc.startswith(SUBJECTS[query_id])
        assert shared_words == (queries[query_id] in texts[doc].split())
    assert {query_id for query_id, *_, shared_words in rows if not shared_words} == {
        0,
        1,
        2,
    }


def test_lsa_search_handles_fewer_documents_than_components(spark, awkward_dir):
    results = search.latent_semantic_search(spark, awkward_dir).collect()
    assert results and all(abs(row.score) <= 1 + 1e-9 for row in results)


@pytest.mark.parametrize(
    "query",
    [text.document_clusters, text.similar_documents, search.latent_semantic_search],
)
def test_empty_corpus_returns_no_rows(spark, empty_dir, query):
    assert collect_rows(query(spark, empty_dir)) == []


def test_default_lsa_singular_values_are_within_two_percent_of_exact(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    matrix = DenseCorpus(run_sql(data_dir, text_sql.TFIDF)[1]).matrix
    model = concepts.fit_lsa(DocumentVectors.of(inputs.corpus(spark, data_dir)))
    assert model.strengths == pytest.approx(
        np.sqrt(np.linalg.eigvalsh(matrix @ matrix.T)[:-17:-1]), rel=0.02
    )


def test_lsa_raises_when_not_converged(spark, texts):
    with pytest.raises(ConvergenceError):
        concepts.fit_lsa(build_vectors_and_dense_corpus(spark, texts)[0], max_passes=1)


def test_classifier_supports_more_than_1000_topics(spark):
    docs = frame(
        spark,
        "doc int, text string",
        [(n, f"w{n % 1500} v{n % 1500}") for n in range(6000)],
    )
    labels = frame(
        spark, "doc int, topic string", [(n, f"t{n % 1500}") for n in range(4500)]
    )
    assert collect_as_dict(classify_topics(docs, labels).select("doc", "topic")) == {
        n: f"t{n % 1500}" for n in range(6000)
    }


def test_comparisons_scale_near_linearly_with_uniform_term_distribution(
    spark, monkeypatch
):
    rng = random.Random(3)
    original_compare = neighbours._compare
    candidate_counts = Counter()

    def counting_compare(entries, candidates, k):
        candidate_counts[n_docs] += candidates.rows
        return original_compare(entries, candidates, k)

    monkeypatch.setattr(neighbours, "_compare", counting_compare)
    for n_docs in (500, 2000):
        rows = [
            (str(doc), " ".join(f"w{word}" for word in rng.sample(range(300), 25)))
            for doc in range(n_docs)
        ]
        assert (
            find_similar_documents(
                DocumentVectors.of(frame(spark, "doc string, text string", rows))
            ).count()
            == 5 * n_docs
        )
    assert candidate_counts[2000] <= 8 * candidate_counts[500]
