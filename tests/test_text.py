"""Tests for tokenization, TF-IDF, keyword search and sketches on synthetic documents."""

import itertools
import math
import random
import unicodedata
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ranksmith.operators.text import search, sketches
from ranksmith.operators.text.phrases import find_phrase_matches
from ranksmith.operators.text.terms import (
    count_documents,
    count_doc_terms,
    compute_term_frequency,
    tokenize,
)
from ranksmith.operators.text.tfidf import compute_idf, tfidf
from ranksmith.plans import text_sql
from ranksmith.plans.text import approx_index_size, frequent_terms
from tests.support import (
    collect_as_dict,
    assert_same_rows,
    frame,
    collect_rows,
    run_sql,
)

DOCUMENTS = [
    ("d1", "Data data, spark"),
    ("d2", "data graph"),
    ("d3", "graph graph graph rank"),
    ("d4", "a=b"),
    ("d5", None),
]


@pytest.fixture
def docs(spark):
    return frame(spark, "doc string, text string", DOCUMENTS)


def tokenize_with_spark(spark, texts):
    terms_by_doc = [[] for _ in texts]
    for doc, _, term in sorted(
        collect_rows(tokenize(frame(spark, "doc int, text string", enumerate(texts))))
    ):
        terms_by_doc[doc].append(term)
    return terms_by_doc


def tokenize_with_python(text):
    def is_word_char(char):
        return char == "_" or unicodedata.category(char) in (
            "Lu",
            "Ll",
            "Lt",
            "Lm",
            "Lo",
            "Nd",
        )

    terms = []
    for line in text.replace("\r", "\n").split("\n"):
        runs = ["".join(run) for _, run in itertools.groupby(line, is_word_char)]
        for i, run in enumerate(runs):
            run = run.lstrip(" \t\v\f") if i > 0 else run
            run = run.rstrip(" \t\v\f") if i < len(runs) - 1 else run
            terms += [run.lower()] if run else []
    return terms


def test_tokenize_emits_punctuation_runs_as_terms(spark):
    expected = {
        "Hello, World!": ["hello", ",", "world", "!"],
        "don't stop_me 3.14": ["don", "'", "t", "stop_me", "3", ".", "14"],
        "a, - b": ["a", ", -", "b"],
        "end. ": ["end", ". "],
        "  (x)": ["  (", "x", ")"],
        "   ": ["   "],
        "": [],
        "Café Über": ["café", "über"],
        "x = y ### z": ["x", "=", "y", "###", "z"],
        "a.\r\n.b": ["a", ".", ".", "b"],
        "İSTANBUL ΟΔΟΣ.Α": ["i\u0307stanbul", "οδος", ".", "α"],
    }
    assert tokenize_with_spark(spark, list(expected)) == list(expected.values())


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.text(" \t\v\f\r\n\x00\x85\xa0 aZ_7٣²éİΣ\u0301漢𝒜🙂.,-#", max_size=12),
        min_size=100,
        max_size=100,
    )
)
def test_tokenize_matches_reference_implementation(spark, texts):
    assert tokenize_with_spark(spark, texts) == [
        tokenize_with_python(text) for text in texts
    ]


def test_tokenize_keeps_very_long_runs_intact(spark):
    run_length = 300_000
    text = (
        " " * run_length
        + "a" * run_length
        + " " * run_length
        + "."
        + " " * run_length
        + "b"
        + "-" * run_length
    )
    assert tokenize_with_spark(spark, [text]) == [
        ["a" * run_length, ".", "b", "-" * run_length]
    ]


def test_counts_and_term_frequencies(docs):
    assert ("data", "d1", 2) in collect_rows(count_doc_terms(docs))
    assert {("Data", "d1", 1), ("data", "d1", 1)} <= set(
        collect_rows(count_doc_terms(docs, lowercase=False))
    )
    assert ("graph", "d3", pytest.approx(1 + math.log10(3))) in collect_rows(
        compute_term_frequency(docs)
    )


def test_idf_uses_integer_division_and_counts_empty_documents(docs):
    assert count_documents(docs) == 5
    idf_df = compute_idf(docs).filter("term = 'data'")
    assert_same_rows(idf_df, [("data", 2, 5, math.log10(3), math.log10(3.5))])


def test_tfidf_weights(docs, any_plans):
    weights = {(term, doc): weight for term, doc, weight in collect_rows(tfidf(docs))}
    single_doc_weights = dict.fromkeys(
        [
            (",", "d1"),
            ("spark", "d1"),
            ("rank", "d3"),
            ("a", "d4"),
            ("=", "d4"),
            ("b", "d4"),
        ],
        0.778151,
    )
    two_doc_weights = {
        ("data", "d1"): 0.620749,
        ("data", "d2"): 0.477121,
        ("graph", "d2"): 0.477121,
        ("graph", "d3"): 0.704766,
    }
    assert weights == pytest.approx(single_doc_weights | two_doc_weights, abs=1e-6)


def test_tfidf_rejects_unknown_idf_variant(docs):
    with pytest.raises(ValueError, match="unknown IDF form"):
        tfidf(docs, idf="smooth")


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        ("data graph", {"d1": 0.620749, "d2": 0.954243, "d3": 0.704766}),
        ("data data", {"d1": 1.241498, "d2": 0.954243}),
        ("Data", {}),
        ("=", {"d4": 0.778151}),
    ],
)
def test_search(docs, query, expected):
    assert collect_as_dict(search.search_corpus(docs, query)) == pytest.approx(
        expected, abs=1e-6
    )


@pytest.mark.parametrize(
    ("text", "query"),
    [
        ("ΟΔΟΣ.Α", "οδος"),
        ("İSTANBUL", "i\u0307stanbul"),
        ("a" + " b" * 9, "a c d e f g h i j"),
    ],
)
def test_line_prefilter_does_not_drop_matches(spark, text, query):
    assert (
        search.search_corpus(
            frame(spark, "doc int, text string", [(1, text)]), query
        ).count()
        == 1
    )


def test_phrases_match_across_line_boundaries(spark, any_plans):
    rng = random.Random(3)
    lines = [
        (doc, 30_000 * i, " ".join(rng.choices("ab", k=rng.randint(0, 3))))
        for doc in "xy"
        for i in range(40)
    ]
    phrases = [
        phrase
        for length in (1, 2, 3, 6)
        for phrase in itertools.product("ab", repeat=length)
    ]
    expected = []
    for (query_id, phrase), doc in itertools.product(enumerate(phrases), "xy"):
        line_numbers, terms = zip(
            *(
                (line_no, term)
                for name, line_no, text in lines
                if name == doc
                for term in text.split()
            ),
            strict=True,
        )
        starts = [
            start
            for start in range(len(terms))
            if terms[start : start + len(phrase)] == phrase
        ]
        expected += (
            [(query_id, doc, len(starts), line_numbers[starts[0]])] if starts else []
        )

    queries = frame(
        spark, "query_id bigint, query_text string", enumerate(map(" ".join, phrases))
    )
    assert_same_rows(
        find_phrase_matches(
            frame(spark, "doc string, line_no bigint, text string", lines), queries
        ),
        expected,
    )


@pytest.fixture(scope="module")
def long_tail():
    """Return lines whose term cardinality exceeds the capacity of the sketches."""
    rng = random.Random(5)
    lines = [
        (
            rng.randrange(3000),
            " ".join(f"W{int(math.exp(rng.uniform(0, 14)))}" for _ in range(20)),
        )
        for _ in range(8000)
    ]
    return [*lines, (-1, None), (-2, ""), (0, "w1 , W1")]


def test_index_size_estimates_are_within_tolerance(spark, long_tail):
    tokens = [
        (term, doc) for doc, text in long_tail for term in (text or "").lower().split()
    ]
    estimate = sketches.estimate_index_size(
        frame(spark, "doc int, text string", long_tail)
    ).first()
    assert estimate.n_tokens == len(tokens)
    assert estimate.n_docs == pytest.approx(len(dict(long_tail)), rel=0.03)
    assert estimate.n_terms == pytest.approx(len(dict(tokens)), rel=0.03)
    assert estimate.n_postings == pytest.approx(len(set(tokens)), rel=0.03)


def test_frequent_terms_include_all_heavy_hitters(spark, long_tail):
    counts = Counter(
        term for _, text in long_tail for term in (text or "").lower().split()
    )
    total = counts.total()
    rows = collect_rows(
        sketches.find_frequent_terms(frame(spark, "doc int, text string", long_tail))
    )
    assert {term for term, n in counts.items() if n >= 0.001 * total} <= {
        term for term, _, _ in rows
    }
    for term, n, n_tokens in rows:
        assert n_tokens == total
        assert counts[term] >= 0.0005 * total
        assert abs(n - counts[term]) <= 0.00025 * total


def test_sketches_handle_corpus_without_terms(spark):
    docs = frame(spark, "doc int, text string", [(1, None), (2, "")])
    assert collect_rows(sketches.estimate_index_size(docs)) == [(0, 2, 0, 0)]
    assert collect_rows(sketches.estimate_index_size(docs.limit(0))) == [(0, 0, 0, 0)]
    assert collect_rows(sketches.find_frequent_terms(docs)) == []


def test_sketches_are_exact_on_small_edge_case_corpus(spark, awkward_dir):
    _, counts = run_sql(awkward_dir, text_sql.WORD_COUNTS)
    _, files = run_sql(awkward_dir, text_sql.FILE_SIZES)
    terms = Counter(term for term, _, n in counts for _ in range(n))
    assert collect_rows(approx_index_size(spark, awkward_dir)) == [
        (terms.total(), len(files), len(terms), len(counts))
    ]
    assert_same_rows(
        frequent_terms(spark, awkward_dir),
        [(term, n, terms.total()) for term, n in terms.items()],
    )
