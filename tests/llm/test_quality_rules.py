import random
from collections import Counter

from ranksmith.llm.quality_rules import QualityRule, apply_rules
from ranksmith.llm.queries import rule_verdicts
from tests.llm.support import (
    documents,
    random_words,
    collect_records,
    read_table_records,
    add_conflicting_columns,
    words,
)
from tests.support import collect_as_dict, assert_same_rows, get_physical_plan

PROSE = (
    "the river runs past an old mill and turns toward a quiet village "
    "where children wait for boats that carry salt from distant harbours"
)
BASE_COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def compute_base_counts(text):
    tokens = words(text)
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force_on_edge_case_texts(spark):
    rng = random.Random(1)
    long_passage = " ".join(random_words(rng, 100_000))
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "a\u00a0b 😀é #<>",
        "x\n\n \nx\r\nx\n \n",
        "a " * 8,
        "a " * 9,
        PROSE,
        PROSE,
    ]
    texts += [f"{long_passage} pause {long_passage}"]
    texts += [
        "".join(rng.choices(["a ", "b ", "a\n", "* "], [8, 2, 1, 1], k=60))
        for _ in range(40)
    ]
    rows = [*enumerate(texts), (None, PROSE), (7, PROSE)]
    result = apply_rules(documents(spark, rows))
    assert_same_rows(
        result.select("doc_id", *BASE_COUNT_COLUMNS),
        [(doc_id, *compute_base_counts(text)) for doc_id, text in rows],
    )


def test_each_rule_flags_only_its_own_violation(spark):
    tokens = PROSE.split()
    cases = {
        PROSE: [],
        " ".join(tokens[:19]): ["length"],
        f"{PROSE} {PROSE}": ["repeated_words"],
        f"{PROSE} {'x' * 400}": ["word_length"],
        f"{PROSE} ######": ["symbols"],
        f"{PROSE} {'1' * 120}": ["letters"],
        PROSE.upper(): ["capitals"],
        " ".join(f"{word}ish" for word in tokens): ["stop_words"],
        PROSE + "\nyes" * 4: ["repeated_lines"],
        "\n".join(f" • {word}" for word in tokens): ["bullet_lines"],
        f"{PROSE}... ": ["ellipsis_lines"],
    }
    result = apply_rules(documents(spark, enumerate(cases)))
    assert_same_rows(
        result.select("text", "failed_rules", "kept"),
        [(*case, not case[1]) for case in cases.items()],
    )


def test_threshold_is_inclusive(spark):
    rules = [QualityRule("symbols", "n_symbols", per="n_words", at_most=0.3)]
    docs = documents(
        spark, enumerate(["# # # a b c d e f g", "# # # # b c d e f g", None])
    )
    assert collect_as_dict(apply_rules(docs, rules).select("doc_id", "kept")) == {
        0: True,
        1: False,
        2: True,
    }


def test_preserves_extra_columns_and_overwrites_output_columns(spark):
    (row,) = collect_records(
        apply_rules(
            add_conflicting_columns(documents(spark, [(1, PROSE)]), "kept", "N_WORDS")
        )
    )
    assert (row["words"], row["a.b"], row["kept"], row["n_words"]) == (
        "own",
        "own",
        True,
        24,
    )
    assert apply_rules(documents(spark, [])).count() == 0


def test_query_keeps_high_quality_documents_without_shuffle_or_udf(spark, corpus_dir):
    result = rule_verdicts(spark, corpus_dir)
    assert not any(
        operator in get_physical_plan(result)
        for operator in ("Exchange", "Python", "Arrow")
    )
    verdicts = {row["doc_id"]: row for row in collect_records(result)}
    for doc in read_table_records(corpus_dir, "documents"):
        row, counts = verdicts[doc["doc_id"]], compute_base_counts(doc["text"])
        assert tuple(row[name] for name in BASE_COUNT_COLUMNS) == counts
        assert row["base_failed"] == (
            counts[0] < 20 or 100 * counts[4] > 30 * counts[0]
        )
        assert not (row["base_failed"] and row["kept"])
    labels = [
        label
        for label in read_table_records(corpus_dir, "labels")
        if not verdicts[label["doc_id"]]["base_failed"]
    ]
    assert sum(
        verdicts[label["doc_id"]]["kept"] == label["quality"] for label in labels
    ) >= 0.98 * len(labels)
