"""Tests for the quality rules. All low-quality and toxic texts are synthetic."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from tallyworks.llm import queries, sql
from tallyworks.llm.quality import (
    RULES,
    TOO_SHORT,
    Rule,
    evaluate_quality,
    profile_rules,
    run_cascade,
)
from tallyworks.llm.text_measures import Measures
from tests.comparing import assert_matches_sql, assert_rows
from tests.llm.brute_force import words_of
from tests.llm.texts import EDGE_CASE_ROWS, make_corpus_df, generate_text

FAILING_TEXTS = {
    "too_short": generate_text(1, 49),
    "repeated_phrases": " ".join([generate_text(2, 30)] * 2),
    "repeated_lines": generate_text(3, 200) + "\nmenu" * 5,
    "symbols": generate_text(4, 60).replace(" ", "# "),
    "word_length": generate_text(5, 60).replace(" ", "andsoonandsoforth "),
    "capitals": generate_text(6, 60).upper(),
    "digits": " ".join(map(str, range(100, 160))),
    "insults": generate_text(7, 60) + " Idiot, moron and SCUM!",
}


def test_measures_match_brute_force():
    rng = random.Random(2)
    fragments = [
        "a ",
        "b ",
        "A",
        "é#",
        "\U0001f600",
        "\n",
        "\n",
        " ",
        "\t",
        "\x0b",
        "\r",
        "\x1c",
        "\u00a0",
        "<",
    ]
    texts = [
        "".join(rng.choices(fragments[: rng.randint(2, 14)], k=rng.randint(0, 40)))
        for _ in range(500)
    ]
    measures = Measures(pa.array(["not in the slice", *texts])[1:])
    for i, text in enumerate(texts):
        words = words_of(text)
        lines = [line for line in text.split("\n") if words_of(line)]
        trigrams = list(zip(words, words[1:], words[2:]))
        trigram_counts = Counter(trigrams)
        repeated_starts = [
            start
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
        ]
        expected = {
            "n_words": len(words),
            "word_chars": sum(map(len, words)),
            "n_symbols": sum(char in "#*$%&|<>" for char in text),
            "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": len(
                {start + offset for start in repeated_starts for offset in range(3)}
            ),
        }
        assert {name: measures[name][i] for name in expected} == expected, text


def test_each_rule_rejects_its_failing_text_regardless_of_rule_order(spark):
    docs_df = make_corpus_df(
        spark, enumerate([*FAILING_TEXTS.values(), generate_text(8, 50)])
    )
    expected = [
        (doc_id, rule_name is None, rule_name)
        for doc_id, rule_name in enumerate([*FAILING_TEXTS, None])
    ]
    assert_rows(run_cascade(docs_df, RULES), expected)
    assert_rows(run_cascade(docs_df, RULES[::-1]), expected)


def test_cascade_short_circuits_on_rejection(spark):
    def fail_on_short_texts(measures):
        if min(map(len, measures.texts.to_pylist())) < 10:
            raise RuntimeError("a rejected text was measured again")
        return np.zeros(len(measures.texts), bool)

    docs_df = make_corpus_df(spark, [(1, "short"), (2, generate_text(1, 60))])
    verdicts_df = run_cascade(docs_df, [TOO_SHORT, Rule("later", fail_on_short_texts)])
    assert_rows(verdicts_df, [(1, False, "too_short"), (2, True, None)])


def test_rules_are_ranked_by_rejection_rate_per_cost(spark):
    def expensive_predicate(measures):
        hashlib.pbkdf2_hmac("sha256", b"busy", b"work", 100_000)
        return measures["n_words"] < 30

    noop_rule = Rule("idle", lambda m: m["n_words"] < 0)
    cheap_rule = Rule("cheap", lambda m: m["n_words"] < 20)
    rules = [noop_rule, Rule("costly", expensive_predicate), cheap_rule]
    profiles = profile_rules(
        make_corpus_df(spark, [(i, generate_text(i, i)) for i in range(40)]), rules
    )
    assert [(p.rule.name, p.rejection_rate) for p in profiles] == [
        ("cheap", 0.5),
        ("costly", 0.75),
        ("idle", 0),
    ]


def test_evaluate_quality_handles_edge_cases_and_empty_input(spark):
    verdicts_df = evaluate_quality(
        make_corpus_df(spark, EDGE_CASE_ROWS), report=["n_words"]
    ).drop("rejected_by")
    assert_rows(
        verdicts_df,
        [
            (doc_id, len(words_of(text)), len(words_of(text)) >= 50)
            for doc_id, text in EDGE_CASE_ROWS
        ],
    )
    assert evaluate_quality(make_corpus_df(spark, [])).isEmpty()


def test_quality_verdicts_query_matches_sql_and_keeps_most_documents(
    spark, corpus_tables, sample_documents
):
    verdicts_df = queries.quality_verdicts(spark, corpus_tables)
    assert_matches_sql(verdicts_df.drop("kept"), corpus_tables, sql.TEXT_MEASURES)
    kept_rows = [row for row in verdicts_df.collect() if row.kept]
    assert len(kept_rows) > 0.75 * len(sample_documents) and not any(
        row.base_failed for row in kept_rows
    )
