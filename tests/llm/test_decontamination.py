"""Tests for benchmark decontamination. The benchmark items and their modified copies are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyworks.llm import decontamination, queries
from tallyworks.llm.alignment import max_windowed_lcs, lcs_length
from tallyworks.llm.alphabet import alphabet
from tallyworks.llm.decontamination import (
    LeakSearchConfig,
    contamination_report,
    find_leaks,
)
from tallyworks.llm.latent_space import compute_corpus_gram, right_singular_vectors
from tallyworks.llm.passages import (
    PASSAGE_WORDS,
    NUM_TERMS,
    tfidf_norms,
    extract_passages,
    compute_idf_weights,
)
from tallyworks.session import create_small_dataframe
from tests.comparing import assert_rows, rows_of, run_sql
from tests.llm.brute_force import subsequence_length
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    replace_random_words,
    generate_text,
    with_clashing_columns,
)


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 4), max_size=80), st.lists(st.integers(0, 5), max_size=80)
)
def test_lcs_length_matches_dynamic_programming_reference(left, right):
    assert lcs_length(left, right) == subsequence_length(left, right)


def test_windowed_lcs_ignores_widely_scattered_words():
    item_words = list(range(1, 13))
    assert (
        max_windowed_lcs(item_words, [0] * 50 + item_words + [0] * 50, at_least=8) == 12
    )
    assert (
        max_windowed_lcs(
            item_words,
            [word for item_word in item_words for word in (item_word, 0, 0, 0)],
            at_least=8,
        )
        == 0
    )


def test_passages_cover_every_word_and_count_repeated_terms():
    passages = extract_passages(
        alphabet(),
        pa.array(["", "a A a, b", generate_text(1, 33), generate_text(2, 48)]),
    )
    assert list(zip(passages.text, passages.first_word)) == [
        (1, 0),
        (2, 0),
        (2, 16),
        (3, 0),
        (3, 16),
    ]
    assert tfidf_norms(passages.terms(), np.append(np.ones(NUM_TERMS - 1), 0))[
        0
    ] == pytest.approx(10**0.5)


def test_randomised_svd_finds_leading_singular_vectors(spark):
    rng = np.random.default_rng(1)
    terms = [
        rng.integers(0, 6, PASSAGE_WORDS) + 6 * topic
        for topic in rng.choice(4, 600, p=[0.4, 0.3, 0.2, 0.1])
    ]
    weights = rng.uniform(1, 2, NUM_TERMS).astype(np.float32)
    matrix = np.array([np.bincount(row, minlength=24) * weights[:24] for row in terms])
    _, expected_values, expected_vectors = np.linalg.svd(
        matrix / np.linalg.norm(matrix, axis=1, keepdims=True), full_matrices=False
    )

    passages_df = create_small_dataframe(
        spark, [(row.tolist(), 1.0) for row in terms], "terms array<int>, scale double"
    )
    basis, singular_values = right_singular_vectors(
        passages_df, weights, dimensions=4, power_steps=2
    )
    assert singular_values == pytest.approx(expected_values[:4], rel=1e-3)
    assert np.abs(expected_vectors[:4] @ basis.of(np.arange(24))) == pytest.approx(
        np.eye(4), abs=0.01
    )


def test_single_pass_corpus_gram_gives_singular_values_of_all_passages(spark):
    rng = random.Random(2)
    topics = [[f"{topic}{word}" for word in "abc"] for topic in "klm"]
    texts = [
        " ".join(rng.choices(rng.choice(topics), k=rng.randint(0, 400)))
        for _ in range(500)
    ]
    docs_df = make_corpus_df(spark, list(enumerate([*texts, None])))
    terms = extract_passages(alphabet(), pa.array(texts)).terms()
    weights, count = compute_idf_weights(docs_df)
    matrix = np.stack(
        [(terms == term).sum(axis=1) * weights[term] for term in np.unique(terms)],
        axis=1,
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)

    passages_df = create_small_dataframe(
        spark, [(terms[0].tolist(), 1.0)], "terms array<int>, scale double"
    )
    _, singular_values = right_singular_vectors(
        passages_df, weights, 6, corpus=compute_corpus_gram(docs_df, weights, count, 6)
    )
    assert singular_values == pytest.approx(
        np.linalg.svd([*matrix, matrix[0]], compute_uv=False)[:6], rel=1e-3
    )


def test_every_document_in_large_corpus_contributes_to_latent_space(spark, monkeypatch):
    svd_results = []

    def svd_spy(*args, **kwargs):
        svd_results.append(right_singular_vectors(*args, **kwargs))
        return svd_results[-1]

    monkeypatch.setattr(decontamination, "right_singular_vectors", svd_spy)
    texts = [f"entry {i}" for i in range(6000)]
    benchmark_df = create_small_dataframe(
        spark, [(1, generate_text(1, 20))], "item_id int, text string"
    )
    assert find_leaks(
        make_corpus_df(spark, list(enumerate(texts))), benchmark_df
    ).isEmpty()
    doc_specific_terms = extract_passages(
        alphabet(with_digits=True), pa.array(texts)
    ).terms()[:, 1]
    assert svd_results[0][0].of(doc_specific_terms).any(axis=1).all()


def test_quote_and_paraphrase_detection_matches_brute_force(spark):
    rng = random.Random(6)
    items = {
        item_id: generate_text(100 + item_id, rng.randint(15, 60))
        for item_id in range(120)
    }

    def pad_with_text(seed, text):
        return f"{generate_text(seed, rng.randint(0, 70))} {text} {generate_text(-seed - 5000, rng.randint(0, 70))}"

    reworded_items = {
        item_id: replace_random_words(text, len(text.split()) // 4, item_id)
        for item_id, text in items.items()
    }
    paraphrases = [
        (item_id, pad_with_text(1000 + item_id, text))
        for item_id, text in reworded_items.items()
    ]
    partial_quote = " ".join(
        word if i % 5 < 3 else "other"
        for i, word in enumerate(generate_text(50, 40).split())
    )
    rows = [
        *EDGE_CASE_ROWS,
        *paraphrases,
        *[(500 + i, generate_text(2000 + i, 200)) for i in range(50)],
        (600, f"{EDGE_CASE_ROWS[3][1]} {items[0].upper().replace(' ', ', ')}"),
        *[(None, items[1])] * 2,
        (601, pad_with_text(7000, partial_quote + " Answer: 1234")),
        (602, pad_with_text(7001, partial_quote + " Answer: 99")),
        (603, pad_with_text(7002, "Quick zebras vex")),
        (604, pad_with_text(7003, "Quick vex zebras")),
    ]
    edge_case_items = [
        (0, items[0], None),
        (200, generate_text(50, 40), "1234"),
        (201, "quick zebras vex", ""),
        (202, None, "?"),
    ]
    all_items = [(*item, None) for item in items.items()] + edge_case_items
    benchmark_df = create_small_dataframe(
        spark, all_items, "item_id int, text string, key string"
    )
    docs_df = make_corpus_df(spark, rows)
    config = LeakSearchConfig(dimensions=32, batch_passages=128)
    leaks_df = find_leaks(docs_df, with_clashing_columns(benchmark_df), "key", config)
    actual_pairs = set(rows_of(leaks_df.select("doc_id", "item_id")))

    def overlap_ratio(item_text, text):
        return max_windowed_lcs(item_text.split(), text.split(), 8) / len(
            item_text.split()
        )

    expected_pairs = {
        (doc_id, item_id)
        for doc_id, text in paraphrases
        for item_id in items
        if overlap_ratio(items[item_id], text) >= 0.7
    }
    assert len(expected_pairs) == len(items) and len(
        actual_pairs & expected_pairs
    ) >= 0.95 * len(expected_pairs)
    assert actual_pairs - expected_pairs == {
        (600, 0),
        (None, 1),
        (601, 200),
        (603, 201),
    }
    expected_report = [
        (
            doc_id,
            (
                text == items[1]
                if doc_id is None
                else any(doc_id == pair[0] for pair in actual_pairs)
            ),
        )
        for doc_id, text in rows
    ]
    assert_rows(
        contamination_report(docs_df, leaks_df).select("doc_id", "contaminated"),
        expected_report,
    )


def test_query_flags_exactly_the_documents_containing_a_benchmark_item(
    spark, corpus_tables
):
    reference_sql = "SELECT doc_id, EXISTS (FROM benchmark b WHERE contains(d.text, b.text)) FROM documents d"
    result_df = queries.benchmark_contamination(spark, corpus_tables).select(
        "doc_id", "contaminated"
    )
    assert_rows(result_df, rows_of(run_sql(corpus_tables, reference_sql)))
