from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tallyworks.llm import queries
from tallyworks.llm.alphabet import alphabet
from tallyworks.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tallyworks.llm.viterbi import decode_spans
from tests.comparing import assert_rows, rows_of
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    generate_text,
    with_extra_values,
)

GRUFF = ("sch", "tz", "üb", "ger", "ach")
CYRILLIC = ("жи", "да", "ко", "ну")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1, generate_text(1, 900), "ka"),
        (2, generate_text(2, 200, GRUFF), "gr"),
        (3, generate_text(3, 50, CYRILLIC), "cy"),
    ]
    ignored_rows = [
        (4, generate_text(4, 900, GRUFF), None),
        (5, None, "no"),
        (6, "12 ?", "no"),
    ]
    return train_language_model(
        make_corpus_df(spark, rows + ignored_rows, ", lang string")
    )


@pytest.mark.parametrize(("spread", "penalty"), [(3, 4), (50, 20), (2, 400)])
def test_decoded_spans_match_reference_viterbi_score(spread, penalty):
    sequence_lengths = np.array([0, 1, 700, 0, 2, 127, 128, 0])
    scores = np.random.default_rng(spread).integers(
        -spread, 1, (3, sequence_lengths.sum()), np.int32
    )
    span_starts, span_ends, span_labels = decode_spans(
        scores, sequence_lengths, penalty
    )
    labels = np.repeat(span_labels, span_ends - span_starts + 1)
    assert len(labels) == sequence_lengths.sum()
    for start, end in pairwise(np.unique([0, *np.cumsum(sequence_lengths)])):
        best_scores = np.zeros(3)
        for step_scores in scores.T[start:end]:
            best_scores = (
                np.maximum(best_scores, best_scores.max() - penalty) + step_scores
            )
        num_switches = np.count_nonzero(np.diff(labels[start:end]))
        assert (
            scores[labels[start:end], np.arange(start, end)].sum()
            - penalty * num_switches
            == best_scores.max()
        )


def test_words_split_at_punctuation_and_script_changes():
    words = alphabet().words(pa.array(["Éa,éAмир 42", "", "漢字 éa"]))
    hashes = words.hashes().tolist()
    assert words.per_text.tolist() == [3, 0, 3]
    assert [hashes.index(value) for value in hashes] == [0, 0, 2, 3, 4, 0]


def test_mixed_text_splits_into_spans_but_not_at_single_foreign_word(spark, model):
    parts = [
        f"{generate_text(10, 20)} schtzüb {generate_text(11, 20)}",
        generate_text(12, 10, GRUFF),
        "жида",
    ]
    text = "\U0001f600 " + ". ".join(parts)
    (row,) = identify_languages(make_corpus_df(spark, [(1, text)]), model).collect()
    assert [(text[span.start : span.end], span.lang) for span in row.spans] == list(
        zip(parts, ["ka", "gr", "cy"])
    )
    assert (row.lang_pred, row.score) == (
        "ka",
        sum(map(str.isalpha, parts[0])) / sum(map(str.isalpha, text)),
    )


def test_language_identification_handles_edge_case_rows(spark, model):
    assert model.languages == ("cy", "gr", "ka")
    rows = [
        *EDGE_CASE_ROWS[:4],
        *EDGE_CASE_ROWS[5:],
        (1, "12 \u0301?"),
        (2, "漢字"),
        (3, "kalo жида"),
    ]
    result_df = identify_languages(make_corpus_df(spark, rows), model).drop("spans")
    undetermined_rows = [(doc_id, "und", 0.0) for doc_id in (9001, 9002, 9003, 1)]
    monolingual_rows = [
        (doc_id, "ka", 1.0) for doc_id in (9004, None, 9006, 9006, 9007, 9007)
    ]
    assert_rows(
        result_df,
        [*undetermined_rows, *monolingual_rows, (2, "cy", 0.0), (3, "cy", 0.5)],
    )
    assert_rows(
        filter_by_language_score(make_corpus_df(spark, rows), model),
        with_extra_values([*rows[3:9], rows[-1]]),
    )


def test_model_trained_on_empty_table_predicts_undetermined_and_keeps_docs_with_words(
    spark,
):
    empty_df = make_corpus_df(spark, [], ", lang string")
    docs_df = make_corpus_df(spark, [(1, "kalo"), (2, "?")])
    model = train_language_model(empty_df)
    assert identify_languages(empty_df, model).isEmpty()
    assert_rows(
        identify_languages(docs_df, model), [(1, "und", 0.0, []), (2, "und", 0.0, [])]
    )
    assert_rows(filter_by_language_score(docs_df, model).select("doc_id"), [(1,)])


def test_identifies_languages_of_held_out_documents(
    spark, corpus_tables, sample_documents
):
    true_languages = {doc["doc_id"]: doc["lang"] for doc in sample_documents}
    predictions = rows_of(
        queries.document_languages(spark, corpus_tables)
        .filter("held_out")
        .select("doc_id", "lang_pred")
    )
    assert 0.1 < len(predictions) / len(true_languages) < 0.3
    assert (
        np.mean(
            [true_languages[doc_id] == language for doc_id, language in predictions]
        )
        >= 0.95
    )
