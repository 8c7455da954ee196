"""Tests for learned word lists. All toxic words are synthetic."""

from pathlib import Path

from pyspark.sql import functions as F

from tallyworks.llm.corpus import read_corpus_table
from tallyworks.llm.quality import make_blocklist_rule, run_cascade
from tallyworks.llm.word_lists import WordListConfig, learn_discriminative_words
from tallyworks.session import create_small_dataframe
from tests.comparing import assert_rows
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    generate_text,
    with_clashing_columns,
)


def make_labels_df(spark, rows):
    return with_clashing_columns(
        create_small_dataframe(spark, rows, "doc_id long, toxic int")
    ).withColumn("text", F.lit("extra"))


def test_learns_only_words_found_in_multiple_flagged_texts(spark):
    flagged_texts = [f'Everyday "Grömph"\tblarg, ... {i}' for i in range(20)] + [
        "copied grömph!"
    ] * 5
    clean_texts = [f"everyday text {i}" for i in range(3)] + ["a stray blarg"]
    docs_df = make_corpus_df(
        spark, [*enumerate(flagged_texts + clean_texts), *EDGE_CASE_ROWS]
    )
    label_rows = [
        (doc_id, int(doc_id < len(flagged_texts)))
        for doc_id in range(len(flagged_texts + clean_texts))
    ]
    labels_df = make_labels_df(
        spark,
        [
            *label_rows,
            (0, 0),
            (1, 1),
            (None, 1),
            (9004, None),
            (9001, 1),
            (9002, 1),
            (9006, 1),
        ],
    )
    assert learn_discriminative_words(docs_df, labels_df, "toxic") == [
        "grömph",
        "blarg",
    ]
    assert learn_discriminative_words(
        docs_df, labels_df, "toxic", WordListConfig(max_words=1)
    ) == ["grömph"]
    assert (
        learn_discriminative_words(
            docs_df, labels_df, "toxic", WordListConfig(sample_docs=2)
        )
        == []
    )


def test_empty_input_yields_blocklist_that_rejects_nothing(spark):
    docs_df = make_corpus_df(spark, EDGE_CASE_ROWS)
    assert (
        learn_discriminative_words(
            make_corpus_df(spark, []), make_labels_df(spark, [(1, 1)]), "toxic"
        )
        == []
    )
    rule = make_blocklist_rule(
        "abuse", learn_discriminative_words(docs_df, make_labels_df(spark, []), "toxic")
    )
    assert_rows(
        run_cascade(docs_df, [rule]),
        [(doc_id, True, None) for doc_id, _ in EDGE_CASE_ROWS],
    )


def test_blocklist_rule_threshold_scales_with_text_length(spark):
    two_matches = " grömph grömph"
    three_matches = ' Grömph, "grömph" GRöMPH!'
    texts = [
        generate_text(1, 297) + three_matches,
        generate_text(1, 98) + two_matches,
        generate_text(1, 298) + three_matches,
        generate_text(1, 99) + two_matches,
        "grömph",
    ]
    verdicts_df = run_cascade(
        make_corpus_df(spark, enumerate(texts)),
        [make_blocklist_rule("abuse", ["grömph"])],
    )
    assert_rows(
        verdicts_df.drop("rejected_by"),
        list(enumerate([False, False, True, True, True])),
    )


def test_learned_blocklist_rejects_toxic_and_keeps_clean_holdout_documents(
    spark, sample_tables
):
    data_dir = str(Path(sample_tables).with_name("sf0.1"))
    docs_df, labels_df = (
        read_corpus_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    is_holdout = F.col("doc_id") % 4 == 0
    rule = make_blocklist_rule(
        "abuse",
        learn_discriminative_words(docs_df, labels_df.filter(~is_holdout), "toxic"),
    )
    long_holdout_df = docs_df.filter(
        is_holdout & (F.size(F.split("text", r"\s+")) >= 50)
    )
    verdicts_df = run_cascade(long_holdout_df, [rule]).join(labels_df, "doc_id")
    keep_rate_by_label = dict(
        verdicts_df.groupBy("toxic").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rate_by_label[1] < 0.1 and keep_rate_by_label[0] > 0.995
