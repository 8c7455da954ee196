import random
from fractions import Fraction

import pytest
from pyspark import cloudpickle

from tallyworks.llm import queries, set_join
from tallyworks.llm.corpus import prefilter_by_bitmap
from tallyworks.llm.line_dedup import LineDedupConfig, _sketch_with_spark, dedup_lines
from tallyworks.session import create_small_dataframe
from tests.comparing import assert_rows
from tests.llm.brute_force import deduplicate_lines
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    replace_random_words,
    generate_text,
)


def make_sets_near_threshold(seed: int) -> list[list[str]]:
    """Generate variants of base word sets of many sizes, each dropping or adding up to about a quarter of the words."""
    rng, word_sets = random.Random(seed), []
    vocabulary = [f"w{i}" for i in range(3000)]
    for size in [*range(1, 20), 28, 31, 32, 56, 63, 64, 70, 120, 128, 250, 600]:
        base_words = rng.sample(vocabulary[: 5 * size], size)
        for _ in range(8):
            num_dropped, num_added = (
                rng.randint(0, size // 4 + 1) * rng.randint(0, 1) for _ in range(2)
            )
            word_sets.append(
                sorted(
                    {
                        *rng.sample(base_words, max(size - num_dropped, 1)),
                        *rng.sample(vocabulary, num_added),
                    }
                )
            )
    rng.shuffle(word_sets)
    return word_sets


@pytest.mark.parametrize("similarity", ["0.5", "0.8", "0.95"])
def test_candidate_filters_have_no_false_negatives_and_few_false_positives(
    spark, capsys, similarity
):
    word_sets, jaccard = make_sets_near_threshold(1), set_join.JaccardThreshold(
        Fraction(similarity)
    )
    df = create_small_dataframe(
        spark, enumerate(word_sets), "set_id long, words array<string>"
    )
    sketches_df = set_join.sketch_sets(
        df, set_join.rarity_table(set_join.slot_counts(df)), jaccard
    )
    sketches_df.explain()
    assert (
        " AS rarity#" not in capsys.readouterr().out
    ), "The rarity table would be copied into every row"
    joined_df = set_join.join_prefix_entries(
        set_join.index_entries(sketches_df, jaccard),
        set_join.probe_entries(sketches_df),
        jaccard,
    )
    overlap_counts = (
        joined_df.groupBy("smaller.set_id", "larger.set_id", "needed").count().collect()
    )
    candidate_pairs = {
        frozenset(pair)
        for *pair, min_overlap, count in overlap_counts
        if count >= min_overlap
    }
    word_sets = list(map(set, word_sets))
    all_pairs = [(i, j) for i in range(len(word_sets)) for j in range(i)]
    true_matches = {
        frozenset((a, b))
        for a, b in all_pairs
        if len(word_sets[a] & word_sets[b])
        >= len(word_sets[a] | word_sets[b]) * jaccard.threshold
    }
    assert len(true_matches) > 50 and true_matches <= candidate_pairs
    assert len(candidate_pairs - true_matches) < len(all_pairs) / 50


@pytest.mark.parametrize("vectorised", [False, True])
def test_dedup_lines_matches_brute_force(spark, distributed, vectorised):
    lines = [" ".join(words) for words in make_sets_near_threshold(2)]
    cluster_lines = [
        replace_random_words(
            generate_text(7, 40), edits=1 + seed % 7 // 5 * 3, seed=seed
        )
        for seed in range(150)
    ]
    # These match a cluster line that is already marked as a duplicate; some of them match no other line.
    peripheral_lines = [
        replace_random_words(line, 4, seed)
        for seed, line in enumerate(cluster_lines[:30], 1000)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *[(doc_id, "\n".join(lines[doc_id::40])) for doc_id in range(40)],
        *[
            (100 + i, f"All rights reserved\n\n{line}\n")
            for i, line in enumerate(cluster_lines + peripheral_lines[15:])
        ],
        *[(-i, line) for i, line in enumerate(peripheral_lines[:15], 1)],
        (500, "a b c d\nD  C\tb a a\r\na b c d e\na b c d e f\na b c"),
        (501, "ΟΔΟΣ İÉ\nοδος i\u0307é\nοδοσ ié"),
        (9100, replace_random_words(EDGE_CASE_ROWS[3][1], 100, seed=0)),
    ]
    expected = deduplicate_lines(rows)
    assert (500, "a b c d\na b c", 5, [1, 2, 3]) in expected and (
        9100,
        "",
        1,
        [0],
    ) in expected
    assert_rows(
        dedup_lines(
            make_corpus_df(spark, rows), LineDedupConfig(vectorised=vectorised)
        ),
        expected,
    )


def test_query_uses_no_python_udfs(spark, monkeypatch, tmp_path):
    rows = [(1, "a b c d\ne f"), (2, "A b\tc d e\ng"), (None, "g\nb c d e")]
    create_small_dataframe(spark, rows, "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    monkeypatch.setattr(
        cloudpickle,
        "dumps",
        lambda *_, **__: pytest.fail("A Python function was sent to the tasks"),
    )
    assert_rows(
        queries.deduplicated_lines(spark, str(tmp_path)).drop("n_removed"),
        deduplicate_lines(rows),
    )


def test_exact_dedup_counting_and_sketching_share_one_input_scan(spark):
    rows = [
        (1, "a b c d\n \t\ne f"),
        (2, " D  c\tb a a \r\ng"),
        (None, "G\n\nb c d e"),
        (3, None),
    ]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs_df = create_small_dataframe(spark, rows, "doc_id long, text string")
    sketches_df = _sketch_with_spark(
        docs_df.mapInArrow(count_rows, docs_df.schema),
        set_join.JaccardThreshold(Fraction("0.8")),
        10,
    )
    actual = [(row.doc_id, row.line_no, row.size) for row in sketches_df.collect()]
    assert rows_read.value == len(rows)
    assert sorted(actual, key=str) == [(1, 0, 4), (1, 2, 2), (2, 1, 1), (None, 2, 4)]


def test_bitmap_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    docs_df = create_small_dataframe(
        spark, [(None,), *[(doc_id,) for doc_id in range(-500, 500)]], "doc_id int"
    )
    target_ids = {None, *range(-500, 500, 5)}
    filtered_rows = prefilter_by_bitmap(
        docs_df,
        create_small_dataframe(
            spark, [(doc_id,) for doc_id in target_ids], "doc_id long"
        ),
    ).collect()
    assert (
        target_ids <= {row.doc_id for row in filtered_rows}
        and len(filtered_rows) < len(target_ids) + 10
    )


def test_empty_input_returns_empty_result(spark):
    assert dedup_lines(
        make_corpus_df(spark, []), LineDedupConfig(passes=1, vectorised=True)
    ).isEmpty()


@pytest.mark.parametrize(
    "options", [{"similarity": 0.4}, {"similarity": 1.1}, {"passes": 0}]
)
def test_rejects_unsupported_config(spark, options):
    with pytest.raises(ValueError):
        dedup_lines(make_corpus_df(spark, []), LineDedupConfig(**options))
