import hashlib

import corpus_pipeline
from tallyworks.session import create_small_dataframe, stage_as_parquet
from tallyworks.sources.datasets import table_path
from tests.comparing import assert_rows
from tests.llm.brute_force import library_encoding
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    generate_text,
    with_extra_values,
)

EXTRA_COLUMNS_DDL = ", lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_text(30, 25)


def write_benchmark(spark, root, items):
    create_small_dataframe(
        spark, enumerate(items), "item_id long, text string"
    ).write.parquet(table_path(root, "benchmark"))


def make_document_rows(rows):
    return [
        (
            doc_id,
            text,
            "ka" if doc_id == 9004 else None,
            None,
            None if text is None else len(text),
        )
        for doc_id, text in rows
    ]


def test_each_stage_returns_expected_rows_and_handles_edge_cases(spark, root):
    write_benchmark(spark, root, [BENCHMARK_ITEM])
    body = generate_text(31, 300)
    footer = generate_text(32, 12)
    wordless_rows = EDGE_CASE_ROWS[:3]
    regular_rows = [
        (1, f"{body}\n{footer}"),
        (2, f"{generate_text(33, 50)}\n{footer}"),
        (3, f"{body}\n{footer}"),
        (4, f"{body[:500]}{body[500:].replace(' ', chr(10), 1)} {footer}"),
        (5, f"{generate_text(34, 50)} {BENCHMARK_ITEM}"),
    ]
    edge_case_rows = [EDGE_CASE_ROWS[3], *EDGE_CASE_ROWS[5:]]
    after_language_filter = [*edge_case_rows, *regular_rows]
    after_line_dedup = [
        *edge_case_rows,
        regular_rows[0],
        (2, generate_text(33, 50)),
        *regular_rows[3:],
    ]
    after_doc_dedup = [row for row in dict.fromkeys(after_line_dedup) if row[0] != 4]
    after_decontamination = after_doc_dedup[:-1]

    # The first stage drops rows without words, so they are added back to the input of each later stage.
    stage_cases = [
        ([*after_language_filter, (6, "123 456"), (7, "漢字")], after_language_filter),
        (after_language_filter, [*after_line_dedup, *wordless_rows]),
        (after_line_dedup, [*after_doc_dedup, wordless_rows[0]]),
        (after_doc_dedup, [*after_decontamination, *wordless_rows]),
    ]
    for (_, stage), (input_rows, expected_rows) in zip(
        corpus_pipeline.STAGES, stage_cases
    ):
        docs_df = stage_as_parquet(
            make_corpus_df(
                spark,
                make_document_rows([*input_rows, *wordless_rows]),
                EXTRA_COLUMNS_DDL,
            ),
            "documents",
        )
        result_df = stage(spark, docs_df, root)
        assert result_df.dtypes == docs_df.dtypes
        assert_rows(result_df, with_extra_values(make_document_rows(expected_rows)))

    expected_encodings = []
    for doc_id, text in [*after_decontamination, *wordless_rows]:
        token_ids = library_encoding().encode_ordinary(text or "")
        expected_encodings.append(
            (
                doc_id,
                len(token_ids),
                token_ids,
                hashlib.sha256((text or "").encode()).hexdigest(),
            )
        )
    _, encode = corpus_pipeline.STAGES[-1]
    assert_rows(
        encode(
            spark,
            make_corpus_df(
                spark,
                make_document_rows([*after_decontamination, *wordless_rows]),
                EXTRA_COLUMNS_DDL,
            ),
            root,
        ),
        expected_encodings,
    )


def test_empty_tables_pass_through_all_stages(spark, root):
    write_benchmark(spark, root, [])
    make_corpus_df(spark, [], EXTRA_COLUMNS_DDL).write.parquet(
        table_path(root, "documents")
    )
    result_df = corpus_pipeline.run(spark, root)
    assert (
        result_df.columns == ["doc_id", "n_tokens", "token_ids", "decoded_sha256"]
        and result_df.isEmpty()
    )
