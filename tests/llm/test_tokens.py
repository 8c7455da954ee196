import hashlib
import math
import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyworks.llm import queries
from tallyworks.llm.bpe import decode_tokens, encode_documents
from tallyworks.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from tallyworks.llm.vocabulary import Vocabulary, read_vocabulary
from tallyworks.session import stage_as_parquet
from tallyworks.sources.datasets import table_path
from tests.comparing import assert_rows
from tests.llm.brute_force import library_encoding
from tests.llm.texts import EDGE_CASE_ROWS, make_corpus_df

TEXT_FRAGMENTS = [
    *"'' \n\t!sletrv1é漢\U0001f600\u00a0 \x1c\x85",
    "  ",
    "'ll",
    "'re",
    " the",
    "<|endoftext|>",
    "a" * 40,
]
TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(
    st.characters(max_codepoint=0x52F)
)


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


def library_ids(text):
    return library_encoding().encode_ordinary(text or "")


@settings(deadline=None, database=None, max_examples=40)
@given(st.lists(TEXT_STRATEGY, min_size=1))
def test_sliced_array_encoding_matches_reference_tokenizer_and_round_trips(
    vocabulary, texts
):
    token_ids = vocabulary.encode(pa.array(["not in the slice", *texts])[1:])
    assert token_ids.to_pylist() == list(map(library_ids, texts))
    assert vocabulary.decode(token_ids).to_pylist() == [text.encode() for text in texts]


def test_long_piece_encoding_matches_reference_tokenizer(vocabulary):
    texts = [
        "".join(random.Random(1).choices("theingaé", k=20_000)),
        "=" * 5001,
        " " * 3000 + "x",
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == list(
        map(library_ids, texts)
    )


def test_encode_merges_leftmost_tie_first_and_skips_merges_on_exact_match():
    toy_vocabulary = Vocabulary(
        [*(bytes([byte]) for byte in range(256)), b"aa", b"xyz"]
    )
    assert toy_vocabulary.encode(pa.array(["aaa", "xyz", "xyzz"])).to_pylist() == [
        [256, 97],
        [257],
        list(b"xyzz"),
    ]


@pytest.mark.parametrize(("chunk_chars", "overlap_chars"), [(5, 5), (23, 9)])
def test_chunked_encoding_matches_full_text_encoding(
    spark, vocabulary, chunk_chars, overlap_chars
):
    rng = random.Random(chunk_chars)
    rows = [
        (i, "".join(rng.choices(TEXT_FRAGMENTS[: rng.randint(3, 30) + 2], k=i)))
        for i in range(200)
    ]
    rows += [*EDGE_CASE_ROWS[:3], *EDGE_CASE_ROWS[4:]]
    encoded_df = encode_documents(
        make_corpus_df(spark, rows), vocabulary, chunk_chars, overlap_chars
    )
    expected = [
        (doc_id, library_ids(text), (text or "").encode()) for doc_id, text in rows
    ]
    assert_rows(
        encoded_df.withColumn("bytes", decode_tokens("token_ids", vocabulary)), expected
    )


def test_bpe_round_trip_query_returns_checksums_for_edge_cases(spark, root):
    make_corpus_df(spark, EDGE_CASE_ROWS).write.parquet(table_path(root, "documents"))
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        token_ids = library_ids(text)
        payloads = struct.pack(f"<{len(token_ids)}I", *token_ids), (text or "").encode()
        expected.append(
            (
                doc_id,
                len(token_ids),
                *[hashlib.sha256(payload).hexdigest() for payload in payloads],
            )
        )
    assert_rows(queries.bpe_round_trip(spark, root), expected)


def test_length_histogram_yields_totals_quantiles_and_truncated_totals(spark, root):
    rows = [*EDGE_CASE_ROWS, *[(i, " the" * (i % 7)) for i in range(20)]]
    make_corpus_df(spark, rows).write.parquet(table_path(root, "documents"))
    lengths = sorted(len(library_ids(text)) for _, text in rows)
    histogram_df = stage_as_parquet(
        queries.token_length_histogram(spark, root), "histogram"
    )

    def count_retained_tokens(limit):
        return sum(min(length, limit) for length in lengths)

    expected = []
    for n in set(lengths):
        tail_lengths = lengths[lengths.index(n) :]
        cumulative_fraction = sum(length <= n for length in lengths) / 30
        expected.append(
            (
                n,
                lengths.count(n),
                len(tail_lengths),
                sum(tail_lengths),
                count_retained_tokens(n),
                cumulative_fraction,
                30,
                sum(lengths),
            )
        )
    assert_rows(histogram_df, expected)
    quantiles = [
        (decile / 10, lengths[max(math.ceil(decile * 3), 1) - 1])
        for decile in range(11)
    ]
    assert_rows(
        length_quantiles(histogram_df, [probability for probability, _ in quantiles]),
        quantiles,
    )
    expected_totals = [
        (
            n,
            sum(length > n for length in lengths),
            sum(lengths) - count_retained_tokens(n),
            count_retained_tokens(n),
        )
        for n in (0, 3, 100, 10**12)
    ]
    assert_rows(
        truncated_totals(histogram_df, [row[0] for row in expected_totals]),
        expected_totals,
    )


def test_length_histogram_is_empty_for_empty_input(spark, vocabulary):
    assert length_histogram(make_corpus_df(spark, []), vocabulary).isEmpty()
