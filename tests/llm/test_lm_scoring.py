import math
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallyworks.llm import queries
from tallyworks.llm.lm_scoring import score_documents
from tests.comparing import assert_rows
from tests.llm.brute_force import lower_ascii, words_of
from tests.llm.texts import EDGE_CASE_ROWS, make_corpus_df, generate_text


class ReferencePpm:
    def __init__(self, texts, order):
        self.order = order
        self.counts = defaultdict(Counter)
        for context, symbol in (event for text in texts for event in self.events(text)):
            for start in range(order + 1):
                self.counts[context[start:]][symbol] += 1

    def events(self, text):
        data = b"\xff" * self.order + (text or "").encode() + b"\xff"
        return [
            (data[i - self.order : i], data[i]) for i in range(self.order, len(data))
        ]

    def probability(self, context, symbol):
        escape_prob, excluded = 1.0, set()
        for symbol_counts in filter(
            None, (self.counts.get(context[start:]) for start in range(self.order + 1))
        ):
            total = sum(
                n
                for seen_symbol, n in symbol_counts.items()
                if seen_symbol not in excluded
            ) + len(symbol_counts)
            if symbol in symbol_counts:
                return escape_prob * symbol_counts[symbol] / total
            escape_prob *= len(symbol_counts) / total
            excluded |= symbol_counts.keys()
        return escape_prob / (256 - len(excluded))

    def score(self, text):
        return math.fsum(
            n * math.log10(self.probability(*event))
            for event, n in Counter(self.events(text)).items()
        )


def expected_scores(rows, training_texts, order):
    def tokenize(text):
        return [*words_of(lower_ascii(text)), None]

    counts = Counter(token for text in training_texts for token in tokenize(text))
    model = ReferencePpm(training_texts, order)
    total = counts.total()
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        unigram_score = math.fsum(
            math.log10((n + 1) / (total + len(counts) + 1)) for n in token_counts
        )
        yield doc_id, len(token_counts), sum(
            map(bool, token_counts)
        ), total, unigram_score, model.score(text)


def test_reference_ppm_probabilities_sum_to_one():
    model = ReferencePpm(["abracadabra", "barbara"], 3)
    for context in (b"abr", b"xbr", b"xxa", b"xyz"):
        assert math.fsum(
            model.probability(context, symbol) for symbol in range(256)
        ) == pytest.approx(1)


def test_edge_case_scores_match_reference_across_batches_and_blocks(
    spark, configure, distributed
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 100})
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text(9, 40)),
        (2, "KALO Quizzical zebras"),
        (3, None),
    ]
    scores_df = score_documents(
        make_corpus_df(spark, rows), F.col("doc_id") > 9000, order=3, block_bytes=15_000
    )
    training_texts = [text for doc_id, text in rows if doc_id and doc_id > 9000]
    assert_rows(
        scores_df.drop("code_bits", "bits_per_byte"),
        expected_scores(rows, training_texts, 3),
    )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scores_df = score_documents(make_corpus_df(spark, [(1, "né")]), F.lit(False))
    assert_rows(scores_df.drop("score"), [(1, 2, 0, 0, 0.0, 32.0, 8.0)])
    assert score_documents(make_corpus_df(spark, [])).isEmpty()


def test_query_trains_on_all_but_held_out_fold(spark, corpus_tables, sample_documents):
    rows = [(doc["doc_id"], doc["text"]) for doc in sample_documents]
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in rows
    }
    expected = expected_scores(
        rows, [text for doc_id, text in rows if not is_held_out[doc_id]], 4
    )
    scores_df = queries.language_model_scores(spark, corpus_tables).drop(
        "code_bits", "bits_per_byte"
    )
    assert_rows(
        scores_df, [(doc_id, is_held_out[doc_id], *rest) for doc_id, *rest in expected]
    )
