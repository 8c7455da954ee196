"""Score documents by code length under a pretrained PPM model, alongside a unigram baseline.

Both models grow with the corpus, so neither is broadcast or pruned. Documents are hash-partitioned into blocks of
bounded size. Each block emits its distinct words and byte n-grams with their counts in its training texts. These counts
are aggregated into the models, and each block is joined back to only the entries it emitted. This avoids skew: even a
word that makes up a third of the corpus produces just one row per block.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm import ppm
from tallyworks.llm.batches import (
    sizes_to_offsets,
    split_on_whitespace,
    iter_text_slices,
)
from tallyworks.llm.corpus import workspace
from tallyworks.session import stage_as_parquet

BLOCK_BYTES = 16 << 20

# End-of-text token. A space cannot collide with a real word.
_END_TOKEN = " "


def score_documents(
    docs: DataFrame,
    learn_from: Column | None = None,
    order: int = 4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the rows where ``learn_from`` is true (all rows by default) and score every row.

    - ``code_bits``, ``bits_per_byte``, ``score``: the PPM code length of the text's UTF-8 bytes and end marker, using
      contexts of up to ``order`` bytes; that length per byte, counting the end marker; and its log10 probability.
    - ``n_tokens``, ``n_known``: the number of tokens (words split on ASCII whitespace, with A-Z lowercased, plus one
      end token), and how many of them are in the training vocabulary.
    - ``train_tokens``, ``base_score``: the total number of training tokens, and the text's log10 probability under a
      unigram model with add-one smoothing and a single unknown token.

    Null text is treated as empty, and its end marker is still scored. Long texts are not truncated, and duplicate rows
    are trained on and scored once per occurrence. With no training data, each byte costs 8 bits. Empty input returns an
    empty result, and extra columns not referenced by ``learn_from`` are ignored.
    """
    if order not in ppm.ORDERS:
        raise ValueError(f"The order must be one of {ppm.ORDERS}")
    spark = docs.sparkSession
    corpus_bytes = (
        docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[0]
        or 0
    )
    block_count = max(
        math.ceil(corpus_bytes / block_bytes), spark.sparkContext.defaultParallelism
    )
    is_training = (
        F.lit(True) if learn_from is None else F.coalesce(learn_from, F.lit(False))
    )
    block_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(block_count))
    rows = docs.select(
        block_id.alias("block"),
        F.col("doc_id").cast("long"),
        "text",
        is_training.alias("is_learned"),
    )

    with workspace(spark) as stage:
        entry_counts = rows.groupBy("block").applyInArrow(
            lambda table: _count_block_entries(table, order),
            "block long, word string, gram long, n long",
        )
        entry_counts = stage(entry_counts, "listed")
        words = entry_counts.where(F.col("word").isNotNull()).drop("gram")
        ngrams = entry_counts.where(F.col("gram").isNotNull()).drop("word")
        word_counts = stage(
            words.where(F.col("n") > 0).groupBy("word").agg(F.sum("n").alias("n")),
            "word-counts",
        )
        ngram_counts = stage(
            ngrams.groupBy("gram").agg(F.sum("n").alias("n")), "gram-counts"
        )
        train_tokens, vocab_size = word_counts.agg(
            F.coalesce(F.sum("n"), F.lit(0)), F.count("*")
        ).first()
        known_words = stage_as_parquet(
            words.drop("n").join(word_counts, "word"), "known-words"
        )
        ngram_code_lengths = stage_as_parquet(
            ngrams.drop("n").join(ppm.code_lengths(ngram_counts, order), "gram"),
            "priced-grams",
        )

    model_entries = known_words.unionByName(
        ngram_code_lengths, allowMissingColumns=True
    )
    scored = (
        rows.drop("is_learned").groupBy("block").cogroup(model_entries.groupBy("block"))
    )
    scored = scored.applyInArrow(
        lambda table, block_entries: _score_block(table, block_entries, order),
        "doc_id long, n_tokens long, n_known long, log_counts double, n_symbols long, code_bits double",
    )
    return scored.select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (
            F.col("log_counts")
            - F.col("n_tokens") * math.log10(train_tokens + vocab_size + 1)
        ).alias("base_score"),
        (F.col("code_bits") * -math.log10(2)).alias("score"),
        "code_bits",
        (F.col("code_bits") / F.col("n_symbols")).alias("bits_per_byte"),
    )


def _iter_block_slices(block: pa.Table) -> Iterator[pa.Array]:
    return (
        texts for chunk in block["text"].chunks for texts in iter_text_slices(chunk)
    )


def _count_block_entries(block: pa.Table, order: int) -> pa.Table:
    """Return a block's distinct words and n-grams with their counts in its training texts."""
    words, ngrams = [], []
    for weight in (0, 1):
        for texts in _iter_block_slices(
            block.filter(pc.equal(block["is_learned"], bool(weight)))
        ):
            values, counts = (
                split_on_whitespace(pc.ascii_lower(texts))[0].value_counts().flatten()
            )
            words.append(pa.table({"word": values, "n": counts.to_numpy() * weight}))
            words.append(
                pa.table(
                    {
                        "word": pa.array([_END_TOKEN], values.type),
                        "n": [len(texts) * weight],
                    }
                )
            )
            values, counts = np.unique(
                ppm.extract_ngrams(texts, order)[0], return_counts=True
            )
            ngrams.append(pa.table({"gram": values, "n": counts * weight}))
    totals = [
        pa.concat_tables(parts)
        .group_by(key, use_threads=False)
        .aggregate([("n", "sum")])
        for key, parts in (("word", words), ("gram", ngrams))
    ]
    entries = pa.concat_tables(totals, promote_options="default")
    block_ids = pa.repeat(block["block"][0], len(entries))
    return pa.table(
        {
            "block": block_ids,
            "word": entries["word"],
            "gram": entries["gram"],
            "n": entries["n_sum"],
        }
    )


def _score_block(block: pa.Table, entries: pa.Table, order: int) -> pa.Table:
    words = entries.select(["word", "n"]).drop_null()
    ngrams = entries.select(["gram", "bits"]).drop_null()
    return pa.table(
        {
            "doc_id": block["doc_id"],
            **_sum_word_stats(block, words),
            **_sum_code_lengths(block, ngrams, order),
        }
    )


def _sum_word_stats(block: pa.Table, known_words: pa.Table) -> dict[str, np.ndarray]:
    parts, sizes = [], []
    for texts in _iter_block_slices(block):
        words, text_indices = split_on_whitespace(pc.ascii_lower(texts))
        parts.append(words)
        sizes.append(np.bincount(text_indices, minlength=len(texts)))
    tokens = pa.chunked_array([*parts, pa.array([_END_TOKEN], parts[0].type)])
    counts = (
        known_words["n"]
        .take(pc.index_in(tokens, known_words["word"].combine_chunks()))
        .fill_null(0)
        .to_numpy()
    )
    words_per_text = np.concatenate(sizes)
    counts = np.insert(counts[:-1], np.cumsum(words_per_text), counts[-1])
    starts = sizes_to_offsets(words_per_text + 1)[:-1]
    return {
        "n_tokens": words_per_text + 1,
        "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
        "log_counts": np.add.reduceat(np.log10(counts + 1), starts),
    }


def _sum_code_lengths(
    block: pa.Table, code_lengths: pa.Table, order: int
) -> dict[str, np.ndarray]:
    index = pd.Index(code_lengths["gram"].to_numpy())
    bits = code_lengths["bits"].to_numpy()
    symbol_counts, bit_totals = [], []
    for texts in _iter_block_slices(block):
        ngrams, sizes = ppm.extract_ngrams(texts, order)
        symbol_counts.append(sizes)
        bit_totals.append(
            np.add.reduceat(
                bits[index.get_indexer(ngrams)], sizes_to_offsets(sizes)[:-1]
            )
        )
    return {
        "n_symbols": np.concatenate(symbol_counts),
        "code_bits": np.concatenate(bit_totals),
    }
