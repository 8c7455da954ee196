"""Exact token counts from a histogram of encoded document lengths.

A corpus of T tokens has at most about sqrt(2T) distinct lengths, so the histogram is small. With suffix sums, any
total, quantile or context limit query can be answered from a single row, without tokenizing the texts again.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.bpe import encode_documents
from tallyworks.llm.vocabulary import Vocabulary
from tallyworks.operators.ranking import running_total
from tallyworks.session import stage_as_parquet


def length_histogram(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one row per distinct encoded length ``n_tokens``, with:

    - ``n_docs``: the number of documents of exactly that length;
    - ``docs_at_least``, ``tokens_at_least``: document and token counts for documents of at least that length;
    - ``truncated_tokens``: the corpus token count if every document is truncated to that length;
    - ``share_at_most``: the fraction of documents of at most that length;
    - ``total_docs``, ``total_tokens``: totals for the whole corpus.

    Null and empty texts have length 0, long texts are counted in full, and duplicate rows are counted separately.
    Empty input gives an empty histogram, and other columns are ignored.
    """
    lengths_df = encode_documents(docs_df, vocabulary).select(
        F.size("token_ids").cast("long").alias("n_tokens")
    )
    histogram_df = stage_as_parquet(
        lengths_df.groupBy("n_tokens").agg(F.count("*").alias("n_docs")), "lengths"
    )
    for unit, weight in (
        ("docs", F.col("n_docs")),
        ("tokens", F.col("n_docs") * F.col("n_tokens")),
    ):
        cumulative_df = running_total(histogram_df, [], [F.desc("n_tokens")], weight)
        histogram_df = cumulative_df.withColumnsRenamed(
            {"running": f"{unit}_at_least", "total": f"total_{unit}"}
        )
    truncated_tokens = (
        F.col("total_tokens")
        - F.col("tokens_at_least")
        + F.col("n_tokens") * F.col("docs_at_least")
    )
    docs_at_most = F.col("total_docs") - F.col("docs_at_least") + F.col("n_docs")
    return histogram_df.select(
        "n_tokens",
        "n_docs",
        "docs_at_least",
        "tokens_at_least",
        truncated_tokens.alias("truncated_tokens"),
        (docs_at_most / F.col("total_docs")).alias("share_at_most"),
        "total_docs",
        "total_tokens",
    )


def length_quantiles(
    histogram_df: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Return, per ``share``, the smallest ``n_tokens`` covering at least that fraction of the documents, if any."""
    if not all(0 <= p <= 1 for p in probabilities):
        raise ValueError("Shares lie between 0 and 1")
    decimal_probabilities = F.array(
        *[F.lit(Decimal(str(p))) for p in probabilities]
    ).cast("array<decimal(16,15)>")
    rank = F.greatest(F.ceil(F.col("share") * F.col("total_docs")), F.lit(1))
    shorter_docs = F.col("total_docs") - F.col("docs_at_least")
    exploded_df = histogram_df.withColumn("share", F.explode(decimal_probabilities))
    quantiles_df = exploded_df.filter(
        (shorter_docs < rank) & (rank <= shorter_docs + F.col("n_docs"))
    )
    return quantiles_df.select(F.col("share").cast("double"), "n_tokens")


def truncated_totals(histogram_df: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``docs_cut``, ``tokens_cut`` and ``tokens_kept`` per ``context_limit``, which need not be an observed length."""
    if any(limit < 0 for limit in limits):
        raise ValueError("A context limit cannot be negative")
    exploded_df = histogram_df.withColumn(
        "context_limit", F.explode(F.lit(list(limits)).cast("array<long>"))
    )
    # Suffix sums decrease with length, so the max selects the first length above the limit.
    docs_cut, tokens_in_cut_docs = (
        F.max(
            F.when(F.col("n_tokens") > F.col("context_limit"), F.col(name)).otherwise(0)
        )
        for name in ("docs_at_least", "tokens_at_least")
    )
    tokens_cut = tokens_in_cut_docs - docs_cut * F.col("context_limit")
    return exploded_df.groupBy("context_limit").agg(
        docs_cut.alias("docs_cut"),
        tokens_cut.alias("tokens_cut"),
        (F.max("total_tokens") - tokens_cut).alias("tokens_kept"),
    )
