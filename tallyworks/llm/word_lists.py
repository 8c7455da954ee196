"""Learn a quality rule's word list from labelled documents, so that it covers the languages in the corpus."""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, punctuation

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.corpus import workspace


@dataclass(frozen=True)
class WordListConfig:
    """Sampling limits and selection thresholds for learning a word list.

    At most ``sample_docs`` labelled ids are sampled by hash, and at most ``max_words`` words are selected.

    A word is selected if it occurs in at least ``min_texts`` flagged texts and they make up at least ``min_share`` of
    the texts containing it. It may also occur in at most ``max_clean_rate`` of the clean texts, plus one. Without
    that cap, many near-duplicates of one flagged text would put its common words on the list.
    """

    sample_docs: int = 20_000
    max_words: int = 5000
    min_texts: int = 3
    min_share: float = 0.7
    max_clean_rate: float = 0.002


def learn_discriminative_words(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    config: WordListConfig = WordListConfig(),
) -> list[str]:
    """Return the words that distinguish documents labelled 1 from those labelled 0, most frequent first.

    ``labels`` must contain ``doc_id`` and ``label_col``. Full texts are tokenized as in the quality rules: split on
    ASCII whitespace, with A-Z lowercased and surrounding punctuation stripped. Ties are broken by word.

    Rows with a null id, label or text are ignored, an id with both labels counts as flagged, and texts are
    deduplicated per label. Empty input returns an empty list, and other columns are ignored.
    """
    flags = labels.select("doc_id", (F.col(label_col) == 1).alias("flagged")).dropna()
    flags = flags.groupBy("doc_id").agg(F.max("flagged").alias("flagged"))
    sample = flags.orderBy(F.xxhash64("doc_id"), "doc_id").limit(config.sample_docs)
    labelled = (
        docs.select("doc_id", "text").dropna().join(F.broadcast(sample), "doc_id")
    )

    with workspace(docs.sparkSession) as stage:
        texts = stage(labelled.select("text", "flagged").distinct(), "labelled-texts")
        max_clean_texts = (
            1 + config.max_clean_rate * texts.filter(~F.col("flagged")).count()
        )
        words = texts.select(
            "flagged", F.explode_outer(_distinct_words("text")).alias("word")
        ).filter("word != ''")
        counts = words.groupBy("word").agg(
            F.count_if("flagged").alias("hits"), F.count("*").alias("texts")
        )
        hits, doc_freq = F.col("hits"), F.col("texts")
        is_discriminative = (
            (hits >= config.min_texts)
            & (hits >= config.min_share * doc_freq)
            & (doc_freq - hits <= max_clean_texts)
        )
        top_words = (
            counts.filter(is_discriminative)
            .orderBy(hits.desc(), "word")
            .limit(config.max_words)
        )
        return [row.word for row in top_words.collect()]


def _distinct_words(text_col: str) -> Column:
    words = F.split(
        F.translate(text_col, ascii_uppercase, ascii_lowercase), r"[\x20\x09-\x0D]+"
    )
    return F.array_distinct(
        F.transform(words, lambda word: F.btrim(word, F.lit(punctuation)))
    )
