"""Span-level language identification for mixed-language text.

Each word's candidates are restricted to the languages that use its script, then scored by naive Bayes over character
n-grams. Viterbi decoding with a language-switch penalty converts the scores into spans.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.errors import InvalidInputError
from tallyworks.llm.alphabet import (
    SCRIPT_COUNT,
    CodePointTable,
    TokenizedTexts,
    alphabet,
)
from tallyworks.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    to_struct_array,
    make_text_udf,
    iter_text_slices,
)
from tallyworks.llm.corpus import workspace
from tallyworks.llm.viterbi import decode_spans

UNDETERMINED = "und"
SWITCH_PENALTY = 12.0

# These two limits cap the model at 32 MB, regardless of corpus size.
MAX_LANGUAGES = 256
_SLOT_BITS = 16
_SLOTS = 1 << _SLOT_BITS

# Scores are fixed-point integers, so that equally likely paths tie exactly.
_UNITS_PER_NAT = 64
# Cap each word's evidence against a language (in nats), so that a name or loanword does not start a new span.
_MAX_WORD_EVIDENCE = 8
_EXCLUDED_SCORE = -(1 << 24)

_SLICE_BYTES = 1 << 19
_PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram weights and a mask of the scripts in use, with one row per language, sorted by name."""

    languages: tuple[str, ...]
    weights: np.ndarray
    written_in: np.ndarray


def train_language_model(
    docs: DataFrame, label_col: str = "lang", min_script_share: float = 0.02
) -> LanguageModel:
    """Train a model from the n-gram counts of labelled texts. Rows with no label or no letters are ignored.

    A language is a candidate for each script that accounts for at least ``min_script_share`` of its letters.
    """
    labelled = docs.select(
        F.col(label_col).cast("string").alias("lang"), "text"
    ).dropna()
    counts = labelled.mapInArrow(
        partial(_count_features, alphabet()), "lang string, feature int, n long"
    )
    totals = counts.groupBy("lang", "feature").agg(F.sum("n").alias("n"))
    with workspace(docs.sparkSession) as stage:
        profiles = stage(
            totals.groupBy("lang").agg(
                F.collect_list(F.struct("feature", "n")).alias("seen")
            ),
            "profiles",
        )
        if (num_languages := profiles.count()) > MAX_LANGUAGES:
            raise InvalidInputError(
                f"Column {label_col} names {num_languages} languages, and a model holds at most {MAX_LANGUAGES}"
            )
        table = profiles.toArrow().sort_by("lang")

    count_matrix = np.zeros((len(table), _SLOTS + SCRIPT_COUNT), np.float32)
    for row, feature_counts in zip(count_matrix, table["seen"]):
        row[feature_counts.values.field("feature").to_numpy()] = (
            feature_counts.values.field("n").to_numpy()
        )
    ngram_freqs, script_freqs = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.split(count_matrix, [_SLOTS], axis=1)
    )
    # Smooth towards the mean of all languages. Unlike add-one smoothing, this does not favour those with little data.
    mean_freqs = ngram_freqs.sum(axis=0) / max(len(table), 1) + 1e-12
    # Each letter contributes three overlapping n-grams, so each n-gram is weighted by one third.
    weights = np.rint(
        np.log(0.95 * ngram_freqs / mean_freqs + 0.05) * _UNITS_PER_NAT / 3
    ).astype(np.int16)
    return LanguageModel(
        tuple(table["lang"].to_pylist()), weights, script_freqs >= min_script_share
    )


def predict_language(
    text: Column | str, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> Column:
    """Return a struct column of ``lang_pred``, ``score`` and ``spans``, as described in :func:`identify_languages`."""
    classify_fn = partial(
        _classify_texts, alphabet(), model, round(switch_penalty * _UNITS_PER_NAT)
    )
    return make_text_udf(classify_fn, _PREDICTION_SCHEMA, _SLICE_BYTES)(text)


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``spans`` for each row, without a shuffle.

    Each span runs from the start of its first word to the end of its last, in code points. Switching language costs
    ``switch_penalty`` nats. ``lang_pred`` is the language with the most letters, with ties broken by name, and ``score``
    is its fraction of all letters. Letters in a script that no trained language uses are not credited to any language.

    Texts that are null, empty or contain no letters are labelled ``und`` with score 0 and no spans, as are all texts if
    the model has no languages. Long texts are not truncated, duplicate rows get identical results, an empty table gives
    an empty result, and other columns are ignored.
    """
    return docs.select(
        "doc_id", predict_language("text", model, switch_penalty).alias("found")
    ).select("doc_id", "found.*")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows where one trained language accounts for at least ``min_score`` of the letters, preserving all columns.

    Null texts and texts with no letters are always dropped. If the model has no languages, all other rows are kept.
    """
    docs_with_letters = docs.filter(F.col("text").rlike(r"\p{L}"))
    return (
        docs_with_letters.filter(predict_language("text", model)["score"] >= min_score)
        if model.languages
        else docs_with_letters
    )


def _hash_ngrams(words: TokenizedTexts) -> list[np.ndarray]:
    """Return the hash slots of each letter's unigram, bigram with the previous character, and centred trigram."""
    characters = words.characters
    is_letter = characters[1:-1] > 0
    hashes, slots = np.uint32(0), []
    for shifted_chars in (characters[1:-1], characters[:-2], characters[2:]):
        hashes = (hashes ^ (hashes >> 15) ^ shifted_chars[is_letter]) * np.uint32(
            0x9E3779B1
        )
        slots.append((hashes >> (32 - _SLOT_BITS)).astype(np.intp))
    return slots


def _count_features(
    char_table: CodePointTable, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield feature counts per batch and language: hashed n-gram counts followed by letter counts per script."""
    for batch in batches:
        for language in batch["lang"].unique():
            counts = np.zeros(_SLOTS + SCRIPT_COUNT, np.int64)
            for texts in iter_text_slices(
                batch["text"].filter(pc.equal(batch["lang"], language)), _SLICE_BYTES
            ):
                words = char_table.words(texts)
                counts[:_SLOTS] += sum(
                    np.bincount(slots, minlength=_SLOTS)
                    for slots in _hash_ngrams(words)
                )
                np.add.at(counts[_SLOTS:], words.scripts, words.ends - words.starts)
            feature_ids = np.flatnonzero(counts).astype(np.int32)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(feature_ids)),
                    "feature": feature_ids,
                    "n": counts[feature_ids],
                }
            )


def _score_words(model: LanguageModel, words: TokenizedTexts) -> np.ndarray:
    """Return a (language, word) score matrix. Words in an unknown script score the same for every language."""
    is_candidate = model.written_in.take(words.scripts, axis=1)
    slots = _hash_ngrams(words)
    letter_offsets = sizes_to_offsets(words.ends - words.starts)[:-1]
    scores = np.zeros(is_candidate.shape, np.int64)
    for language in np.flatnonzero(is_candidate.any(axis=1)):
        letter_scores = sum(
            model.weights[language].take(ngram_slots) for ngram_slots in slots
        )
        scores[language] = np.add.reduceat(
            letter_scores, letter_offsets, dtype=np.int64
        )
    best_scores = np.where(is_candidate, scores, scores.min(initial=0)).max(axis=0)
    scores = np.maximum(scores - best_scores, -_MAX_WORD_EVIDENCE * _UNITS_PER_NAT)
    return np.where(
        is_candidate, scores, _EXCLUDED_SCORE * is_candidate.any(axis=0)
    ).astype(np.int32)


def _classify_texts(
    char_table: CodePointTable, model: LanguageModel, penalty: int, texts: pa.Array
) -> pa.StructArray:
    is_classifiable = pc.and_(
        pc.match_substring_regex(texts, r"\pL"), bool(model.languages)
    )
    words = char_table.words(pc.if_else(is_classifiable, texts, ""))
    labels = pa.array([*model.languages, UNDETERMINED])
    scores = (
        _score_words(model, words) if model.languages else np.empty((1, 0), np.int32)
    )
    first_word, last_word, lang_idx = decode_spans(scores, words.per_text, penalty)

    word_offsets = sizes_to_offsets(words.per_text)
    word_lengths = words.ends - words.starts
    text_idx = np.searchsorted(word_offsets, first_word, "right") - 1
    known_letter_offsets = sizes_to_offsets(
        word_lengths * model.written_in.any(axis=0)[words.scripts]
    )
    letter_counts = np.zeros((len(texts), len(labels)), np.int64)
    np.add.at(
        letter_counts,
        (text_idx, lang_idx),
        known_letter_offsets[last_word + 1] - known_letter_offsets[first_word],
    )
    text_start = words.text_starts[text_idx]
    spans = to_struct_array(
        start=words.starts[first_word] - text_start,
        end=words.ends[last_word] - text_start,
        lang=labels.take(lang_idx),
    )
    return to_struct_array(
        lang_pred=labels.take(
            np.where(
                words.per_text > 0, letter_counts.argmax(axis=1), len(model.languages)
            )
        ),
        score=letter_counts.max(axis=1)
        / np.maximum(np.diff(sizes_to_offsets(word_lengths)[word_offsets]), 1),
        spans=to_list_array(spans, np.bincount(text_idx, minlength=len(texts))),
    )
