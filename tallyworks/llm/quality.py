"""Document quality rules, evaluated as a short-circuit cascade.

Once a rule rejects a document, later rules skip it. The cascade is cheapest when rules with the highest rejection rate
per unit cost run first, so both are measured on a sample. Rule order never affects which documents are kept.
"""

import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.batches import to_struct_array, make_text_udf, iter_text_slices
from tallyworks.llm.text_measures import Measures

SAMPLE_DOCS = 2000

# Common English insults. Matching is case-insensitive and ignores surrounding punctuation.
INSULTS = (
    "asshole bastard bitch clown creep disgusting dumb fool freak garbage idiot imbecile jerk loser moron pathetic "
    "scum stupid trash ugly useless worthless"
).split()


@dataclass(frozen=True)
class Rule:
    """A quality rule. ``rejects`` returns a mask of the failing texts in a slice, computing only the measures it uses."""

    name: str
    rejects: Callable[[Measures], np.ndarray]


@dataclass(frozen=True)
class RuleProfile:
    """A rule's rejection rate and cost in CPU seconds per document, measured in isolation."""

    rule: Rule
    rejection_rate: float
    cost: float


def make_blocklist_rule(name: str, words: Sequence[str]) -> Rule:
    """Build a rule rejecting texts with 3+ blocklist matches making up at least 1% of words, or 2+ making up at least 2%.

    ``words`` must be lowercase. :mod:`tallyworks.llm.word_lists` can learn a blocklist from labelled documents.
    """

    def rejects(measures: Measures) -> np.ndarray:
        n_matches = measures.count_listed(words)
        n_words = measures["n_words"]
        return (n_matches >= 3) & (100 * n_matches >= n_words) | (n_matches >= 2) & (
            50 * n_matches >= n_words
        )

    return Rule(name, rejects)


TOO_SHORT = Rule("too_short", lambda m: m["n_words"] < 50)
REPEATED_PHRASES = Rule(
    "repeated_phrases", lambda m: 2 * m["n_repeat_words"] > m["n_words"]
)

RULES = (
    TOO_SHORT,
    REPEATED_PHRASES,
    Rule("repeated_lines", lambda m: 2 * m["n_dup_lines"] > m["n_lines"]),
    Rule("symbols", lambda m: 4 * m["n_symbols"] > m["n_words"]),
    Rule(
        "word_length",
        lambda m: (m["word_chars"] < 2 * m["n_words"])
        | (m["word_chars"] > 15 * m["n_words"]),
    ),
    Rule("capitals", lambda m: 2 * m["n_capitals"] > m["word_chars"]),
    Rule("digits", lambda m: 2 * m["n_digits"] > m["word_chars"]),
    make_blocklist_rule("insults", INSULTS),
)


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_docs: int = SAMPLE_DOCS
) -> list[RuleProfile]:
    """Profile rules on a hash-based sample of about ``sample_docs`` full texts, and rank by rejection rate per unit cost.

    Ties keep the input order, for example when rules reject nothing or there are no texts.
    """
    sample_modulus = max(docs.count() // sample_docs, 1)
    sample = docs.filter(
        F.pmod(F.xxhash64("doc_id"), F.lit(sample_modulus)) == 0
    ).select("text")
    trials = sample.mapInArrow(
        partial(_profile_batches, rules),
        "rule long, tried long, rejected long, seconds double",
    )
    rule_stats = trials.groupBy("rule").agg(
        F.sum("rejected") / F.sum("tried"), F.sum("seconds") / F.sum("tried")
    )
    stats_by_rule = {index: (rate, cost) for index, rate, cost in rule_stats.collect()}
    profiles = [
        RuleProfile(rule, *stats_by_rule.get(index, (0.0, 0.0)))
        for index, rule in enumerate(rules)
    ]
    return sorted(
        profiles, key=lambda profile: -profile.rejection_rate / max(profile.cost, 1e-12)
    )


def run_cascade(
    docs: DataFrame, rules: Sequence[Rule], report: Sequence[str] = ()
) -> DataFrame:
    """Apply the rules in the given order. See :func:`evaluate_quality` for the output."""
    schema = ", ".join(
        [*(f"{name} long" for name in report), "kept boolean", "rejected_by string"]
    )
    rules_udf = make_text_udf(partial(_apply_rules, rules, report), schema)
    return docs.select("doc_id", rules_udf("text").alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_docs: int = SAMPLE_DOCS,
) -> DataFrame:
    """Return ``doc_id``, the measures in ``report``, ``kept`` and ``rejected_by`` per row, without shuffling any text.

    ``rejected_by`` names the first rule that rejects the row. If several would, it depends on the profiled timings.

    Null text is treated as empty: all its measures are 0, and the default rules reject it as too short. Long texts are
    not truncated, and a value exactly at a threshold passes. Duplicate rows get the same result, empty input returns an
    empty result, and extra columns are ignored.
    """
    return run_cascade(
        docs,
        [profile.rule for profile in profile_rules(docs, rules, sample_docs)],
        report,
    )


def _profile_batches(
    rules: Sequence[Rule], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for texts in (
        texts for batch in batches for texts in iter_text_slices(batch["text"])
    ):
        for index, rule in enumerate(rules):
            # Warm up first, so that lazy code loading does not count toward the rule's cost.
            rule.rejects(Measures(texts[:1]))
            start_time = time.thread_time()
            n_rejected = int(rule.rejects(Measures(texts)).sum())
            seconds = time.thread_time() - start_time
            trial = {
                "rule": index,
                "tried": len(texts),
                "rejected": n_rejected,
                "seconds": seconds,
            }
            yield pa.RecordBatch.from_pylist([trial])


def _apply_rules(
    rules: Sequence[Rule], report: Sequence[str], texts: pa.Array
) -> pa.StructArray:
    remaining, row_indices = Measures(texts), np.arange(len(texts))
    reported_measures = {name: remaining[name] for name in report}
    failed_rule_index = np.full(len(texts), len(rules))
    for index, rule in enumerate(rules):
        if row_indices.size and (rejected := rule.rejects(remaining)).any():
            failed_rule_index[row_indices[rejected]] = index
            remaining, row_indices = remaining.only(~rejected), row_indices[~rejected]
    rule_names = pa.array([*(rule.name for rule in rules), None], pa.string())
    return to_struct_array(
        **reported_measures,
        kept=failed_rule_index == len(rules),
        rejected_by=rule_names.take(failed_rule_index),
    )
