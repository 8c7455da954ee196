"""Detect credentials and distinguish them from copied examples using corpus-wide ownership counts.

A value found under many owners is treated as a documentation example, however realistic it looks. A random-looking
value with a single owner is probably live. Only built-in functions are used, and each value is hashed in the task that
finds it, so no plaintext secret is shuffled or written.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.llm.corpus import DOCUMENT_KEY, document_key, join_results
from tallyworks.operators.joins import join_many_to_one
from tallyworks.session import stage_as_parquet


@dataclass(frozen=True)
class Detector:
    """A Java regex whose leftmost, non-overlapping matches are candidates if ``group`` is at least ``min_length`` long.

    Matches from a ``certain`` (high-confidence) detector are always reported; others only if they appear to be live.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    certain: bool = False


# Patterns for the publicly documented formats of common credentials.
DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
        certain=True,
    ),
    Detector("access", r"AKIA[A-Z0-9]{12,}", certain=True),
    Detector("hex", r"[0-9a-f]{32,}", certain=True),
    Detector(
        "vendor",
        r"(?<![\w-])(?:gh[oprsu]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|AIza|eyJ)[\w.-]{19,}\w",
    ),
    Detector("url_password", r"://[^\s/:@]+:([^\s/@]+)@", group=1, min_length=8),
    Detector(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*([A-Za-z0-9+/=\s]+)",
        group=1,
        min_length=32,
    ),
    Detector(
        "opaque",
        r"(?<![\w+])(?=[\w+]{32})(?=[\w+]*[a-z])(?=[\w+]*[A-Z])(?=[\w+]*\d)[\w+]+={0,2}",
    ),
)

# Common placeholder values used instead of real credentials.
_PLACEHOLDER_PATTERN = r"(?i)example|sample|placeholder|change_?me|dummy|redacted|your[_-]|password|xxxx|123456"


def find_secrets(
    docs: DataFrame,
    repository_col: str = "doc_id",
    owner_col: str = "source",
    detectors: Sequence[Detector] = DETECTORS,
    min_example_owners: int = 3,
    min_example_repositories: int = 10,
) -> DataFrame:
    """Return one row per candidate secret: the document key, ``kind``, ``start`` and exclusive ``end`` in code points,
    ``secret_sha256``, the value's corpus-wide ``n_repositories`` and ``n_owners``, ``verdict`` and ``reported``.

    By default, each document is its own repository and its source is the owner. A value is an ``example`` if it has at
    least ``min_example_owners`` owners, or multiple owners and at least ``min_example_repositories`` repositories.
    Otherwise it is a ``placeholder`` if it does not look random, ``live`` if it has one owner, and ``shared`` if more.

    Null and empty texts have no candidates, and long texts are scanned in full. Null owners count as a single owner,
    and null repositories as a single repository. Duplicate rows count once. Matches of different kinds may overlap.
    Empty input returns an empty result, and extra columns are ignored.
    """
    candidates = stage_as_parquet(
        _find_candidates(docs, repository_col, owner_col, detectors),
        "secret-candidates",
    )
    secret_locations = candidates.select(
        "secret_sha256", "owner", "repository"
    ).distinct()
    repos_per_owner = secret_locations.groupBy("secret_sha256", "owner").count()
    ownership = repos_per_owner.groupBy("secret_sha256").agg(
        F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners")
    )
    n_owners = F.col("n_owners")
    is_widespread = (n_owners >= min_example_owners) | (
        (n_owners > 1) & (F.col("n_repositories") >= min_example_repositories)
    )
    verdict = (
        F.when(is_widespread, "example")
        .when(~F.col("looks_random"), "placeholder")
        .when(n_owners == 1, "live")
        .otherwise("shared")
    )
    is_high_confidence = F.col("kind").isin(
        [detector.kind for detector in detectors if detector.certain]
    )
    return join_many_to_one(
        candidates, stage_as_parquet(ownership, "secret-ownership"), ["secret_sha256"]
    ).select(
        *DOCUMENT_KEY,
        "repository",
        "owner",
        "kind",
        "start",
        "end",
        "secret_sha256",
        "n_repositories",
        "n_owners",
        verdict.alias("verdict"),
        (is_high_confidence | verdict.isin("live", "shared")).alias("reported"),
    )


def secrets_by_document(
    docs: DataFrame, findings: DataFrame, detectors: Sequence[Detector] = DETECTORS
) -> DataFrame:
    """Return ``doc_id`` and ``secrets`` for each row of ``docs``: its reported findings, sorted by start, then detector."""
    detector_no = F.array_position(
        F.lit([detector.kind for detector in detectors]), F.col("kind")
    )
    secret = F.struct(
        "start", detector_no.alias("detector_no"), "kind", "end", "verdict"
    )
    doc_secrets = (
        findings.filter("reported")
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_set(secret)).alias("secrets"))
    )
    return join_results(docs, doc_secrets).select(
        "doc_id", F.coalesce("secrets", F.array()).alias("secrets")
    )


def _find_candidates(
    docs: DataFrame, repository_col: str, owner_col: str, detectors: Sequence[Detector]
) -> DataFrame:
    """Extract candidates. Spark returns matches without offsets, so ends are running sums of gap and match lengths."""
    key_cols = [*DOCUMENT_KEY, "repository", "owner"]
    rows = docs.select(
        *document_key(),
        F.col(repository_col).alias("repository"),
        F.col(owner_col).alias("owner"),
        "text",
    )
    rows = rows.withColumn(
        "found",
        F.array(*[_extract_matches(detector, group=0) for detector in detectors]),
    )
    match_arrays = [
        _describe_matches(detector, F.col("found")[index])
        for index, detector in enumerate(detectors)
    ]
    matches = rows.select(
        *key_cols, F.posexplode(F.concat(*match_arrays)).alias("match_no", "match")
    )
    match_window = Window.partitionBy(*key_cols, "kind").orderBy("match_no")
    return (
        matches.select(*key_cols, "match_no", "match.*")
        .distinct()
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(match_window))
        .withColumn("start", F.col("end") - F.col("length"))
        .filter("is_long_enough")
        .select(*key_cols, "kind", "start", "end", "secret_sha256", "looks_random")
    )


def _extract_matches(detector: Detector, group: int) -> Column:
    return F.regexp_extract_all("text", F.lit(detector.pattern), group)


def _describe_matches(detector: Detector, matches: Column) -> Column:
    def to_match_struct(match: Column) -> Column:
        return F.struct(
            F.lit(detector.kind).alias("kind"),
            F.length(match["gap"]).alias("gap"),
            F.length(match["whole"]).alias("length"),
            (F.length(match["value"]) >= detector.min_length).alias("is_long_enough"),
            F.sha2(match["value"], 256).alias("secret_sha256"),
            _looks_random(match["value"]).alias("looks_random"),
        )

    gaps = F.slice(F.split("text", detector.pattern), 1, F.size(matches))
    values = _extract_matches(detector, detector.group) if detector.group else matches
    zipped = F.arrays_zip(
        gaps.alias("gap"), matches.alias("whole"), values.alias("value")
    )
    return F.when(F.size(matches) > 0, F.transform(zipped, to_match_struct)).otherwise(
        F.array()
    )


def _looks_random(value: Column) -> Column:
    has_mixed_chars = value.rlike("[A-Za-z]") & (
        value.rlike("[0-9]") | (F.regexp_count(value, F.lit("[a-z][A-Z]")) >= 4)
    )
    has_enough_distinct_chars = F.size(F.array_distinct(F.split(value, ""))) >= 6
    return (
        has_mixed_chars & has_enough_distinct_chars & ~value.rlike(_PLACEHOLDER_PATTERN)
    )
