"""The campaign queries restated in DuckDB SQL, for the tests to compare them with."""

_COLUMN_TYPES = {
    "age": "int",
    "job": "string",
    "marital": "string",
    "education": "string",
    "in_default": "string",
    "balance": "double",
    "housing": "string",
    "loan": "string",
    "contact": "string",
    "day_of_week": "int",
    "month": "string",
    "duration": "int",
    "campaign": "int",
    "pdays": "int",
    "previous": "int",
    "poutcome": "string",
    "y": "string",
}
_FEATURES = [name for name in _COLUMN_TYPES if name not in ("contact", "poutcome", "y")]
_NUMERIC_FEATURES = [name for name in _FEATURES if _COLUMN_TYPES[name] != "string"]
_CATEGORICAL_FEATURES = [
    name
    for name in _FEATURES
    if _COLUMN_TYPES[name] == "string" or name == "day_of_week"
]


def _union_all(selects) -> str:
    return " UNION ALL ".join(f"({select})" for select in selects)


def _impute_with_mode(name: str) -> str:
    mode = f"SELECT {name} FROM campaign_features WHERE {name} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1"
    return f"coalesce({name}, ({mode})) AS {name}"


def _round_ratio_half_even(part: str, whole: str, scale: int) -> str:
    """``scale * part / whole`` to the nearest whole number, halves to even."""
    half_up = f"((2 * {scale} * {part} + {whole}) // (2 * {whole}))"
    return f"({half_up} - if((2 * {scale} * {part} + {whole}) % (2 * {whole}) = 0, {half_up} % 2, 0))"


def _profile_sql(stage: str, table: str, names: list[str]) -> str:
    return _union_all(
        f"""SELECT '{stage}' AS stage, '{name}' AS column_name, {number} AS column_no, '{_COLUMN_TYPES[name]}' AS data_type,
            count(*) AS row_count, {len(names)} AS column_count,
            count(*) FILTER ({f"isfinite({name}) IS NOT TRUE" if name == "balance" else f"{name} IS NULL"}) AS missing
        FROM {table}"""
        for number, name in enumerate(names, start=1)
    )


_LABELLED_CLIENTS = "campaign_features LEFT JOIN campaign_targets USING (row_id)"
_AGES = (
    "(SELECT CAST(age AS DOUBLE) AS age FROM campaign_features WHERE age IS NOT NULL)"
)

FIRST_CLIENTS = f"SELECT * FROM {_LABELLED_CLIENTS} ORDER BY row_id LIMIT 300"

CLEANED_CLIENTS = f"""
    SELECT * EXCLUDE (contact, poutcome)
        REPLACE ({_impute_with_mode("job")}, {_impute_with_mode("education")}, if(isfinite(balance), balance, NULL) AS balance)
    FROM {_LABELLED_CLIENTS}"""

_WITH_CLEANED = f"WITH cleaned AS ({CLEANED_CLIENTS})"

TABLE_PROFILE = f"""{_WITH_CLEANED}
    {_profile_sql("raw", _LABELLED_CLIENTS, list(_COLUMN_TYPES))} UNION ALL {_profile_sql("clean", "cleaned", [*_FEATURES, "y"])}"""

NUMERIC_SUMMARY = _union_all(
    f"""SELECT '{name}' AS column_name, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
        quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
    FROM (SELECT CAST({name} AS DOUBLE) AS x FROM campaign_features) WHERE isfinite(x)"""
    for name in _NUMERIC_FEATURES
)

AGE_SUMMARY = f"SELECT mean, min_value, max_value, median, std FROM ({NUMERIC_SUMMARY}) WHERE column_name = 'age'"

OUTLIERS = f"""
    SELECT row_id, column_name, observed, if(observed < q1, 'low', 'high') AS side
    FROM (
        UNPIVOT (SELECT row_id, CAST(COLUMNS({_NUMERIC_FEATURES}) AS DOUBLE) FROM campaign_features)
        ON COLUMNS(* EXCLUDE row_id) INTO NAME column_name VALUE observed
    ) JOIN ({NUMERIC_SUMMARY}) USING (column_name)
    WHERE isfinite(observed) AND observed NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)"""

AGE_BOX = f"""
    SELECT count(*) AS n, max(lower) AS q1, max(middle) AS median, max(upper) AS q3,
        least(min(age) FILTER (age >= lower - reach), max(lower)) AS whisker_low,
        greatest(max(age) FILTER (age <= upper + reach), max(upper)) AS whisker_high,
        count(*) FILTER (age < lower - reach) AS outliers_low, count(*) FILTER (age > upper + reach) AS outliers_high
    FROM (
        SELECT age, quantile_cont(age, 0.25) OVER () AS lower, quantile_cont(age, 0.5) OVER () AS middle,
            quantile_cont(age, 0.75) OVER () AS upper, 1.5 * (upper - lower) AS reach
        FROM {_AGES})"""

AGE_HISTOGRAM = f"""
    WITH bins AS (
        SELECT CAST(unnest(range(1, 16)) AS INTEGER) AS bin_no, min(age) - if(min(age) = max(age), 0.5, 0) AS low,
            greatest(max(age) - min(age), 1) AS span
        FROM {_AGES} HAVING count(*) > 0
    )
    SELECT bin_no, low + (bin_no - 1) * span / 15 AS bin_low, low + bin_no * span / 15 AS bin_high,
        (SELECT count(*) FROM {_AGES}
         WHERE 15 * (age - low) >= (bin_no - 1) * span AND (15 * (age - low) < bin_no * span OR bin_no = 15)) AS n
    FROM bins"""

AGE_DENSITY = f"""
    WITH kernels AS (
        SELECT unnest(range(200)) AS step, * FROM (
            SELECT age AS centre, min(age) OVER () AS low, max(age) OVER () - low AS span,
                stddev_samp(age) OVER () * pow(count(*) OVER (), -0.2) AS h
            FROM {_AGES})
        WHERE span > 0
    )
    SELECT CAST(step AS INTEGER) AS point_no, max(low + step * span / 199) AS age,
        avg(exp(-pow((low + step * span / 199 - centre) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density,
        density * count(*) * max(span) / 15 AS scaled_count
    FROM kernels GROUP BY step ORDER BY step"""

OCCUPATIONS = f"""{_WITH_CLEANED}
    SELECT row_number() OVER (ORDER BY min(row_id)) AS place, job, min(row_id) AS first_row_id
    FROM cleaned GROUP BY job"""

_UNPIVOTED_SEGMENTS = "(UNPIVOT cleaned ON job, education, housing, marital INTO NAME column_name VALUE segment)"

SEGMENTS = f"""{_WITH_CLEANED}, counts AS (
        SELECT column_name, segment, count(*) AS n, sum(count(*)) OVER (PARTITION BY column_name) AS total
        FROM {_UNPIVOTED_SEGMENTS} GROUP BY column_name, segment
    )
    SELECT column_name, segment, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, segment) AS place, n,
        100 * n / total AS share_pct,
        concat({_round_ratio_half_even("n", "total", 1000)} // 10, '.', {_round_ratio_half_even("n", "total", 1000)} % 10, '%') AS share_label
    FROM counts"""

CONVERSION_RATES = f"""{_WITH_CLEANED}, counts AS (
        SELECT column_name, segment, count(*) AS n, count(*) FILTER (y = 'no') AS noes,
            count(*) FILTER (y = 'yes') AS yeses
        FROM {_UNPIVOTED_SEGMENTS} WHERE y IS NOT NULL AND column_name <> 'housing' GROUP BY ALL
    )
    SELECT column_name, segment, n, noes / n AS no_rate, yeses / n AS yes_rate, (n - noes - yeses) / n AS other_rate,
        concat({_round_ratio_half_even("noes", "n", 100)}, '%') AS no_label,
        concat({_round_ratio_half_even("yeses", "n", 100)}, '%') AS yes_label
    FROM counts"""

STUDY_REPORT = f"""
    SELECT 'summary' AS section, 'age' AS subject, unnest(['mean', 'min', 'max', 'median', 'std']) AS item,
        unnest([mean, min_value, max_value, median, std]) AS figure
    FROM ({NUMERIC_SUMMARY}) WHERE column_name = 'age'
    UNION ALL SELECT 'count', column_name, segment, n FROM ({SEGMENTS})
    UNION ALL SELECT 'share', column_name, segment, share_pct FROM ({SEGMENTS})
        WHERE column_name IN ('housing', 'marital')
    UNION ALL SELECT 'yes_rate', column_name, segment, yes_rate FROM ({CONVERSION_RATES})"""

_WITH_MODEL_ROWS = f"""{_WITH_CLEANED},
    model_rows AS (SELECT * FROM cleaned WHERE y IN ('no', 'yes') AND COLUMNS(*) IS NOT NULL)"""

LABEL_CODES = _WITH_MODEL_ROWS + _union_all(
    f"""SELECT '{name}' AS column_name, CAST({name} AS VARCHAR) AS category,
        CAST(row_number() OVER (ORDER BY {name}) - 1 AS INTEGER) AS code
    FROM model_rows GROUP BY {name}""" for name in _CATEGORICAL_FEATURES
)

_ENCODED_COLUMNS = ", ".join(
    f"dense_rank() OVER (ORDER BY {name}) - 1 AS {name}"
    for name in _CATEGORICAL_FEATURES
)
_Z_SCORES = ", ".join(
    f"coalesce(({name} - avg({name}) OVER ()) / nullif(stddev_pop({name}) OVER (), 0), 0) AS {name}"
    for name in _FEATURES
)

FEATURE_MATRIX = f"""{_WITH_MODEL_ROWS}
    SELECT row_id, CAST(y = 'yes' AS INTEGER) AS label, {_Z_SCORES}
    FROM (SELECT * REPLACE ({_ENCODED_COLUMNS}) FROM model_rows)"""
