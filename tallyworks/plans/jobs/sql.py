"""Reference DuckDB SQL for the job-market queries, used by the tests to compute expected results."""

from tallyworks.plans.sql import exact_mean, exact_ratio, exact_round, to_millionths

_ROLES = "('Data Analyst', 'Data Engineer', 'Data Scientist', 'Machine Learning Engineer', 'Business Analyst')"
_SALARIED_POSTINGS = "(SELECT * FROM job_postings_fact WHERE isfinite(salary_year_avg))"
_SKILLS_JOIN = "JOIN skills_job_dim USING (job_id) JOIN skills_dim USING (skill_id)"
_MEAN_SALARY = exact_mean("salary_year_avg", 2)
_SALARY_STATS = f"""count(*) AS num_jobs, {_MEAN_SALARY} AS avg_salary,
    {exact_round("min(salary_year_avg)", 2)} AS min_salary, {exact_round("max(salary_year_avg)", 2)} AS max_salary"""
_SORTED_SALARIES = f"list_sort(list({to_millionths('salary_year_avg')}))"
_TWICE_MEDIAN = (
    f"({_SORTED_SALARIES}[(count(*) + 1) // 2] + {_SORTED_SALARIES}[count(*) // 2 + 1])"
)
_SKILL_PAIRS_JOIN = """
    skills_job_dim a
    JOIN skills_job_dim b ON a.job_id = b.job_id AND a.skill_id < b.skill_id
    JOIN skills_dim first ON first.skill_id = a.skill_id
    JOIN skills_dim second ON second.skill_id = b.skill_id"""


def _placed(
    query: str, order_by: str, limit: int | None = None, within: str = "NULL"
) -> str:
    qualify_clause = f"QUALIFY place <= {limit}" if limit else ""
    return f"SELECT row_number() OVER (PARTITION BY {within} ORDER BY {order_by}) AS place, * FROM ({query}) {qualify_clause}"


def _role_skills_sql(roles: str, limit: int | None) -> str:
    counts_sql = f"""SELECT job_title_short, skills, count(*) AS demand_count FROM job_postings_fact {_SKILLS_JOIN}
        WHERE job_title_short IN {roles} GROUP BY ALL"""
    ranked_sql = _placed(
        counts_sql,
        "demand_count DESC, skills NULLS LAST",
        limit,
        within="job_title_short",
    )
    return f"SELECT job_title_short, place, skills, demand_count FROM ({ranked_sql})"


DISTINCT_TITLES = _placed(
    "SELECT DISTINCT job_title_short FROM job_postings_fact",
    "job_title_short NULLS LAST",
)

TITLE_DEMAND = _placed(
    "SELECT job_title_short, count(*) AS demand_count FROM job_postings_fact GROUP BY ALL",
    "demand_count DESC, job_title_short NULLS LAST",
)

SKILL_CATALOG = """
    SELECT skills, type, count(*) AS demand_count FROM skills_dim GROUP BY ALL
    ORDER BY demand_count DESC, skills NULLS LAST, type NULLS LAST"""

SKILL_DEMAND = _placed(
    "SELECT skills, count(*) AS demand_count FROM skills_job_dim JOIN skills_dim USING (skill_id) GROUP BY ALL",
    "demand_count DESC, skills NULLS LAST",
)

POSTED_SKILL_DEMAND = _placed(
    f"SELECT skills, count(*) AS demand_count FROM job_postings_fact {_SKILLS_JOIN} GROUP BY ALL",
    "demand_count DESC, skills NULLS LAST",
)

TOP_SKILLS_BY_ROLE = _role_skills_sql(_ROLES, 10)

ROLE_SKILL_DEMAND = _role_skills_sql("('Data Analyst', 'Data Engineer')", None)

SKILL_PAIRS = _placed(
    f"""SELECT first.skills AS skill1, second.skills AS skill2, count(*) AS co_occurrence_count
    FROM {_SKILL_PAIRS_JOIN} GROUP BY ALL""",
    "co_occurrence_count DESC, skill1 NULLS LAST, skill2 NULLS LAST",
    20,
)

FREQUENT_SKILL_PAIRS = f"""
    SELECT a.skill_id AS skill_id1, b.skill_id AS skill_id2, first.skills AS skill1, second.skills AS skill2,
        count(*) AS pair_count
    FROM {_SKILL_PAIRS_JOIN} GROUP BY 1, 2, 3, 4
    QUALIFY 500 * count(*) >= sum(count(*)) OVER ()"""

SKILL_REMOTE_DEMAND = _placed(
    f"SELECT skills, job_work_from_home, count(*) AS demand_count FROM job_postings_fact {_SKILLS_JOIN} GROUP BY ALL",
    "skills NULLS LAST, job_work_from_home DESC NULLS FIRST",
)

SALARY_BY_SENIORITY = _placed(
    f"""SELECT job_title_short, count(*) AS num_postings, {exact_mean("salary_year_avg", 0)} AS avg_salary,
        {exact_ratio(_TWICE_MEDIAN, "2000000", 0)} AS median_salary
    FROM {_SALARIED_POSTINGS} GROUP BY job_title_short""",
    "coalesce(job_title_short LIKE 'Senior%', false), job_title_short NULLS LAST",
)

SALARY_DISTRIBUTION = _placed(
    f"""SELECT job_title_short, {_SALARY_STATS}, {exact_ratio(_TWICE_MEDIAN, "2000000", 2)} AS median_salary
    FROM {_SALARIED_POSTINGS} GROUP BY job_title_short""",
    "avg_salary DESC, job_title_short NULLS LAST",
)

SENIOR_PREMIUM = f"""
    WITH titles AS (
        SELECT job_title_short AS title, CAST({exact_mean("salary_year_avg", 0)} AS HUGEINT) AS pay
        FROM {_SALARIED_POSTINGS} GROUP BY 1
    ), families AS (
        SELECT replace(title, 'Senior ', '') AS role_family,
            max(pay) FILTER (NOT starts_with(title, 'Senior')) AS junior,
            max(pay) FILTER (starts_with(title, 'Senior')) AS senior
        FROM titles GROUP BY 1
    )
    SELECT role_family, CAST(junior AS DOUBLE) AS junior_avg_salary, CAST(senior AS DOUBLE) AS senior_avg_salary,
        {exact_ratio("(senior - junior) * 100", "junior", 1)} AS senior_premium_pct
    FROM families ORDER BY senior_premium_pct DESC NULLS FIRST, role_family NULLS LAST"""

COMPANY_SALARIES = _placed(
    f"""SELECT name AS company_name, {_SALARY_STATS} FROM {_SALARIED_POSTINGS} JOIN company_dim USING (company_id)
    GROUP BY name HAVING count(*) >= 5""",
    "avg_salary DESC, company_name NULLS LAST",
    20,
)

REMOTE_SALARY = f"""
    SELECT if(job_work_from_home, 'Remote', 'On-site') AS work_type, {_SALARY_STATS} FROM {_SALARIED_POSTINGS}
    GROUP BY 1 ORDER BY avg_salary DESC, work_type"""

_SKILL_SALARY_STATS = f"""SELECT skills, count(*) AS num_jobs, {_MEAN_SALARY} AS avg_salary FROM {_SALARIED_POSTINGS} {_SKILLS_JOIN}
    GROUP BY skills HAVING count(*) >= 5"""

SKILL_SALARIES = _placed(_SKILL_SALARY_STATS, "num_jobs DESC, skills NULLS LAST", 20)

TOP_PAYING_SKILLS = _placed(
    _SKILL_SALARY_STATS, "avg_salary DESC, skills NULLS LAST", 20
)

SKILL_SALARY_POINTS = f"""
    SELECT row_number() OVER (ORDER BY salary_year_avg DESC, skills NULLS LAST) AS place, skills,
        {exact_round("salary_year_avg", 2)} AS avg_salary, count(*) AS num_jobs
    FROM {_SALARIED_POSTINGS} {_SKILLS_JOIN} GROUP BY skills, salary_year_avg HAVING count(*) > 10 QUALIFY place <= 10"""

SKILL_REMOTE_SHARE = f"""
    SELECT skills, count(*) FILTER (remote) AS remote_count, count(*) FILTER (NOT remote) AS onsite_count,
        count(*) FILTER (remote) / count(*) AS remote_share,
        {exact_mean("if(remote, pay, NULL)", 2)} AS remote_avg_salary,
        {exact_mean("if(remote, NULL, pay)", 2)} AS onsite_avg_salary
    FROM (
        SELECT skills, job_work_from_home IS TRUE AS remote, if(isfinite(salary_year_avg), salary_year_avg, NULL) AS pay
        FROM job_postings_fact {_SKILLS_JOIN}
    ) GROUP BY skills"""

LINK_AUDIT = """
    WITH links AS (
        SELECT count(*) AS total,
            count(*) FILTER ((job_id IN (SELECT job_id FROM job_postings_fact)) IS NOT TRUE) AS link_without_posting,
            count(*) FILTER ((skill_id IN (SELECT skill_id FROM skills_dim)) IS NOT TRUE) AS link_without_skill,
            count(*) - count(DISTINCT [job_id, skill_id]) AS repeated_link
        FROM skills_job_dim
    ), postings AS (
        SELECT count(*) AS total,
            count(*) FILTER ((company_id IN (SELECT company_id FROM company_dim)) IS NOT TRUE)
                AS posting_without_company,
            count(*) FILTER (
                (job_id IN (SELECT job_id FROM skills_job_dim JOIN skills_dim USING (skill_id))) IS NOT TRUE
            ) AS posting_without_skill,
            count(*) FILTER (isfinite(salary_year_avg) IS NOT TRUE) AS posting_without_salary
        FROM job_postings_fact
    )
    SELECT finding, n, total FROM (UNPIVOT links ON COLUMNS(* EXCLUDE total) INTO NAME finding VALUE n)
    UNION ALL
    SELECT finding, n, total FROM (UNPIVOT postings ON COLUMNS(* EXCLUDE total) INTO NAME finding VALUE n)"""

DEMAND_OVERVIEW = f"""
    SELECT 'pairs' AS section, place, skill1 AS label, skill2 AS detail, co_occurrence_count AS n FROM ({SKILL_PAIRS})
    UNION ALL SELECT 'titles', place, job_title_short, NULL, demand_count FROM ({TITLE_DEMAND})
    UNION ALL SELECT 'skills', place, skills, NULL, demand_count FROM ({SKILL_DEMAND}) WHERE place <= 10
    UNION ALL SELECT job_title_short, place, skills, NULL, demand_count FROM ({TOP_SKILLS_BY_ROLE})"""

SALARY_OVERVIEW = f"""
    SELECT 'title' AS section, * RENAME (job_title_short AS label) FROM ({SALARY_DISTRIBUTION})
    UNION ALL SELECT 'work_type', *, NULL FROM ({_placed(REMOTE_SALARY, "avg_salary DESC, work_type")})
    UNION ALL SELECT 'company', *, NULL FROM ({COMPANY_SALARIES})
    UNION ALL SELECT 'skill', *, NULL, NULL, NULL FROM ({SKILL_SALARIES})"""
