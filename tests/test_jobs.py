import math
from collections import defaultdict

import pytest

from tallyworks.plans.jobs import audit, demand, queries, salaries
from tallyworks.plans.jobs.market import TABLES, JobMarket
from tallyworks.session import create_small_dataframe
from tallyworks.sources.datasets import SCHEMAS
from tests.comparing import assert_rows, assert_within_rank_error, rows_of, run_sql

SKILLS = [
    (1, "sql", "language"),
    (2, "go", "language"),
    (3, "sql", "language"),
    (4, None, None),
]


def make_posting(job_id, title="Data Analyst", salary=None, remote=None, company=None):
    return job_id, company, f"Opening {job_id}", title, remote, salary


def make_job_market(spark, postings, links=(), companies=()) -> JobMarket:
    rows = (postings, links, SKILLS, companies)
    return JobMarket(
        *[
            create_small_dataframe(spark, table_rows, SCHEMAS[table])
            for table, table_rows in zip(TABLES, rows)
        ]
    )


@pytest.fixture
def untidy(spark) -> JobMarket:
    postings = [
        make_posting(1, salary=100.0, remote=True, company=1),
        make_posting(2, "data analyst", math.nan, company=7),
        make_posting(3),
    ]
    links = [(1, 1), (1, 1), (1, 2), (1, 3), (2, 3), (2, 4), (3, 9), (8, 2)]
    links += [(None, 1), (None, 2), (None, None), (None, None)]
    return make_job_market(spark, postings, links, [(1, "Acme")])


def test_demand_groups_by_skill_name_and_counts_duplicate_links(untidy):
    assert_rows(
        demand.rank_skills_by_demand(untidy),
        [(1, "sql", 5), (2, "go", 3), (3, None, 1)],
    )
    assert_rows(
        demand.rank_posted_skills_by_demand(untidy),
        [(1, "sql", 4), (2, "go", 1), (3, None, 1)],
    )
    assert_rows(
        demand.rank_skills_by_role(untidy, limit=1), [("Data Analyst", 1, "sql", 3)]
    )


def test_skill_pair_members_are_ordered_by_id_and_grouped_by_name(untidy):
    expected = [
        (1, "sql", "go", 2),
        (2, "sql", "sql", 2),
        (3, "go", "sql", 1),
        (4, "sql", None, 1),
    ]
    assert_rows(demand.rank_skill_pairs(untidy), expected, ordered=True)


def test_audit_counts_unmatched_duplicate_and_incomplete_rows(untidy, any_size):
    assert_rows(
        audit.audit_links(untidy),
        [
            ("link_without_posting", 5, 12),
            ("link_without_skill", 3, 12),
            ("repeated_link", 2, 12),
            ("posting_without_company", 2, 3),
            ("posting_without_skill", 1, 3),
            ("posting_without_salary", 2, 3),
        ],
    )


def test_mentions_without_salary_count_toward_demand_but_not_mean_salary(untidy):
    assert_rows(
        salaries.compute_skill_remote_share(untidy).filter("skills = 'sql'"),
        [("sql", 3, 1, 0.75, 100.0, None)],
    )


def test_senior_premium_compares_rounded_means_within_job_family(spark):
    salary_by_title = {
        "Cook": 999.5,
        "Senior Cook": 1100.4,
        "Lead Senior Cook": 5.0,
        "Seniority Clerk": 7.0,
        None: 3.0,
    }
    salary_by_title |= {"Intern": 0.0, "Senior Intern": 1.0}
    market = make_job_market(
        spark,
        [
            make_posting(job_id, title, salary)
            for job_id, (title, salary) in enumerate(salary_by_title.items())
        ],
    )
    expected = [
        ("Intern", 0.0, 1.0, None),
        ("Lead Cook", 5.0, None, None),
        ("Seniority Clerk", None, 7.0, None),
        (None, None, None, None),
        ("Cook", 1000.0, 1100.0, 10.0),
    ]
    assert_rows(salaries.compute_senior_premium(market), expected, ordered=True)


def test_median_of_even_sized_group_averages_middle_values(spark, any_size):
    amounts = [1.0, 2.0, 3.0, 10.0, math.inf, None]
    untitled_postings = [
        make_posting(job_id, None, salary) for job_id, salary in enumerate(amounts)
    ]
    market = make_job_market(
        spark, [make_posting(9, "Senior A", 1e200), *untitled_postings]
    )
    summary_df = salaries.summarize_by_seniority(
        salaries.aggregate_salaries_by_title(market)
    )
    assert_rows(
        summary_df,
        [(1, None, 4, 4.0, 3.0), (2, "Senior A", 1, 1e200, 1e200)],
        ordered=True,
    )


def test_companies_are_grouped_by_name_before_minimum_count_filter(spark):
    company_ids = [1, 1, 2, 2, 2] + [3] * 4 + [4] * 5 + [9] * 5
    postings = [
        make_posting(job_id, salary=10.0, company=company_id)
        for job_id, company_id in enumerate(company_ids)
    ]
    market = make_job_market(
        spark, postings, companies=[(1, "Acme"), (2, "Acme"), (3, "Small"), (4, None)]
    )
    assert_rows(
        salaries.summarize_by_company(market).select(
            "place", "company_name", "num_jobs"
        ),
        [(1, "Acme", 5), (2, None, 5)],
    )


def test_skill_salary_points_require_more_than_ten_mentions(spark):
    market = make_job_market(
        spark,
        [make_posting(1, salary=5.005), make_posting(2, salary=9.0)],
        [(1, 1)] * 11 + [(2, 1)] * 10,
    )
    assert_rows(salaries.rank_skill_salary_points(market), [(1, "sql", 5.01, 11)])


def test_preview_returns_ten_distinct_source_postings(spark, sample_tables):
    preview_rows = {
        row[1:] for row in rows_of(queries.jobs_preview(spark, sample_tables))
    }
    assert len(preview_rows) == 10
    assert set(map(str, preview_rows)) <= set(
        map(str, rows_of(run_sql(sample_tables, "FROM job_postings_fact")))
    )


def test_approximate_medians_are_within_rank_error(spark, sample_tables):
    salaries_sql = """
        SELECT 'title', job_title_short, salary_year_avg FROM job_postings_fact UNION ALL
        SELECT 'skill', skills, salary_year_avg
        FROM job_postings_fact JOIN skills_job_dim USING (job_id) JOIN skills_dim USING (skill_id)"""
    salaries_by_group = defaultdict(list)
    for kind, label, salary in rows_of(
        run_sql(sample_tables, f"FROM ({salaries_sql}) WHERE isfinite(salary_year_avg)")
    ):
        salaries_by_group[kind, label].append(salary)
    estimates = rows_of(queries.jobs_salary_median_approx(spark, sample_tables))
    assert {row[:2]: row[2] for row in estimates} == {
        group: len(values) for group, values in salaries_by_group.items()
    }
    for kind, label, _, median in estimates:
        assert_within_rank_error(median, salaries_by_group[kind, label], 0.5)
