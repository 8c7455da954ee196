"""Job-market demand and salary reports by title and skill, built on a star schema of job postings."""
