"""PySpark jobs for weather readings, job-market studies, campaign analysis and hospital admission extracts."""

__version__ = "0.1.0"
