"""Exceptions for expected job failures. The CLI prints their messages without a stack trace."""


class JobError(Exception):
    """Base class for errors that abort a job without changing any data."""


class ConfigurationError(JobError):
    """A setting is missing or invalid for the job."""


class StorageUnavailableError(JobError):
    """A directory or database cannot be accessed."""


class ConcurrentWriteError(JobError):
    """Another writer committed first. The job is safe to retry."""


class InvalidInputError(JobError):
    """The input failed dataset-level validation, e.g. because of a missing column or too few rows."""
