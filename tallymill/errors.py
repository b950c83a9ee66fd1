"""Exceptions for job failures that the user can act on."""


class JobError(Exception):
    """A job could not start or continue; the message explains what to fix."""


class BadInput(JobError):
    """The input is missing, or strict mode encountered an invalid line or key."""


class OutputExists(JobError):
    """The output path already exists. Pre-existing data is never overwritten or deleted."""


class ConcurrentWrite(JobError):
    """Another writer committed to a stored table first. No changes were applied, so retry the job."""
