"""Exceptions that jobs report as user-facing error messages."""


class CasemartError(Exception):
    """Base class for all casemart errors."""


class MissingInputError(CasemartError):
    """A required extract, warehouse, table or column is missing."""


class ConfigurationError(CasemartError):
    """A required Spark session setting is missing."""


class ReconciliationError(CasemartError):
    """The written facts do not reconcile with the source data."""


class ConcurrentCommitError(CasemartError):
    """Another writer committed to the same tables first. The job is safe to retry."""


class NotAQueryError(CasemartError):
    """An ad hoc statement is not a single, well-formed query."""


class MalformedExtractError(CasemartError):
    """A text extract contains a record that cannot be parsed unambiguously."""


class StaleTableError(CasemartError):
    """A derived table was built before the latest change to the facts."""
