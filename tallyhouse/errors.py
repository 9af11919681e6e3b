"""Exceptions raised by tallyhouse jobs."""


class TallyhouseError(Exception):
    """Base class for all errors raised explicitly by this package."""


class MissingColumnsError(TallyhouseError, ValueError):
    """An input is missing required columns."""


class MalformedDataError(TallyhouseError, ValueError):
    """A strict run found malformed input that a lenient run would have quarantined."""


class DialectError(TallyhouseError, ValueError):
    """A separator or encoding is not supported for CSV files."""


class UnencodableTextError(TallyhouseError, ValueError):
    """An export met a character that its encoding cannot express."""


class NoVersionError(TallyhouseError, FileNotFoundError):
    """No complete version of the requested dataset exists."""
