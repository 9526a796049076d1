"""Exceptions raised explicitly by jobs, as opposed to failures inside Spark."""


class TallyhouseError(Exception):
    """Base class for the library's exceptions."""


class OutputOverlapError(TallyhouseError):
    """Raised when overwriting an output directory would corrupt an input or another output."""


class MissingSharedFolderError(TallyhouseError):
    """Raised when a cluster session has no shared directory configured for intermediate tables."""


class IncompleteOutputError(TallyhouseError):
    """Raised when a directory contains stale output that a later run failed to overwrite."""
