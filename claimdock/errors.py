"""Exceptions caused by data or configuration rather than by cluster failures."""


class LoadError(Exception):
    """The input cannot be loaded. The run is logged as failed and subsequent runs continue."""


class LandingError(LoadError):
    """A file is missing, has an unknown layout, or has malformed records or oversized values."""


class ConstraintError(LoadError):
    """Writing the rows would violate the warehouse constraint named in the message."""


class UniqueKeyError(ConstraintError):
    """Writing the rows would violate a unique key constraint."""


class WriteConflictError(LoadError):
    """Another application wrote to the table concurrently. Its write is kept; retry this one."""
