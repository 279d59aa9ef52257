"""Exception types that callers can handle separately."""


class FeedwharfError(Exception):
    """Base class for all errors this package raises intentionally."""


class ConfigurationError(FeedwharfError, ValueError):
    """A setting or argument is invalid."""


class SchemaError(FeedwharfError, ValueError):
    """Columns or types do not match the schema an operation requires."""


class NoNewDataError(FeedwharfError):
    """A read succeeded but returned no rows. Incremental consumers usually treat this as success."""


class FileReadError(FeedwharfError):
    """A file is missing or cannot be read from storage."""


class TableReadError(FeedwharfError):
    """A stored table is unknown or cannot be read."""


class TableWriteError(FeedwharfError):
    """A table write failed, or the table's contents do not match what was written."""
