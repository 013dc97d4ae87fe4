"""Custom exceptions raised by jobs."""


class MissingInputError(Exception):
    """An input is missing, incomplete or invalid. Raised before the job writes anything."""


class StorageError(Exception):
    """A file could not be read from storage. The task fails and Spark retries it."""
