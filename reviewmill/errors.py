"""Exceptions raised when a job's input is missing or invalid."""


class MissingInputError(FileNotFoundError):
    """A required input file, table or snapshot does not exist."""


class InvalidInputError(ValueError):
    """An input exists but is missing required columns or rows."""
