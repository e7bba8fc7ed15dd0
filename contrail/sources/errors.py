"""Typed input errors, so callers can tell a missing input from a bad one."""


class InputPathError(FileNotFoundError):
    """The input path does not exist."""


class SchemaMismatchError(ValueError):
    """A delivered file's header does not match the flight layout."""
