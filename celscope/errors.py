"""Exceptions raised by jobs. Invalid cell values never raise an exception."""


class InputError(ValueError):
    """The input or a setting has to be corrected before the job can run."""


class MissingInputError(InputError):
    """A required file, column or published table is missing."""


class MalformedInputError(InputError):
    """A CSV file has broken quoting, or a record with more fields than its header."""


class DuplicateKeyError(InputError):
    """A table that requires unique keys contains duplicates."""


class InvalidPatternError(InputError):
    """A title search pattern is not a valid regular expression."""


class ConvergenceError(RuntimeError):
    """An iterative job reached its iteration limit. Raised instead of returning an unconverged result."""
