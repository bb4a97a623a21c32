"""Errors that abort a job before it writes any output."""


class InvalidPatternError(ValueError):
    """The catalog contains a pattern that is not valid RE2 syntax."""


class ConstraintError(ValueError):
    """A table has a null in a required column, or a duplicate primary key."""


class ForeignCheckpointError(ValueError):
    """A stream's destination was written using a different checkpoint from the one given."""
