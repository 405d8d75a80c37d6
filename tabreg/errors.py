"""User-facing exceptions for problems with the input data."""


class SchemaError(ValueError):
    """A required column is missing or has an unsupported type."""


class InvalidRowsError(ValueError):
    """A column required by a model contains null, NaN or infinite values."""


class EmptySideError(ValueError):
    """The split produced an empty training or test set."""


class TooManyLevelsError(ValueError):
    """The cardinality of the categorical predictors exceeds the model's limit."""


class NotConvergedError(ValueError):
    """An iterative solver reached its iteration limit without converging."""
