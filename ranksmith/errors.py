"""The failures that jobs report on purpose."""


class RanksmithError(Exception):
    """Base class of every error raised by this package."""


class ConfigurationError(RanksmithError):
    """The session lacks a setting that the job needs."""


class MalformedInputError(RanksmithError):
    """A strict run met a line or row that it cannot use."""


class OutputExistsError(RanksmithError):
    """The output folder holds something that the job must not replace."""


class MissingTableError(RanksmithError):
    """A stored table has no complete version to read."""


class SingularFitError(RanksmithError):
    """The features do not determine one least-squares solution."""


class SingleClassError(RanksmithError):
    """The training set does not hold both labels."""


class ConvergenceError(RanksmithError):
    """An iteration used up its steps without reaching its tolerance."""


class SizeLimitExceededError(RanksmithError):
    """Something that has to be model-sized, such as a list of class names, is not."""
