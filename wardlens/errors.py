"""Exceptions raised by wardlens jobs."""


class WardlensError(Exception):
    """Base class for expected job failures with a user-facing message."""


class MissingInput(WardlensError, FileNotFoundError):
    """A table, mart or model was not found at the given location."""


class MissingColumns(WardlensError, ValueError):
    """An input is missing required columns."""

    def __init__(self, names: list[str]):
        super().__init__(f"Missing required columns: {', '.join(names)}")
        self.names = names


class ChangedInput(WardlensError, ValueError):
    """An input's files or rows are inconsistent with those read previously."""


class InvalidSettingError(WardlensError, ValueError):
    """A parameter or setting is missing or out of range."""


class InvalidModel(WardlensError, ValueError):
    """A model is invalid or cannot be fitted to the training data."""


class DatabaseLoadError(WardlensError, RuntimeError):
    """A database load was aborted before any existing data was replaced."""


class DataValidationError(WardlensError, RuntimeError):
    """The data failed the quality gate. Raised after the validation report is written."""

    def __init__(self, failed_checks: list[str], report_path: str):
        super().__init__(
            f"Validation failed on {', '.join(failed_checks)}; see {report_path}"
        )
        self.failed_checks = failed_checks
