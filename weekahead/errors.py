"""Exceptions raised by jobs."""


class JobError(RuntimeError):
    """Raised when a job cannot continue. The message gives the reason."""


class MissingInputError(JobError):
    """Raised when a required table, file or model is missing or empty."""


class StageError(JobError):
    """Raised when a stage of the end-to-end pipeline fails."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"stage {stage} failed: {cause}")
        self.stage = stage
