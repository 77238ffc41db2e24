"""Persistent tracking of completed workflow steps."""

import hashlib
import re
from typing import NamedTuple

from ebbline.sources.folders import Folder

_FINISHED_MARKER_PATTERN = re.compile(r"finished-(\w+)-attempt-(\d+)-version-(\d+)")


class FinishedStep(NamedTuple):
    """The attempt that completed a step and the table version it wrote."""

    attempt: int
    version: int


class ProgressTracker:
    """Track workflow progress with marker files, keyed by a hash of the inputs and parameters.

    Each combination has its own markers, so output produced from different inputs is never mistaken
    for completed work.
    """

    def __init__(self, out: Folder, *run_key: object) -> None:
        self.folder = (
            out / "progress" / hashlib.sha256(repr(run_key).encode()).hexdigest()[:16]
        )

    def finished(self) -> dict[str, FinishedStep]:
        """Return the completed steps, keyed by name."""
        matches = filter(
            None, map(_FINISHED_MARKER_PATTERN.fullmatch, self.folder.names())
        )
        return {
            match[1]: FinishedStep(int(match[2]), int(match[3])) for match in matches
        }

    def start_attempt(self) -> int:
        """Record a new attempt and return its 1-based number."""
        attempt = 1 + sum(name.startswith("started-") for name in self.folder.names())
        self.folder.mark(f"started-attempt-{attempt}")
        return attempt

    def finish(self, step: str, attempt: int, version: int) -> None:
        """Record that a step's output is complete."""
        self.folder.mark(f"finished-{step}-attempt-{attempt}-version-{version}")
