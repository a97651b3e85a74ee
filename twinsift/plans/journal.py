"""Persist the progress of a collection run so that it can be resumed."""

from __future__ import annotations

import json
from dataclasses import replace

from twinsift.sources.files import Files, join_path
from twinsift.verdicts import Status, Verdict

_START_FILE = "start.json"


class Journal:
    """Run state stored as one small file per attempt and per finished dataset. Opening it records a new attempt.

    Attributes:
        attempt: The current attempt number, starting at 1.
        finished: Verdicts from earlier attempts by dataset name. Failures are not persisted, so they are retried.
    """

    def __init__(
        self, files: Files, folder: str, settings: dict, sample_folder: str
    ) -> None:
        self._files = files
        self._verdict_folder = join_path(folder, "verdicts")

        if not files.exists(join_path(folder, _START_FILE)):
            existing_samples = [entry.name for entry in files.entries(sample_folder)]
            files.commit_text(
                folder,
                _START_FILE,
                json.dumps({"settings": settings, "foreign_samples": existing_samples}),
            )
        initial_state = json.loads(files.read_text(join_path(folder, _START_FILE)))
        if initial_state["settings"] != json.loads(json.dumps(settings)):
            raise ValueError(
                f"{folder} holds the progress of a run with other settings: {initial_state['settings']}"
            )
        self._foreign_samples = set(initial_state["foreign_samples"])

        attempt_folder = join_path(folder, "attempts")
        self.attempt = len(self._records(attempt_folder)) + 1
        files.commit_text(attempt_folder, f"{self.attempt}.json", "{}")

        verdicts = (
            Verdict.from_json(files.read_text(path))
            for path in self._records(self._verdict_folder)
        )
        self.finished = {verdict.dataset: verdict for verdict in verdicts}

    def _records(self, folder: str) -> list[str]:
        names = (entry.name for entry in self._files.entries(folder))
        return [join_path(folder, name) for name in names if name.endswith(".json")]

    def may_replace_sample(self, dataset: str) -> bool:
        """Return whether an existing sample folder must be from an earlier attempt and is safe to overwrite."""
        return self.attempt > 1 and dataset not in self._foreign_samples

    def record(self, verdict: Verdict) -> Verdict:
        """Set the verdict's attempt number and, unless it is a failure, persist it to mark the dataset as finished."""
        verdict = replace(verdict, attempt=self.attempt)
        if verdict.status != Status.FAILED:
            self._files.commit_text(
                self._verdict_folder, f"{verdict.dataset}.json", verdict.to_json()
            )
        return verdict
