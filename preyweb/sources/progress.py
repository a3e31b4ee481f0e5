"""Track which tables in a release are complete so that an interrupted run can resume."""

import json
from uuid import uuid4

from preyweb.sources.files import StorePath
from preyweb.sources.release import Release


class ProgressTracker:
    """Stores one JSON marker per completed table in `<release>/_progress`.

    A marker is written after its table and is valid only for the run that wrote it. Starting a new
    run therefore invalidates all markers at once, and a partially written table never has one.
    """

    def __init__(self, release: Release, inputs: dict[str, str], resume: bool):
        """Resume the last run if `resume` is set and its `inputs` are unchanged."""
        self._release = release
        self._folder = StorePath(release.spark, release.path("_progress"))
        last_run = self._read("run") if resume else {}
        if last_run.get("inputs") == inputs:
            self._run_id = last_run["run_id"]
        else:
            self._run_id = uuid4().hex
            self._write("run", inputs=inputs)

    def finished_rows(self, table_name: str) -> int | None:
        """Return the row count if the table is complete and its files are unchanged, else None."""
        marker = self._read(f"tables/{table_name}")
        if marker.get("run_id") != self._run_id or marker["files"] != self._files(
            table_name
        ):
            return None
        return marker["n_rows"]

    def mark_finished(self, table_name: str, n_rows: int) -> None:
        self._write(
            f"tables/{table_name}", n_rows=n_rows, files=self._files(table_name)
        )

    def _files(self, table_name: str) -> str | None:
        folder = StorePath(self._release.spark, self._release.path(table_name))
        return folder.fingerprint() if folder.exists() else None

    def _read(self, name: str) -> dict:
        marker_path = self._folder / f"{name}.json"
        try:
            return json.loads(marker_path.read_text()) if marker_path.exists() else {}
        except json.JSONDecodeError:
            return {}

    def _write(self, name: str, **fields) -> None:
        (self._folder / f"{name}.json").write_text(
            json.dumps({"run_id": self._run_id, **fields})
        )
