"""Crash-recoverable replacement of files in an output directory."""

import json
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

from tripline.sources.files import HadoopFileSystem

SUPERSEDED_DIR = "_superseded"
_PENDING_DIR = "_pending"
_PLAN_FILE = "_plan.json"


class FileSwap:
    """Replaces files under the root of ``files``. Assumes a single writer at a time.

    New files are written to a hidden staging directory, and renaming it commits the change. Old files are then
    removed before new ones are renamed into place, so readers never see both. Old files written by this instance
    are deleted. Those from earlier runs are only moved to the hidden ``_superseded``, for their owner to expire.
    """

    def __init__(self, files: HadoopFileSystem):
        self._files = files
        self._own: set[str] = set()

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield the name of a new hidden staging directory, which is deleted on exit unless committed."""
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        try:
            yield staging_dir
        finally:
            self._files.remove(staging_dir)

    def commit(
        self, staging_dir: str, entering: Mapping[str, str], leaving: Iterable[str]
    ) -> None:
        """Remove the ``leaving`` paths, then move each staged path in ``entering`` to its target path, in order."""
        plan = {
            "entering": dict(entering),
            "leaving": list(leaving),
            "shelf": f"{SUPERSEDED_DIR}/{uuid.uuid4().hex}",
        }
        self._files.write_text(f"{staging_dir}/{_PLAN_FILE}", json.dumps(plan))
        self._files.move(staging_dir, _PENDING_DIR)
        self._carry_out(**plan)
        self._files.remove(_PENDING_DIR)
        self._own.update(entering.values())

    def is_under_way(self) -> bool:
        """Return whether a committed swap is still pending."""
        return self._files.exists(_PENDING_DIR)

    def recover(self) -> None:
        """Finish a pending swap left by a writer that crashed after committing it."""
        if not self.is_under_way():
            return
        if self._files.exists(f"{_PENDING_DIR}/{_PLAN_FILE}"):
            self._carry_out(
                **json.loads(self._files.read_text(f"{_PENDING_DIR}/{_PLAN_FILE}"))
            )
        self._files.move(_PENDING_DIR, f"{SUPERSEDED_DIR}/{uuid.uuid4().hex}")

    def _carry_out(
        self, entering: Mapping[str, str], leaving: Iterable[str], shelf: str
    ) -> None:
        for path in leaving:
            if path in self._own:
                self._files.remove(path)
                self._own.remove(path)
            elif self._files.exists(path) and not self._files.exists(f"{shelf}/{path}"):
                self._files.move(path, f"{shelf}/{path}")
        for staged_path, path in entering.items():
            if self._files.exists(f"{_PENDING_DIR}/{staged_path}"):
                self._files.move(f"{_PENDING_DIR}/{staged_path}", path)
