"""Atomic publishing of full-refresh outputs, so readers never see a partial write."""

from pyspark.sql import SparkSession

from loanstream.runtime.folders import Folder

VERSION_PREFIX = "version="

_MARKER = "_PUBLISHED"


class VersionedOutput:
    """An output stored as numbered versions. Readers use the latest published version.

    Each rebuild writes a new version alongside the existing ones, so interrupted runs and reruns
    are safe. Cleanup of old versions is left to the folder's retention policy.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = Folder(spark, root)

    def draft(self) -> Folder:
        """Return the folder for the next version."""
        return self._numbered(max(self.root.numbers(VERSION_PREFIX), default=0) + 1)

    def publish(self, draft: Folder) -> None:
        """Mark a completed version as published, making it visible to readers."""
        draft.mark(_MARKER)

    def newest(self) -> Folder | None:
        """Return the latest published version, or None if nothing is published."""
        folders = map(self._numbered, reversed(self.root.numbers(VERSION_PREFIX)))
        return next((folder for folder in folders if folder.has(_MARKER)), None)

    def current(self) -> Folder:
        """Return the latest published version, or raise `FileNotFoundError` if there is none."""
        if (folder := self.newest()) is None:
            raise FileNotFoundError(f"nothing is published in {self.root}")
        return folder

    def _numbered(self, version: int) -> Folder:
        return self.root / f"{VERSION_PREFIX}{version}"
