"""Track which files make up the archive at a given time.

The archive is a set of *parts*. A load directory (``batch_id=7/load=trigger-3``) and a compacted
date partition (``version=4/write_date=2024-03-01``) are each written as a unit and form one part.
Any other file is its own part. A stored part is active unless a compaction has replaced it.
"""

import json
import re
import time
from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import cached_property
from itertools import groupby, islice
from typing import NamedTuple

from loanstream.runtime.folders import Folder, FileSignature
from loanstream.runtime.versions import VERSION_PREFIX, VersionedOutput

FileSignatures = frozenset[tuple[str, FileSignature]]

BATCH_PREFIX = "batch_id="
TRIGGER_PREFIX = "trigger-"
NOTICE_SECONDS = 86_400
SWEPT_FOLDERS = 256

_VISIBLE_GLOB = "[!_.]*"
_MANIFEST = "_manifest.json"
_EMPTY_SIGNATURE = FileSignature(0, 0)
_BATCH_DIR_PATTERN = re.compile(rf"{BATCH_PREFIX}(-?\d+)")
_PART_DIR_PATTERN = re.compile(
    rf"({BATCH_PREFIX}[^/]+/load=|{VERSION_PREFIX}[^/]+/)[^/]+(?=/)"
)
_LOAD_MARKER_PATTERN = re.compile(r"(begun|done)_(\d+)_(-?\d+)_(-?\d+)_(.+)")


@dataclass(frozen=True)
class Manifest:
    """The archive's state after a compaction, stored in the version that the compaction adds.

    ``versions`` maps each active version directory to the last trigger whose loans it contains, or
    None if unknown. ``replaced`` holds the parts that were compacted into one of those versions.
    ``sizes`` holds the size in bytes of each compacted partition and replaced single-file part.
    """

    versions: dict[str, int | None] = field(default_factory=dict)
    replaced: frozenset[str] = frozenset()
    sizes: dict[str, int] = field(default_factory=dict)

    @classmethod
    def of(cls, version: Folder | None) -> "Manifest":
        """Load a published version's manifest. If it has none, only that version is active."""
        if version is None:
            return cls()
        if not version.has(_MANIFEST):
            return cls({version.name: None})
        stored = json.loads((version / _MANIFEST).read_bytes())
        return cls(
            stored["versions"], frozenset(stored["replaced"]), stored.get("sizes", {})
        )

    def write(self, staging_dir: Folder) -> None:
        """Write the manifest to an unpublished version directory."""
        content = vars(self) | {"replaced": sorted(self.replaced)}
        (staging_dir / _MANIFEST).write_bytes(json.dumps(content, indent=0).encode())

    def counts(self, part: str) -> bool:
        """Return whether a stored part is active."""
        if part.startswith(VERSION_PREFIX):
            return folder_of(part) in self.versions
        return part not in self.replaced

    @property
    def replaced_files(self) -> set[str]:
        """The replaced single-file parts, whose names another tool may reuse."""
        return self.sizes.keys() & self.replaced

    def given(self, actual_sizes: Mapping[str, int]) -> "Manifest":
        """Return a copy without replaced files whose names were reused by files of another size.

        Modification times are ignored, or any copy of the archive would double-count those files.
        """
        present = self.replaced_files & actual_sizes.keys()
        return self.without(
            {part for part in present if actual_sizes[part] != self.sizes[part]}
        )

    def without(self, parts: Collection[str]) -> "Manifest":
        """Return a copy with the given parts removed."""
        sizes = {part: size for part, size in self.sizes.items() if part not in parts}
        return replace(self, replaced=self.replaced.difference(parts), sizes=sizes)

    def replacing(self, files: Mapping[str, FileSignature]) -> "Manifest":
        """Return a copy that also marks the parts containing ``files`` as replaced."""
        sizes = {
            path: signature.size
            for path, signature in files.items()
            if part_of(path) == path
        }
        return Manifest(
            self.versions, self.replaced.union(map(part_of, files)), self.sizes | sizes
        )

    def adding(
        self, version: str, last_trigger: int, files: Mapping[str, FileSignature]
    ) -> "Manifest":
        """Return a copy with an additional active version made up of ``files``."""
        sizes = self.sizes | sum_part_sizes(files.items())
        return Manifest(self.versions | {version: last_trigger}, self.replaced, sizes)


@dataclass(frozen=True)
class Listing:
    """A snapshot of the archive: its ``stored`` parts with their files, and its manifest."""

    stored: dict[str, FileSignatures] = field(default_factory=dict)
    manifest: Manifest = field(default_factory=Manifest)

    @cached_property
    def parts(self) -> set[str]:
        """The active parts."""
        return set(filter(self.manifest.counts, self.stored))

    def added_since(self, earlier: "Listing") -> set[str] | None:
        """Return the parts holding exactly the loans added since ``earlier``.

        Returns None if no such set of parts exists. A compaction that replaced only parts of the
        earlier listing adds no loans.
        """
        if any(self.stored.get(part) != earlier.stored[part] for part in earlier.parts):
            return None
        removed = earlier.parts - self.parts
        added = self.parts - earlier.parts
        new_versions = self.manifest.versions.keys() - earlier.manifest.versions.keys()
        if not removed and not new_versions:
            return added
        replaced = self.manifest.replaced - earlier.manifest.replaced
        if removed and removed == replaced and len(new_versions) == 1:
            return {part for part in added if folder_of(part) not in new_versions}
        return None


class LoadMarker(NamedTuple):
    """A marker, created before a load starts, recording the batch range it will write to."""

    began_ns: int
    done: bool
    first_batch: int
    last_batch: int
    load: str

    def is_pending(self) -> bool:
        """Return whether the load may still be running. It times out after `NOTICE_SECONDS`."""
        return not self.done and time.time_ns() - self.began_ns < NOTICE_SECONDS * 10**9


class LoadMarkerStore:
    """The load markers in the archive's ``_loads`` directory.

    Markers only indicate which directories to list. They never determine which parts are active.
    """

    def __init__(self, root: Folder) -> None:
        self._folder = root / "_loads"

    @contextmanager
    def announce(
        self, load_id: str, first_batch: int, last_batch: int
    ) -> Iterator[None]:
        """Write a load marker on entry, and mark it done if the block succeeds."""
        marker = LoadMarker(time.time_ns(), False, first_batch, last_batch, load_id)
        self._post(marker)
        yield
        self._post(marker._replace(done=True))

    def close(self, prefix: str) -> None:
        """Mark the loads matching ``prefix`` as done. Their writers must have stopped."""
        for marker in self.read():
            if marker.load.startswith(prefix) and not marker.done:
                self._post(marker._replace(done=True))

    def read(self) -> set[LoadMarker]:
        """Return the latest marker for each load."""
        matches = filter(
            None, map(_LOAD_MARKER_PATTERN.fullmatch, self._folder.names())
        )
        markers = (
            LoadMarker(int(m[2]), m[1] == "done", int(m[3]), int(m[4]), m[5])
            for m in matches
        )
        return set({marker.load: marker for marker in sorted(markers)}.values())

    def _post(self, marker: LoadMarker) -> None:
        began_ns, done, first_batch, last_batch, load_id = marker
        state = "done" if done else "begun"
        self._folder.mark(f"{state}_{began_ns}_{first_batch}_{last_batch}_{load_id}")


class ArchiveInventory:
    """A cached, incrementally refreshed archive listing for readers that poll.

    An ingest adds thousands of batch directories a day, too many to list on every call. One is
    listed only when it is new, when a load marker or the caller refers to it, or in a round-robin
    refresh of `SWEPT_FOLDERS` directories per call. Directories with other layouts are always
    listed, because their writers create no markers.

    Files are identified by name and `FileSignature`, so overwrites are detected. Triggers never
    reuse a file name, so their files skip the signature lookup, which would cost a Spark job.
    """

    def __init__(self, root: Folder) -> None:
        self._root = root
        self._board = LoadMarkerStore(root)
        self._versions = VersionedOutput(root.spark, root.path)
        self._folders: dict[str, dict[str, FileSignatures]] = {}
        self._heeded: set[LoadMarker] = set()
        self._newest: str | None = None
        self._manifest = Manifest()

    def take(self, written: Iterable[str] = ()) -> Listing:
        """Return a current snapshot of the archive. ``written`` lists parts the caller added."""
        markers = self._board.read()
        names = set(self._root.names(_VISIBLE_GLOB))
        due = self._due(names, markers) | names.intersection(map(folder_of, written))
        refreshed = self._list(due)
        # Keep the directories ordered from least to most recently listed.
        unchanged = {
            n: parts
            for n, parts in self._folders.items()
            if n in names and n not in due
        }
        self._folders, self._heeded = unchanged | refreshed, markers

        # Read the manifest last, so that it accounts for any part removed during the listing.
        latest_version = (
            self._versions.newest() if any(map(_is_version, names)) else None
        )
        if (name := latest_version and latest_version.name) != self._newest:
            manifest = Manifest.of(latest_version)
            new_versions = manifest.versions.keys() - self._manifest.versions.keys()
            stale = new_versions.union(map(folder_of, manifest.replaced_files))
            self._folders |= self._list(
                stale.intersection(self._root.names(_VISIBLE_GLOB))
            )
            self._newest, self._manifest = name, manifest
        stored = dict(
            entry for folder in self._folders.values() for entry in folder.items()
        )
        same_name_files = (
            f for part in self._manifest.replaced_files for f in stored.get(part, ())
        )
        return Listing(stored, self._manifest.given(sum_part_sizes(same_name_files)))

    def _due(self, names: set[str], markers: set[LoadMarker]) -> set[str]:
        active = [
            marker
            for marker in markers
            if marker not in self._heeded or marker.is_pending()
        ]
        managed = (
            n for n in self._folders if n.startswith((BATCH_PREFIX, VERSION_PREFIX))
        )

        def has_active_marker(name: str) -> bool:
            match = _BATCH_DIR_PATTERN.fullmatch(name)
            return any(
                match and m.first_batch <= int(match[1]) <= m.last_batch for m in active
            )

        skipped = (
            n for n in islice(managed, SWEPT_FOLDERS, None) if not has_active_marker(n)
        )
        return names.difference(skipped)

    def _list(self, names: set[str]) -> dict[str, dict[str, FileSignatures]]:
        """List each directory's parts and their files, ignoring files that are still empty."""
        batch_dirs = {name for name in names if name.startswith(BATCH_PREFIX)}
        batch_files = self._root.files(batch_dirs)
        trigger_files = {
            p: _EMPTY_SIGNATURE for p in batch_files if f"/load={TRIGGER_PREFIX}" in p
        }
        shared_dirs = {
            folder_of(path) for path in batch_files if path not in trigger_files
        }
        signatures = (
            self._root.stamps((names - batch_dirs) | shared_dirs) | trigger_files
        )
        parts_by_dir = {name: {} for name in names}
        for part, paths in groupby(sorted(signatures, key=part_of), part_of):
            parts_by_dir[folder_of(part)][part] = frozenset(
                (p, signatures[p]) for p in paths
            )
        return parts_by_dir


def list_stored_parts(root: Folder, entries: Collection[str] | None = None) -> set[str]:
    """List all parts, active or not, under the root or only its given top-level ``entries``."""
    names = [
        name for name in root.names(_VISIBLE_GLOB) if entries is None or name in entries
    ]
    return set(map(part_of, root.files(names)))


def list_part_files(root: Folder, parts: Collection[str]) -> dict[str, FileSignature]:
    """List the files currently in the given parts. Deleted parts contribute none."""
    folders = set(map(folder_of, parts))
    signatures = root.stamps(
        folders and folders.intersection(root.names(_VISIBLE_GLOB))
    )
    return {
        path: signature
        for path, signature in signatures.items()
        if part_of(path) in parts
    }


def sum_part_sizes(files: Iterable[tuple[str, FileSignature]]) -> Counter[str]:
    """Sum the file sizes in bytes per part."""
    sizes = Counter()
    for path, signature in files:
        sizes[part_of(path)] += signature.size
    return sizes


def part_of(file: str) -> str:
    """Return the part that a file belongs to. Both paths are relative to the root."""
    match = _PART_DIR_PATTERN.match(file)
    return match[0] if match else file


def folder_of(part: str) -> str:
    """Return the part's top-level path component, which may be the part itself."""
    return part.partition("/")[0]


def _is_version(name: str) -> bool:
    return name.startswith(VERSION_PREFIX)
