"""Archive inventory: part discovery and incremental directory listing."""

import pytest

from loanstream.runtime.folders import Folder
from loanstream.runtime.versions import VersionedOutput
from loanstream.sources import inventory
from loanstream.sources.inventory import (
    ArchiveInventory,
    Listing,
    Manifest,
    LoadMarkerStore,
    list_stored_parts,
)


@pytest.fixture
def root(spark, tmp_path):
    return Folder(spark, str(tmp_path))


@pytest.fixture
def put(tmp_path):
    def write_files(*paths):
        for path in paths:
            (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / path).write_text("made-up content")

    return write_files


def test_inventory_excludes_hidden_uncommitted_and_replaced_parts(spark, root, put):
    files = ("batch_2/x.parquet", "table.parquet", "odd {a,b}/y")
    active_parts = {"batch_id=1/load=a", "version=1/d", *files}
    inactive_parts = {"batch_id=0/load=a", "version=2/d"}
    put("batch_id=1/load=a/f", "batch_id=0/load=a/f", "version=1/d/f", "version=2/d/f")
    put(
        *files,
        "_SUCCESS",
        "batch_2/.x.crc",
        "batch_2/z._COPYING_",
        "batch_3/_temporary/0/f",
    )
    Manifest({"version=1": -1}, frozenset({"batch_id=0/load=a"})).write(
        root / "version=1"
    )
    VersionedOutput(spark, root.path).publish(root / "version=1")
    assert list_stored_parts(root) == active_parts | inactive_parts
    put("batch_id=1/load=b/_temporary/0/f")
    assert ArchiveInventory(root).take().parts == active_parts


def test_old_partitions_are_relisted_only_on_load_marker_or_periodic_sweep(
    root, put, monkeypatch
):
    monkeypatch.setattr(inventory, "SWEPT_FOLDERS", 10)
    put(*(f"batch_id={n}/load=trigger-{n}/f" for n in range(100)))
    archive_inventory = ArchiveInventory(root)
    listed_dirs = set()
    original_files = Folder.files
    assert len(archive_inventory.take().parts) == 100

    def spy_on_files(folder, names):
        listed_dirs.update(names)
        return original_files(folder, names)

    monkeypatch.setattr(Folder, "files", spy_on_files)
    with LoadMarkerStore(root).announce("backfill", 40, 42):
        archive_inventory.take()
        put(
            "batch_id=41/load=backfill/f",
            "batch_id=99/load=own/f",
            "batch_id=100/load=own/f",
        )
    listed_dirs.clear()
    assert len(archive_inventory.take(["batch_id=99/load=own"]).parts) == 103
    assert len(listed_dirs) <= 10 + 3 + 2

    put(*(f"batch_id={n}/load=unannounced/f" for n in range(100)))
    assert [len(archive_inventory.take().parts) for _ in range(11)][-1] == 203


def test_load_marker_is_pending_until_success_or_expiry(root, monkeypatch):
    marker_store = LoadMarkerStore(root)
    for load_id in ("one_of-two", "other"):
        with pytest.raises(OSError), marker_store.announce(load_id, -5, 5):
            raise OSError("killed")
    with marker_store.announce("other", 0, 0):
        pass
    assert {m.load: m.is_pending() for m in marker_store.read()} == {
        "one_of-two": True,
        "other": False,
    }
    monkeypatch.setattr(inventory, "NOTICE_SECONDS", 0)
    assert not any(marker.is_pending() for marker in marker_store.read())


@pytest.mark.parametrize(
    ("stored", "versions", "replaced", "added"),
    [
        ("a b c", "", "", {"c"}),
        ("a b c version=1/d", "version=1", "a", {"c"}),
        ("a b version=1/d", "", "", set()),
        ("a", "", "", None),
        ("a b* c", "", "", None),
        ("a* b version=1/d", "version=1", "a", None),
        ("a b c version=1/d", "version=1", "a c", None),
        ("a b version=1/d", "version=1", "", None),
        ("a b version=1/d version=2/d", "version=1 version=2", "a", None),
    ],
)
def test_added_since_returns_parts_only_for_append_only_changes(
    stored, versions, replaced, added
):
    def make_files_by_part(parts):
        """Map each part name to its file set. A trailing `*` marks a rewritten part."""
        return {part.rstrip("*"): frozenset({part}) for part in parts.split()}

    manifest = Manifest(dict.fromkeys(versions.split()), frozenset(replaced.split()))
    assert (
        Listing(make_files_by_part(stored), manifest).added_since(
            Listing(make_files_by_part("a b"))
        )
        == added
    )
