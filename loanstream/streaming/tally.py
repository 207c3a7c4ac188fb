"""Reconcile archive totals with the totals logged by the ingest job."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from loanstream.operators.totals import STATE_SUMS
from loanstream.sources.archive import Archive
from loanstream.sources.inventory import ArchiveInventory, Listing


class IncrementalArchiveTotals:
    """Tracks which archive parts have been counted, so that usually only new ones are read.

    Totals are fully recomputed on first use and whenever a counted part is removed or modified.
    This scans only uncompacted loans, since compaction stores precomputed totals for the rest.
    Compacting parts that have all been counted does not cause a recompute.
    """

    def __init__(self, archive: Archive, empty: bool = False) -> None:
        self._archive = archive
        self._inventory = ArchiveInventory(archive.root)
        self._counted = Listing() if empty else None
        self._own: set[str] = set()
        self._unreadable: set[str] = set()

    def note_own(self, parts: Iterable[str]) -> None:
        """Register parts that the caller wrote and whose totals it logs itself."""
        self._own.update(parts)

    def settle(
        self,
        read_logged_totals: Callable[[], DataFrame],
        write_deltas: Callable[[DataFrame], object],
    ) -> None:
        """If the archive has changed, pass the unlogged `Archive.totals` to ``write_deltas``.

        On failure, no parts are marked as counted. The next call first retries the parts named in
        the error, so it fails fast until they are repaired, regardless of the backlog size.
        """
        listing = self._inventory.take(self._own)
        if unreadable_parts := self._unreadable & listing.parts:
            self._archive.totals(unreadable_parts).agg(*map(F.sum, STATE_SUMS)).first()
        new_parts = self._counted and listing.added_since(self._counted)
        try:
            if new_parts is None or not self._own <= listing.parts:
                write_deltas(
                    compute_total_deltas(
                        self._archive.totals(listing.parts), read_logged_totals()
                    )
                )
            elif external_parts := new_parts - self._own:
                write_deltas(self._archive.totals(external_parts))
        except Exception as exc:
            message = str(exc)
            self._unreadable = {part for part in listing.parts if f"/{part}" in message}
            raise
        self._counted, self._own, self._unreadable = listing, set(), set()


def compute_total_deltas(
    archive_totals: DataFrame, logged_totals: DataFrame
) -> DataFrame:
    """Return archive totals minus logged totals per ``load`` and ``state``, where they differ."""
    negated_df = logged_totals.select(
        "load", "state", *((-col(n)).alias(n) for n in STATE_SUMS)
    )
    grouped = archive_totals.unionByName(negated_df).groupBy("load", "state")
    deltas = grouped.agg(*(F.sum(name).alias(name) for name in STATE_SUMS))
    return deltas.filter("record_count != 0 OR funded_total != 0")
