"""Full-table overwrites that keep the previous snapshot readable during the write."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tapeloom.sources.files import Location

_MARKER = "_SNAPSHOT_"


@dataclass(frozen=True)
class SnapshotStore:
    """Double-buffered snapshots in two folders under ``path``. The one with the higher marker version is current.

    A write goes to the inactive folder and creates its marker file last, so interrupted writes do not affect readers.
    """

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        return self._number() >= 0

    def current(self) -> str:
        """Return the current snapshot's path, which does not exist until the first write completes."""
        return self._folder(self._number()).path

    def replace(self, overwrite_fn: Callable[[str], None]) -> None:
        """Call ``overwrite_fn`` on the inactive folder, then mark that folder as current."""
        version = self._number() + 1
        overwrite_fn(self._folder(version).path)
        (self._folder(version) / f"{_MARKER}{version}").touch()

    def _folder(self, version: int) -> Location:
        return Location(self.spark, self.path) / f"snapshot-{version % 2}"

    def _number(self) -> int:
        names = (name for slot in (0, 1) for name in self._folder(slot).names())
        return max(
            (
                int(name.removeprefix(_MARKER))
                for name in names
                if name.startswith(_MARKER)
            ),
            default=-1,
        )
