"""A cuckoo filter over SHA-256 digests (Fan et al., "Cuckoo Filter", 2014)."""

from __future__ import annotations

from array import array
from collections.abc import Collection

from recordflow.execution import register_pickle_by_value

register_pickle_by_value(__name__)

_SLOTS_PER_ROW = 4
_MAX_KICKS = 500
_EMPTY_SLOT = 0


class CuckooFilter:
    """A probabilistic set with a false positive rate of about 1 in 8,000 and no false negatives.

    Each digest is stored as a 16-bit fingerprint in one of two candidate rows. Either row can be
    derived from the other and the fingerprint, so a fingerprint can be relocated or deleted
    without the original digest.
    """

    def __init__(self, table: bytes):
        self._slots = array("H", table)
        self.rows = len(self._slots) // _SLOTS_PER_ROW

    @classmethod
    def holding(cls, digests: Collection[bytes], rows: int = 1) -> CuckooFilter:
        """Build a filter from ``digests``, doubling ``rows`` (a power of two) until they fit."""
        while True:
            cuckoo = cls(bytes(2 * _SLOTS_PER_ROW * rows))
            if len(digests) <= _SLOTS_PER_ROW * rows and all(
                map(cuckoo.insert, digests)
            ):
                return cuckoo
            rows *= 2

    def __bytes__(self) -> bytes:
        return self._slots.tobytes()

    def __contains__(self, digest: bytes) -> bool:
        row, fingerprint = self._home(digest)
        return self._find(row, fingerprint, fingerprint) is not None

    def insert(self, digest: bytes) -> bool:
        """Insert a digest.

        Returns False on overflow, in which case a fingerprint has been lost and the filter must
        be rebuilt.
        """
        row, fingerprint = self._home(digest)
        for kick in range(_MAX_KICKS):
            if (free_slot := self._find(row, fingerprint, _EMPTY_SLOT)) is not None:
                self._slots[free_slot] = fingerprint
                return True
            victim_slot = row * _SLOTS_PER_ROW + (fingerprint + kick) % _SLOTS_PER_ROW
            self._slots[victim_slot], fingerprint = (
                fingerprint,
                self._slots[victim_slot],
            )
            row = self._other_row(row, fingerprint)
        return False

    def delete(self, digest: bytes) -> None:
        """Delete an inserted digest. Deleting any other may remove a colliding fingerprint."""
        row, fingerprint = self._home(digest)
        self._slots[self._find(row, fingerprint, fingerprint)] = _EMPTY_SLOT

    def _home(self, digest: bytes) -> tuple[int, int]:
        row = int.from_bytes(digest[8:16], "big") % self.rows
        return row, int.from_bytes(digest[16:18], "big") or 1

    def _other_row(self, row: int, fingerprint: int) -> int:
        return (row ^ (fingerprint * 0x9E3779B1 >> 8)) % self.rows

    def _find(self, row: int, fingerprint: int, value: int) -> int | None:
        """Return the index of a slot containing ``value`` in either candidate row, or None."""
        for candidate in (row, self._other_row(row, fingerprint)):
            start = candidate * _SLOTS_PER_ROW
            if value in self._slots[start : start + _SLOTS_PER_ROW]:
                return self._slots.index(value, start)
        return None
