"""A cuckoo filter over cryptographic digests.

Follows Fan et al., "Cuckoo Filter: Practically Better Than Bloom" (2014).
"""

import struct
from collections.abc import Collection
from random import Random
from typing import Self

BUCKET_SIZE = 4
MAX_EVICTIONS = 100
_EMPTY = 0
_FINGERPRINT_MULTIPLIER = 0x5BD1E995


class CuckooFilter:
    """Probabilistic set storing a 16-bit fingerprint per digest in one of two four-slot buckets.

    It has no false negatives and a false positive rate of about 1 in 10,000. A digest needs at
    least 16 uniformly distributed bytes, of which the first eight are reserved for the caller.
    """

    def __init__(self, num_buckets: int = 64):
        if num_buckets < 1 or num_buckets & (num_buckets - 1):
            raise ValueError("The number of nests must be a power of two")
        self.nests = num_buckets
        self._tags = [_EMPTY] * (num_buckets * BUCKET_SIZE)
        self._random = Random(num_buckets)

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        """Deserialize a filter written by :meth:`to_bytes`."""
        restored = cls(len(data) // (2 * BUCKET_SIZE))
        restored._tags = list(struct.unpack(f"<{len(data) // 2}H", data))
        return restored

    def to_bytes(self) -> bytes:
        """Serialize the filter using two bytes per slot."""
        return struct.pack(f"<{len(self._tags)}H", *self._tags)

    def __contains__(self, digest: bytes) -> bool:
        fingerprint, buckets = self._address(digest)
        return self._find(fingerprint, buckets) is not None

    def add(self, digest: bytes) -> bool:
        """Insert a digest, returning False on overflow.

        An overflow drops a fingerprint, so the caller must then rebuild with :meth:`resized`.
        """
        fingerprint, buckets = self._address(digest)
        for _ in range(MAX_EVICTIONS):
            if (slot := self._find(_EMPTY, buckets)) is not None:
                self._tags[slot] = fingerprint
                return True
            slot = buckets[0] * BUCKET_SIZE + self._random.randrange(BUCKET_SIZE)
            fingerprint, self._tags[slot] = self._tags[slot], fingerprint
            buckets = (self._other_nest(buckets[0], fingerprint),)
        return False

    def remove(self, digest: bytes) -> None:
        """Remove a previously added digest. Removing others may delete a colliding fingerprint."""
        self._tags[self._find(*self._address(digest))] = _EMPTY

    def resized(self, digests: Collection[bytes]) -> Self:
        """Build a larger filter from full digests, since fingerprints alone cannot be rehashed."""
        larger = type(self)(2 * self.nests)
        return larger if all(map(larger.add, digests)) else larger.resized(digests)

    def _address(self, digest: bytes) -> tuple[int, tuple[int, int]]:
        fingerprint = int.from_bytes(digest[8:10]) or 1
        bucket = int.from_bytes(digest[10:16]) % self.nests
        return fingerprint, (bucket, self._other_nest(bucket, fingerprint))

    def _other_nest(self, bucket: int, fingerprint: int) -> int:
        return (bucket ^ fingerprint * _FINGERPRINT_MULTIPLIER) % self.nests

    def _find(self, fingerprint: int, buckets: tuple[int, ...]) -> int | None:
        for bucket in buckets:
            start = bucket * BUCKET_SIZE
            if fingerprint in self._tags[start : start + BUCKET_SIZE]:
                return self._tags.index(fingerprint, start)
        return None
