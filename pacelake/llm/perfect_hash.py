"""Minimal perfect hashing using hash-and-displace (Belazzougui, Botelho and Dietzfelbinger, 2009)."""

from collections.abc import Mapping
from itertools import count

from xxhash import xxh3_64_intdigest


class PerfectHashTable:
    """A read-only map from n byte strings to integers that uses exactly n slots and no probing.

    The first hash assigns each key to a bucket. A multi-key bucket stores the seed of a second hash that maps its keys
    to distinct free slots. A single-key bucket stores the bitwise complement of its slot.
    """

    def __init__(self, entries: Mapping[bytes, int]):
        self._size = size = max(len(entries), 1)
        self._seeds, self.keys = [0] * size, [None] * size
        buckets = {}
        for key in entries:
            buckets.setdefault(xxh3_64_intdigest(key) % size, []).append(key)
        free_slots = (slot for slot in range(size) if self.keys[slot] is None)
        # Place the largest buckets first, while most slots are still free.
        for bucket, keys in sorted(buckets.items(), key=lambda item: -len(item[1])):
            self._seeds[bucket] = (
                self._seed_for(keys) if len(keys) > 1 else ~next(free_slots)
            )
            for key in keys:
                self.keys[self.slot(key)] = key
        self._values = [entries.get(key) for key in self.keys]

    def slot(self, key: bytes) -> int:
        """Return the slot that `key` hashes to, whether or not the key is present."""
        seed = self._seeds[xxh3_64_intdigest(key) % self._size]
        return ~seed if seed < 0 else xxh3_64_intdigest(key, seed) % self._size

    def get(self, key: bytes) -> int | None:
        slot = self.slot(key)
        return self._values[slot] if self.keys[slot] == key else None

    def _seed_for(self, keys: list[bytes]) -> int:
        def is_collision_free(seed: int) -> bool:
            slots = {xxh3_64_intdigest(key, seed) % self._size for key in keys}
            return len(slots) == len(keys) and all(
                self.keys[slot] is None for slot in slots
            )

        return next(filter(is_collision_free, count(1)))
