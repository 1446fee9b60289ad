"""Fast lookup of many 32-bit keys at once."""

from __future__ import annotations

import numpy as np


class GramIndex:
    """Numbers the given 32-bit grams; `find` gives the number of each gram, or -1."""

    def __init__(self, grams: np.ndarray):
        self.bits = max(int(4 * len(grams)).bit_length(), 4)
        self.grams, self.numbers = np.zeros(1 << self.bits, np.uint32), np.full(1 << self.bits, -1, np.int32)
        slots, left = self._slots(grams), np.arange(len(grams), dtype=np.int32)
        while len(left):
            free = self.numbers[slots] < 0
            self.numbers[slots[free]] = left[free]
            self.grams[slots[free]] = grams[left[free]]
            missed = self.numbers[slots] != left
            self.grams[slots] = grams[self.numbers[slots]]
            slots, left = (slots[missed] + 1) & ((1 << self.bits) - 1), left[missed]

    def _slots(self, grams: np.ndarray) -> np.ndarray:
        return ((grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - self.bits)).astype(np.int64)

    def find(self, grams: np.ndarray) -> np.ndarray:
        slots = self._slots(grams)
        found = self.numbers[slots]
        open_ = np.flatnonzero((found >= 0) & (self.grams[slots] != grams))
        slots = slots[open_]
        while len(open_):
            slots = (slots + 1) & ((1 << self.bits) - 1)
            number = self.numbers[slots]
            done = (number < 0) | (self.grams[slots] == grams[open_])
            found[open_[done]] = number[done]
            open_, slots = open_[~done], slots[~done]
        return found
