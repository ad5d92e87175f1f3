"""Character n-grams of whole texts as hashed numbers, computed a text at a time with numpy."""

from __future__ import annotations

import numpy as np

_STEP, _SPREAD, _SALT = np.uint32(0x01000193), np.uint32(0x9E3779B1), 0x85EBCA6B


def char_grams(text: str, orders: tuple[int, int], bits: int) -> list[np.ndarray]:
    """For each length from ``orders[0]`` to ``orders[1]``, the hashes (below ``2**bits``) of all
    character n-grams of the lower-cased text with a space at either end."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), "<u4")
    rolled, out = codes, []
    for n in range(1, orders[1] + 1):
        if n > 1:
            if len(codes) < n:
                break
            rolled = rolled[:-1] * _STEP + codes[n - 1:]
        if n >= orders[0]:
            mixed = (rolled ^ (rolled >> np.uint32(15))) * _SPREAD + np.uint32(n * _SALT & 0xFFFFFFFF)
            out.append((mixed * _STEP) >> np.uint32(32 - bits))
    return out


class GramTable:
    """Finds which of a fixed set of n-gram hashes occur in a text."""

    def __init__(self, known: np.ndarray, orders: tuple[int, int], bits: int):
        self.orders, self.bits, self.size = orders, bits, len(known)
        self.place = np.full(1 << bits, -1, np.int16 if len(known) < 1 << 15 else np.int32)
        self.place[known] = np.arange(len(known))
        self._seen = np.zeros(len(known) + 1, bool)

    def present(self, text: str) -> np.ndarray:
        """Positions (ascending) of the known n-grams that the text has at least once."""
        for grams in char_grams(text, self.orders, self.bits):
            self._seen[self.place[grams]] = True  # unknown ones mark the extra last cell
        found = np.flatnonzero(self._seen[:-1])
        self._seen[:] = False
        return found
