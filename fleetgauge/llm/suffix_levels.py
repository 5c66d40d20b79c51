"""An incremental suffix index, stored as a logarithmic number of suffix arrays (the Bentley-Saxe method)."""

import numpy as np

from fleetgauge.llm.arrays import run_start_mask, sliding_view


class TieredSuffixIndex:
    """Indexes suffixes of `text` in batches and finds the first occurrence of each `depth`-byte prefix.

    Each level is a suffix array: positions sorted by the first `depth` bytes of their suffixes. It holds only
    first occurrences. No two level sizes have the same bit length, so there are O(log n) levels and each
    suffix takes part in O(log n) merges.
    """

    def __init__(self, text: np.ndarray, depth: int):
        self._prefixes = sliding_view(text, f"S{depth}")
        self.levels: list[np.ndarray] = []

    def add(self, positions: np.ndarray) -> np.ndarray:
        """Index a batch of positions and return, for each, the earliest added position with the same prefix."""
        order = np.argsort(self._prefixes[positions], kind="stable")
        suffix_array = positions[order]
        prefixes = self._prefixes[suffix_array]
        is_first = run_start_mask(prefixes)
        suffix_array = suffix_array[is_first]
        prefixes = prefixes[is_first]

        # If a level already contains a prefix, the match is its immediate predecessor in merge order.
        earliest = suffix_array.copy()
        for level in self.levels:
            predecessors = level[self._merge_scan(level, prefixes) - 1]
            is_match = self._prefixes[predecessors] == prefixes
            earliest[is_match] = predecessors[is_match]
        self._push(suffix_array[earliest == suffix_array])

        first_occurrences = np.empty_like(positions)
        first_occurrences[order] = earliest[np.cumsum(is_first) - 1]
        return first_occurrences

    def _merge_scan(self, level: np.ndarray, prefixes: np.ndarray) -> np.ndarray:
        """For each of the sorted `prefixes`, count the entries in `level` that are less than or equal to it.

        The stable sort detects the two sorted runs and merges them in one pass.
        """
        merge_order = np.argsort(
            np.concatenate([self._prefixes[level], prefixes]), kind="stable"
        )
        return np.flatnonzero(merge_order >= len(level)) - np.arange(len(prefixes))

    def _push(self, level: np.ndarray) -> None:
        while (
            self.levels and len(self.levels[-1]).bit_length() <= len(level).bit_length()
        ):
            previous_level = self.levels.pop()
            level = np.insert(
                previous_level,
                self._merge_scan(previous_level, self._prefixes[level]),
                level,
            )
        if len(level):
            self.levels.append(level)
