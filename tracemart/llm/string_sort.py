"""Vectorized multikey quicksort (Bentley and Sedgewick, 1997) for fixed-length byte strings."""

import numpy as np

from tracemart.llm.text_arrays import run_offsets, run_ids, positions_in_runs


def _to_sort_keys(strings: np.ndarray) -> np.ndarray:
    """Pack each row of bytes into big-endian uint64 keys, which preserve lexicographic order."""
    padded = np.zeros((len(strings), -(-strings.shape[1] // 8) * 8), np.uint8)
    padded[:, : strings.shape[1]] = strings
    return padded.view(">u8").astype(np.uint64)


def multikey_quicksort(
    strings: np.ndarray, group_sizes: np.ndarray | None = None
) -> np.ndarray:
    """Return the indices that sort the byte rows, within each consecutive group if ``group_sizes`` is given.

    Each range is partitioned three ways around the pivot's current key. The less-than and greater-than partitions
    are split again on the same key, while the equal partition advances to the next key, so common prefixes are never
    compared twice. Each pass partitions all ranges that are still unsorted.
    """
    order = np.arange(len(strings))
    if not strings.size:
        return order
    keys = _to_sort_keys(strings)
    rng = np.random.default_rng(0)
    sizes = np.array([len(strings)]) if group_sizes is None else group_sizes
    starts = run_offsets(sizes)[:-1]
    depths = np.zeros(len(sizes), np.int64)
    while (is_active := (sizes > 1) & (depths < keys.shape[1])).any():
        starts = starts[is_active]
        sizes = sizes[is_active]
        depths = depths[is_active]
        range_ids = run_ids(sizes)
        offsets = run_offsets(sizes)[:-1]
        positions = starts[range_ids] + positions_in_runs(sizes)
        rows = order[positions]
        current_keys = keys.take(rows * keys.shape[1] + depths[range_ids])
        pivots = np.sort(
            current_keys[offsets + rng.integers(sizes, size=(3, len(sizes)))], axis=0
        )[1][range_ids]
        sides = (current_keys >= pivots).view(np.uint8) + (current_keys > pivots)

        part_sizes = (
            np.bincount(range_ids * 3 + sides, minlength=3 * len(sizes))
            .reshape(-1, 3)
            .T
        )
        part_starts = starts + np.cumsum(part_sizes, axis=0) - part_sizes
        starts = part_starts.ravel()
        sizes = part_sizes.ravel()
        depths = np.concatenate([depths, depths + 1, depths])
        order[np.repeat(starts, sizes) + positions_in_runs(sizes)] = np.concatenate(
            [rows[sides == s] for s in range(3)]
        )
    return order


def common_prefix_lengths(strings: np.ndarray) -> np.ndarray:
    """Return each row's longest common prefix (LCP) length with the previous row, or -1 for the first row."""
    mismatches = np.ones((len(strings), strings.shape[1] + 1), bool)
    np.not_equal(strings[1:], strings[:-1], out=mismatches[1:, :-1])
    lcp = mismatches.argmax(axis=1)
    lcp[:1] = -1
    return lcp
