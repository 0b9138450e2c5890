"""NumPy helpers shared by the operators."""

import numpy as np
import pyarrow as pa

# The odd constants of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on every input bit."""
    values = values.view(np.uint64)
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_fields(fields) -> np.ndarray:
    """Combine equal-length arrays of 64-bit integers into one hash per position. Field order matters."""
    first, *rest = fields
    hashes = first.view(np.uint64) + GOLDEN_RATIO_64
    for field in rest:
        hashes *= GOLDEN_RATIO_64
        hashes ^= hashes >> np.uint64(32)
        hashes += field.view(np.uint64)
    return mix64(hashes)


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the stable argsort of unsigned 64-bit hashes, several times faster than ``np.argsort``.

    Sorting values is much cheaper than sorting indices, so the indices are packed into the low bits of the values.
    The second sort only has to reorder the rare hashes whose high bits are equal.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    order = (packed & index_mask).view(np.int64)
    return order[np.argsort(hashes[order], kind="stable")]


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_start)


def run_lengths(starts: np.ndarray, total: int) -> np.ndarray:
    """Return the lengths of the runs that begin at ``starts`` in an array of ``total`` elements."""
    return np.diff(starts, append=total)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return the position of each element within its segment, given the segment lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 if it is empty. The segments must cover ``values``."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty])
    return sums


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive Arrow lists of the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def component_roots(num_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component. ``edges`` has shape (2, num_edges)."""
    parent = np.arange(num_nodes)
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return parent
