"""Set similarity search within a tile: a small group of shingle sets that share signatures."""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from curbside.llm.arrays import expand_ranges, flatten_lists, offsets_to_row_indices


def find_similar_pairs(
    tile: pa.Table, threshold: Fraction, spanning: bool
) -> np.ndarray:
    """Return a 2 x N array of node pairs that share a signature and meet the Jaccard threshold.

    Sets flagged `is_listed` form an inverted index by signature. Each set flagged `probes` scans
    its posting lists and computes its overlap with each candidate, skipping those in the same
    `component`. With `spanning`, matching sets are merged into one component, and each set whose
    component changed is paired with the smallest id in the merged component. This takes about g
    comparisons for g near-duplicates instead of g squared.
    """
    nodes = tile["node"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    components = tile["component"].to_numpy().copy()
    is_indexed = tile["is_listed"].to_numpy().copy()
    bitsets = _build_bitsets(*flatten_lists(tile["shingles"]))
    signatures, offsets = flatten_lists(tile["signatures"])
    _, list_ids, list_sizes = np.unique(
        signatures, return_inverse=True, return_counts=True
    )
    postings = offsets_to_row_indices(offsets)[np.argsort(list_ids)]
    list_starts = np.cumsum(list_sizes) - list_sizes

    pairs = [np.empty((2, 0), np.int64)]
    for row in np.flatnonzero(tile["probes"].to_numpy()):
        is_indexed[row] = False
        is_eligible = is_indexed & (components != components[row])
        if not is_eligible.any():
            continue
        probe_lists = list_ids[offsets[row] : offsets[row + 1]]
        shares_signature = np.zeros(len(tile), bool)
        shares_signature[
            postings[expand_ranges(list_starts[probe_lists], list_sizes[probe_lists])]
        ] = True
        candidates = np.flatnonzero(shares_signature & is_eligible)
        overlap = np.bitwise_count(bitsets[candidates] & bitsets[row]).sum(
            axis=1, dtype=np.int64
        )
        union = sizes[candidates] + sizes[row] - overlap
        matches = candidates[
            overlap * threshold.denominator >= union * threshold.numerator
        ]
        if not spanning:
            pairs.append([np.full(len(matches), nodes[row]), nodes[matches]])
        elif len(matches):
            components_to_merge = components[np.append(matches, row)]
            components[np.isin(components, components_to_merge)] = (
                components_to_merge.min()
            )
    if spanning:
        return np.stack([nodes, components])[
            :, components != tile["component"].to_numpy()
        ]
    return np.concatenate(pairs, axis=1)


def _build_bitsets(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Encode each set as a bitset row with one bit per distinct shingle in the tile."""
    distinct, columns = np.unique(shingles, return_inverse=True)
    width = len(distinct) // 64 + 1
    bitsets = np.zeros((len(offsets) - 1) * width, np.uint64)
    np.add.at(
        bitsets,
        offsets_to_row_indices(offsets) * width + (columns >> 6),
        1 << (columns & 63).view(np.uint64),
    )
    return bitsets.reshape(-1, width)
