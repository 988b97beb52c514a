"""Exact similarity verification for the shingle sets of one bounded-size block, run within a single task."""

from collections.abc import Sequence

import numpy as np

from transitloom.llm.arrays import (
    sizes_to_offsets,
    changes,
    group_sums,
    sizes_to_group_ids,
    ranges,
)
from transitloom.llm.words import Similarity


def index_shingles(
    shingles: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Assign dense ids to distinct shingles. Return each entry's id and a mask of the ids found in multiple groups."""
    order = np.argsort(shingles)
    is_first = changes(shingles[order])
    shingle_ids = np.empty(len(shingles), np.int64)
    shingle_ids[order] = np.cumsum(is_first) - 1
    is_shared = np.zeros(is_first.sum(), bool)
    is_shared[shingle_ids[order[changes(groups[order]) & ~is_first]]] = True
    return shingle_ids, is_shared


def merge_similar_groups(
    sets: Sequence[np.ndarray], groups: np.ndarray, similarity: Similarity
) -> np.ndarray:
    """Merge groups that contain similar sets. Return each set's new group id, the minimum of the merged ids.

    A pair is skipped if both sets are already in the same group, or if either shares too few shingles with all
    other groups combined. Both near-duplicates and texts that share only boilerplate therefore take linear time.
    """
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    groups = groups.copy()
    shingle_ids, is_shared = index_shingles(
        np.concatenate(sets), groups[sizes_to_group_ids(sizes)]
    )
    n_shared = group_sums(is_shared[shingle_ids], sizes_to_offsets(sizes))
    shared_ids = shingle_ids[is_shared[shingle_ids]]
    offsets = sizes_to_offsets(n_shared)
    pending = similarity.holds(n_shared, sizes, n_shared)
    in_query = np.zeros(len(is_shared), bool)
    for i in np.flatnonzero(pending)[:-1]:
        pending[i] = False
        can_match = similarity.holds(np.minimum(n_shared, n_shared[i]), sizes, sizes[i])
        candidates = np.flatnonzero(pending & can_match & (groups != groups[i]))
        if not len(candidates):
            continue
        query_ids = shared_ids[offsets[i] : offsets[i + 1]]
        in_query[query_ids] = True
        overlaps = group_sums(
            in_query[shared_ids[ranges(offsets[candidates], n_shared[candidates])]],
            sizes_to_offsets(n_shared[candidates]),
        )
        in_query[query_ids] = False
        merged = np.append(
            groups[candidates[similarity.holds(overlaps, sizes[i], sizes[candidates])]],
            groups[i],
        )
        groups[np.isin(groups, merged, kind="sort")] = merged.min()
    return groups
