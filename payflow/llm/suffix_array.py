"""Suffix array construction by Lyndon grouping (Baier, "Linear-time Suffix Sorting", CPM 2016).

The Lyndon prefix of a suffix extends up to the next smaller suffix. Suffixes are initially grouped
by first byte. Groups are then processed in descending order: each member appends its prefix to that
of its previous smaller suffix, which moves into a new group just above its old one. This leaves the
suffixes grouped and ordered by Lyndon prefix. A second pass, in ascending order, sorts each group
by the suffixes that follow the prefix. No lexicographic renaming or recursion is needed.

Every suffix is processed once and moves at most one other. Each step is vectorized over the current
group of every text, and uses NumPy sorts where a scalar implementation would use bucket sort.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from payflow.llm import arrays

_LOW_32_BITS_MASK = (1 << 32) - 1


class _GroupBatch(NamedTuple):
    """A batch of processed groups, one per text."""

    slots: np.ndarray
    members: np.ndarray
    # Sort key for the members: by text, then by the number of consecutive repeats of their prefix.
    tiers: np.ndarray
    # The suffix after the last of those repeats. It is in a lower group.
    followers: np.ndarray


def build_suffix_arrays(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the positions of ``data``, sorted by suffix within each text delimited by ``bounds``.

    A suffix stops at the end of its text and sorts before any longer suffix that it is a prefix of.
    """
    groups = _SuffixGroups(data, bounds)
    batches = []
    starts, ends = bounds[:-1], bounds[1:]
    while (active := ends > starts).any():
        starts, ends = starts[active], ends[active]
        group_starts = groups.start_below(ends)
        batches.append(groups.process(group_starts, ends - group_starts))
        ends = group_starts

    rank = np.full(groups.places, -1, np.int32)
    for slots, members, sort_keys, successors in reversed(batches):
        order = ((sort_keys.astype(np.int64) << 32) + rank.take(successors)).argsort()
        rank[members.take(order)] = slots
    positions = np.empty(len(data), np.int64)
    positions[rank[rank >= 0]] = np.arange(len(data))
    return positions


class _SuffixGroups:
    """Ordered groups of suffixes, each a range of slots identified by its first slot.

    Suffixes are indexed by position in the concatenated texts, with a sentinel before and after
    each text. Unprocessed positions form a doubly linked list. Since all greater groups have been
    unlinked, a suffix's left neighbour outside its own group is its previous smaller suffix.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray) -> None:
        size = len(data)
        text_ids = arrays.parent_indices(np.diff(bounds))
        self.places = size + len(bounds)
        sort_keys = (text_ids << 8 | data) << 32 | np.arange(1, size + 1) + text_ids
        sort_keys.sort()
        starts, sizes = arrays.find_runs(sort_keys >> 32)
        order = sort_keys & _LOW_32_BITS_MASK

        self._order = order.astype(np.int32)
        self._slot = np.zeros(self.places, np.int32)
        self._slot[order] = np.arange(size, dtype=np.int32)
        self._group = np.full(self.places, -1, np.int32)
        self._group[order] = starts.astype(np.int32).repeat(sizes)
        self._end = np.zeros(size, np.int32)
        self._end[starts] = starts + sizes
        self._left = np.arange(-1, self.places - 1, dtype=np.int32)
        self._right = np.arange(1, self.places + 1, dtype=np.int32)

    def start_below(self, ends: np.ndarray) -> np.ndarray:
        """Return the first slot of the group that ends at each of ``ends`` (exclusive)."""
        return self._group.take(self._order.take(ends - 1)).astype(np.int64)

    def process(self, group_starts: np.ndarray, sizes: np.ndarray) -> _GroupBatch:
        """Process the given groups, each the greatest unprocessed group in its text."""
        slots = arrays.concat_ranges(group_starts, sizes)
        members = self._order.take(slots)
        members.sort()
        predecessors = self._left.take(members)
        heads, repeats = arrays.runs_from_breaks(
            predecessors[1:] != members[:-1], len(members)
        )
        tails = heads + repeats - 1
        prev_smaller = predecessors.take(heads)
        successors = self._right.take(members.take(tails))
        self._right.put(prev_smaller, successors)
        self._left.put(successors, prev_smaller)
        self._promote(prev_smaller, repeats)

        sort_keys = (sizes.cumsum() - sizes).repeat(sizes) + tails.repeat(repeats)
        sort_keys -= np.arange(len(members))
        return _GroupBatch(
            slots.astype(np.int32),
            members,
            sort_keys.astype(np.int32),
            successors.repeat(repeats),
        )

    def _promote(self, suffixes: np.ndarray, repeats: np.ndarray) -> None:
        """Move suffixes into new groups at the end of their old ones, by ascending repeat count."""
        keys = self._group.take(suffixes).astype(np.int64) << 32 | repeats
        order = keys.argsort()[np.count_nonzero(keys < 0) :]
        suffixes = suffixes.take(order).astype(np.int64)
        keys = keys.take(order)
        old_groups = keys >> 32
        run_starts, n_moved = arrays.find_runs(old_groups)
        old_groups = old_groups.take(run_starts)
        shrunk_end = self._end.take(old_groups) - n_moved
        self._end[old_groups] = shrunk_end
        targets = arrays.concat_ranges(shrunk_end, n_moved)
        split_points = shrunk_end.repeat(n_moved)

        run_starts, sizes = arrays.find_runs(keys)
        new_groups = targets.take(run_starts)
        self._end[new_groups] = new_groups + sizes
        self._group.put(suffixes, new_groups.repeat(sizes))

        free_slots = self._slot.take(suffixes)
        displaced = self._order.take(targets)
        free_slots = free_slots.compress(free_slots < split_points)
        displaced = displaced.compress(self._group.take(displaced) < split_points)
        self._order.put(free_slots, displaced)
        self._slot.put(displaced, free_slots)
        self._order.put(targets, suffixes)
        self._slot.put(suffixes, targets)
