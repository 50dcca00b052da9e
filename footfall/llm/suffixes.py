"""Non-recursive suffix array construction by grouping Lyndon prefixes (GSACA; Baier, CPM 2016)."""

from collections import defaultdict

import numpy as np

from footfall.llm.arrays import find_run_starts

NO_POSITION = -1


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes, in lexicographic order of the suffixes."""
    return np.array(_sort_grouped_suffixes(*_build_lyndon_groups(symbols)), np.int64)


def _build_lyndon_groups(symbols: np.ndarray) -> tuple[list[int], list[int]]:
    """Group the suffixes by their longest Lyndon prefix, and find each one's previous smaller suffix.

    A group's ID is its starting rank. Suffixes are initially grouped by first symbol, and groups are
    processed in descending order. Processing a group appends its prefix to the prefixes of its members'
    previous smaller suffixes, which then split off into new groups at the upper end of their old ones.
    """
    length = len(symbols)
    order = np.argsort(symbols, kind="stable")
    group_starts = find_run_starts(symbols[order]).tolist()
    # The last entry is a sentinel at index NO_POSITION, and is less than every group ID.
    group_ids = [*np.searchsorted(symbols[order], symbols).tolist(), NO_POSITION]
    members: list[list[int] | None] = [None] * length
    group_ends = [0] * length
    prev_smaller = [NO_POSITION] * length
    for start, end in zip(group_starts, [*group_starts[1:], length]):
        members[start], group_ends[start] = order[start:end].tolist(), end

    for current_group in range(length - 1, -1, -1):
        if members[current_group] is None:
            continue
        repeat_counts: dict[int, int] = {}
        for suffix in members[current_group]:
            if group_ids[suffix] == current_group:
                smaller = suffix - 1
                while group_ids[smaller] >= current_group:
                    smaller = prev_smaller[smaller]
                prev_smaller[suffix] = smaller
                repeat_counts[smaller] = repeat_counts.get(smaller, 0) + 1
        repeat_counts.pop(NO_POSITION, None)
        members[current_group] = None

        # Suffixes whose prefix is followed by more repeats of the current prefix move to higher groups.
        splits = defaultdict(list)
        for suffix, repeats in repeat_counts.items():
            splits[repeats * length + group_ids[suffix]].append(suffix)
        for split_key in sorted(splits, reverse=True):
            moved_suffixes = splits[split_key]
            old_group = split_key % length
            end = group_ends[old_group]
            new_group = group_ends[old_group] = end - len(moved_suffixes)
            members[new_group], group_ends[new_group] = moved_suffixes, end
            for suffix in moved_suffixes:
                group_ids[suffix] = new_group
    return group_ids, prev_smaller


def _sort_grouped_suffixes(group_ids: list[int], prev_smaller: list[int]) -> list[int]:
    """Sort each group. A suffix takes its group's next rank when the suffix after its Lyndon prefix is visited."""
    length = len(prev_smaller)
    # The empty suffix sorts first, shifting every rank by one. Each entry is written before the loop reaches it.
    suffix_array = [length] * (length + 1)
    next_rank = list(range(1, length + 1))
    for current_suffix in suffix_array:
        suffix = current_suffix - 1
        while (group_id := group_ids[suffix]) != NO_POSITION:
            suffix_array[next_rank[group_id]] = suffix
            next_rank[group_id] += 1
            group_ids[suffix] = NO_POSITION
            suffix = prev_smaller[suffix]
    return suffix_array[1:]
