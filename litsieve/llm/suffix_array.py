"""Non-recursive suffix array construction by suffix grouping (Baier, CPM 2016).

Suffixes are initially grouped by their first byte. The first phase processes groups in descending
order: each member's prefix is appended to that of its parent (the suffix its previous-smaller
pointer refers to), and the parents move into new groups directly above their old ones. Afterwards,
each group contains the suffixes that share the same longest Lyndon prefix. The second phase visits
groups in ascending order and sorts each one by the smaller suffixes that follow those prefixes.

Adjacent independent groups are processed in one vectorised operation, which gives the same result
as processing them sequentially.
"""

import numpy as np

from litsieve.llm.batches import lengths_to_offsets, find_runs

_MIN_LOOKAHEAD = 256


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start offsets of a byte array's suffixes in lexicographic order."""
    groups = _SuffixGroups(text)
    end_slot = len(text) + 1
    lookahead = _MIN_LOOKAHEAD
    while end_slot > 1:
        n_processed = groups.process_greatest(end_slot, lookahead)
        end_slot -= n_processed
        lookahead = _MIN_LOOKAHEAD + min(2 * n_processed, 2 * lookahead)
    return _sort_groups(groups.order, groups.group, groups.following)[1:]


class _SuffixGroups:
    """Suffixes partitioned into ordered groups. The empty suffix sorts first, alone in slot 0.

    A group occupies the slots from its id up to its `end`. Unprocessed suffixes form a doubly
    linked list in text order, so when a suffix is processed, `previous` and `following` point to
    the nearest suffixes on either side that are not in a greater group.
    """

    def __init__(self, text: np.ndarray):
        size = len(text) + 1
        positions = np.arange(size, dtype=np.int32)
        bounds = (1 + lengths_to_offsets(np.bincount(text, minlength=256))).astype(
            np.int32
        )
        self.order = np.append(len(text), np.argsort(text, kind="stable")).astype(
            np.int32
        )
        self.slot = np.empty(size, np.int32)
        self.slot[self.order] = positions
        self.group = np.append(bounds[text], np.int32(0))
        self.end = np.ones(size + 1, np.int32)
        np.maximum.at(self.end, bounds[:-1], bounds[1:])
        self.previous = np.roll(positions, 1)
        self.following = np.roll(positions, -1)

    def process_greatest(self, end_slot: int, lookahead: int) -> int:
        """Process the highest groups below `end_slot` and return their total suffix count."""
        members = self.order[
            self.group[self.order[max(1, end_slot - lookahead)]] : end_slot
        ]
        parents = self.previous.take(members)
        member_groups = self.group.take(members)
        parent_groups = self.group.take(parents)
        is_head = member_groups != parent_groups
        # If two groups have members that are adjacent in the text, defer the lower group.
        first = member_groups.searchsorted(
            (np.minimum(member_groups, parent_groups) * is_head).max(), "right"
        )
        heads = first + is_head[first:].nonzero()[0]
        parents = parents[heads].astype(np.intp)
        member_groups = member_groups[heads]

        successors = self.following.take(members[heads])
        prefix_keys = member_groups.copy()
        repeating = (self.group.take(successors) == member_groups).nonzero()[0]
        while len(repeating):
            prefix_keys[repeating] += 1
            successors[repeating] = next_successors = self.following.take(
                successors[repeating]
            )
            repeating = repeating[
                self.group.take(next_successors) == member_groups[repeating]
            ]
        self.following[parents] = successors
        self.previous.put(successors, parents)
        self._promote(
            parents, parent_groups[heads].astype(np.int64) << 32 | prefix_keys
        )
        return len(members) - int(first)

    def _promote(self, parents: np.ndarray, keys: np.ndarray) -> None:
        """Move suffixes to the end of their groups, creating one group per (group, prefix) key."""
        key_order = keys.argsort()
        parents = parents[key_order]
        keys = keys[key_order]
        old_groups = keys >> 32
        starts, sizes = find_runs(old_groups)
        self.end[old_groups[starts]] -= sizes
        base_slots = self.end[old_groups]
        slots = base_slots + np.arange(len(keys)) - starts.repeat(sizes)

        starts, sizes = find_runs(keys)
        new_groups = slots[starts]
        self.end[new_groups] = new_groups + sizes
        self.group[parents] = -1
        displaced = self.order[slots]
        displaced = displaced[self.group.take(displaced) >= 0]
        self.group[parents] = new_groups.repeat(sizes)

        free_slots = self.slot[parents]
        free_slots = free_slots[free_slots < base_slots]
        free_slots.sort()
        self.order.put(free_slots, displaced)
        self.slot.put(displaced, free_slots)
        self.order[slots], self.slot[parents] = parents, slots


def _sort_groups(
    order: np.ndarray, group: np.ndarray, following: np.ndarray
) -> np.ndarray:
    """Sort each group by prefix repeat count, then by the rank of the suffix after the repeats."""
    member_groups = group[order]
    successors = following[order]
    successors[0] = order[0]
    successor_groups = group[successors]
    prefix_keys = member_groups.astype(np.int64)
    repeating = (successor_groups == member_groups).nonzero()[0][1:]
    while len(repeating):
        prefix_keys[repeating] += 1
        successors[repeating] = following[successors[repeating]]
        successor_groups[repeating] = group[successors[repeating]]
        repeating = repeating[successor_groups[repeating] == member_groups[repeating]]
    prefix_keys <<= 32

    max_dependency = np.maximum.accumulate(successor_groups)
    rank = np.zeros(len(order), np.int32)
    low = np.int32(1)
    while low < len(order):
        first_blocked = max_dependency.searchsorted(low)
        high = (
            member_groups[first_blocked] if first_blocked < len(order) else len(order)
        )
        members = order[low:high][
            (prefix_keys[low:high] | rank.take(successors[low:high])).argsort()
        ]
        order[low:high] = members
        rank.put(members, np.arange(low, high))
        low = high
    return order
