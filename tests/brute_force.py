"""Brute-force reference implementations of the library's distributed algorithms."""

import statistics
from collections import defaultdict
from collections.abc import Iterable


def murmur2(text: str) -> int:
    def multiply(value: int) -> int:
        return value * 0x5BD1E995 % 2**32

    data = text.encode()
    state = 0x9747B28C ^ len(data)
    for start in range(0, len(data), 4):
        word = int.from_bytes(data[start : start + 4], "little")
        if start + 4 > len(data):
            state = multiply(state ^ word)
        else:
            state = multiply(state) ^ multiply(multiply(word) ^ multiply(word) >> 24)
    state = multiply(state ^ state >> 13)
    return state ^ state >> 15


def sigma_clip(values: list[float], n_sigma: float = 3, max_passes: int = 10) -> tuple:
    """Remove outliers iteratively.

    Return the input count, inlier count, number of passes, and the inliers' mean, min and max.
    """
    remaining, passes = values, 0
    while passes < max_passes:
        mean, threshold = statistics.mean(remaining), n_sigma * statistics.pstdev(
            remaining
        )
        inliers = [value for value in remaining if abs(value - mean) <= threshold]
        if len(inliers) == len(remaining):
            break
        remaining, passes = inliers, passes + 1
    return (
        len(values),
        len(remaining),
        passes,
        statistics.mean(remaining),
        min(remaining),
        max(remaining),
    )


def connected_components(memberships: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each member to the smallest ID in its component, given (member, group) pairs."""
    groups = group_by_key((group, member) for member, group in memberships).values()
    labels = {member: member for members in groups for member in members}
    while any(len({labels[member] for member in members}) > 1 for members in groups):
        for members in groups:
            labels.update(
                dict.fromkeys(members, min(labels[member] for member in members))
            )
    return labels


def group_by_key(pairs: Iterable[tuple]) -> dict[object, list]:
    """Group (key, value) pairs into a list of values per key."""
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups
