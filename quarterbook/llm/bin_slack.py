"""Minimum bin slack packing, computed on a histogram of lengths instead of on individual items.

Follows Gupta and Ho (1999), seeding each bin with the longest remaining item as in Fleszar and
Hindi (2002). The running time depends on the capacity, not on the number of items.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping


def _binary_split_sizes(count: int) -> Iterator[int]:
    """Yield sizes 1, 2, 4, ... and any remainder, whose subset sums cover 0 to ``count``."""
    size = 1
    while count > 0:
        yield min(size, count)
        count -= size
        size *= 2


def find_min_slack_fill(histogram: Mapping[int, int], capacity: int) -> Counter:
    """Return the item counts per length that best fill ``capacity``, preferring longer items.

    ``histogram`` must be ordered by ascending length. ``sums`` is a subset-sum bitset: bit ``s`` is
    set if the items seen so far can sum to ``s``. Backtracking through its states recovers them.
    """
    lengths = list(histogram)
    sums = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length in reversed(lengths[: bisect_right(lengths, capacity)]):
        for count in _binary_split_sizes(min(histogram[length], capacity // length)):
            history.append((length, count, sums))
            sums |= (sums << length * count) & capacity_mask
        if sums >> capacity:
            break
    selected = Counter()
    remaining = sums.bit_length() - 1
    for length, count, prev_sums in reversed(history):
        if not prev_sums >> remaining & 1:
            selected[length] += count
            remaining -= length * count
    return selected


def validate_lengths(lengths: Iterable[int | None], capacity: int) -> None:
    """Raise ``ValueError`` if any length is ``None`` or not between 1 and ``capacity``."""
    if not all(length and 1 <= length <= capacity for length in lengths):
        raise ValueError(f"Every piece needs a length between 1 and {capacity}")


def generate_packing_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Pack all items, yielding each pattern (item count per length) and its number of bins.

    A pattern repeats until too few items of one of its lengths remain. That length then has fewer
    items than fit in a bin, and the count at least halves each time it limits another pattern, so
    there are fewer than ``3 * capacity`` patterns.
    """
    validate_lengths(histogram, capacity)
    counts = {length: count for length, count in sorted(histogram.items()) if count}
    while counts:
        longest = next(reversed(counts))
        pattern = find_min_slack_fill(
            counts | {longest: counts[longest] - 1}, capacity - longest
        )
        pattern[longest] += 1
        num_bins = min(counts[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            counts[length] -= num_bins * count
            if not counts[length]:
                del counts[length]
        yield pattern, num_bins
