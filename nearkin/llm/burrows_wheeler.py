"""Suffix array, Burrows-Wheeler transform (BWT) and capped longest common prefix (LCP) array of a text shard.

LCP construction follows Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix
array based on the Burrows-Wheeler transform" (2013), vectorised over each level of the search.
"""

import numpy as np

from nearkin.functions.arrays import expand_ranges
from nearkin.llm.texts import eight_byte_words, run_start_mask

# Two ranks and a position are packed into one 64-bit sort key.
FIELD_BITS = 21
FIELD_MASK = (1 << FIELD_BITS) - 1

# Number of leading bytes of each suffix compared in the first sort.
INITIAL_PREFIX_BYTES = 5

MAX_BYTES = FIELD_MASK - INITIAL_PREFIX_BYTES


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order, beginning with the empty suffix.

    Uses prefix doubling; each pass sorts only the suffixes that are still tied.
    """
    size = len(text)
    if size > MAX_BYTES:
        raise ValueError(f"A shard holds at most {MAX_BYTES} bytes, not {size}.")
    suffix_array = np.empty(size, np.int64)
    slots = np.arange(size)
    # Reserve the lowest ranks for positions past the end, so the shorter of two tied suffixes sorts first.
    rank = np.concatenate([slots, np.arange(INITIAL_PREFIX_BYTES)[::-1]])
    prefixes = (
        eight_byte_words(text, ">u8") >> np.uint64(64 - 8 * INITIAL_PREFIX_BYTES)
    ).view(np.int64)
    keys = prefixes << FIELD_BITS | slots
    prefix_length = INITIAL_PREFIX_BYTES
    while len(keys):
        keys.sort()
        starts = keys & FIELD_MASK
        is_group_start = run_start_mask(keys >> FIELD_BITS)
        group_rank = (
            np.maximum.accumulate(slots * is_group_start) + INITIAL_PREFIX_BYTES
        )
        suffix_array[slots], rank[starts] = starts, group_rank
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        slots, starts = slots[tied], starts[tied]
        keys = (
            group_rank[tied] << FIELD_BITS | rank[starts + prefix_length]
        ) << FIELD_BITS | starts
        prefix_length *= 2
    return np.concatenate([[size], suffix_array])


def transform(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the BWT: the byte preceding each suffix plus one, or the sentinel 0 at the start of the text."""
    symbols = np.zeros(len(text) + 1, np.uint16)
    symbols[1:] = text.astype(np.uint16) + 1
    return symbols[suffix_array]


class BackwardSearch:
    """Left-extends suffix array intervals, processing the BWT one run of equal symbols at a time."""

    def __init__(self, symbols: np.ndarray):
        self.last_to_first = np.empty(len(symbols), np.int32)
        self.last_to_first[np.argsort(symbols, kind="stable")] = np.arange(
            len(symbols), dtype=np.int32
        )
        is_run_start = run_start_mask(symbols)
        self.run_of = np.cumsum(is_run_start, dtype=np.int32) - 1
        self.run_first = np.flatnonzero(is_run_start)
        self.run_last = np.append(self.run_first[1:], len(symbols)) - 1

        run_symbols = symbols[self.run_first]
        runs_by_symbol = np.argsort(run_symbols, kind="stable")
        is_same_symbol = ~run_start_mask(run_symbols[runs_by_symbol])[1:]
        previous_runs = runs_by_symbol[:-1][is_same_symbol]
        next_runs = runs_by_symbol[1:][is_same_symbol]
        self.previous_alike = np.full(len(run_symbols), -1, np.int32)
        self.next_alike = np.full(len(run_symbols), len(run_symbols), np.int32)
        self.previous_alike[next_runs], self.next_alike[previous_runs] = (
            previous_runs,
            next_runs,
        )

    def extend(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map the disjoint closed intervals of a set of strings to the intervals of all their one-symbol left extensions."""
        first_run = self.run_of[low]
        last_run = self.run_of[high]
        single_run = np.flatnonzero(first_run == last_run)
        multi_run = np.flatnonzero(first_run != last_run)
        n_runs = last_run[multi_run] - first_run[multi_run] + 1
        runs = expand_ranges(first_run[multi_run], n_runs)
        interval_idx = np.repeat(multi_run, n_runs)
        first_idx = np.flatnonzero(self.previous_alike[runs] < first_run[interval_idx])
        last_idx = np.flatnonzero(self.next_alike[runs] > last_run[interval_idx])
        starts = np.concatenate(
            [
                low[single_run],
                np.maximum(
                    self.run_first[runs[first_idx]], low[interval_idx[first_idx]]
                ),
            ]
        )
        ends = np.concatenate(
            [
                high[single_run],
                np.minimum(self.run_last[runs[last_idx]], high[interval_idx[last_idx]]),
            ]
        )
        # The new intervals are also disjoint, so sorting starts and ends separately aligns them.
        return np.sort(self.last_to_first[starts]).astype(np.int64), np.sort(
            self.last_to_first[ends]
        ).astype(np.int64)


def build_lcp_array(symbols: np.ndarray, max_lcp: int) -> np.ndarray:
    """Compute each suffix's LCP with its predecessor from the BWT alone, capped at ``max_lcp`` bytes.

    Level n of the breadth-first search holds intervals of strings of n + 1 symbols. The entry just after
    an interval is set to n if it is still unset, and only then is the interval extended further.
    Entries still unset after ``max_lcp`` levels belong to suffixes that share at least that many bytes.
    """
    search = BackwardSearch(symbols)
    lcp = np.full(len(symbols) + 1, max_lcp, np.min_scalar_type(max_lcp))
    lcp[0] = lcp[-1] = 0
    low = np.array([0])
    high = np.array([len(symbols) - 1])
    for length in range(max_lcp):
        low, high = search.extend(low, high)
        is_unset = lcp[high + 1] == max_lcp
        low, high = low[is_unset], high[is_unset]
        if not len(low):
            break
        lcp[high + 1] = length
    return lcp[:-1]


def find_first_occurrences(
    text: np.ndarray, eligible: np.ndarray, length: int
) -> np.ndarray:
    """Return the first ``eligible`` position of each distinct substring of ``length`` bytes, in ascending order."""
    suffix_array = build_suffix_array(text)
    group_starts = np.flatnonzero(
        build_lcp_array(transform(text, suffix_array), length) < length
    )
    first_positions = np.minimum.reduceat(
        np.where(np.append(eligible, False)[suffix_array], suffix_array, len(text)),
        group_starts,
    )
    return np.sort(first_positions[first_positions < len(text)])
