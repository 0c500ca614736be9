"""Linear-time byte-pair encoding of words, using backtracking instead of applying merges.

A token sequence is the encoding of its text if and only if every adjacent pair is *compatible*:
encoding the pair's text yields the same two tokens. The encoder tries the longest matching token, falls back
to shorter ones until one is compatible with the previous token, and backtracks if none is. Failed
positions are never retried.

Each step is vectorized across words. The few longest words that remain are finished individually.
"""

from collections.abc import Mapping, Sequence
from functools import lru_cache, partial
from itertools import chain
from math import inf

import ahocorasick
import numpy as np

from nearkin.functions.arrays import lengths_to_offsets
from nearkin.llm.texts import GOLDEN_GAMMA, run_start_mask

# A symbol is a byte, offset by WORD_END if it ends a word and the vocabulary has end-of-word markers.
# No token contains SEPARATOR.
WORD_END = 256
SEPARATOR = 512

NO_TOKEN = -1

# Pair compatibility is cached lazily in a hash table; a full table would have billions of entries.
PAIR_TABLE_BITS = 20

# Below this many words, vectorization costs more than it saves.
SMALL_BATCH_WORDS = 16


def stay_apart(
    merged: dict, parts: list, left: int, right: int, horizon: float = inf
) -> bool:
    """Return whether no merge with an index below ``horizon`` crosses the boundary between two tokens.

    The merges that built the tokens are undone in reverse order. Each step exposes another pair at the
    boundary, which would have been merged first if its index is lower than that of the undone merge.
    """
    while merged.get((left, right), inf) >= horizon:
        if parts[max(left, right)] is None:
            return True
        if left > right:
            horizon, left = left, parts[left][1]
        else:
            # Ties go to the leftmost merge, which here is the one that crosses the boundary.
            horizon, right = right + 1, parts[right][0]
    return False


def build_merge_tables(
    symbols: Mapping[str, int],
    merges: Sequence[Sequence[str]],
    vocabulary: Mapping[str, int],
) -> dict:
    """Build the lookup tables for a ``BacktrackingEncoder`` as plain data. ``symbols`` holds the base tokens.

    Tokens are indexed in creation order: single symbols first, then merges by rank.
    Unreachable tokens, which no text encodes to, are omitted.
    """
    token_index = {name: index for index, name in enumerate(symbols)}
    token_texts = list(map(chr, symbols.values()))
    parts = [None] * len(symbols)
    merged = {}
    unresolved_merges = []
    for left, right in merges:
        pair = token_index.get(left), token_index.get(right)
        if None in pair:
            unresolved_merges.append((left, right))
        elif stay_apart(merged, parts, *pair, len(parts)):
            token_index[left + right] = merged[pair] = len(parts)
            token_texts.append(token_texts[pair[0]] + token_texts[pair[1]])
            parts.append(pair)
    if any(
        left in token_index and right in token_index
        for left, right in unresolved_merges
    ):
        raise ValueError(
            "A merge is ranked ahead of the merge that makes one of its parts."
        )

    # When run over a reversed word, this automaton reports the tokens that start at each position.
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for token, text in enumerate(token_texts):
        automaton.add_word(text[::-1], token)
    automaton.make_automaton()
    text_to_token = {text: token for token, text in enumerate(token_texts)}
    prefixes = (
        (text[:size] for size in range(len(text) - 1, 0, -1)) for text in token_texts
    )
    prefix_tokens = [
        next(
            (text_to_token[prefix] for prefix in candidates if prefix in text_to_token),
            NO_TOKEN,
        )
        for candidates in prefixes
    ]
    return {
        "automaton": automaton,
        "ids": np.array([vocabulary[name] for name in token_index], "<u4"),
        "sizes": np.array(list(map(len, token_texts))),
        "shorter": np.array(prefix_tokens),
        "parts": parts,
        "merged": merged,
        "word_end": WORD_END * (max(symbols.values()) >= WORD_END),
    }


class PairCompatibilityCache:
    """Checks token pair compatibility with a vectorized ``stay_apart`` and caches the results."""

    def __init__(self, merged: dict, parts: list):
        self.first_merge = len(parts) - len(merged)
        self.left_parts, self.right_parts = np.array(
            [pair or (NO_TOKEN, NO_TOKEN) for pair in parts]
        ).T
        pair_keys = self.left_parts << 31 | self.right_parts
        self.pairs = np.sort(pair_keys)
        self.results = np.argsort(pair_keys)
        self.entries = np.full(1 << PAIR_TABLE_BITS, -1)
        self.is_compatible = lru_cache(1 << 16)(partial(stay_apart, merged, parts))

    def are_compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left << 31 | right
        slots = (
            pair_keys.view(np.uint64) * GOLDEN_GAMMA >> np.uint64(64 - PAIR_TABLE_BITS)
        ).view(np.int64)
        entries = self.entries[slots]
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        self.entries[slots[misses]] = entries[misses] = pair_keys[
            misses
        ] << 1 | self._stay_apart(left[misses], right[misses])
        return entries & 1 == 1

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        horizon = len(self.pairs)
        while len(pending):
            pair_keys = left << 31 | right
            indices = np.searchsorted(self.pairs[:-1], pair_keys)
            crosses_boundary = (self.pairs[indices] == pair_keys) & (
                self.results[indices] < horizon
            )
            compatible[pending[crosses_boundary]] = False
            active = np.flatnonzero(
                ~crosses_boundary & (np.maximum(left, right) >= self.first_merge)
            )
            pending = pending[active]
            left = left[active]
            right = right[active]
            horizon = np.maximum(left, right + 1)
            split_left = left > right
            left = np.where(split_left, self.right_parts[left], left)
            right = np.where(split_left, right, self.left_parts[right])
        return compatible


class BacktrackingEncoder:
    def __init__(self, tables: dict):
        self.automaton = tables["automaton"]
        self.word_end = tables["word_end"]
        self.ids = tables["ids"]
        self.sizes = tables["sizes"]
        self.shorter = tables["shorter"]
        self.pairs = PairCompatibilityCache(tables["merged"], tables["parts"])

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return vocabulary ids and per-word token offsets. Words are delimited by ``offsets`` and must be non-empty."""
        symbols = data.astype("<u2")
        symbols[offsets[1:] - 1] += self.word_end
        starts = offsets + np.arange(len(offsets))
        search = _SearchState(
            self, self._longest_matches(np.insert(symbols, offsets[1:], SEPARATOR))
        )
        for position, token in zip(*search.walk_together(starts[:-1]), strict=True):
            search.walk_alone(int(position), int(token))
        is_token_start = search.leaving != NO_TOKEN
        return (
            self.ids[search.leaving[is_token_start]],
            lengths_to_offsets(is_token_start)[starts],
        )

    def _longest_matches(self, symbols: np.ndarray) -> np.ndarray:
        """Return the longest token starting at each position. The automaton reports the longest match first."""
        matches = self.automaton.iter(symbols[::-1].tobytes().decode("utf-16-le"))
        positions, tokens = (
            np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        )
        longest = np.full(len(symbols), NO_TOKEN)
        is_first = run_start_mask(positions)
        longest[-1 - positions[is_first]] = tokens[is_first]
        return longest


class _SearchState:
    """Tracks dead ends and the current path's tokens ending (``arriving``) and starting (``leaving``) per position."""

    def __init__(self, encoder: BacktrackingEncoder, longest: np.ndarray):
        self.sizes = encoder.sizes
        self.shorter = encoder.shorter
        self.pairs = encoder.pairs
        self.longest = longest
        self.arriving, self.leaving = np.full((2, len(longest)), NO_TOKEN)
        self.dead_end = np.zeros(len(longest), bool)

    def walk_together(self, position: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run the vectorized search until few words remain. Return their positions and next candidate tokens."""
        token = self.longest[position]
        while len(position) >= SMALL_BATCH_WORDS:
            end = position + self.sizes[token]
            prev_token = self.arriving[position]
            accepted = ~self.dead_end[end]
            to_check = np.flatnonzero(accepted & (prev_token != NO_TOKEN))
            accepted[to_check] = self.pairs.are_compatible(
                prev_token[to_check], token[to_check]
            )
            self.arriving[end[accepted]] = token[accepted]
            self.leaving[position] = np.where(accepted, token, NO_TOKEN)
            token = np.where(accepted, self.longest[end], self.shorter[token])
            to_backtrack = np.flatnonzero(~accepted & (token == NO_TOKEN))
            position = np.where(accepted, end, position)
            self.dead_end[position[to_backtrack]] = True
            token[to_backtrack] = prev_token[to_backtrack]
            position[to_backtrack] -= self.sizes[prev_token[to_backtrack]]
            position = position[token != NO_TOKEN]
            token = token[token != NO_TOKEN]
        return position, token

    def walk_alone(self, position: int, token: int) -> None:
        while token != NO_TOKEN:
            end = position + self.sizes.item(token)
            prev_token = self.arriving.item(position)
            if not self.dead_end[end] and (
                prev_token == NO_TOKEN or self.pairs.is_compatible(prev_token, token)
            ):
                self.leaving[position] = self.arriving[end] = token
                position, token = end, self.longest.item(end)
            elif self.shorter[token] != NO_TOKEN:
                token = self.shorter.item(token)
            else:
                self.dead_end[position], self.leaving[position] = True, NO_TOKEN
                position = position - self.sizes.item(prev_token)
                token = prev_token
