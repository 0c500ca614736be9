"""Count tokens under a unigram model without materializing them.

The distinct pre-tokens of a batch are inserted into a trie. The best segmentation of a prefix does not
depend on its suffix, so its Viterbi score and token count are computed once, at the prefix's node. A
pre-token's count is read from its last node. The trie is built level by level with vectorized operations.
"""

import re
from collections.abc import Iterator, Mapping
from itertools import count
from math import log
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from nearkin.functions.arrays import lengths_to_offsets, expand_ranges
from nearkin.llm import texts
from nearkin.llm.corpus import text_bytes

# SentencePiece's whitespace marker, and the penalty it subtracts from the lowest piece score for unknown characters.
SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0

# Bytes of input text processed per trie.
TRIE_BYTES = 1 << 23

# From this depth on, switch to a scalar loop once at most this many pre-tokens remain.
CHAIN_DEPTH = 64
SMALL_BATCH_CHAINS = 32

# A trie edge is packed as the parent node id followed by this many bits for the code point.
CHARACTER_BITS = 21


class PartialMatches(NamedTuple):
    """Partially matched pieces at one trie level, grouped by node and ordered by start position.

    Each match has its ``state`` in the vocabulary trie and the best ``score`` and ``count`` of the preceding text.
    """

    bounds: np.ndarray
    state: np.ndarray
    score: np.ndarray
    count: np.ndarray


class UnigramModel:
    """A vocabulary of pieces and their log-probabilities. Unknown characters fall back to one token per UTF-8 byte."""

    def __init__(self, scores: Mapping[str, float]):
        scores = {
            piece.replace(SPACE_MARK, " "): score for piece, score in scores.items()
        }
        if any(re.search(r"[^ ] |.\n", piece, re.DOTALL) for piece in scores):
            raise ValueError(
                "No piece may reach across the start of a word or a line break."
            )
        prefixes = sorted(
            {piece[:size] for piece in scores for size in range(len(piece) + 1)}
        )
        state_by_prefix = {prefix: state for state, prefix in enumerate(prefixes)}
        edges = np.array(
            [
                state_by_prefix[prefix[:-1]] << CHARACTER_BITS | ord(prefix[-1])
                for prefix in prefixes[1:]
            ]
        )
        self.edges = np.sort(edges)
        self.targets = np.argsort(edges) + 1
        # The trailing sentinel is for the dead state -1, from which no piece can match.
        self.piece_scores = np.array(
            [*(scores.get(prefix, -np.inf) for prefix in prefixes), -np.inf]
        )
        self.prefixes, self.by_prefix = prefixes, dict(
            zip(prefixes, self.piece_scores.tolist())
        )
        self.unknown_score = min(scores.values()) - UNKNOWN_PENALTY

    @classmethod
    def load(cls, model_path: str) -> "UnigramModel":
        return cls(piece_scores(model_path))

    def count_texts(self, contents: pa.Array) -> np.ndarray:
        """Return the token count of each UTF-8 text. As in SentencePiece, a leading space is implied."""
        prefixed_texts = [
            text and b" " + text.replace(SPACE_MARK.encode(), b" ")
            for text in contents.to_pylist()
        ]
        data, text_offsets = texts.get_bytes_and_offsets(
            pa.array(prefixed_texts, pa.large_binary())
        )
        is_boundary = np.append(
            texts.run_start_mask(data) & (data == ord(" ")) | (data == ord("\n")), True
        )
        is_boundary[text_offsets] = True
        pre_token_offsets = np.flatnonzero(is_boundary)
        pre_tokens = pc.dictionary_encode(
            texts.to_binary_array(data, pre_token_offsets)
        )
        counts = self.count_pre_tokens(pre_tokens.dictionary)[
            pre_tokens.indices.to_numpy()
        ]
        return texts.segment_sum(
            counts, np.searchsorted(pre_token_offsets, text_offsets)
        )

    def count_pre_tokens(self, pre_tokens: pa.Array) -> np.ndarray:
        """Count the pieces in the most probable segmentation of each pre-token. Pre-tokens must be non-empty."""
        text = texts.get_bytes_and_offsets(pre_tokens)[0].tobytes().decode()
        code_points = np.frombuffer(text.encode("utf-32-le"), "<i4")
        offsets = lengths_to_offsets(
            pc.utf8_length(pre_tokens.cast(pa.large_string())).to_numpy()
        )
        counts = np.zeros(len(pre_tokens), np.int64)
        active_indices = np.arange(len(pre_tokens))
        nodes = np.zeros(len(pre_tokens), np.int64)
        positions = offsets[:-1]
        matches = PartialMatches(
            np.arange(2), np.zeros(1, np.int64), np.zeros(1), np.zeros(1, np.int64)
        )
        for depth in count():
            if len(active_indices) <= SMALL_BATCH_CHAINS * (depth >= CHAIN_DEPTH):
                break
            level = pc.dictionary_encode(
                pa.array(nodes << CHARACTER_BITS | code_points[positions])
            )
            node_counts, matches = self._forward(level.dictionary.to_numpy(), matches)
            nodes = level.indices.to_numpy().astype(np.int64)
            positions = positions + 1
            has_next = positions < offsets[active_indices + 1]
            counts[active_indices[~has_next]] = node_counts[nodes[~has_next]]
            active_indices = active_indices[has_next]
            nodes = nodes[has_next]
            positions = positions[has_next]
        for index, node, start in zip(active_indices, nodes, positions):
            counts[index] = self._follow_chain(
                text[start : offsets[index + 1]], matches, node
            )
        return counts

    def _follow_chain(self, suffix: str, matches: PartialMatches, node: int) -> int:
        """Run a scalar ``_forward`` along one path below ``node``, avoiding per-character array operations."""
        states, scores, counts = (
            column[slice(*matches.bounds[node : node + 2])].tolist()
            for column in matches[1:]
        )
        active = list(zip(map(self.prefixes.__getitem__, states), scores, counts))
        for char in suffix:
            _, score, n_tokens = active[-1]
            active = [
                (prefix + char, *prev_best)
                for prefix, *prev_best in active
                if prefix + char in self.by_prefix
            ]
            candidates = [
                (prev_score + self.by_prefix[prefix], prev_count + 1)
                for prefix, prev_score, prev_count in active
            ]
            if self.by_prefix.get(char, -np.inf) == -np.inf:
                candidates.append(
                    (score + self.unknown_score, n_tokens + len(char.encode()))
                )
            active.append(("", *max(candidates, key=itemgetter(0))))
        return active[-1][2]

    def _forward(
        self, edges: np.ndarray, parent_matches: PartialMatches
    ) -> tuple[np.ndarray, PartialMatches]:
        """Run one Viterbi step for all nodes of a level and return their token counts and partial matches."""
        parents = edges >> CHARACTER_BITS
        code_points = edges & (1 << CHARACTER_BITS) - 1
        n_matches = parent_matches.bounds[parents + 1] - parent_matches.bounds[parents]
        match_indices = expand_ranges(parent_matches.bounds[parents], n_matches)
        offsets = lengths_to_offsets(n_matches)
        edge_keys = parent_matches.state[match_indices] << CHARACTER_BITS | np.repeat(
            code_points, n_matches
        )
        edge_indices = np.searchsorted(self.edges[:-1], edge_keys)
        states = np.where(
            self.edges[edge_indices] == edge_keys, self.targets[edge_indices], -1
        )
        prev_scores = parent_matches.score[match_indices]
        prev_counts = parent_matches.count[match_indices]

        scores = prev_scores + self.piece_scores[states]
        counts = prev_counts + 1
        single_char_indices = offsets[1:] - 1
        is_unknown = np.isneginf(scores[single_char_indices])
        scores[single_char_indices[is_unknown]] = (
            prev_scores[single_char_indices[is_unknown]] + self.unknown_score
        )
        counts[single_char_indices[is_unknown]] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points[is_unknown], "right"
        )
        best_scores = np.maximum.reduceat(scores, offsets[:-1])
        best_indices = np.flatnonzero(scores == np.repeat(best_scores, n_matches))
        best_counts = counts[best_indices[np.searchsorted(best_indices, offsets[:-1])]]

        is_active = states >= 0
        end_offsets = np.cumsum(is_active)[single_char_indices]
        return best_counts, PartialMatches(
            np.append(0, end_offsets + np.arange(1, len(end_offsets) + 1)),
            np.insert(states[is_active], end_offsets, 0),
            np.insert(prev_scores[is_active], end_offsets, best_scores),
            np.insert(prev_counts[is_active], end_offsets, best_counts),
        )


def piece_scores(model_path: str) -> dict[str, float]:
    """Load the normal (non-special) pieces of a SentencePiece model with their log-probabilities.

    A BPE model stores negated ranks instead. These are converted to probabilities using Zipf's law, so counts
    come from a unigram model over the BPE vocabulary and only approximate the true BPE counts.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    normal_ids = [
        piece_id
        for piece_id in range(model.get_piece_size())
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in normal_ids
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    return {
        piece: -log(rank * harmonic_sum)
        for rank, piece in enumerate(sorted(scores, key=scores.get, reverse=True), 1)
    }


def token_count(text: Column | str, model: UnigramModel) -> Column:
    """Return the token count of a text's most probable segmentation, or 0 if the text is null or empty.

    Ties go to the segmentation with the longest last piece. The text is not normalised, and malformed
    UTF-8 is replaced with U+FFFD. Rows are processed independently, without a shuffle.
    """

    @arrow_udf("bigint")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            counts = [
                model.count_texts(batch[row_slice])
                for row_slice in texts.iter_text_slices(batch, TRIE_BYTES)
            ]
            yield pa.array(np.concatenate(counts))

    return count_tokens(text_bytes(make_valid_utf8(text)))
