"""Build SentencePiece segmentation lattices and search them for the best and N-best paths.

A forward Viterbi pass computes the best score of every word prefix. That score is an exact heuristic for a backward
A* search, which therefore yields complete paths in score order (Soong and Huang, "A tree-trellis based fast search
for finding the N-best sentence hypotheses", 1991).

Here, a word is any span of text whose boundaries no piece can cross. Pieces use a space as the word boundary marker.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from salescast.llm.arrays import (
    concat_binary_groups,
    lengths_to_offsets,
    pack,
    row_numbers,
    unpack,
)
from salescast.llm.tokens import ID_TYPE

WORD_BOUNDARY_MARKER = "▁"
# Sentinel ids that index the two scores appended to the vocabulary: out-of-vocabulary character and missing edge.
UNKNOWN, NO_EDGE = -2, -1


class Vocabulary:
    """A model's pieces, stored as decoded bytes and as a trie that supports vectorized traversal."""

    def __init__(self, processor: SentencePieceProcessor):
        ids = range(processor.get_piece_size())
        self.scores = np.array([*map(processor.get_score, ids), 0, -np.inf])
        self.byte_ids = [piece_id for piece_id in ids if processor.is_byte(piece_id)]
        self.unknown_id = processor.unk_id()
        self.leading_mark = processor.normalize("a").startswith(WORD_BOUNDARY_MARKER)
        surfaces = []
        transitions = {}
        piece_at_node = [NO_EDGE]
        inner_byte_pairs = set()
        for piece_id in ids:
            piece = processor.id_to_piece(piece_id).replace(WORD_BOUNDARY_MARKER, " ")
            if processor.is_byte(piece_id):
                surfaces.append(bytes([int(piece[1:-1], 16)]))
            elif (
                processor.is_control(piece_id)
                or processor.is_unknown(piece_id)
                or processor.is_unused(piece_id)
            ):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.encode())
                inner_byte_pairs.update(
                    first << 8 | second for first, second in pairwise(surfaces[-1])
                )
                node = 0
                for char in piece:
                    node = transitions.setdefault(
                        node << 21 | ord(char), len(transitions) + 1
                    )
                piece_at_node += [NO_EDGE] * (len(transitions) + 1 - len(piece_at_node))
                piece_at_node[node] = piece_id
        self.surfaces = pa.array(surfaces, pa.binary())
        # Transition ``i`` packs a source node and a code point into one integer, and leads to node ``i + 1``.
        self.steps = pd.Index(list(transitions), dtype=np.int64)
        self.piece_at_node = np.array(piece_at_node, np.int32)
        byte_pairs = np.arange(1 << 16)
        self._parting = ~np.isin(byte_pairs, list(inner_byte_pairs)) & (
            byte_pairs & 0xC0 != 0x80
        )

    def word_breaks(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the adjacent UTF-8 byte pairs that lie on a character boundary no piece crosses."""
        return self._parting[data[:-1].astype(np.uint16) << 8 | data[1:]]

    def spell_out(self, char: str) -> bytes:
        """Return packed ids for an out-of-vocabulary character, using byte fallback if the model supports it."""
        ids = (
            [self.byte_ids[byte] for byte in char.encode()]
            if self.byte_ids
            else [self.unknown_id]
        )
        return np.array(ids, ID_TYPE).tobytes()


@dataclass(frozen=True)
class Lattice:
    """Concatenated lattices for a batch of words, with their forward scores.

    ``pieces[i, k]`` is the piece of length ``k + 1`` that ends at character ``i``. ``best[i]`` is the best score of the
    word prefix ending there, ``widths[i]`` is the length of that path's last piece, and ``regrets[i]`` is its margin
    over the second-best path.
    """

    vocabulary: Vocabulary
    letters: np.ndarray
    offsets: np.ndarray
    pieces: np.ndarray
    best: np.ndarray
    widths: np.ndarray
    regrets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, vocabulary: Vocabulary) -> "Lattice":
        """Build the lattices for ``words`` and run a vectorized forward pass. Every word must be non-empty."""
        code_points = np.frombuffer(
            unpack(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        lengths = pc.utf8_length(words).to_numpy()
        offsets = lengths_to_offsets(lengths)
        pieces = _find_pieces(code_points, offsets, vocabulary)
        best = np.zeros(len(code_points))
        regrets = np.zeros(len(code_points))
        widths = np.zeros(len(code_points), np.int64)
        starts_by_length = offsets[:-1][np.argsort(-lengths, kind="stable")]
        for depth, n_words in enumerate(
            len(words) - np.cumsum(np.bincount(lengths))[:-1]
        ):
            ends = starts_by_length[:n_words] + depth
            rows = np.arange(n_words)
            path_scores = vocabulary.scores[pieces[ends, : depth + 1]]
            n_prefixes = min(depth, pieces.shape[1])
            path_scores[:, :n_prefixes] += best[
                ends[:, None] - np.arange(1, n_prefixes + 1)
            ]
            best_edge = path_scores.argmax(1)
            best[ends], widths[ends] = path_scores[rows, best_edge], best_edge + 1
            path_scores[rows, best_edge] = -np.inf
            prefix_regrets = np.where(
                best_edge < depth, regrets[ends - best_edge - 1], np.inf
            )
            regrets[ends] = np.minimum(
                best[ends] - path_scores[rows, path_scores.argmax(1)], prefix_regrets
            )
        return cls(vocabulary, code_points, offsets, pieces, best, widths, regrets)

    def best_paths(self) -> pa.StructArray:
        """Return each word's best path as ``ids``, ``score`` and ``regret`` (its margin over the second-best path)."""
        is_piece_end = np.zeros(len(self.letters), bool)
        ends = self.offsets[1:] - 1
        starts = self.offsets[:-1]
        while len(ends):
            is_piece_end[ends] = True
            ends = ends - self.widths[ends]
            ends, starts = ends[ends >= starts], starts[ends >= starts]
        piece_ends = np.flatnonzero(is_piece_end)
        ids = self.pieces[piece_ends, self.widths[piece_ends] - 1]
        oov_code_points, oov_indices = np.unique(
            self.letters[piece_ends[ids == UNKNOWN]], return_inverse=True
        )
        vocab_size = len(self.vocabulary.surfaces)
        ids[ids == UNKNOWN] = vocab_size + oov_indices
        vocab_ids = pack(
            np.arange(vocab_size, dtype=ID_TYPE), np.arange(vocab_size + 1)
        )
        fallback_ids = pa.array(
            [self.vocabulary.spell_out(chr(code)) for code in oov_code_points],
            pa.binary(),
        )
        packed = concat_binary_groups(
            pa.concat_arrays([vocab_ids, fallback_ids]).take(ids),
            lengths_to_offsets(is_piece_end)[self.offsets],
        )
        word_ends = self.offsets[1:] - 1
        return pa.StructArray.from_arrays(
            [packed, self.best[word_ends], self.regrets[word_ends]],
            ["ids", "score", "regret"],
        )

    def ranked_paths(
        self, first_word: int, end_word: int
    ) -> Iterator[tuple[float, list[bytes]]]:
        """Yield all paths through a range of words, best first, as (loss relative to the best, packed ids per word).

        Partial paths are prioritized by the exact loss of their best completion. Ties go to the path closest to
        completion, so they never widen the search.
        """
        offsets = self.offsets[first_word : end_word + 1].tolist()
        counter = count()
        queue = [(0.0, offsets[-1], next(counter), len(offsets) - 2, None)]
        while queue:
            loss, end, _, word, path = heapq.heappop(queue)
            if word < 0:
                yield loss, self._ids_by_word(path, len(offsets) - 1)
                continue
            best_score = self.best.item(end - 1)
            for width, piece in enumerate(
                self.pieces[end - 1, : end - offsets[word]].tolist(), 1
            ):
                if piece != NO_EDGE:
                    has_prefix = end - width > offsets[word]
                    score = self.vocabulary.scores.item(piece) + (
                        self.best.item(end - width - 1) if has_prefix else 0
                    )
                    next_state = (
                        word if has_prefix else word - 1,
                        (word, piece, end - 1, path),
                    )
                    heapq.heappush(
                        queue,
                        (
                            loss + (best_score - score),
                            end - width,
                            next(counter),
                            *next_state,
                        ),
                    )

    def _ids_by_word(self, path: tuple | None, n_words: int) -> list[bytes]:
        ids = [[] for _ in range(n_words)]
        while path:
            word, piece, position, path = path
            if piece == UNKNOWN:
                ids[word].append(self.vocabulary.spell_out(chr(self.letters[position])))
            else:
                ids[word].append(piece.to_bytes(4, "little"))
        return [b"".join(word_ids) for word_ids in ids]


def _find_pieces(
    code_points: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Traverse the trie from all positions at once, one character per pass, recording the piece at each node."""
    word_ends = offsets[1:][row_numbers(offsets)]
    ends = np.arange(len(code_points))
    nodes = np.zeros(len(code_points), np.int64)
    matches = []
    while len(ends):
        nodes = vocabulary.steps.get_indexer(nodes << 21 | code_points[ends]) + 1
        matches.append((ends, vocabulary.piece_at_node[nodes]))
        active = np.flatnonzero((nodes > 0) & (ends + 1 < word_ends[ends]))
        ends, nodes = ends[active] + 1, nodes[active]
    pieces = np.full((len(code_points), max(len(matches), 1)), NO_EDGE, np.int32)
    for width, (ends, ids) in enumerate(matches):
        pieces[ends, width] = ids
    pieces[pieces[:, 0] == NO_EDGE, 0] = UNKNOWN
    return pieces
