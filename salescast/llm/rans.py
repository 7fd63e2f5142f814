"""A static range asymmetric numeral system (rANS) coder with interleaved lanes.

Token ``i`` is assigned to lane ``i % n_lanes``. Each lane has a 64-bit state, and all lanes share one stream of 32-bit
words, so each vectorized NumPy step encodes one token per lane. See Duda, "Asymmetric numeral systems" (2013), and
Giesen, "Interleaved entropy coders" (2014).
"""

from dataclasses import dataclass

import numpy as np

from salescast.llm.arrays import lengths_to_offsets

SCALE_BITS = 20
STATE_LOWER_BOUND = 1 << 31
MAX_LANES = 2048
STEPS_PER_CHECKPOINT = 256


def scale_counts(counts: np.ndarray) -> np.ndarray:
    """Scale ``counts`` to frequencies that sum to ``2 ** SCALE_BITS``. Every nonzero count maps to at least 1."""
    frequencies = (counts > 0).astype(np.int64)
    remaining_slots = (1 << SCALE_BITS) - int(frequencies.sum())
    if remaining_slots < 0:
        raise ValueError(f"At most {1 << SCALE_BITS} distinct tokens can be coded.")
    frequencies += (counts / max(counts.sum(), 1) * remaining_slots).astype(np.int64)
    frequencies[counts.argmax()] += (1 << SCALE_BITS) - frequencies.sum()
    return frequencies


@dataclass(frozen=True)
class EncodedBlock:
    """An encoded block of tokens.

    Decoding can start at any checkpoint: a row of ``states`` and its offset into ``words``, stored in ``places``.
    """

    n_tokens: int
    states: np.ndarray
    places: np.ndarray
    words: np.ndarray


class RansCoder:
    """Encodes and decodes independent blocks of tokens using a shared frequency table."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype(np.int64)
        self.first_slots = lengths_to_offsets(self.frequencies)[:-1]
        ids = np.arange(len(frequencies), dtype=np.min_scalar_type(len(frequencies)))
        self.token_of_slot = np.repeat(ids, self.frequencies)

    def encode(self, tokens: np.ndarray) -> EncodedBlock:
        """Encode ``tokens`` in reverse so that they decode in their original order."""
        n_lanes = min(MAX_LANES, len(tokens) // STEPS_PER_CHECKPOINT + 1)
        states = np.full(n_lanes, STATE_LOWER_BOUND, np.int64)
        words = [np.empty(0, "<u4")]
        n_words = 0
        saved_states = []
        saved_counts = []
        for step in reversed(range(-(-len(tokens) // n_lanes))):
            step_tokens = tokens[step * n_lanes : (step + 1) * n_lanes].astype(np.intp)
            state = states[: len(step_tokens)]
            frequency = self.frequencies[step_tokens]
            if not frequency.all():
                raise ValueError("A token is missing from the frequency table.")
            renorm_lanes = np.flatnonzero(state >> (63 - SCALE_BITS) >= frequency)
            words.append(state[renorm_lanes].astype("<u4"))
            n_words += len(renorm_lanes)
            state[renorm_lanes] >>= 32
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (
                (quotient << SCALE_BITS) + remainder + self.first_slots[step_tokens]
            )
            if step % STEPS_PER_CHECKPOINT == 0:
                saved_states.append(states.copy())
                saved_counts.append(n_words)
        checkpoints = np.array(saved_states[::-1], "<i8").reshape(-1, n_lanes)
        word_offsets = n_words - np.array(saved_counts[::-1], "<i8")
        return EncodedBlock(
            len(tokens), checkpoints, word_offsets, np.concatenate(words[::-1])
        )

    def decode(
        self, block: EncodedBlock, start: int = 0, end: int | None = None
    ) -> np.ndarray:
        """Decode the tokens in ``[start, end)``, resuming from the last checkpoint at or before ``start``."""
        end = block.n_tokens if end is None else end
        if start >= end:
            return np.empty(0, "<u4")
        n_lanes = block.states.shape[1]
        checkpoint = start // (n_lanes * STEPS_PER_CHECKPOINT)
        checkpoint_start = checkpoint * n_lanes * STEPS_PER_CHECKPOINT
        state = block.states[checkpoint]
        word_offset = int(block.places[checkpoint])
        tokens = np.empty(end - checkpoint_start + n_lanes, "<u4")
        for position in range(checkpoint_start, end, n_lanes):
            state = state[: block.n_tokens - position]
            slot = state & ((1 << SCALE_BITS) - 1)
            step_tokens = self.token_of_slot[slot].astype(np.intp)
            tokens[
                position
                - checkpoint_start : position
                - checkpoint_start
                + len(step_tokens)
            ] = step_tokens
            state = (
                self.frequencies[step_tokens] * (state >> SCALE_BITS)
                + slot
                - self.first_slots[step_tokens]
            )
            renorm_lanes = np.flatnonzero(state < STATE_LOWER_BOUND)
            state[renorm_lanes] = (state[renorm_lanes] << 32) | block.words[
                word_offset : word_offset + len(renorm_lanes)
            ]
            word_offset += len(renorm_lanes)
        return tokens[start - checkpoint_start : end - checkpoint_start]
