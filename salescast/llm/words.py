"""Vectorized tokenization and word hashing for a batch of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from salescast.llm.arrays import unpack

# The multipliers of the SplitMix64 finaliser.
HASH_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

# Words longer than this are rare, so they are hashed individually instead of in vectorized 8-byte passes.
LONG_WORD_BYTES = 48


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(HASH_MULTIPLIERS[0])
    values ^= values >> np.uint64(27)
    values *= np.uint64(HASH_MULTIPLIERS[1])
    values ^= values >> np.uint64(31)
    return values


@dataclass(frozen=True)
class Words:
    """A tokenized batch. Words are byte ranges of ``data``; ``offsets`` delimits the words of each text."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes) -> "Words":
        """Split ``texts`` into non-empty words on the bytes in ``separators``, which must include a space."""
        text_bytes, text_offsets = unpack(texts)
        # Delimit the texts with spaces, and pad the end so 8-byte reads of the last word stay in bounds.
        data = b" ".join([b"", *np.split(text_bytes, text_offsets[1:-1]), b" " * 8])
        is_word_byte = np.frombuffer(
            data.translate(bytes(byte not in separators for byte in range(256))), bool
        )
        edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = edges[0::2] + 1
        return cls(
            data,
            starts,
            edges[1::2] - edges[0::2],
            np.searchsorted(starts, text_offsets + np.arange(len(text_offsets))),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        hashes = mix64(
            self.lengths.view(np.uint64) * np.uint64(HASH_MULTIPLIERS[0])
            ^ self._read(self.starts, self.lengths)
        )
        pending = np.flatnonzero(self.lengths > 8)
        for offset in range(8, LONG_WORD_BYTES, 8):
            remaining_bytes = self.lengths[pending] - offset
            hashes[pending] = mix64(
                hashes[pending]
                ^ self._read(self.starts[pending] + offset, remaining_bytes)
            )
            pending = pending[remaining_bytes > 8]
        for word_index, start, length in zip(
            pending, self.starts[pending], self.lengths[pending]
        ):
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[start : start + length]
            )
        return hashes

    def beginnings(self, selection: np.ndarray, prefix_length: int) -> np.ndarray:
        """Hash the first ``prefix_length`` bytes (at most 8) of the selected words. Results differ from word hashes."""
        return mix64(self._read(self.starts[selection], prefix_length))

    def _read(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Read up to 8 bytes at each start offset as a little-endian uint64."""
        masks = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
        return (
            np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)[starts]
            & masks[np.minimum(sizes, 8)]
        )
