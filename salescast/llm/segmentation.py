"""N-best SentencePiece encoding of whole texts, as used for subword regularisation, and the matching decoder.

A segmentation's score is the sum of its piece scores. For a unigram model these are log probabilities. For a BPE model
they are negated merge ranks, so the best path may differ from the standard merge result. Out-of-vocabulary characters
use byte fallback.

Texts are split into words at boundaries that no piece can span, which also works for scripts without spaces. A text's
lattice is then a chain of word lattices, and the forward pass runs only once per distinct word. The N best paths can
differ from the best path only in the N - 1 words with the smallest regret (the score gap between a word's two best
paths). A* searches the chain of those words, and all other words keep their best segmentation. The result is exact.

A null or empty text has a single, empty segmentation. A text with fewer than N segmentations returns all of them.
Tie-breaking is deterministic, so identical texts get identical results regardless of their ids.
"""

from collections.abc import Iterator
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_schema
from sentencepiece import SentencePieceProcessor

from salescast.functions.columns import ColumnOrName
from salescast.llm.arrays import (
    MemoizedArrayFunction,
    chunks,
    concat_binary_groups,
    pack,
    unpack,
)
from salescast.llm.corpus import select_texts
from salescast.llm.lattice import WORD_BOUNDARY_MARKER, Lattice, Vocabulary
from salescast.llm.tokens import ID_TYPE

SEGMENTATION_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "rank": pa.int32(),
        "score": pa.float64(),
        "ids": pa.binary(),
        "round_trip": pa.bool_(),
    }
)


class PieceCodec:
    """Encodes and decodes text with a SentencePiece model that is loaded on the driver and sent to the executors."""

    def __init__(self, model_path: str):
        self.model = Path(model_path).read_bytes()
        self.vocabulary = Vocabulary(SentencePieceProcessor(model_proto=self.model))

    def encode(self, docs: DataFrame, n_best: int = 4) -> DataFrame:
        """Return up to ``n_best`` rows per document: ``doc_id``, 1-based ``rank``, ``score``, ``ids``, ``round_trip``.

        ``round_trip`` is true if the ids decode to the original text, which the model's normalisation can prevent.
        """
        if n_best < 1:
            raise ValueError("n_best must be at least 1.")

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            segmenter = Segmenter(self.model, self.vocabulary)
            for batch in batches:
                for chunk in chunks(batch["text"]):
                    rows, ranks, scores, ids = map(
                        pa.array, zip(*segmenter.segment(batch["text"][chunk], n_best))
                    )
                    source = batch[chunk].take(rows)
                    round_trip = pc.equal(
                        decode_ids(ids, self.vocabulary),
                        source["text"].cast(pa.binary()),
                    )
                    yield pa.record_batch(
                        [source["doc_id"], ranks, scores, ids, round_trip],
                        schema=SEGMENTATION_SCHEMA,
                    )

        return select_texts(docs).mapInArrow(
            encode_batches, from_arrow_schema(SEGMENTATION_SCHEMA)
        )

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode packed ``ids`` to text, empty for null. As in SentencePiece, word boundary markers become spaces."""

        def decode_batch(packed_ids: pa.Array) -> pa.Array:
            return decode_ids(packed_ids, self.vocabulary)

        return make_valid_utf8(arrow_udf(decode_batch, "binary")(ids).cast("string"))


class Segmenter:
    """Segments the texts of one task, caching the best path of each word."""

    def __init__(self, model: bytes, vocabulary: Vocabulary):
        self.processor = SentencePieceProcessor(model_proto=model)
        self.vocabulary = vocabulary
        self.best_paths = MemoizedArrayFunction(
            lambda words: Lattice.of(words, vocabulary).best_paths()
        )

    def segment(
        self, texts: pa.Array, n_best: int
    ) -> Iterator[tuple[int, int, float, bytes]]:
        """Yield the row index, rank, score and packed ids of each text's best segmentations."""
        words, text_offsets = self._split(texts)
        paths = self.best_paths(words)
        scores = paths.field("score").to_numpy()
        regrets = paths.field("regret").to_numpy()
        data, id_offsets = unpack(paths.field("ids"))
        spans = list(zip(text_offsets.tolist(), text_offsets[1:].tolist()))
        candidate_indices = [
            start + _smallest_k_indices(regrets[start:end], n_best - 1)
            for start, end in spans
        ]
        lattice = Lattice.of(
            words.take(np.concatenate(candidate_indices)), self.vocabulary
        )
        offset = 0
        for row, ((start, end), candidates) in enumerate(zip(spans, candidate_indices)):
            gaps = zip([start, *(candidates + 1)], [*candidates, end])
            fixed_ids, score = [
                data[id_offsets[left] : id_offsets[right]].data for left, right in gaps
            ], scores[start:end].sum()
            for rank, (loss, ids) in enumerate(
                islice(lattice.ranked_paths(offset, offset + len(candidates)), n_best),
                1,
            ):
                yield row, rank, score - loss, b"".join(
                    part for pair in zip(fixed_ids, [*ids, b""]) for part in pair
                )
            offset += len(candidates)

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalise and split the texts, returning the flattened words and each text's offset into them."""
        normalized = [
            self.processor.normalize(text).replace(WORD_BOUNDARY_MARKER, " ")
            for text in texts.to_pylist()
        ]
        data, offsets = unpack(pa.array(normalized, pa.string()))
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = self.vocabulary.word_breaks(data)
        is_word_start[offsets] = True
        word_starts = np.flatnonzero(is_word_start)
        return pack(data, word_starts).view(pa.string()), np.searchsorted(
            word_starts, offsets
        )


def decode_ids(packed_ids: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Decode each list of ids to UTF-8 bytes, stripping the leading space added during encoding."""
    unpacked = (unpack(packed_ids[chunk], ID_TYPE) for chunk in chunks(packed_ids))
    texts = pa.concat_arrays(
        [
            concat_binary_groups(vocabulary.surfaces.take(ids), offsets)
            for ids, offsets in unpacked
        ]
    )
    if not vocabulary.leading_mark:
        return texts
    return pc.if_else(
        pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, ""), texts
    )


def _smallest_k_indices(regrets: np.ndarray, k: int) -> np.ndarray:
    """Return the sorted indices of the ``k`` smallest regrets, breaking ties by lowest index."""
    if not 0 < k < len(regrets):
        return np.arange(min(k, len(regrets)))
    candidates = np.flatnonzero(regrets <= np.partition(regrets, k - 1)[k - 1])
    return np.sort(candidates[np.argsort(regrets[candidates], kind="stable")[:k]])
