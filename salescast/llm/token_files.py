"""Read and write a tokenized corpus as entropy-coded binary files, in ascending ``doc_id`` order.

Directory layout (all numbers are little-endian):

- ``frequencies.bin``: the 32-bit frequency of every token, counted over the whole corpus and shared by all blocks.
- ``shards/*.rans``: blocks of whole documents. Each has a header (see ``HEADER_FORMAT``), then document ids, lengths
  and null flags, the coder's checkpoints, the encoded words, and a CRC-32 of all of these. Blocks decode independently.
- ``index``: a Parquet table with each block's location and id range. It is committed last and references only files
  from successful task attempts, so readers never see partial output from a lost executor.

A null or empty text is stored as just the end id. Null document ids sort first, and ties are broken by the tokens' CRC.
"""

import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.taskcontext import TaskContext

from salescast.llm.arrays import (
    chunks,
    lengths_to_offsets,
    pack,
    iter_row_chunks,
    unpack,
)
from salescast.llm.corpus import stored_meanwhile
from salescast.llm.rans import EncodedBlock, RansCoder, scale_counts
from salescast.llm.tokens import tokenize, vocabulary_size
from salescast.runtime import checkpoint, get_shuffle_partitions
from salescast.sources.files import exists, qualify_path

BLOCK_TOKENS = 1 << 21
MAGIC = b"rANS"
# Magic bytes, the frequency table's CRC-32, and the counts of documents, lanes, checkpoints and words.
HEADER_FORMAT = "<4s5I"
INDEX_NUMERIC_COLUMNS = (
    "shard",
    "position",
    "n_bytes",
    "first_id",
    "last_id",
    "start",
    "n_tokens",
)
INDEX_SCHEMA = pa.schema(
    [("file", pa.string()), *((name, pa.int64()) for name in INDEX_NUMERIC_COLUMNS)]
)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize ``docs``, append ``end_id`` to each, and write to ``path``, which must not already contain a corpus."""
    spark = docs.sparkSession
    if exists(spark, f"{path}/index/_SUCCESS"):
        raise FileExistsError(f"{path} already holds token files.")
    vocab_size = max(vocabulary_size(tokenizer_path), end_id + 1)
    id_type = "<u2" if vocab_size <= 1 << 16 else "<u4"
    uri = qualify_path(spark, str(path))
    sort_keys = ["doc_id", crc32("ids")]
    with stored_meanwhile(tokenize(docs, tokenizer_path, end_id, id_type)) as tokenized:
        freq_table = (
            scale_counts(_count_tokens(tokenized, vocab_size, id_type))
            .astype("<u4")
            .tobytes()
        )
        filesystem, base_dir = fs.FileSystem.from_uri(uri)
        filesystem.create_dir(f"{base_dir}/shards")
        with filesystem.open_output_stream(f"{base_dir}/frequencies.bin") as output:
            output.write(freq_table)

        def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _write_shard(
                _iter_blocks(batches, block_tokens, id_type), uri, freq_table, id_type
            )

        sorted_docs = tokenized.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        blocks = checkpoint(
            sorted_docs.mapInArrow(write_shard, from_arrow_schema(INDEX_SCHEMA))
        )
    # The unpartitioned window and the broadcast only handle one row per shuffle partition.
    shard_sizes = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    shard_offsets = shard_sizes.select(
        "shard",
        (F.sum("size").over(Window.orderBy("shard")) - col("size")).alias("before"),
    )
    index = blocks.join(broadcast(shard_offsets), "shard").withColumn(
        "start", col("start") + col("before")
    )
    index.select(*INDEX_SCHEMA.names).write.mode("append").parquet(f"{path}/index")


def read_token_files(
    spark: SparkSession, path: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (its token offset in the corpus), ``n_tokens`` and ``ids``.

    With an inclusive ``id_range``, only overlapping blocks are read, and decoding starts from a checkpoint in each.
    A checksum mismatch in a block fails the job.
    """
    uri = qualify_path(spark, str(path))
    blocks = spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(f"{path}/index")
    if id_range:
        blocks = blocks.where(
            (col("last_id") >= id_range[0]) & (col("first_id") <= id_range[1])
        )

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_dir = fs.FileSystem.from_uri(uri)
        with filesystem.open_input_stream(f"{base_dir}/frequencies.bin") as source:
            freq_table = source.read()
        coder = RansCoder(np.frombuffer(freq_table, "<u4"))
        for block in chain.from_iterable(batch.to_pylist() for batch in batches):
            with filesystem.open_input_file(
                f"{base_dir}/shards/{block['file']}"
            ) as source:
                data = source.read_at(block["n_bytes"], block["position"])
            doc_ids, lengths, encoded = _parse_block(
                data, zlib.crc32(freq_table), block["file"]
            )
            start_row, end_row = _rows_in_range(doc_ids, id_range)
            offsets = lengths_to_offsets(lengths)[start_row : end_row + 1]
            ids = pack(
                coder.decode(encoded, offsets[0], offsets[-1]), offsets - offsets[0]
            )
            columns = [
                doc_ids[start_row:end_row],
                block["start"] + offsets[:-1],
                np.diff(offsets),
                ids,
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    repartitioned = blocks.repartition(get_shuffle_partitions(spark))
    return repartitioned.mapInArrow(
        read_blocks, "doc_id long, start long, n_tokens long, ids binary"
    )


def _count_tokens(tokenized: DataFrame, vocab_size: int, id_type: str) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for chunk in chunks(batch["ids"]):
                counts += np.bincount(
                    unpack(batch["ids"][chunk], id_type)[0], minlength=vocab_size
                )
        yield pa.record_batch(
            {"token": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = tokenized.select("ids").mapInArrow(
        count_partition, "token long, n long"
    )
    totals = np.zeros(vocab_size, np.int64)
    for token, total in partial_counts.groupBy("token").sum("n").collect():
        totals[token] = total
    return totals


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], block_tokens: int, id_type: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_row_chunks(unpack(batch["ids"], id_type)[1], block_tokens):
            yield batch[chunk]


def _write_shard(
    blocks: Iterator[pa.RecordBatch], uri: str, freq_table: bytes, id_type: str
) -> Iterator[pa.RecordBatch]:
    """Write one partition to a file unique to this task attempt, and yield its index rows."""
    first_block = next(blocks, None)
    if first_block is None:
        return
    coder = RansCoder(np.frombuffer(freq_table, "<u4"))
    shard_id = TaskContext.get().partitionId()
    filename = f"{shard_id:06d}-{uuid.uuid4().hex}.rans"
    filesystem, base_dir = fs.FileSystem.from_uri(uri)
    entries, token_offset = [], 0
    with filesystem.open_output_stream(f"{base_dir}/shards/{filename}") as output:
        for block in chain([first_block], blocks):
            tokens, offsets = unpack(block["ids"], id_type)
            data = _serialize_block(
                block["doc_id"],
                np.diff(offsets),
                coder.encode(tokens),
                zlib.crc32(freq_table),
            )
            doc_ids = block["doc_id"].drop_null().to_pylist() or [None]
            entry = (
                filename,
                shard_id,
                output.tell(),
                len(data),
                doc_ids[0],
                doc_ids[-1],
                token_offset,
                len(tokens),
            )
            entries.append(dict(zip(INDEX_SCHEMA.names, entry)))
            output.write(data)
            token_offset += len(tokens)
    yield pa.RecordBatch.from_pylist(entries, INDEX_SCHEMA)


def _serialize_block(
    doc_ids: pa.Array, lengths: np.ndarray, encoded: EncodedBlock, table_crc: int
) -> bytes:
    n_checkpoints, n_lanes = encoded.states.shape
    header = struct.pack(
        HEADER_FORMAT,
        MAGIC,
        table_crc,
        len(doc_ids),
        n_lanes,
        n_checkpoints,
        len(encoded.words),
    )
    doc_metadata = np.array([doc_ids.fill_null(0), lengths, doc_ids.is_null()], "<i8")
    body = header + b"".join(
        part.tobytes()
        for part in (doc_metadata, encoded.states, encoded.places, encoded.words)
    )
    return body + zlib.crc32(body).to_bytes(4, "little")


def _parse_block(
    data: bytes, table_crc: int, filename: str
) -> tuple[pa.Array, np.ndarray, EncodedBlock]:
    if (
        not data.startswith(MAGIC)
        or zlib.crc32(data[:-4]).to_bytes(4, "little") != data[-4:]
    ):
        raise ValueError(f"A block of {filename} does not match its checksum.")
    _, expected_crc, n_docs, n_lanes, n_checkpoints, n_words = struct.unpack_from(
        HEADER_FORMAT, data
    )
    if expected_crc != table_crc:
        raise ValueError(
            f"The frequency table does not match the checksum in {filename}."
        )
    section_offsets = lengths_to_offsets(
        [n_docs, n_docs, n_docs, n_checkpoints * n_lanes, n_checkpoints]
    )
    metadata = np.frombuffer(
        data, "<i8", section_offsets[-1], struct.calcsize(HEADER_FORMAT)
    )
    doc_ids, lengths, null_flags, states, word_offsets = np.split(
        metadata, section_offsets[1:-1]
    )
    words = np.frombuffer(
        data, "<u4", n_words, struct.calcsize(HEADER_FORMAT) + metadata.nbytes
    )
    encoded = EncodedBlock(
        int(lengths.sum()), states.reshape(-1, n_lanes), word_offsets, words
    )
    return pa.array(doc_ids, mask=null_flags > 0), lengths, encoded


def _rows_in_range(
    doc_ids: pa.Array, id_range: tuple[int, int] | None
) -> tuple[int, int]:
    if not id_range:
        return 0, len(doc_ids)
    ids = doc_ids.drop_null().to_numpy()
    n_nulls = doc_ids.null_count
    return n_nulls + int(np.searchsorted(ids, id_range[0])), n_nulls + int(
        np.searchsorted(ids, id_range[1], "right")
    )
