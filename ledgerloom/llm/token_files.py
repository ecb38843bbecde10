"""Store a tokenized corpus as Arrow files of fixed-length sequences that a trainer can memory-map.

Documents are concatenated in `doc_id` order, each terminated by an EOS token, and may span
sequences. Files use the Arrow IPC file format, whose footer indexes the batches. The columns are:

- `input_ids`: a fixed-size list of unsigned integers, 16-bit if the vocabulary fits;
- `attention_mask`: a fixed-size list of booleans, false for padding in a file's last sequence;
- `doc_ids`, `doc_ends`: the documents that end in the sequence, and their exclusive end offsets.

The Parquet table `manifest` lists the files and their corpus offsets. It is written last and
references only one attempt per task, so orphan files from a lost executor are never read.
"""

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.batches import (
    build_list_array,
    lengths_to_offsets,
    broadcast_with_code,
    slice_text_batches,
)
from ledgerloom.llm.columns import text_or_empty
from ledgerloom.llm.memo_tokenizer import CachingTokenizer
from ledgerloom.operators.ordering import partition_by_range
from ledgerloom.sources.filesystem import Location

_MANIFEST_DIR = "manifest"


@dataclass(frozen=True)
class TokenFileLayout:
    """Token file settings: the EOS and padding token id, batch shape and target file size."""

    end_id: int
    sequence_length: int = 2048
    sequences_per_batch: int = 256
    documents_per_file: int = 20_000


def write_token_files(
    docs: DataFrame, tokenizer_file: str, folder: str, layout: TokenFileLayout
) -> DataFrame:
    """Tokenize full documents into a new PyArrow-accessible `folder` and return its manifest.

    Each `doc_id` range partition becomes one `file`. The manifest records its `part` number, its
    `documents`, `sequences` and `tokens` counts, and its `first_token` and `first_sequence`
    offsets in the corpus.

    Null or empty text produces only the EOS token. Rows with duplicate ids are all written, sorted
    by text, and null ids sort first. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    target = Location(docs.sparkSession, folder)
    if target.exists():
        raise FileExistsError(str(target))
    tokenizer = CachingTokenizer(Location(spark, tokenizer_file).read_bytes().decode())
    target.make_folder()
    write_partition = partial(
        _write_part, broadcast_with_code(spark, tokenizer), target.arrow_uri, layout
    )
    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    (
        partition_by_range(texts, ["doc_id"], layout.documents_per_file)
        .sortWithinPartitions("doc_id", "text")
        .withColumn("text", F.make_valid_utf8("text"))
        .mapInArrow(
            write_partition, "part bigint, file string, documents bigint, tokens bigint"
        )
        .selectExpr("*", f"ceil(tokens / {layout.sequence_length}) AS sequences")
        .selectExpr(
            "*",
            "sum(tokens) OVER (ORDER BY part) - tokens AS first_token",
            "sum(sequences) OVER (ORDER BY part) - sequences AS first_sequence",
        )
        .write.parquet(str(target / _MANIFEST_DIR))
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(str(Location(spark, folder) / _MANIFEST_DIR))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read each stored document's `doc_id`, `start` token offset in the corpus and token `ids`.

    `ids` holds little-endian unsigned 32-bit integers, including the EOS token.
    """
    manifest = read_manifest(spark, folder)
    num_partitions = manifest.selectExpr("coalesce(max(part), 0) + 1").first()[0]
    return manifest.repartitionById(
        num_partitions, F.col("part").cast("int")
    ).mapInArrow(
        partial(_read_parts, Location(spark, folder).arrow_uri),
        "doc_id bigint, start bigint, ids binary",
    )


class TokenFile:
    """Random-access reader for a file's sequences. Local files are memory-mapped (zero-copy)."""

    def __init__(self, uri: str):
        fs, path = FileSystem.from_uri(uri)
        is_local = isinstance(fs, LocalFileSystem)
        self._file = pa.ipc.open_file(
            (pa.memory_map if is_local else fs.open_input_file)(path)
        )
        last_index = self._file.num_record_batches - 1
        self._per_batch = self._file.get_batch(0).num_rows
        self._sequences = (
            last_index * self._per_batch + self._file.get_batch(last_index).num_rows
        )

    def __len__(self) -> int:
        return self._sequences

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the token ids and attention mask of the sequence at `index`."""
        batch_index, row = divmod(range(len(self))[index], self._per_batch)
        batch = self._file.get_batch(batch_index)
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )

    def documents(self, offset: int) -> Iterator[pa.RecordBatch]:
        """Yield the file's documents in batches, given the corpus `offset` of its first token."""
        seq_len = self._file.schema.field("input_ids").type.list_size
        remainder = np.empty(0, "<u4")
        for batch in map(self._file.get_batch, range(self._file.num_record_batches)):
            ids = np.concatenate([remainder, batch["input_ids"].flatten()], dtype="<u4")
            ends = batch["doc_ends"]
            ends = (
                ends.value_parent_indices().to_numpy() * seq_len
                + ends.flatten().to_numpy()
            )
            bounds = np.append(0, len(remainder) + ends)
            buffers = [
                None,
                pa.py_buffer((4 * bounds).astype(np.int32)),
                pa.py_buffer(ids),
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_ids"].flatten(),
                    "start": offset + bounds[:-1],
                    "ids": pa.Array.from_buffers(pa.binary(), len(ends), buffers),
                }
            )
            offset = offset + bounds[-1]
            remainder = ids[bounds[-1] :]


class _SequencePacker:
    """Packs a stream of documents into batches of sequences, buffering any partial batch."""

    def __init__(self, layout: TokenFileLayout, dtype: type):
        self._layout = layout
        self._ids = np.empty(0, dtype)
        self._doc_ids = pa.array([], pa.int64())
        self._doc_ends = np.empty(0, np.int64)
        self.documents = self.tokens = 0
        self.schema = self._take(0).schema

    def add(
        self, doc_ids: pa.Array, token_ids: pa.ListArray
    ) -> Iterator[pa.RecordBatch]:
        """Append documents to the buffer and yield any full batches."""
        ends = lengths_to_offsets(token_ids.value_lengths())[1:]
        flat_ids = token_ids.flatten().to_numpy().astype(self._ids.dtype)
        ids_with_eos = np.insert(flat_ids, ends, self._layout.end_id)
        ends = len(self._ids) + ends + np.arange(1, len(ends) + 1)
        self._ids = np.concatenate([self._ids, ids_with_eos])
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._doc_ends = np.concatenate([self._doc_ends, ends])
        self.documents, self.tokens = self.documents + len(ends), self.tokens + len(
            ids_with_eos
        )
        tokens_per_batch = (
            self._layout.sequence_length * self._layout.sequences_per_batch
        )
        while len(self._ids) >= tokens_per_batch:
            yield self._take(tokens_per_batch)

    def finish(self) -> Iterator[pa.RecordBatch]:
        if len(self._ids):
            yield self._take(len(self._ids))

    def _take(self, num_tokens: int) -> pa.RecordBatch:
        seq_len = self._layout.sequence_length
        ids = np.pad(
            self._ids[:num_tokens],
            (0, -num_tokens % seq_len),
            constant_values=self._layout.end_id,
        )
        mask = np.arange(len(ids)) < num_tokens
        doc_offsets = self._doc_ends.searchsorted(
            np.arange(0, len(ids) + 1, seq_len), side="right"
        )
        num_completed = doc_offsets[-1]
        relative_ends = ((self._doc_ends[:num_completed] - 1) % seq_len + 1).astype(
            np.int32
        )
        batch = pa.record_batch(
            {
                "input_ids": pa.FixedSizeListArray.from_arrays(pa.array(ids), seq_len),
                "attention_mask": pa.FixedSizeListArray.from_arrays(
                    pa.array(mask), seq_len
                ),
                "doc_ids": build_list_array(doc_offsets, self._doc_ids[:num_completed]),
                "doc_ends": build_list_array(doc_offsets, relative_ends),
            }
        )
        self._ids, self._doc_ids = self._ids[num_tokens:], self._doc_ids[num_completed:]
        self._doc_ends = self._doc_ends[num_completed:] - num_tokens
        return batch


def _write_part(
    tokenizer: Broadcast,
    folder: str,
    layout: TokenFileLayout,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    slices = slice_text_batches(batches)
    if (first_slice := next(slices, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    file_name = f"tokens-{partition_id:06d}-{uuid.uuid4().hex}.arrow"
    fs, path = FileSystem.from_uri(f"{folder}/{file_name}")
    fits_uint16 = max(tokenizer.value.size - 1, layout.end_id) < 1 << 16
    packer = _SequencePacker(layout, np.uint16 if fits_uint16 else np.uint32)
    with fs.open_output_stream(path) as sink, pa.ipc.new_file(
        sink, packer.schema
    ) as writer:
        for docs in chain([first_slice], slices):
            for batch in packer.add(
                docs["doc_id"], tokenizer.value.encode(docs["text"])
            ):
                writer.write_batch(batch)
        for batch in packer.finish():
            writer.write_batch(batch)
    yield pa.RecordBatch.from_pylist(
        [
            {
                "part": partition_id,
                "file": file_name,
                "documents": packer.documents,
                "tokens": packer.tokens,
            }
        ]
    )


def _read_parts(
    folder: str, manifest: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in manifest:
        for entry in batch.to_pylist():
            yield from TokenFile(f"{folder}/{entry['file']}").documents(
                entry["first_token"]
            )
