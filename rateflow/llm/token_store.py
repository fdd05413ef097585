"""Store a tokenized corpus in shard files that directly support read, count and search queries.

Each shard is a single checksummed Zstandard frame with this little-endian layout: the 8-byte magic ``RFWAVE01``;
the document, token and bit plane counts as int64; each document's id, null-id flag and token count as int64; and
the bit planes of the wavelet matrix. A Parquet table, ``manifest``, lists the shards in order.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from rateflow.llm.frames import settle, encode_utf8
from rateflow.llm.ordering import with_exclusive_prefix_sums
from rateflow.llm.tokenizing import TextEncoder
from rateflow.llm.wavelet import WaveletMatrix
from rateflow.session import task_count
from rateflow.sources.file_tasks import resolve_filesystem
from rateflow.sources.locations import Location
from rateflow.sources.workspace import temporary_steps

_MAGIC = b"RFWAVE01"
_HEADER_FORMAT = "<8sqqq"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
# Log2 of the page size in tokens. The page number is the join key between positions and shards.
_PAGE_BITS = 20


@dataclass(frozen=True)
class Shard:
    """An ordered batch of complete documents. ``documents`` holds one (id, null flag, token count) row for each."""

    documents: np.ndarray
    matrix: WaveletMatrix

    @classmethod
    def from_bytes(cls, compressed: bytes) -> Shard:
        """Deserialise a shard from its compressed file contents."""
        content = zstandard.decompress(compressed)
        magic, n_documents, n_tokens, n_planes = struct.unpack_from(
            _HEADER_FORMAT, content
        )
        if magic != _MAGIC:
            raise ValueError("This is no token shard.")
        documents = np.frombuffer(
            content, "<i8", 3 * n_documents, _HEADER_BYTES
        ).reshape(-1, 3)
        planes = np.frombuffer(
            content, np.uint8, offset=_HEADER_BYTES + documents.nbytes
        ).reshape(n_planes, -1)
        return cls(documents, WaveletMatrix(planes, n_tokens))

    def to_bytes(self) -> bytes:
        """Serialise and compress the shard."""
        header = struct.pack(
            _HEADER_FORMAT,
            _MAGIC,
            len(self.documents),
            self.matrix.length,
            len(self.matrix.packed_bits),
        )
        content = (
            header
            + self.documents.astype("<i8").tobytes()
            + self.matrix.packed_bits.tobytes()
        )
        return zstandard.ZstdCompressor(write_checksum=True).compress(content)

    def doc_ids(self) -> pa.Array:
        """Return the document ids as a nullable Arrow array."""
        return pa.array(self.documents[:, 0], mask=self.documents[:, 1] > 0)

    def bounds(self) -> np.ndarray:
        """Return each document's start offset in the shard, followed by the end offset of the last document."""
        return np.concatenate(([0], self.documents[:, 2].cumsum()))


def default_tokenizer() -> str:
    """Return the path of the byte-level BPE tokenizer, based on the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer: str | None = None,
    eos_id: int = 0,
    shard_tokens: int = 1 << 21,
) -> TokenStore:
    """Tokenize each document, append ``eos_id``, and write the ids to a new store in ascending ``doc_id`` order.

    ``tokenizer`` is the path of a ``tokenizers`` definition file. A shard is closed once it reaches ``shard_tokens``.
    Documents are never split, so a very long text produces an oversized shard. Null or empty text is written as
    just ``eos_id``. Null ids sort first, ties are broken by a hash of the text, and duplicate rows are preserved.
    Other columns are ignored, and empty input produces an empty store. The manifest is written last, and task
    retries are idempotent. Raises ``FileExistsError`` if ``path`` already contains a manifest.
    """
    spark = docs.sparkSession
    store = TokenStore(spark, path)
    if Location(spark, store.manifest_path).exists():
        raise FileExistsError(store.manifest_path)
    bc_state = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer or default_tokenizer()).read_text("utf-8")}
    )
    uri = store.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        encoder = bc_state.value["encoder"] = bc_state.value.get(
            "encoder"
        ) or TextEncoder(bc_state.value["definition"])
        encoded = (
            pair
            for batch in batches
            for pair in zip(batch["doc_id"].tolist(), encoder.encode(batch["text"]))
        )
        for shard_index, shard in enumerate(
            _pack_shards(encoded, eos_id, shard_tokens)
        ):
            name = f"shard-{TaskContext.get().partitionId():07d}-{shard_index:07d}.wm"
            _write_file_atomically(uri, name, shard.to_bytes())
            yield pa.record_batch(
                {
                    "file": [name],
                    "n_docs": [len(shard.documents)],
                    "n_tokens": [shard.matrix.length],
                }
            )

    sort_keys = [col("doc_id"), xxhash64("text")]
    texts_df = docs.select(col("doc_id").cast("long"), encode_utf8().alias("text"))
    sorted_df = texts_df.repartitionByRange(
        *sort_keys, spark_partition_id()
    ).sortWithinPartitions(*sort_keys)
    with temporary_steps(spark):
        shards_df = settle(
            sorted_df.mapInArrow(
                write_partition, "file string, n_docs long, n_tokens long"
            )
        )
        with_exclusive_prefix_sums(
            shards_df, [], ["file"], start="n_tokens"
        ).write.parquet(store.manifest_path)
    return store


def _pack_shards(
    encoded: Iterable[tuple[int | None, np.ndarray]], eos_id: int, shard_tokens: int
) -> Iterator[Shard]:
    def build_shard() -> Shard:
        ids = np.concatenate(token_arrays)
        return Shard(
            np.array(documents, np.int64),
            WaveletMatrix.of(ids.astype(np.min_scalar_type(ids.max()))),
        )

    eos = np.array([eos_id], np.uint32)
    documents, token_arrays, n_tokens = [], [], 0
    for doc_id, ids in encoded:
        documents.append((doc_id or 0, doc_id is None, len(ids) + 1))
        token_arrays += [ids, eos]
        n_tokens += len(ids) + 1
        if n_tokens >= shard_tokens:
            yield build_shard()
            documents, token_arrays, n_tokens = [], [], 0
    if documents:
        yield build_shard()


def _write_file_atomically(uri: str, name: str, content: bytes) -> None:
    fs, directory = resolve_filesystem(uri)
    fs.create_dir(directory)
    temp_path = f"{directory}/.{uuid4().hex}.draft"
    with fs.open_output_stream(temp_path) as stream:
        stream.write(content)
    fs.move(temp_path, f"{directory}/{name}")


def _read_shard(uri: str, name: str) -> Shard:
    fs, directory = resolve_filesystem(uri)
    with fs.open_input_stream(f"{directory}/{name}") as stream:
        return Shard.from_bytes(stream.read())


class TokenStore:
    """Reader for the shards written by ``write_tokens``. Positions are 0-based token offsets in the whole corpus."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.manifest_path = f"{path}/manifest"
        self.uri = Location(spark, path).uri()

    def manifest(self) -> DataFrame:
        """Return ``file, n_docs, n_tokens, start`` for each shard."""
        return self.spark.read.parquet(self.manifest_path)

    def documents(self) -> DataFrame:
        """Return ``doc_id, start, n_tokens, ids`` for each document, with ``ids`` packed as little-endian uint32."""

        def decode_documents(shard: Shard, entry: dict) -> Iterator[dict]:
            bounds = shard.bounds()
            ids = shard.matrix.ids().astype("<u4")
            yield {
                "doc_id": shard.doc_ids(),
                "start": entry["start"] + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": [
                    doc_tokens.tobytes() for doc_tokens in np.split(ids, bounds[1:-1])
                ],
            }

        return self._ask(
            self.manifest(),
            decode_documents,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return ``token, count`` for the given token ids, using rank queries. An empty store returns no rows."""

        def count_tokens(shard: Shard, _: dict) -> Iterator[dict]:
            for token in set(tokens):
                yield {"token": [token], "count": [shard.matrix.count(token)]}

        shard_counts_df = self._ask(
            self.manifest(), count_tokens, "token long, count long"
        )
        return shard_counts_df.groupBy("token").agg(F.sum("count").alias("count"))

    def occurrences(self, token: int) -> DataFrame:
        """Return ``position, doc_id, offset`` for each occurrence of a token id, using select queries."""

        def find_occurrences(shard: Shard, entry: dict) -> Iterator[dict]:
            bounds = shard.bounds()
            positions = shard.matrix.positions(token)
            doc_indices = np.searchsorted(bounds, positions, side="right") - 1
            yield {
                "position": entry["start"] + positions,
                "doc_id": shard.doc_ids().take(doc_indices),
                "offset": positions - bounds[doc_indices],
            }

        return self._ask(
            self.manifest(), find_occurrences, "position long, doc_id long, offset long"
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return ``position, token`` for each distinct in-range ``position``, reading only the matching shards."""

        def lookup_tokens(shard: Shard, entry: dict) -> Iterator[dict]:
            query_positions = np.array(entry["positions"])
            yield {
                "position": query_positions,
                "token": shard.matrix.access(query_positions - entry["start"]),
            }

        first = col("start")
        last = col("start") + col("n_tokens") - 1
        position = col("position")
        pages = explode(
            sequence(shiftright(first, _PAGE_BITS), shiftright(last, _PAGE_BITS))
        )
        lookups_df = (
            positions.select(position, shiftright(position, _PAGE_BITS).alias("page"))
            .distinct()
            .join(self.manifest().withColumn("page", pages), "page")
            .where(position.between(first, last))
            .groupBy("file", "start")
            .agg(collect_list(position).alias("positions"))
        )
        return self._ask(lookups_df, lookup_tokens, "position long, token long")

    def _ask(
        self,
        entries: DataFrame,
        query_fn: Callable[[Shard, dict], Iterator[dict]],
        schema: str,
    ) -> DataFrame:
        uri = self.uri

        def query_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for entry in batch.to_pylist():
                    yield from map(
                        pa.record_batch,
                        query_fn(_read_shard(uri, entry["file"]), entry),
                    )

        return entries.repartition(task_count(self.spark), "file").mapInArrow(
            query_partition, schema
        )
