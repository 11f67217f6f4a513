"""A tokenized corpus stored as binary shards ordered by ``doc_id`` and listed in a manifest.

Each task attempt writes its own files, and a shard is visible only once it is listed in the
manifest that Spark commits. Executor loss and task retries thus never drop or duplicate documents.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from headwater.llm import ragged
from headwater.llm.corpus import text_hash, sanitize_text
from headwater.llm.tasks import chunk_offsets, map_slices, share
from headwater.llm.token_encoder import TokenEncoder
from headwater.llm.token_shards import Shard, ShardWriter
from headwater.sources import filesystem

_MANIFEST_SCHEMA = "shard string, documents bigint, tokens bigint"
_DOCUMENTS_PER_LOOKUP = 1 << 14
_TOKENS_PER_READ = 1 << 21


@dataclass(frozen=True)
class TokenFiles:
    """A directory of token shards; see ``token_shards`` for their format."""

    spark: SparkSession
    folder: str

    def write(
        self,
        documents: DataFrame,
        tokenizer_path: str,
        end_id: int,
        shard_tokens: int = 1 << 27,
    ) -> None:
        """Tokenize each text in full, append ``end_id``, and write in ascending ``doc_id`` order.

        A shard is closed once it reaches ``shard_tokens`` tokens. A null or empty text is encoded
        as just ``end_id``. Duplicate rows are kept, different texts with the same id are ordered
        by hash, and null ids sort first. Empty input produces an empty manifest. A directory that
        ``is_complete`` is rejected, but one left by a failed write can be reused.
        """
        self.require_unused()
        tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
        encoder = share(self.spark, TokenEncoder(tokenizer_json, end_id))
        uri = self._shard_uri

        def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _write_shards(batches, encoder.value, uri, shard_tokens)

        sort_keys = ["doc_id", "text_hash"]
        sorted_df = (
            documents.select(
                col("doc_id").cast("bigint"), text_hash(), sanitize_text().alias("text")
            )
            # Lets duplicate rows span range partitions; unlike a random salt, stable on retry.
            .withColumn("part", spark_partition_id())
            .repartitionByRange(*sort_keys, "part")
            .sortWithinPartitions(*sort_keys)
        )
        manifest_df = map_slices(sorted_df, "text", write_shards, _MANIFEST_SCHEMA)
        staging_path = f"{self._manifest}.{uuid.uuid4().hex}.tmp"
        manifest_df.write.parquet(staging_path)
        filesystem.rename(self.spark, staging_path, self._manifest)

    def is_complete(self) -> bool:
        """Return whether a write to the directory has been committed."""
        return filesystem.exists(self.spark, self._manifest)

    def require_unused(self) -> None:
        """Raise ``FileExistsError`` if the directory ``is_complete``."""
        if self.is_complete():
            raise FileExistsError(f"{self._manifest} already exists")

    def shards(self) -> DataFrame:
        """Return each ``shard``, its ``documents`` and ``tokens`` counts, and ``start`` offset."""
        manifest_df = self.spark.read.schema(_MANIFEST_SCHEMA).parquet(self._manifest)
        running_total = F.sum("tokens").over(Window.orderBy("shard"))
        return manifest_df.withColumn("start", running_total - col("tokens"))

    def read(self) -> DataFrame:
        """Read each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` from the shards.

        ``start`` is the document's token offset in the corpus, and ``ids`` holds its token ids as
        little-endian unsigned 32-bit integers.
        """
        uri = self._shard_uri

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root = FileSystem.from_uri(uri)
            for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
                yield from _documents(
                    Shard.open(fs, f"{root}/{entry['shard']}"), entry["start"]
                )

        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        return self.shards().repartition(num_partitions).mapInArrow(read_shards, schema)

    @property
    def _manifest(self) -> str:
        return f"{self.folder}/manifest"

    @property
    def _shard_uri(self) -> str:
        return filesystem.arrow_uri(self.spark, f"{self.folder}/shards")


def _write_shards(
    batches: Iterator[pa.RecordBatch],
    encoder: TokenEncoder,
    uri: str,
    shard_tokens: int,
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(uri)
    for shard_index, first_batch in enumerate(batches):
        fs.create_dir(root)
        name = f"{TaskContext.get().partitionId():08d}-{shard_index:06d}-{uuid.uuid4().hex}"
        writer = ShardWriter(fs, f"{root}/{name}", encoder.id_type)
        for batch in chain([first_batch], batches):
            writer.append(batch["doc_id"], *encoder.encode(batch["text"]))
            if writer.tokens >= shard_tokens:
                break
        writer.finish()
        entry = {"shard": name, "documents": writer.documents, "tokens": writer.tokens}
        yield pa.RecordBatch.from_pylist([entry])


def _documents(shard: Shard, shard_start: int) -> Iterator[pa.RecordBatch]:
    for block_start in range(0, len(shard), _DOCUMENTS_PER_LOOKUP):
        block_stop = min(block_start + _DOCUMENTS_PER_LOOKUP, len(shard))
        lengths = np.diff(
            shard.offsets.between(block_start, block_stop + 1).astype(np.int64)
        )
        for start, stop in pairwise(
            block_start + offset for offset in chunk_offsets(lengths, _TOKENS_PER_READ)
        ):
            token_ids, offsets = shard.read(start, stop)
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": shard.doc_ids(start, stop),
                    "start": shard_start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": ragged.pack(token_ids.astype("<u4"), offsets - offsets[0]),
                }
            )
