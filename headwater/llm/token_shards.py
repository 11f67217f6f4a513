"""Reader and writer for two-file token shards, which training jobs can read without Spark.

``<name>.ids`` holds the concatenated token ids of all documents as little-endian unsigned integers.
``<name>.index`` holds a header and two Elias-Fano sequences: the document boundary offsets, and the
document ids relative to the first id. Documents with a null id come first.
"""

import struct
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from headwater.llm import ragged
from headwater.llm.elias_fano import EliasFano

_MAGIC = b"HWTOKEN1"
# The magic bytes, the bytes per token id, and the first document id.
_HEADER_FORMAT = "<8sBq"


class ShardWriter:
    """Streams documents into a new shard. They must arrive in ascending document id order."""

    def __init__(self, fs: FileSystem, path: str, id_type: np.dtype) -> None:
        self._store = fs
        self._path = path
        self._id_type = id_type
        self._stream = fs.open_output_stream(f"{path}.ids", compression=None)
        self._doc_ids, self._lengths = [], []
        self.documents = self.tokens = 0

    def append(
        self, doc_ids: pa.Array, token_ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Append documents, given their concatenated token ids and per-document token counts."""
        self._stream.write(token_ids.astype(self._id_type, copy=False).tobytes())
        # Copy the ids, because a slice would keep the texts of its whole batch in memory.
        self._doc_ids.append(pa.concat_arrays([doc_ids]))
        self._lengths.append(lengths)
        self.documents += len(lengths)
        self.tokens += len(token_ids)

    def finish(self) -> None:
        """Close the token id file and write the index."""
        self._stream.close()
        non_null_ids = pa.concat_arrays(self._doc_ids).drop_null().to_numpy()
        first_doc_id = non_null_ids[0] if len(non_null_ids) else 0
        offsets = ragged.lengths_to_offsets(np.concatenate(self._lengths))
        with self._store.open_output_stream(
            f"{self._path}.index", compression=None
        ) as index:
            index.write(
                struct.pack(
                    _HEADER_FORMAT, _MAGIC, self._id_type.itemsize, first_doc_id
                )
            )
            index.write(EliasFano.of(offsets).to_bytes())
            index.write(
                EliasFano.of((non_null_ids - first_doc_id).view(np.uint64)).to_bytes()
            )


@dataclass(frozen=True)
class Shard:
    """Random access to the documents of a shard by position."""

    store: FileSystem
    path: str
    id_type: np.dtype
    offsets: EliasFano
    first_doc_id: int
    doc_id_steps: EliasFano

    @classmethod
    def open(cls, fs: FileSystem, path: str) -> Self:
        """Load the index of the shard at ``path``, given without a file extension."""
        with fs.open_input_stream(f"{path}.index", compression=None) as stream:
            index = stream.read()
        magic, id_bytes, first_doc_id = struct.unpack_from(_HEADER_FORMAT, index)
        if magic != _MAGIC:
            raise ValueError(f"{path}.index is not the index of a token shard")
        offsets, next_position = EliasFano.from_bytes(
            index, struct.calcsize(_HEADER_FORMAT)
        )
        relative_ids, _ = EliasFano.from_bytes(index, next_position)
        return cls(
            fs, path, np.dtype(f"<u{id_bytes}"), offsets, first_doc_id, relative_ids
        )

    def __len__(self) -> int:
        return self.offsets.count - 1

    def doc_ids(self, start: int, stop: int) -> pa.Array:
        """Return the ids of documents ``start`` to ``stop - 1``."""
        n_nulls = len(self) - self.doc_id_steps.count
        relative_ids = self.doc_id_steps.between(
            max(start - n_nulls, 0), max(stop - n_nulls, 0)
        )
        non_null_ids = pa.array(relative_ids.view(np.int64) + self.first_doc_id)
        return pa.concat_arrays(
            [pa.nulls(stop - start - len(non_null_ids), pa.int64()), non_null_ids]
        )

    def read(self, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of documents ``start`` to ``stop - 1`` and their offsets."""
        offsets = self.offsets.between(start, stop + 1).astype(np.int64)
        start_byte, end_byte = (
            int(offset) * self.id_type.itemsize for offset in offsets[[0, -1]]
        )
        with self.store.open_input_file(f"{self.path}.ids") as file:
            data = file.read_at(end_byte - start_byte, start_byte)
        if len(data) != end_byte - start_byte:
            raise ValueError(f"{self.path}.ids is shorter than its index says")
        return np.frombuffer(data, self.id_type), offsets
