"""The token id file format, with kernels that write and read it inside a task.

A file starts with the eight ``MAGIC`` bytes and the sizes of four sections as 64-bit integers. The
sections follow: the document table (``DOCUMENT_DTYPE``), then the ``pfor`` index, planes and
patches. All values are little-endian.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
import pyarrow.fs

from almoner.llm.kernels import pfor
from almoner.llm.kernels.arrays import Batches, Kernel, lists, sizes_to_offsets

MAGIC = b"PFORIDS1"
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("lacks_id", "?"), ("n_tokens", "<u4")])
_SECTION_DTYPES = (DOCUMENT_DTYPE, pfor.INDEX_DTYPE, np.uint8, np.uint8)
_HEADER_BYTES = len(MAGIC) + 8 * len(_SECTION_DTYPES)


class TokenFile:
    """A view over the content of a token file, which may be memory-mapped."""

    def __init__(self, content: bytes):
        if len(content) < _HEADER_BYTES or content[: len(MAGIC)] != MAGIC:
            raise ValueError("not a token file")
        offsets = sizes_to_offsets(
            np.frombuffer(content, "<i8", len(_SECTION_DTYPES), len(MAGIC))
        )
        body = np.frombuffer(content, np.uint8, offset=_HEADER_BYTES)
        if len(body) != offsets[-1]:
            raise ValueError(f"token file holds {len(body)} bytes of {offsets[-1]}")
        self.documents, self.index, self._planes, self._patches = (
            section.view(dtype)
            for section, dtype in zip(np.split(body, offsets[1:-1]), _SECTION_DTYPES)
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``start:stop``, unpacking only the blocks that contain them."""
        blocks = self.index[start // pfor.BLOCK_SIZE : -(-stop // pfor.BLOCK_SIZE)]
        unpacked = pfor.unpack(blocks, self._planes, self._patches)
        return unpacked[start % pfor.BLOCK_SIZE :][: stop - start]


def make_token_file_writer(directory: str, end_id: int, percentile: float) -> Kernel:
    """Build a kernel that writes one file and manifest row per ``(part, doc_id, ids)`` batch.

    Each attempt uses unique file names, so a retried task cannot corrupt a file in the manifest.
    """

    def write(batches: Batches) -> Batches:
        file_system, path = pyarrow.fs.FileSystem.from_uri(directory)
        file_system.create_dir(path)
        for batch_index, batch in enumerate(batches):
            lengths = batch["ids"].value_lengths().to_numpy()
            ids = np.insert(
                batch["ids"].flatten().to_numpy(), np.cumsum(lengths), end_id
            )
            documents = np.zeros(batch.num_rows, DOCUMENT_DTYPE)
            documents["doc_id"] = batch["doc_id"].fill_null(0)
            documents["lacks_id"] = batch["doc_id"].is_null()
            documents["n_tokens"] = lengths + 1
            sections = [
                array.tobytes() for array in (documents, *pfor.pack(ids, percentile))
            ]

            part = batch["part"][0].as_py()
            file_name = f"{part:06d}-{batch_index:04d}-{uuid.uuid4().hex[:12]}.ids"
            with file_system.open_output_stream(f"{path}/{file_name}") as stream:
                sizes = np.array([len(section) for section in sections], "<i8")
                stream.writelines([MAGIC, sizes.tobytes(), *sections])
            entry = {
                "file": file_name,
                "part": part,
                "number": batch_index,
                "n_tokens": len(ids),
            }
            yield pa.RecordBatch.from_pylist([entry | {"n_documents": batch.num_rows}])

    return write


def make_token_file_reader(directory: str) -> Kernel:
    """Build a kernel that loads manifest entries ``(file, start)`` as ``(doc_id, start, ids)``."""

    def read(batches: Batches) -> Batches:
        file_system, path = pyarrow.fs.FileSystem.from_uri(directory)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with file_system.open_input_stream(f"{path}/{entry['file']}") as stream:
                token_file = TokenFile(stream.read())
            offsets = sizes_to_offsets(token_file.documents["n_tokens"])
            doc_ids, null_mask = (
                token_file.documents[name].copy() for name in ("doc_id", "lacks_id")
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids, mask=null_mask),
                    "start": entry["start"] + offsets[:-1],
                    "ids": lists(
                        token_file.ids(0, offsets[-1]).view(np.int32), offsets
                    ),
                }
            )

    return read
