"""Token shard file format: complete documents stored in rANS blocks that share one frequency table per file.

All numbers are little-endian.

    header     magic, tokens per block, document count, block count, table size in bytes, CRC-32 of the next 3 sections
    documents  per document: id, non-null id flag, end token offset
    blocks     per block: end byte offset relative to the first block, CRC-32 of its token ids
    table      symbol frequencies
    data       encoded blocks, each starting with its decoder checkpoint

Readers decode only the blocks containing the requested documents, so a file can be split across several readers.
"""

import struct
import zlib
from collections.abc import Iterator, Sequence
from typing import BinaryIO

import numpy as np

from pacelake.llm.rans import CorruptDataError, FrequencyTable

MAGIC = b"TOKRANS1"
_HEADER_FORMAT = "<8s4QI"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_DOCUMENT_DTYPE = np.dtype([("id", "<i8"), ("has_id", "?"), ("end", "<i8")])
_BLOCK_DTYPE = np.dtype([("end", "<i8"), ("checksum", "<u4")])


def write_shard(
    file: BinaryIO,
    documents: Sequence[tuple[int | None, np.ndarray]],
    block_tokens: int,
) -> None:
    """Write `(doc_id, token ids)` pairs as a shard. At least one document must contain a token."""
    ends = np.cumsum([len(ids) for _, ids in documents])
    doc_index = [
        (doc_id or 0, doc_id is not None, end)
        for (doc_id, _), end in zip(documents, ends, strict=True)
    ]
    tokens = np.concatenate(
        [ids for _, ids in documents], dtype="<u4", casting="unsafe"
    )
    chunks = np.split(tokens, range(block_tokens, len(tokens), block_tokens))
    n_symbols = int(tokens.max()) + 1
    table = FrequencyTable.fit(
        sum(np.bincount(chunk, minlength=n_symbols) for chunk in chunks)
    )
    blocks = [table.encode(chunk) for chunk in chunks]
    table_data = table.to_bytes()
    block_index = list(
        zip(
            np.cumsum([len(block) for block in blocks]),
            map(zlib.crc32, chunks),
            strict=True,
        )
    )
    index = (
        np.array(doc_index, _DOCUMENT_DTYPE).tobytes()
        + np.array(block_index, _BLOCK_DTYPE).tobytes()
        + table_data
    )
    header = struct.pack(
        _HEADER_FORMAT,
        MAGIC,
        block_tokens,
        len(documents),
        len(blocks),
        len(table_data),
        zlib.crc32(index),
    )
    file.writelines([header, index, *blocks])


class ShardReader:
    """Random-access reader for the documents in a shard. Raises `CorruptDataError` if any data it reads is corrupt."""

    def __init__(self, file: BinaryIO):
        header = file.read(_HEADER_BYTES)
        if len(header) < _HEADER_BYTES or not header.startswith(MAGIC):
            raise CorruptDataError("Not a token file")
        _, self._block_tokens, n_documents, n_blocks, table_size, checksum = (
            struct.unpack(_HEADER_FORMAT, header)
        )
        blocks_offset = n_documents * _DOCUMENT_DTYPE.itemsize
        table_offset = blocks_offset + n_blocks * _BLOCK_DTYPE.itemsize
        data_offset = _HEADER_BYTES + table_offset + table_size
        file_size = file.seek(0, 2)
        file.seek(_HEADER_BYTES)
        index = file.read(min(data_offset, file_size) - _HEADER_BYTES)
        if zlib.crc32(index) != checksum:
            raise CorruptDataError("The index of a token file fails its checksum")
        self._file = file
        self._table = FrequencyTable.from_bytes(index[table_offset:])
        self._documents = np.frombuffer(index, _DOCUMENT_DTYPE, n_documents)
        self._blocks = np.frombuffer(index, _BLOCK_DTYPE, n_blocks, blocks_offset)
        self._token_offsets = np.append(0, self._documents["end"])
        self._byte_offsets = data_offset + np.append(0, self._blocks["end"])
        if file_size != self._byte_offsets[-1]:
            raise CorruptDataError("A token file isn't as long as its index says")

    def documents(
        self, start: int, stop: int
    ) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Yield `(doc_id, start offset, token ids)` for documents whose first token is in `[start, stop)`."""
        start_index, end_index = self._token_offsets[:-1].searchsorted([start, stop])
        position = int(self._token_offsets[start_index])
        cached_block_id = None
        block = None
        for doc_id, has_id, doc_end in self._documents[start_index:end_index].tolist():
            doc_start, chunks = position, [np.empty(0, "<u4")]
            while position < doc_end:
                block_id, offset = divmod(position, self._block_tokens)
                if block_id != cached_block_id:
                    cached_block_id = block_id
                    block = self._decode(block_id)
                chunks.append(block[offset : offset + doc_end - position])
                position += len(chunks[-1])
            yield doc_id if has_id else None, doc_start, np.concatenate(chunks)

    def _decode(self, block_id: int) -> np.ndarray:
        start, end = self._byte_offsets[block_id : block_id + 2]
        self._file.seek(start)
        n_tokens = min(
            self._block_tokens,
            int(self._token_offsets[-1]) - block_id * self._block_tokens,
        )
        ids = self._table.decode(self._file.read(end - start), n_tokens)
        if zlib.crc32(ids) != self._blocks["checksum"][block_id]:
            raise CorruptDataError(
                f"Block {block_id} of a token file fails its checksum"
            )
        return ids
