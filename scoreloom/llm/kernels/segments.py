"""Binary format of token files. A file is a sequence of self-contained segments, each holding whole documents.

All numbers are little-endian, and each section is padded to a multiple of 8 bytes:

    header           magic bytes, then as int64: document count, id count, ids per block, word count, escape count,
                     bytes per escape, and the CRC-32 of the rest of the segment
    doc ids          int64 per document, then a null mask of one byte per document (1 means null)
    id offsets       int64 start offset of each document's ids, plus a final end offset
    word offsets     int64 per block, plus a final end offset
    escape offsets   int64 per block, plus a final end offset
    words            uint64, see `scoreloom.llm.kernels.simple8b`
    escapes          unsigned integers
"""

import struct
import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from scoreloom.llm.kernels.simple8b import PackedIds

_MAGIC = b"S8BIDS01"
_HEADER = struct.Struct("<8s7q")


class Segment(NamedTuple):
    doc_ids: pa.Array
    id_offsets: np.ndarray
    ids: PackedIds

    def to_bytes(self) -> bytes:
        ids = self.ids
        doc_id_sections = self.doc_ids.fill_null(
            0
        ).to_numpy(), self.doc_ids.is_null().to_numpy(zero_copy_only=False)
        sections = (
            *doc_id_sections,
            self.id_offsets,
            ids.word_offsets,
            ids.escape_offsets,
            ids.words,
            ids.escapes,
        )
        body = b"".join(
            section.tobytes() + bytes(-section.nbytes % 8) for section in sections
        )
        counts = (
            len(self.doc_ids),
            ids.n_ids,
            ids.block_ids,
            len(ids.words),
            len(ids.escapes),
            ids.escapes.itemsize,
        )
        return _HEADER.pack(_MAGIC, *counts, zlib.crc32(body)) + body

    @classmethod
    def from_bytes(cls, data: bytes) -> "Segment":
        magic, n_docs, n_ids, block_size, n_words, n_escapes, escape_bytes, checksum = (
            _HEADER.unpack_from(data)
        )
        if magic != _MAGIC or zlib.crc32(memoryview(data)[_HEADER.size :]) != checksum:
            raise ValueError("not a segment of a token file, or a damaged one")
        block_offsets_spec = "<i8", -(-n_ids // block_size) + 1
        layout = [
            ("<i8", n_docs),
            ("?", n_docs),
            ("<i8", n_docs + 1),
            block_offsets_spec,
            block_offsets_spec,
        ]
        sections, position = [], _HEADER.size
        for dtype, count in [
            *layout,
            ("<u8", n_words),
            (f"<u{escape_bytes}", n_escapes),
        ]:
            sections.append(np.frombuffer(data, dtype, count, position))
            position += sections[-1].nbytes + -sections[-1].nbytes % 8
        doc_ids, is_null, id_offsets, *packed_sections = sections
        return cls(
            pa.array(doc_ids, mask=is_null),
            id_offsets,
            PackedIds(n_ids, block_size, *packed_sections),
        )
