"""Token id file format: fixed-size blocks transposed into independently compressed bit or byte planes.

A plane holds the same bit or byte of every id in a block. High-order planes are nearly constant and low-order planes
nearly random, so they compress better separately. All numbers are little-endian. File layout:

    chunks       per block, one checksummed zstandard frame for each plane, least significant plane first
    chunk index  64-bit offsets of every frame, followed by the offset of the index itself
    footer       id count (64 bits), ids per block (32), bits per plane (8), plane count (8), magic bytes "IDPL"

Only the last block may be partial. The reader does not require Spark, so it can be used in a training loop.
"""

import functools
import io
import itertools
import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
import zstandard

from fleetgauge.llm.tokenization import TOKEN_ID_DTYPE

_MAGIC = b"IDPL"
_FOOTER = struct.Struct("<QIBB4s")
_OFFSET_TYPE = np.dtype("<u8")


@dataclass(frozen=True)
class Layout:
    """Encoding settings: ids per block, plane width (1 or 8 bits per id) and zstandard compression level."""

    block_ids: int = 1 << 18
    plane_bits: int = 8
    level: int = 1

    def __post_init__(self):
        if self.plane_bits not in (1, 8) or self.block_ids < 1:
            raise ValueError(
                "A plane has 1 or 8 bits of each id, and a block at least one id."
            )


class PlaneWriter:
    """Writes token ids of at most `id_bits` bits to a stream, buffering less than one block between writes."""

    def __init__(self, stream: BinaryIO, id_bits: int, layout: Layout = Layout()):
        self._stream, self._layout = stream, layout
        self._shifts = range(0, id_bits, layout.plane_bits)
        self._compressor = zstandard.ZstdCompressor(
            level=layout.level, write_checksum=True
        )
        self._frame_offsets = [0]
        self._waiting = np.empty(0, TOKEN_ID_DTYPE)
        self.id_count = 0

    def write(self, ids: np.ndarray) -> None:
        """Append token ids and flush any full blocks."""
        if int(ids.max(initial=0)) >> self._shifts.stop:
            raise ValueError(f"An id needs more than {self._shifts.stop} bits.")
        self.id_count += len(ids)
        self._waiting = np.concatenate([self._waiting, ids])
        while len(self._waiting) >= self._layout.block_ids:
            self._write_block()

    def finish(self) -> None:
        """Flush the last block, then write the chunk index and footer."""
        if len(self._waiting):
            self._write_block()
        layout = self._layout
        self._stream.write(np.array(self._frame_offsets, _OFFSET_TYPE).tobytes())
        self._stream.write(
            _FOOTER.pack(
                self.id_count,
                layout.block_ids,
                layout.plane_bits,
                len(self._shifts),
                _MAGIC,
            )
        )

    def _write_block(self) -> None:
        block, self._waiting = np.split(self._waiting, [self._layout.block_ids])
        for shift in self._shifts:
            plane = (block >> shift).astype(np.uint8)
            frame = self._compressor.compress(
                np.packbits(plane & 1) if self._layout.plane_bits == 1 else plane
            )
            self._stream.write(frame)
            self._frame_offsets.append(self._frame_offsets[-1] + len(frame))


class PlaneReader:
    """Reads any range of token ids from a seekable stream, decoding only the blocks that overlap the range."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        stream.seek(-_FOOTER.size, io.SEEK_END)
        self.id_count, self._block_ids, self._plane_bits, self._planes, magic = (
            _FOOTER.unpack(stream.read())
        )
        if magic != _MAGIC:
            raise ValueError("This is not a complete file of token ids.")
        index_bytes = (
            -(-self.id_count // self._block_ids) * self._planes + 1
        ) * _OFFSET_TYPE.itemsize
        stream.seek(-_FOOTER.size - index_bytes, io.SEEK_END)
        self._frame_offsets = np.frombuffer(
            stream.read(index_bytes), _OFFSET_TYPE
        ).tolist()
        self._block = functools.lru_cache(maxsize=1)(self._decode)

    def read(self, start: int, count: int) -> np.ndarray:
        """Read `count` token ids beginning at position `start`."""
        if not 0 <= start <= start + count <= self.id_count:
            raise IndexError(f"The file has {self.id_count} ids.")
        parts = [np.empty(0, TOKEN_ID_DTYPE)]
        end = start + count
        while start < end:
            block_index, offset = divmod(start, self._block_ids)
            parts.append(self._block(block_index)[offset : offset + end - start])
            start += len(parts[-1])
        return np.concatenate(parts)

    def _decode(self, block_index: int) -> np.ndarray:
        offsets = self._frame_offsets[
            block_index * self._planes : (block_index + 1) * self._planes + 1
        ]
        self._stream.seek(offsets[0])
        chunk = self._stream.read(offsets[-1] - offsets[0])
        ids = np.zeros(
            min(self._block_ids, self.id_count - block_index * self._block_ids),
            TOKEN_ID_DTYPE,
        )
        for plane_index, (start, end) in enumerate(itertools.pairwise(offsets)):
            plane = np.frombuffer(
                zstandard.decompress(chunk[start - offsets[0] : end - offsets[0]]),
                np.uint8,
            )
            plane = (
                np.unpackbits(plane, count=len(ids)) if self._plane_bits == 1 else plane
            )
            ids |= plane.astype(TOKEN_ID_DTYPE) << (plane_index * self._plane_bits)
        return ids
