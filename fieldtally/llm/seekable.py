"""Read and write Zstandard seekable files: independent frames followed by a seek table of sizes and checksums.

The seek table and the metadata before it are skippable frames, so any zstd tool decompresses only the payloads.
"""

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

# Constants defined by the format specification.
_SKIPPABLE_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_SKIPPABLE_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")


class CorruptFileError(ValueError):
    pass


def _checksum(payload: bytes) -> int:
    return xxhash.xxh64_intdigest(payload) & 0xFFFFFFFF


class FrameWriter:
    def __init__(self, stream: BinaryIO, level: int = 3) -> None:
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level)
        self._entries = bytearray()

    def _write(self, frame: bytes, payload: bytes) -> None:
        self._stream.write(frame)
        self._entries += _ENTRY.pack(len(frame), len(payload), _checksum(payload))

    def append(self, payload: bytes) -> None:
        self._write(self._compressor.compress(payload), payload)

    def finish(self, metadata: bytes) -> None:
        """Write the compressed metadata with its own checksum, followed by the seek table."""
        compressed = zstandard.ZstdCompressor(write_checksum=True).compress(metadata)
        self._write(
            _SKIPPABLE_HEADER.pack(_SKIPPABLE_MAGIC, len(compressed)) + compressed, b""
        )
        seek_table = self._entries + _FOOTER.pack(
            len(self._entries) // _ENTRY.size, _HAS_CHECKSUMS, _SEEKABLE_MAGIC
        )
        self._stream.write(
            _SKIPPABLE_HEADER.pack(_SEEK_TABLE_MAGIC, len(seek_table)) + seek_table
        )


class FrameReader:
    """Random-access reader that loads the seek table and metadata up front and reads frames on demand."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = stream.seek(0, 2) - _FOOTER.size
        n_frames, descriptor, magic = _FOOTER.unpack(
            self._read(footer_offset, footer_offset + _FOOTER.size)
        )
        if (descriptor, magic) != (_HAS_CHECKSUMS, _SEEKABLE_MAGIC):
            raise CorruptFileError(
                "the file does not end in a seek table with checksums"
            )
        table_offset = footer_offset - n_frames * _ENTRY.size
        frame_sizes, payload_sizes, self._checksums = (
            np.frombuffer(self._read(table_offset, footer_offset), "<u4")
            .reshape(-1, 3)
            .T
        )
        self._bounds = np.append(0, np.cumsum(frame_sizes, dtype=np.int64)).tolist()
        if not n_frames or self._bounds[-1] + _SKIPPABLE_HEADER.size != table_offset:
            raise CorruptFileError(
                "the seek table does not add up to the size of the file"
            )
        self.payload_sizes = payload_sizes[:-1].astype(np.int64)
        self.metadata = self._unpack(
            self._bounds[-2] + _SKIPPABLE_HEADER.size, self._bounds[-1]
        )

    def _read(self, start: int, end: int) -> bytes:
        if start < 0:
            raise CorruptFileError("the file is cut short")
        self._stream.seek(start)
        return self._stream.read(end - start)

    def _unpack(self, start: int, end: int) -> bytes:
        try:
            return self._decompressor.decompress(self._read(start, end))
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"the frame at byte {start} cannot be unpacked"
            ) from error

    def payload(self, frame_idx: int) -> bytes:
        payload = self._unpack(self._bounds[frame_idx], self._bounds[frame_idx + 1])
        if (
            len(payload) != self.payload_sizes[frame_idx]
            or _checksum(payload) != self._checksums[frame_idx]
        ):
            raise CorruptFileError(f"frame {frame_idx} does not match its checksum")
        return payload
