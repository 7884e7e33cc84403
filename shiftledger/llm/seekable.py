"""Reader and writer for the Zstandard seekable format: independent frames, then a seek table in a skippable frame.

Any Zstandard decoder can read the file sequentially. The seek table lists the frame sizes to allow random access.
"""

import struct
from io import SEEK_END
from itertools import accumulate
from typing import BinaryIO

import zstandard

# Magic numbers, and the struct formats of the seek table's header, entries and footer.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER_FORMAT = "<II"
_ENTRY_FORMAT = "<II"
_FOOTER_FORMAT = "<IBI"


class SeekableWriter:
    def __init__(self, file: BinaryIO, level: int):
        self._file = file
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._entries: list[bytes] = []

    def write_frame(self, content: bytes) -> int:
        """Write `content` as one compressed frame and return the frame index."""
        frame = self._compressor.compress(content)
        self._file.write(frame)
        self._entries.append(struct.pack(_ENTRY_FORMAT, len(frame), len(content)))
        return len(self._entries) - 1

    def write_table(self) -> None:
        seek_table = b"".join(self._entries) + struct.pack(
            _FOOTER_FORMAT, len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._file.write(
            struct.pack(_HEADER_FORMAT, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )


class SeekableReader:
    def __init__(self, file: BinaryIO):
        self._file = file
        footer_size = struct.calcsize(_FOOTER_FORMAT)
        file.seek(-footer_size, SEEK_END)
        num_frames, flags, magic = struct.unpack(_FOOTER_FORMAT, file.read(footer_size))
        if magic != _SEEKABLE_MAGIC or flags:
            raise ValueError("the file does not end in a plain seek table")
        table_size = num_frames * struct.calcsize(_ENTRY_FORMAT)
        file.seek(-footer_size - table_size, SEEK_END)
        frame_sizes = (
            size for size, _ in struct.iter_unpack(_ENTRY_FORMAT, file.read(table_size))
        )
        self._starts = list(accumulate(frame_sizes, initial=0))

    def read_frame(self, index: int) -> bytes:
        self._file.seek(self._starts[index])
        return zstandard.decompress(
            self._file.read(self._starts[index + 1] - self._starts[index])
        )
