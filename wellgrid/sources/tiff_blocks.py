"""Low-level TIFF parsing: read the image file directory (IFD) and decode a strip or tile."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np

from wellgrid.sources.binary_files import ByteReader

# The struct format of each TIFF field type. Rationals are unused and only need the correct width.
_FIELD_TYPE_FORMATS = {
    1: "B",
    2: "s",
    3: "H",
    4: "I",
    5: "Q",
    6: "b",
    7: "s",
    8: "h",
    9: "i",
    10: "q",
    11: "f",
    12: "d",
    13: "I",
    16: "Q",
    17: "q",
    18: "Q",
}
# Maps each file signature to its byte order, offset format and tag count format.
_TIFF_VARIANTS = {
    b"II*\0": ("<", "I", "H"),
    b"MM\0*": (">", "I", "H"),
    b"II+\0": ("<", "Q", "Q"),
    b"MM\0+": (">", "Q", "Q"),
}
_LZW_CLEAR, _LZW_END = 256, 257
_LZW_INITIAL_TABLE = [bytes([value]) for value in range(256)] + [b"", b""]
# A code's width and bit offset are determined by its position after the last clear code.
_LZW_CODE_WIDTHS = np.repeat([9, 10, 11, 12], [254, 512, 1024, 4096])
_LZW_BIT_OFFSETS = np.cumsum(_LZW_CODE_WIDTHS) - _LZW_CODE_WIDTHS


def read_tags(reader: ByteReader) -> tuple[str, dict[int, tuple]]:
    """Return the byte order and the tags of the first image in a classic TIFF or BigTIFF."""
    if reader.size == 0:
        raise ValueError("the file is empty")
    signature = reader.read(0, min(4, reader.size))
    if signature not in _TIFF_VARIANTS:
        raise ValueError("the file is not a TIFF")
    byte_order, offset_format, count_format = _TIFF_VARIANTS[signature]

    def unpack_at(fmt: str, offset: int) -> tuple:
        return struct.unpack(
            byte_order + fmt, reader.read(offset, struct.calcsize(byte_order + fmt))
        )

    offset_size = struct.calcsize(byte_order + offset_format)
    (ifd_offset,) = unpack_at(offset_format, offset_size)
    entry_struct = struct.Struct(f"{byte_order}HH{offset_format}{offset_size}s")
    entries_size = unpack_at(count_format, ifd_offset)[0] * entry_struct.size
    ifd_bytes = reader.read(
        ifd_offset + struct.calcsize(byte_order + count_format),
        entries_size + offset_size,
    )

    tags = {}
    for tag, field_type, count, value_or_offset in entry_struct.iter_unpack(
        ifd_bytes[:entries_size]
    ):
        if field_type in _FIELD_TYPE_FORMATS:
            fmt = f"{count}{_FIELD_TYPE_FORMATS[field_type]}"
            if struct.calcsize(byte_order + fmt) <= offset_size:
                tags[tag] = struct.unpack_from(byte_order + fmt, value_or_offset)
            else:
                tags[tag] = unpack_at(
                    fmt, *struct.unpack(byte_order + offset_format, value_or_offset)
                )
    return byte_order, tags


def _unpack_lzw_codes(data: bytes) -> Iterator[np.ndarray]:
    """Yield each run of LZW codes between clear codes, unpacked in one vectorized step."""
    windows = np.ndarray(len(data), ">u4", data + bytes(3), strides=1)
    start_bit = 0
    while count := np.searchsorted(
        _LZW_BIT_OFFSETS[1:], 8 * len(data) - start_bit, side="right"
    ):
        bit_offsets = start_bit + _LZW_BIT_OFFSETS[:count]
        widths = _LZW_CODE_WIDTHS[:count]
        codes = (
            windows[bit_offsets >> 3] >> (32 - widths - (bit_offsets & 7))
            & (1 << widths) - 1
        )
        stop = int(np.append(np.flatnonzero(codes | 1 == _LZW_END), count)[0])
        if stop:
            yield codes[:stop]
        if stop == count or codes[stop] != _LZW_CLEAR:
            return
        start_bit += int(_LZW_BIT_OFFSETS[stop + 1])


def _decompress_lzw(data: bytes) -> bytes:
    chunks = []
    for codes in _unpack_lzw_codes(data):
        # Entry 258 + i is the output of code i plus one byte, so following the prefix chain back
        # to a literal gives the first byte of every code.
        positions = np.arange(len(codes))
        if (codes - len(_LZW_INITIAL_TABLE) >= positions).any():
            raise ValueError("a code is used before it is defined")
        prefix_indices = np.where(
            codes > _LZW_END, codes - len(_LZW_INITIAL_TABLE), positions
        )
        while (codes[prefix_indices] > _LZW_END).any():
            prefix_indices = prefix_indices[prefix_indices]
        table, code_list = list(_LZW_INITIAL_TABLE), codes.tolist()
        for code, next_byte in zip(code_list, codes[prefix_indices[1:]].tolist()):
            table.append(table[code] + table[next_byte])
        chunks.append(b"".join([table[code] for code in code_list]))
    return b"".join(chunks)


# Keyed by compression tag value: none, LZW, and the two values in use for Deflate.
DECOMPRESSORS = {
    1: bytes,
    5: _decompress_lzw,
    8: zlib.decompress,
    32946: zlib.decompress,
}


def decode_block(data: bytes, layout: dict, num_rows: int) -> np.ndarray:
    """Decode the first band of the first ``num_rows`` rows of a strip or tile."""
    shape = (num_rows, layout["block_width"], layout["interleaved"])
    try:
        decompressed = DECOMPRESSORS[layout["compression"]](data)
        band = np.frombuffer(decompressed, layout["dtype"], np.prod(shape)).reshape(
            shape
        )[:, :, 0]
    except (zlib.error, IndexError, ValueError) as error:
        raise ValueError("a block of pixels is corrupt or cut short") from error
    if layout["differenced"]:
        return band.cumsum(axis=1, dtype=band.dtype.newbyteorder("="))
    return band
