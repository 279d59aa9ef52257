"""Stream the contents of optionally compressed files."""

import bz2
import gzip
import zlib
from collections.abc import Iterator
from typing import BinaryIO

from feedwharf.sources import object_store

# Exceptions raised for truncated or corrupt compressed files. Storage failures raise ``FileReadError`` instead.
CORRUPTION_ERRORS = (EOFError, OSError, zlib.error)


def iter_decompressed_chunks(stream: BinaryIO, name: str) -> Iterator[bytes]:
    """Iterate over a file's chunks, decompressing if ``name`` ends in ``.gz`` or ``.bz2``.

    Multi-stream files are supported.
    """
    if name.endswith(".bz2"):
        return _iter_bzip2_chunks(stream)
    return object_store.iter_chunks(
        gzip.GzipFile(fileobj=stream, mode="rb") if name.endswith(".gz") else stream
    )


def _iter_bzip2_chunks(stream: BinaryIO) -> Iterator[bytes]:
    """Decompress concatenated bzip2 streams, raising if any is corrupt or truncated.

    The standard library's file reader treats a corrupt later stream as trailing padding and silently drops it.
    """
    decompressor = None
    for chunk in object_store.iter_chunks(stream):
        while chunk or (decompressor and not decompressor.needs_input):
            decompressor = decompressor or bz2.BZ2Decompressor()
            yield decompressor.decompress(chunk, object_store.CHUNK_BYTES)
            chunk, decompressor = (
                (decompressor.unused_data, None)
                if decompressor.eof
                else (b"", decompressor)
            )
    if decompressor:
        raise EOFError("The file ends inside a compressed stream")
