"""Stream a single ``.tar.gz`` archive within a task, without using local disk."""

import gzip
import io
import shutil
import tarfile
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

INTACT = "intact"
EMPTY = "empty"
CORRUPT = "corrupt"

# Maximum bytes to buffer until an archive's checksum is verified. Larger archives are read twice.
HOLD_BYTES = 64 * 2**20

# A sparse entry's declared size is not backed by archive data, so treat sparse CSV files above this as corrupt.
MAX_SPARSE_BYTES = 2**28

_PIECE_BYTES = 2**20
_DAMAGE = (
    tarfile.TarError,
    zlib.error,
    OSError,
    EOFError,
    ValueError,
    OverflowError,
    RecursionError,
)


class Entry(NamedTuple):
    entry_no: int
    entry_name: str
    is_dir: bool
    n_bytes: int
    content: bytes | None

    def weight(self) -> int:
        """Estimate the entry's memory footprint in bytes."""
        return tarfile.BLOCKSIZE + len(self.content or b"")


class _ChunkedGzipFile(gzip.GzipFile):
    """Reads in chunks, so an invalid size in a header causes a short read instead of a huge allocation."""

    def read(self, size: int) -> bytes:
        chunks = []
        while size > 0 and (chunk := super().read(min(size, _PIECE_BYTES))):
            chunks.append(chunk)
            size -= len(chunk)
        return b"".join(chunks)


class _StrictTarInfo(tarfile.TarInfo):
    """Requires an end-of-archive marker; by default, ``tarfile`` also stops silently at a corrupt header."""

    @classmethod
    def fromtarfile(cls, tar: tarfile.TarFile) -> tarfile.TarInfo:
        try:
            member = super().fromtarfile(tar)
        except (tarfile.EOFHeaderError, MemoryError):
            raise
        except Exception as error:
            # The parser assumes valid input, so corrupt data can raise almost any exception.
            raise tarfile.ReadError(str(error)) from error
        available_bytes = tar.offset - member.offset_data
        sparse_map = member.sparse or ()
        if (
            min(member.size, available_bytes, *map(min, sparse_map)) < 0
            or sum(size for _, size in sparse_map) > available_bytes
        ):
            raise tarfile.ReadError(f"impossible size of {member.name}")
        if (
            member.issparse()
            and member.size > MAX_SPARSE_BYTES
            and member.name.endswith(".csv")
        ):
            raise tarfile.ReadError(
                f"{member.name} claims more holes than any text can have"
            )
        return member


def _iter_entries(archive: bytes, with_content: bool) -> Iterator[Entry]:
    with _ChunkedGzipFile(fileobj=io.BytesIO(archive)) as stream:
        tar = tarfile.TarFile(
            fileobj=stream, tarinfo=_StrictTarInfo, encoding="utf-8", errors="replace"
        )
        for entry_no, member in enumerate(tar, start=1):
            size = member.size if member.isreg() else 0
            name = member.name.rstrip("/")
            content = None
            if with_content and size and name.endswith(".csv"):
                buffer = io.BytesIO()
                shutil.copyfileobj(tar.extractfile(member), buffer)
                content = buffer.getvalue()
            yield Entry(
                entry_no, name, member.isdir() or name != member.name, size, content
            )
        # Drain the stream, since the gzip checksum is only verified at EOF.
        while stream.read(_PIECE_BYTES):
            pass


def read_archive(
    archive: bytes | None, with_content: bool
) -> tuple[str, Iterable[Entry]]:
    """Return an archive's status and, only if it is intact, its entries, optionally with CSV file content."""
    if not archive:
        return EMPTY, ()
    buffered_entries, total_bytes = [], 0
    try:
        for entry in _iter_entries(archive, with_content):
            total_bytes += entry.weight()
            if total_bytes <= HOLD_BYTES:
                buffered_entries.append(entry)
    except _DAMAGE:
        return CORRUPT, ()
    return INTACT, (
        buffered_entries
        if total_bytes <= HOLD_BYTES
        else _iter_entries(archive, with_content)
    )
