"""ZIP archives: listing and expanding members on the executors."""

from __future__ import annotations

import io
import struct
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

MEMBER_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("member_index", T.IntegerType()),
    T.StructField("member", T.StringType()),
    T.StructField("size", T.LongType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("error", T.StringType()),
])


def _open(data) -> zipfile.ZipFile | None:
    if data is None:
        return None
    try:
        z = zipfile.ZipFile(io.BytesIO(bytes(data)))
        z.infolist()
        return z
    except (zipfile.BadZipFile, ValueError, OSError, EOFError):
        return None


@pandas_udf(T.BooleanType())
def zip_readable(content: pd.Series) -> pd.Series:
    """True for bytes that open as a ZIP archive, NULL for NULL input."""
    return content.map(lambda b: None if b is None else _open(b) is not None)


UNREADABLE = "unreadable_archive"
_SLICE_SCHEMA = T.StructType([*MEMBER_SCHEMA.fields, T.StructField("deflated", T.BooleanType()),
                              T.StructField("checksum", T.LongType())])
# Length of a member's own header before its name and extra field, whose lengths end it.
_HEADER_BYTES = 30


def _slices(data: bytes, archive: zipfile.ZipFile, with_content: bool) -> Iterator[tuple]:
    """Each member as it is stored, so that an archive is cut up without unpacking it."""
    for i, info in enumerate(archive.infolist()):
        stored, deflated = None, False
        if with_content and info.compress_type in (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED) and not info.flag_bits & 1:
            name, extra = struct.unpack("<HH", data[info.header_offset + _HEADER_BYTES - 4:info.header_offset + _HEADER_BYTES])
            start = info.header_offset + _HEADER_BYTES + name + extra
            stored, deflated = data[start:start + info.compress_size], info.compress_type == zipfile.ZIP_DEFLATED
        elif with_content:
            # Other compressions are rare, and unpacked on the spot.
            stored = archive.read(info)
        yield i, info.filename, int(info.file_size), stored, None, deflated, info.CRC


def _cut(batches: Iterator[pd.DataFrame], with_content: bool) -> Iterator[pd.DataFrame]:
    names = [f.name for f in _SLICE_SCHEMA.fields]
    for batch in batches:
        for path, landing, data in zip(batch["path"], batch["modification_time"], batch["content"], strict=True):
            archive, out = _open(data), []
            try:
                if archive is None:
                    raise zipfile.BadZipFile
                for member in _slices(bytes(data), archive, with_content):
                    out.append((path, landing, *member))
            except (zipfile.BadZipFile, ValueError, OSError, EOFError, RuntimeError, NotImplementedError, struct.error):
                out.append((path, landing, None, None, None, None, UNREADABLE, None, None))
            yield pd.DataFrame(out, columns=names)


def _unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [f.name for f in MEMBER_SCHEMA.fields]
    for batch in batches:
        out = []
        for row in batch.itertuples(index=False):
            member = (row.path, row.modification_time, row.member_index, row.member, row.size)
            if row.error is not None:
                out.append((row.path, row.modification_time, None, None, None, None, row.error))
                continue
            try:
                content = zlib.decompress(row.content, -zlib.MAX_WBITS) if row.deflated else bytes(row.content)
            except zlib.error:
                content = None
            if content is None or zlib.crc32(content) != row.checksum:
                out.append((row.path, row.modification_time, None, None, None, None, UNREADABLE))
            else:
                out.append((*member, content, None))
        yield pd.DataFrame(out, columns=names).astype({"member_index": "Int32", "size": "Int64"})


def archive_members(files: DataFrame, with_content: bool = True) -> DataFrame:
    """One row per member of every archive, plus an error row for an archive or member that can't be read.

    An archive is cut into its members as they are stored, which costs little
    more than reading it.  The members are then dealt out, and unpacked by as
    many tasks as there are, so a large archive isn't left to one of them.
    """
    slices = files.select("path", "modification_time", "content").mapInPandas(
        lambda batches: _cut(batches, with_content), _SLICE_SCHEMA)
    if not with_content:
        return slices.select(*[f.name for f in MEMBER_SCHEMA.fields])
    return slices.repartition("path", "member_index").mapInPandas(_unpack, MEMBER_SCHEMA)


def expand_archives(files: DataFrame, first_only: bool = False):
    """Archive members as separate documents, and the unreadable archives as rejects.

    With ``first_only``, for archives that should hold one member, every
    further member is reported too, as ``extra_member``.
    """
    from gridframe.sources.landed import Parsed

    members = archive_members(files)
    rows = members.filter(F.col("error").isNull())
    if first_only:
        rows = rows.filter(F.col("member_index") == 0)
    reason = F.col("error")
    if first_only:
        reason = F.coalesce(reason, F.when(F.col("member_index") > 0, F.lit("extra_member")))
    rejects = members.select("path", reason.alias("reason")).filter(F.col("reason").isNotNull())
    return Parsed(rows.drop("error"), rejects, members)
