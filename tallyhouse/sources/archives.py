"""Read ZIP archives into DataFrames. Members are extracted in memory, never to their paths."""

import functools
import re

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources import decoding
from tallyhouse.sources.folders import read_files

CHUNK_BYTES = 64 * 2**20


def as_uploads(files_df: DataFrame) -> DataFrame:
    """Project the output of ``read_files`` to archive_id, archive_name and content."""
    return files_df.select("file_id", "file_name", "content").toDF(
        "archive_id", "archive_name", "content"
    )


def unpack(
    archives_df: DataFrame, member_like: str = "%", chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Extract the file members whose path matches a case-insensitive SQL ``LIKE`` pattern.

    The archive's ``content`` is replaced by member_no, member, content, status, size_bytes,
    chunk_no, sha256 and reason; other columns pass through. A member larger than ``chunk_bytes``
    is split into rows numbered from 0, with the checksum on the last row only. An archive with any
    corruption, or with no files, yields one row with member_no 0 and status 'unreadable' or
    'empty', respectively.
    """
    wildcards = {"%": ".*", "_": "."}
    tokens = re.findall(r"(?s)\\.|.", member_like)
    pattern = "(?is)" + "".join(
        wildcards.get(token) or re.escape(token[-1]) for token in tokens
    )
    unzip = functools.partial(decoding.unzip, wanted=pattern, chunk_bytes=chunk_bytes)
    return decoding.expand_files(archives_df, unzip, decoding.MEMBER_FIELDS)


def zip_extract(
    spark: SparkSession, directory: str, member_like: str = "%"
) -> DataFrame:
    """Extract every archive under ``directory``; see :func:`unpack`."""
    return unpack(as_uploads(read_files(spark, directory, "zip")), member_like)
