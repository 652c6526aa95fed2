"""The keyed store as block-compressed Hadoop SequenceFiles, with ``STATION_YEAR`` text keys and file bytes as values.

Spark only supports this format through RDDs, so this is the only place where rows leave the DataFrame API.
"""

import uuid
import zlib
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

_KEY_CLASS = "org.apache.hadoop.io.Text"
_VALUE_CLASS = "org.apache.hadoop.io.BytesWritable"
_CODEC_CLASS = "org.apache.hadoop.io.compress.DefaultCodec"

_BLOCK_COMPRESSION = {
    "mapreduce.output.fileoutputformat.compress": "true",
    "mapreduce.output.fileoutputformat.compress.type": "BLOCK",
    "mapreduce.output.fileoutputformat.compress.codec": _CODEC_CLASS,
}
_ONE_SPLIT_PER_FILE_IN_ORDER = {
    "mapreduce.input.fileinputformat.split.minsize": str(2**62),
    "mapreduce.input.fileinputformat.list-status.num-threads": "1",
}


def write_sequence_files(files_df: DataFrame, path: str) -> None:
    """Write one record per input file to a new folder. Null content is written as an empty byte array."""
    pairs_df = files_df.selectExpr(
        "concat(station, '_', year) AS key", "coalesce(content, X'') AS content"
    )
    pairs_df.rdd.map(tuple).saveAsNewAPIHadoopFile(
        path,
        "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat",
        keyClass=_KEY_CLASS,
        valueClass=_VALUE_CLASS,
        conf=_BLOCK_COMPRESSION,
    )


def _encode_vint(number: int) -> bytes:
    """Encode a non-negative integer in Hadoop's variable-length (VInt) format."""
    n_bytes = (number.bit_length() + 7) // 8
    return (
        bytes([number])
        if number < 128
        else bytes([144 - n_bytes]) + number.to_bytes(n_bytes)
    )


def _encode_length_prefixed(data: bytes) -> bytes:
    return _encode_vint(len(data)) + data


def write_sequence_blocks(blocks: Iterable[pa.Table], sink: pa.NativeFile) -> None:
    """Write one SequenceFile within a task, for callers that must control its name and know its size in advance."""
    sync_marker = uuid.uuid4().bytes
    key_class, value_class, codec = (
        _encode_length_prefixed(name.encode())
        for name in (_KEY_CLASS, _VALUE_CLASS, _CODEC_CLASS)
    )
    sink.write(
        b"SEQ\x06"
        + key_class
        + value_class
        + b"\x01\x01"
        + codec
        + bytes(4)
        + sync_marker
    )
    for block in blocks:
        records = block.select(["station", "year", "content"]).to_pylist()
        keys = [
            _encode_length_prefixed(f"{record['station']}_{record['year']}".encode())
            for record in records
        ]
        values = [
            len(content := record["content"] or b"").to_bytes(4) + content
            for record in records
        ]
        sink.write(b"\xff" * 4 + sync_marker + _encode_vint(len(records)))
        for items in (keys, values):
            for buffer in (
                b"".join(_encode_vint(len(item)) for item in items),
                b"".join(items),
            ):
                sink.write(_encode_length_prefixed(zlib.compress(buffer)))


def _to_station_files(spark: SparkSession, pair_rdd: RDD) -> DataFrame:
    return spark.createDataFrame(pair_rdd, "key string, content binary").selectExpr(
        "monotonically_increasing_id() AS file_id",
        "bigint(substring_index(key, '_', 1)) AS station",
        "int(substring_index(key, '_', -1)) AS year",
        "content",
    )


def read_sequence_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a SequenceFile or a folder of SequenceFiles. ``file_id`` increases monotonically in read order."""
    return _to_station_files(spark, spark.sparkContext.sequenceFile(path))


def read_numbered_sequence_files(
    spark: SparkSession, paths: Sequence[str]
) -> DataFrame:
    """Read SequenceFiles with one task per file, adding each file's index in ``paths`` as ``file_no``."""
    pair_rdd = spark.sparkContext.newAPIHadoopFile(
        ",".join(paths),
        "org.apache.hadoop.mapreduce.lib.input.SequenceFileInputFormat",
        _KEY_CLASS,
        _VALUE_CLASS,
        conf=_ONE_SPLIT_PER_FILE_IN_ORDER,
    )
    return _to_station_files(spark, pair_rdd).withColumn(
        "file_no", spark_partition_id()
    )
