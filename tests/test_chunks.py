import pyarrow.parquet as pq

from sunledger.sources import chunks


def test_arrow_batch_size_is_bounded(spark, tmp_path):
    def check_batch_sizes(batches):
        for batch in batches:
            if batch.nbytes > 4 * 2**20:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield batch

    files_df = spark.range(200, numPartitions=1).selectExpr(
        "0 AS chunk",
        "string(id) AS unit",
        "id AS station",
        "2019 AS year",
        "binary(repeat('x', 100000)) AS content",
    )
    checked_df = files_df.mapInArrow(check_batch_sizes, files_df.schema)
    assert chunks.measure_written_sizes(checked_df, "parquet").count() == 200
    assert chunks.write_chunks(checked_df, str(tmp_path), "parquet") == 1
    assert pq.read_metadata(tmp_path / "chunk-0/records.parquet").num_rows == 200
