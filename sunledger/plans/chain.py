"""Restartable end-to-end pipeline from landed archives to the top station per year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from sunledger.plans.exports import best_station_by_year, flatten_by_year
from sunledger.plans.ingest import ingest
from sunledger.plans.stages import run_stage
from sunledger.sources.keyed_text import read_keyed_text
from sunledger.sources.store import KeyedStore

STAGES = ("store", "flat", "winners")

_WINNERS_SCHEMA = "year int, station bigint, total double"


def run_winners_pipeline(
    landed: DataFrame, metadata_lines: DataFrame, folder: str
) -> DataFrame:
    """Run the ``store``, ``flat`` and ``winners`` stages under ``folder``; a restart skips completed stages.

    Returns, for each year, the number of exported lines and the best winter station with its total.
    """
    spark = landed.sparkSession
    store_path = run_stage(
        spark, folder, "store", lambda path: ingest(landed, KeyedStore(spark, path))
    )
    records = (
        KeyedStore(spark, store_path).records().select("station", "year", "content")
    )

    def write_winners(path: str) -> None:
        winners = best_station_by_year(records, metadata_lines, path).winners
        # The text output masks unpublished stations, so also write the ids and totals as Parquet.
        winners.select("year", "station", "total").write.parquet(
            f"{path}/_typed/winners"
        )

    flat_path = run_stage(
        spark, folder, "flat", lambda path: flatten_by_year(records, path)
    )
    winners_path = run_stage(spark, folder, "winners", write_winners)

    line_counts = (
        read_keyed_text(spark, flat_path)
        .groupBy("year")
        .agg(count("*").alias("n_lines"))
    )
    return line_counts.join(
        spark.read.schema(_WINNERS_SCHEMA).parquet(f"{winners_path}/_typed/winners"),
        "year",
        "left",
    )
