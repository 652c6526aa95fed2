"""Station rankings in addition to the yearly top winter station."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, explode, expr, lit

from sunledger.functions.dates import season_name
from sunledger.functions.parsing import csv_field, parse_number
from sunledger.functions.values import is_positive
from sunledger.operators import lines
from sunledger.operators.feed import complete_days, latest_readings
from sunledger.operators.ordering import top_n_per_group, with_preceding_sums
from sunledger.operators.stations import (
    eligible_stations,
    in_states,
    keep_eligible,
    aggregate_eligible_files,
)
from sunledger.operators.totals import (
    ranking_order,
    enrich_winners,
    sum_readings,
    top_station_by_year,
)
from sunledger.schemas import field_index
from sunledger.workspace import checkpoint_to_shared_folder

RADIATION_FIELDS = tuple(
    field_index(name)
    for name in ("glo_mod", "dir_mod", "dif_mod", "meas_glo", "meas_dir", "meas_dif")
)


def leaderboard(totals: DataFrame) -> DataFrame:
    """Add each station's yearly ``rank`` and its ``previous_rank`` from the prior year. Ties share a rank."""
    # Checkpoint because the floating-point totals are a join key, and recomputing them could change the last bit.
    totals = checkpoint_to_shared_folder(totals)
    tie_counts = totals.groupBy("year", "total").agg(count("*").alias("n_tied"))
    ranks = with_preceding_sums(
        tie_counts, [desc("total")], ["year"], n_better=col("n_tied")
    )
    ranked = totals.join(
        ranks.selectExpr("year", "total", "n_better + 1 AS rank"), ["year", "total"]
    )
    previous_year_window = (
        Window.partitionBy("station")
        .orderBy(col("year").cast("bigint"))
        .rangeBetween(-1, -1)
    )
    previous_rank = F.max("rank").over(previous_year_window).alias("previous_rank")
    return ranked.select(
        "year", "station", "total", "n_readings", "rank", previous_rank
    )


def best_by_measure(
    files: DataFrame,
    stations: DataFrame,
    field_indices: Sequence[int] = RADIATION_FIELDS,
) -> DataFrame:
    """Return the top winter station per year and measure field, in a single pass over the files."""
    raw_fields = {f"field_{index}": csv_field("line", index) for index in field_indices}
    stack_args = ", ".join(f"{index}, field_{index}" for index in field_indices)

    def aggregate_totals(station_files: DataFrame) -> DataFrame:
        measures = (
            lines.filter_season(lines.parse_dates(lines.data_lines(station_files)))
            .withColumns(raw_fields)
            .selectExpr(
                "year",
                "station",
                f"stack({len(field_indices)}, {stack_args}) AS (field_index, text)",
            )
            .withColumn("value", parse_number("text"))
        )
        return sum_readings(
            lines.filter_positive(measures), "field_index", "year", "station"
        )

    totals = aggregate_eligible_files(
        files, eligible_stations(stations), aggregate_totals
    )
    winners = top_station_by_year(totals, "field_index")
    enriched = enrich_winners(winners, stations)
    return enriched.select(
        "field_index", "year", "station", "name", "total", "n_readings"
    )


def _top_two_stations(totals: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the top station, the runner-up and the station count ``n_stations`` for each group."""
    top_two = (
        top_n_per_group(totals, group_cols, ranking_order(), 2)
        .groupBy(*group_cols)
        .agg(
            expr("max(station) FILTER (WHERE rank = 1) AS station"),
            expr("max(total) FILTER (WHERE rank = 1) AS total"),
            expr("max(station) FILTER (WHERE rank = 2) AS runner_up"),
            expr("max(total) FILTER (WHERE rank = 2) AS runner_up_total"),
        )
    )
    # Count the total column instead of rows so both branches have the same input plan and share one scan.
    return top_two.join(
        totals.groupBy(*group_cols).agg(count("total").alias("n_stations")),
        list(group_cols),
    )


def best_by_state_season(files: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the top eligible station and the runner-up per state, year and season."""

    def aggregate_totals(station_files: DataFrame) -> DataFrame:
        readings = lines.extract_seasonal_readings(station_files, months=range(1, 13))
        return sum_readings(
            readings, "station", "year", season_name("obs_date").alias("season")
        )

    eligible = eligible_stations(stations).select("station", "state")
    totals = aggregate_eligible_files(files, eligible, aggregate_totals)
    return _top_two_stations(
        totals.join(eligible, "station"), ["state", "year", "season"]
    )


def winners_by_rule(
    files: DataFrame, stations: DataFrame, class_limits: Sequence[int] = (1, 2, 3)
) -> DataFrame:
    """Return the top winter station per year and class limit, with and without the contiguous-states filter."""
    totals = sum_readings(lines.extract_seasonal_readings(files), "year", "station")
    attributes = stations.select(
        "station", "classification", in_states().alias("contiguous")
    )
    candidates = (
        totals.join(attributes, "station")
        .withColumn("max_class", explode(lit(list(class_limits))))
        .withColumn("scope", expr("explode(array('contiguous', 'all'))"))
        .filter("classification <= max_class AND (contiguous OR scope = 'all')")
    )
    keys = ["max_class", "scope", "year"]
    return _top_two_stations(candidates, keys).selectExpr(
        *keys, "station", "total", "n_stations AS n_candidates"
    )


def best_winter_from_feed(feed: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each year's top winter station based on corrected readings, enriched with station metadata."""
    winter_readings = latest_readings(lines.filter_season(feed), "year", "glo_mod")
    readings = winter_readings.filter(is_positive("glo_mod")).withColumnRenamed(
        "glo_mod", "value"
    )
    totals = keep_eligible(
        sum_readings(readings, "year", "station"), eligible_stations(stations)
    )
    return enrich_winners(top_station_by_year(totals), stations)


def top_of_continuous_winters(
    feed: DataFrame, stations: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top stations per winter by mean complete-day total. December counts toward the next year."""
    daily_means = (
        complete_days(lines.filter_season(feed))
        .groupBy(
            expr("year(obs_date) + int(month(obs_date) = 12) AS winter"), "station"
        )
        .agg(count("*").alias("n_days"), avg("total").alias("mean_total"))
    )
    eligible = keep_eligible(daily_means, eligible_stations(stations))
    top_stations = top_n_per_group(
        eligible, ["winter"], [desc("mean_total"), "station"], top_n
    )
    return top_stations.select("winter", "rank", "station", "n_days", "mean_total")
