"""Simulate an off-grid system (solar panel, battery and constant load) at each station."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import collect_list, expr, year

from sunledger.operators.feed import station_days


@dataclass(frozen=True)
class OffGridSystem:
    """A flat panel whose output in Wh equals the global radiation, a lossless battery and a constant hourly load."""

    capacity_wh: float = 5000.0
    load_wh: float = 100.0


def off_grid_reliability(
    feed: DataFrame, system: OffGridSystem = OffGridSystem()
) -> DataFrame:
    """Return the shortfall hours, unmet energy, spilled energy and final battery charge per station and year.

    The battery starts full, and hours without a usable value are skipped. A year's final charge is its initial
    charge plus the net surplus, clamped between the results of starting empty and starting full. Only these three
    values are carried between years, so a station's years can be simulated in parallel.
    """
    capacity = f"{system.capacity_wh}D"
    load = f"{system.load_wh}D"

    def clamp(charge: str, low: str = "0D", high: str = capacity) -> str:
        return f"least(greatest({charge}, {low}), {high})"

    def simulate_year(initial_charge: str) -> str:
        return f"aggregate(yields, {initial_charge}, (charge, gain) -> {clamp(f'charge + gain - {load}')})"

    days = station_days(feed).selectExpr(
        "station", "obs_date", "array_compact(hours) AS hours"
    )
    years = (
        days.groupBy("station", year("obs_date").alias("year"))
        .agg(
            expr(
                "flatten(sort_array(collect_list(struct(obs_date, hours))).hours) AS yields"
            )
        )
        .filter("size(yields) > 0")
    )
    year_transition = expr(
        f"""struct(aggregate(yields, 0D, (total, gain) -> total + gain - {load}) AS surplus,
                   {simulate_year("0D")} AS low, {simulate_year(capacity)} AS high)"""
    )
    preceding_window = (
        Window.partitionBy("station")
        .orderBy("year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_charge = clamp("charge + past.surplus", "past.low", "past.high")
    initial_charges = years.select(
        "station",
        "year",
        collect_list(year_transition).over(preceding_window).alias("effects"),
    ).selectExpr(
        "station",
        "year",
        f"aggregate(effects, {capacity}, (charge, past) -> {next_charge}) AS start",
    )
    balance = f"(run.end_charge + gain - {load})"
    metrics_sql = f"""aggregate(
        yields,
        struct(0L AS n_short, 0D AS unmet_wh, 0D AS spilled_wh, start AS end_charge),
        (run, gain) -> struct(run.n_short + int({balance} < 0) AS n_short,
                              run.unmet_wh + greatest(-{balance}, 0D) AS unmet_wh,
                              run.spilled_wh + greatest({balance} - {capacity}, 0D) AS spilled_wh,
                              {clamp(balance)} AS end_charge))"""
    return years.join(initial_charges, ["station", "year"]).selectExpr(
        "station",
        "year",
        "bigint(size(yields)) AS n_hours",
        f"inline(array({metrics_sql}))",
    )
