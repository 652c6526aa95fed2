import numpy as np
import pytest

from sunledger.queries.climate import off_grid_reliability
from sunledger.queries.sql_views import LATEST_READINGS_CTE
from tests.compare import rows, run_sql


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_parallel_yearly_simulation_matches_sequential_hourly_simulation(
    spark, request, tables
):
    input_dir = request.getfixturevalue(tables)
    charge_by_station = {}
    yearly_metrics = {}
    readings = run_sql(
        input_dir,
        f"WITH {LATEST_READINGS_CTE} SELECT station, year(obs_date), glo_mod FROM present ORDER BY hour_start",
    )
    for station_id, year, energy_in in zip(*readings.to_pydict().values()):
        balance = charge_by_station.get(station_id, 5000) + energy_in - 100
        charge_by_station[station_id] = min(max(balance, 0), 5000)
        totals = yearly_metrics.get((station_id, year), np.zeros(5))[:4] + (
            1,
            balance < 0,
            max(-balance, 0),
            max(balance - 5000, 0),
        )
        yearly_metrics[station_id, year] = np.append(
            totals, charge_by_station[station_id]
        )
    expected = sorted((*key, *metrics) for key, metrics in yearly_metrics.items())
    np.testing.assert_allclose(
        rows(off_grid_reliability(spark, input_dir)), expected, rtol=1e-9
    )
