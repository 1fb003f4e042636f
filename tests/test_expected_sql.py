"""Each report that plain SQL can state equals its expected-result SQL run in DuckDB."""

import pytest

from stratoflow.plans import bookings, expected_sql, sensors, weather_history
from tests.helpers import duck, normalized

MODULES = [weather_history, sensors, bookings]
TABLES = ["weather_history", "sensor_lines", "booking_cells"]


def _query(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(expected_sql.ORACLE))
@pytest.mark.parametrize("folder", ["mid", "odd"])
def test_matches_expected_sql(spark, mid_dir, odd_dir, name, folder):
    data_dir = mid_dir if folder == "mid" else odd_dir
    got = normalized(_query(name)(spark, data_dir).collect())
    con = duck(data_dir, TABLES)
    want = normalized(con.execute(expected_sql.ORACLE[name]).fetchall())
    assert len(got) == len(want)
    assert got == want
