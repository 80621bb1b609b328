import datetime as dt

import duckdb
import pytest

from chairlift.operators import running_audit
from chairlift.plans import incremental
from chairlift.session import new_work_dir
from chairlift.sources import raw as raw_src


def values_until(raw_dir: str, table: str, column: str, month: dt.date) -> list:
    """(value, days from it to its landing if it is a time) of all rows landed up to the end of a month."""
    days = f"epoch(loaded_at - {column}) / 86400" if column.endswith(("_date", "_at")) else "NULL"
    return duckdb.sql(f"SELECT {column}, {days} FROM read_parquet('{raw_dir}/{table}.parquet') "
                      f"WHERE date_trunc('month', loaded_at) <= DATE '{month}'").fetchall()


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_agrees_with_all_rows_landed_so_far(spark, request, folder):
    raw_dir = request.getfixturevalue(folder)
    found = incremental.delivery_audit(spark, raw_dir).collect()
    keys = {(r.table_name, r.column_name, r.month) for r in found}
    assert len(keys) == len(found) > 0
    for r in sorted(found)[::7]:
        rows = values_until(raw_dir, r.table_name, r.column_name, r.month)
        known = [v for v in rows if v[0] is not None]
        assert (r.rows, r.nulls) == (len(rows), len(rows) - len(known))
        assert r.status == ("High" if r.nulls / r.rows > 0.05 else "OK")
        distinct = len({v[0] for v in known})
        assert abs(r.distinct_values - distinct) <= 0.05 * distinct
        numbers = [v[0] if r.column_name in running_audit.MEASURED else v[1] for v in known]
        if not numbers or numbers[0] is None:
            assert r.q1 is None and r.q3 is None
            continue
        for q, share in ((r.q1, 0.25), (r.q3, 0.75)):
            near = 1e-6
            assert sum(n < q - near for n in numbers) <= (share + 0.01) * len(numbers)
            assert sum(n <= q + near for n in numbers) >= (share - 0.01) * len(numbers)


def test_deliveries_add_up_in_any_order_and_count_once(spark, small_dir):
    raw = {t: raw_src.read_raw_dir(spark, small_dir, t) for t in (raw_src.GUEST_DEMOGRAPHICS, raw_src.SEASON_RENEWALS)}
    periods = incremental.landing_periods(*raw.values())
    counts = ("table_name", "column_name", "month", "rows", "nulls", "distinct_values")

    def audited(order: list[str]) -> list:
        table = running_audit.summary_table(spark, new_work_dir(spark, "t-audit"))
        for p in order:
            landed = {t: incremental.in_period(rows, p) for t, rows in raw.items()}
            assert running_audit.audit_delivery(table, landed, p)
            assert not running_audit.audit_delivery(table, landed, p)
        return sorted(running_audit.running_audit(table.read()).select(*counts).collect())

    assert audited(periods) == audited(periods[::-1])
