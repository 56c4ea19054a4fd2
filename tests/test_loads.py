"""Load jobs: DuckDB statements, a brute-force replay of the cursor load, and reruns."""

import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from salesmart.plans import loading
from salesmart.sources import loads
from salesmart.sources.readers import read_sources, read_table
from salesmart.sources.schemas import ECOM_SALES
from tests.compare import assert_same_rows, data_dir

SQL_JOBS = [
    ("full_load", loading.full_load, loading.FULL_LOAD_SQL),
    ("load_report", loading.load_report, loading.LOAD_REPORT_SQL),
    ("stream_changed_months", loading.stream_changed_months, loading.STREAM_CHANGED_MONTHS_SQL),
    ("reconcile_row_counts", loading.reconcile_row_counts, loading.RECONCILE_ROW_COUNTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", SQL_JOBS, ids=[e[0] for e in SQL_JOBS])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_load_job_matches_sql(spark, name, job, sql, scale):
    folder = data_dir(scale)
    assert assert_same_rows(job(spark, folder), folder, sql) > 0


def test_full_load_rerun_is_identical(spark, sf0001, tmp_path):
    sources = read_sources(spark, sf0001)
    target = str(tmp_path / "raw")
    loads.full_load(spark, sources, target).collect()
    first = sorted(map(tuple, loads.read_raw(spark, target)["ecom_sales"].collect()))
    loads.full_load(spark, sources, target).collect()
    again = sorted(map(tuple, loads.read_raw(spark, target)["ecom_sales"].collect()))
    assert first == again


def _replay(snapshot: pd.DataFrame, delta: pd.DataFrame):
    """The cursor load, one run at a time, on plain pandas rows."""
    cols = loads.SALES_COLUMNS
    runs = [(0, datetime.date(2026, 6, 30), snapshot[cols])]
    for b, part in delta.groupby("batch_id"):
        runs.append((int(b), part["extracted_at"].min().date(), part[cols]))
    target: dict[int, tuple] = {}
    cursors = {}
    for run, day, rows in sorted(runs, key=lambda r: r[0]):
        dates = [r[2] for r in target.values() if r[2] is not None and r[2] <= day]
        cursor = max(dates) if dates else datetime.date(2018, 1, 1)
        cursors[run] = cursor
        for rec in rows.drop_duplicates().itertuples(index=False):
            rec = tuple(None if pd.isna(v) else v for v in rec)
            if rec[2] is not None and rec[2] >= cursor:
                target[rec[0]] = rec
    return target, cursors


def _pandas(spark, folder, name):
    df = read_table(spark, folder, name).toPandas()
    df["order_date"] = df["order_date"].map(lambda d: None if pd.isna(d) else d)
    return df


@pytest.mark.parametrize("scale", ["odd"])
def test_incremental_load_matches_replay(spark, scale):
    folder = data_dir(scale)
    target, cursors = _replay(_pandas(spark, folder, "ecom_sales"), _pandas(spark, folder, "ecom_sales_delta"))
    got = {r["row_id"]: tuple(r) for r in loading.incremental_load(spark, folder).collect()}
    assert set(got) == set(target)
    for k, row in target.items():
        assert tuple(None if v is None else v for v in got[k]) == row, k

    late = loading.late_rows_missed_by_cursor(spark, folder).collect()
    delta = _pandas(spark, folder, "ecom_sales_delta")
    want = set()
    for rec in delta[["batch_id", "row_id", "order_date"]].itertuples(index=False):
        if rec.order_date is None or rec.order_date < cursors[int(rec.batch_id)]:
            want.add((int(rec.batch_id), int(rec.row_id)))
    assert {(r["batch_id"], r["row_id"]) for r in late} == want
    assert all(r["cursor_date"] == cursors[r["batch_id"]] for r in late)


def test_rerunning_a_run_changes_nothing(spark, sf0001, tmp_path):
    snapshot = read_table(spark, sf0001, "ecom_sales")
    delta = read_table(spark, sf0001, "ecom_sales_delta")
    runs = loads.delta_runs(snapshot, delta, datetime.date(2026, 6, 30))[:3]
    store = loads.incremental_load(spark, runs, str(tmp_path / "t"))
    before = sorted(map(tuple, store.read().collect()))
    version = store.version()
    cursors = sorted(tuple(r) for r in loads.run_cursors(store).collect())
    assert [c[0] for c in cursors] == [0, 1, 2] and cursors[0][2] == datetime.date(2018, 1, 1)
    store = loads.incremental_load(spark, runs, str(tmp_path / "t"))
    assert store.version() == version
    assert sorted(map(tuple, store.read().collect())) == before


def test_an_upsert_reads_only_the_slices_of_its_keys(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(loads, "LINES_PER_SLICE", 400)
    lines = loads.sales_lines(spark, str(tmp_path / "raw"))
    lines.start(loads.stored_lines(read_table(spark, sf0001, "ecom_sales"), 0), "snapshot")
    assert len(lines.base.partitions()) >= 8
    some = lines.read().where("row_id in (5, 17, 399, 401)").select(loads.SALES_COLUMNS).collect()
    first = loads.stored_lines(spark.createDataFrame(some, ECOM_SALES), 1)
    old = lines.rows_of(first.select("row_id", "slice"))
    read = {file.split("/slice=")[1].split("/")[0] for file in old.inputFiles()}
    assert read == {"0", "1"} and sorted(row.row_id for row in old.collect()) == [5, 17, 399, 401]
    files = set(lines.read().inputFiles())
    changes = loads.upsert(lines, first.withColumn("quantity", F.lit(77)), "one")
    assert {row.before.quantity for row in changes.collect()} == {row.quantity for row in old.collect()}
    assert len(set(lines.read().inputFiles()) - files) == 1 and lines.read().where("quantity = 77").count() >= 4


def test_an_older_batch_that_arrives_late_changes_nothing(spark, sf0001, tmp_path):
    lines = loads.sales_lines(spark, str(tmp_path / "raw"))
    some = read_table(spark, sf0001, "ecom_sales").where("row_id <= 20")
    lines.start(loads.stored_lines(some, 5), "snapshot")
    late = some.withColumn("quantity", F.lit(99))
    assert loads.upsert(lines, loads.stored_lines(late, 4), "late").count() == 0
    assert loads.upsert(lines, loads.stored_lines(late, 6), "newer").count() == 20
    assert [row.quantity for row in lines.read().collect()] == [99] * 20
