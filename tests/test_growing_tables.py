"""Streams into the warehouse, gated loads and keys that last, over made-up rows."""

from __future__ import annotations

import datetime as dt
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from strata.plans import jobs
from strata.plans import model as M
from strata.sources import tables
from strata.streaming import file_ingest
from strata.streaming.file_ingest import STREAM_QUARANTINE, extract_stream, ingest_available

AS_OF = dt.datetime(2026, 1, 1)
GOOD = "SO{},P1,1,20210105,20210110,20210115,200,2,100"


@pytest.fixture()
def wh(scratch):
    return tables.Warehouse(root=f"{scratch}/wh", prefix=f"g_{uuid.uuid4().hex[:8]}")


def _orders(spark, table: str) -> list[str]:
    return sorted(r.sls_ord_num for r in spark.table(table).select("sls_ord_num").collect())


def _arrive(folder: Path, name: str, *lines: str) -> None:
    folder.mkdir(exist_ok=True)
    (folder / name).write_text("\n".join(["a,b,c,d,e,f,g,h,i", *lines]) + "\n")


def test_stream_feeds_the_tables_that_batch_jobs_read(spark, scratch, wh):
    incoming, checkpoint = Path(scratch) / "incoming", f"{scratch}/progress"
    load = lambda: ingest_available(spark, wh, M.SALES, extract_stream(spark, str(incoming), M.SALES), checkpoint, AS_OF, "null")
    _arrive(incoming, "1.csv", GOOD.format(1), GOOD.format(1), "SO2,P1,one,,,,,,")
    load()
    load()  # nothing new
    _arrive(incoming, "2.csv", "too,short")  # a file without a good line
    load()
    _arrive(incoming, "3.csv", GOOD.format(3))
    load()
    assert _orders(spark, wh.table("bronze", M.SALES)) == _orders(spark, wh.table("silver", M.SALES)) == ["SO1", "SO1", "SO3"]
    broken = spark.table(wh.table("meta", STREAM_QUARANTINE)).collect()
    assert sorted((r.table_name, r.reason, r.record) for r in broken) == [
        (M.SALES, "malformed line", "SO2,P1,one,,,,,,"), (M.SALES, "malformed line", "too,short")]
    streamed = sorted(map(str, spark.table(wh.table("silver", M.SALES)).drop(tables.PART).collect()))
    for name in M.SOURCE_TABLES:
        if name != M.SALES:
            tables.recreate_table(spark, wh, "bronze", name, M.BRONZE_SCHEMAS[name])
    jobs.load_silver(spark, wh, jobs.Run(AS_OF), "null")
    assert sorted(map(str, spark.table(wh.table("silver", M.SALES)).collect())) == streamed


@pytest.mark.parametrize("stop_at", [1, 2, 3])
def test_a_stop_between_writing_and_progress_neither_loses_nor_doubles(spark, scratch, wh, monkeypatch, stop_at):
    incoming, checkpoint = Path(scratch) / "incoming", f"{scratch}/progress"
    _arrive(incoming, "1.csv", GOOD.format(1), "broken")
    keep, calls = file_ingest.keep_part, []

    def stopping(*args):
        kept = keep(*args)
        calls.append(args)
        if len(calls) == stop_at:  # made-up stop, right after a table got its rows
            raise RuntimeError("stopped")
        return kept

    monkeypatch.setattr(file_ingest, "keep_part", stopping)
    load = lambda: ingest_available(spark, wh, M.SALES, extract_stream(spark, str(incoming), M.SALES), checkpoint, AS_OF, "null")
    with pytest.raises(Exception, match="stopped"):
        load()
    load()
    for layer in ("bronze", "silver"):
        assert _orders(spark, wh.table(layer, M.SALES)) == ["SO1"]
    assert spark.table(wh.table("meta", STREAM_QUARANTINE)).count() == 1


def test_a_stream_goes_on_where_a_batch_load_ended(spark, scratch, wh):
    tables.create_layers(spark, wh, ("bronze",))
    row = ("SO0", "P1", 1, 20210105, 20210110, 20210115, 200, 2, 100)
    tables.full_refresh(spark, wh, "bronze", M.SALES, spark.createDataFrame([row], M.BRONZE_SCHEMAS[M.SALES]))
    _arrive(Path(scratch) / "incoming", "1.csv", GOOD.format(1))
    ingest_available(spark, wh, M.SALES, extract_stream(spark, f"{scratch}/incoming", M.SALES), f"{scratch}/progress")
    assert _orders(spark, wh.table("bronze", M.SALES)) == ["SO0", "SO1"]
    tables.full_refresh(spark, wh, "bronze", M.SALES, spark.createDataFrame([row], M.BRONZE_SCHEMAS[M.SALES]))
    assert _orders(spark, wh.table("bronze", M.SALES)) == ["SO0"]


def test_tables_with_violations_keep_their_contents(spark, wh, tables_root):
    jobs.create_layer_tables(spark, wh)
    jobs.adopt_bronze(spark, wh, {n: str(tables_root / "odd" / f"{n}.parquet") for n in M.SOURCE_TABLES})
    run = jobs.Run(AS_OF)
    got = {r.table_name: r for r in jobs.load_silver_gated(spark, wh, run, "null").collect()}
    assert {r.loaded for r in got.values()} == {True, False}
    for name, r in got.items():
        assert r.loaded == (r.violations == 0)
        assert spark.table(wh.table("silver", name)).count() == r.rows_stored == (r.rows_checked if r.loaded else 0)
    audit = {r.table_name: r for r in jobs.audit_rows(spark, wh, run).filter("layer = 'silver'").collect()}
    assert all((r.status == "succeeded") == got[n].loaded and (r.error is None) == got[n].loaded for n, r in audit.items())
    counts = spark.table(wh.table("meta", jobs.CHECKS_TABLE)).groupBy("table_name").agg(F.sum("violations")).collect()
    assert dict(map(tuple, counts)) == {n: r.violations for n, r in got.items() if n != M.DEMOGRAPHICS}
