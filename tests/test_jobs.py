"""Load jobs over small made-up extracts: quarantine, reruns, failures, audit."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from strata.plans import jobs
from strata.plans import model as M
from strata.sources.tables import Warehouse

AS_OF = dt.datetime(2026, 1, 1)


def _rows():
    """Made-up source rows: a few customers, products and sales with typical defects."""
    long_name = "Vandermeer-" + "x" * 45  # 56 characters: over the source width
    return {
        M.CUSTOMERS: [
            (1, "CM00000001", " Ann", "Lee", "s", "F", dt.date(2020, 1, 1)),
            (1, "CM00000001", "Ann", "Lee", "M", "F", dt.date(2021, 1, 1)),
            (2, "CM00000002", "Bo", long_name, "M", "", dt.date(2021, 1, 1)),
            (3, "CM00000003", "Cy", "Ng", "", "m", None),
        ],
        M.PRODUCTS: [
            (10, "AB-CD-P1", "Bike", 100, "m", dt.date(2020, 1, 1), None),
            (11, "AB-CD-P1", "Bike", None, "M", dt.date(2021, 1, 1), dt.date(2020, 1, 1)),
            (12, "EF-GH-P2", " Helmet", 20, "x", dt.date(2020, 6, 1), None),
        ],
        M.SALES: [
            ("SO1", "P1", 1, 20210105, 20210110, 20210115, 200, 2, 100),
            ("so2 ", "p2", 3, 20230231, 0, 20600101, None, 1, 20),
            ("SO3", "P9", 99, 20220101, 20220102, 20220103, 20, 0, 0),
        ],
        M.DEMOGRAPHICS: [("NASCM00000001", dt.date(1980, 1, 1), "Female"), ("CM00000003", None, None)],
        M.LOCATIONS: [("CM-00000001", "DE"), ("CM-00000002", " usa ")],
        M.CATEGORIES: [("AB_CD", "Bikes", "Road", "Yes"), ("EF_GH", "Gear", "Helmets", " n")],
    }


def _warehouse(scratch: str) -> Warehouse:
    return Warehouse(root=f"{scratch}/wh", prefix=f"t_{uuid.uuid4().hex[:8]}")


def test_resetting_layers_drops_tables_but_keeps_their_files(spark, scratch):
    from strata.sources.tables import create_layers, full_refresh, table_location

    wh = _warehouse(scratch)
    create_layers(spark, wh, ["bronze"])
    full_refresh(spark, wh, "bronze", "t", spark.range(5))
    location = table_location(spark, wh.table("bronze", "t"))
    create_layers(spark, wh, ["bronze"], reset=True)
    assert not spark.catalog.tableExists(wh.table("bronze", "t"))
    assert spark.read.parquet(location).count() == 5


def _gold_rows(spark, wh):
    return {n: sorted(map(str, spark.table(wh.table("gold", n)).collect())) for n in M.GOLD_OBJECTS}


def test_stored_tables_take_little_room(spark, scratch):
    from pathlib import Path

    from strata.sources.tables import write_version

    write_version(spark.range(10), f"{scratch}/rows")
    files = [f.name for f in Path(f"{scratch}/rows").glob("part-*")]
    assert files and all(name.endswith(".zstd.parquet") for name in files)
