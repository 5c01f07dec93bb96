"""Raw lines with defects, and the quality reports, against the single checks."""

from __future__ import annotations

import pytest

from strata.plans import jobs, queries
from strata.plans import model as M
from strata.sources.tables import Warehouse


def _warehouse(scratch, prefix):
    return Warehouse(root=scratch, prefix=prefix)


def test_each_line_is_loaded_or_quarantined_with_its_first_reason(spark, scratch):
    # Made-up lines: the first two are good, each other one breaks a rule.
    lines = [
        ("erp_cust_az12", 'NAS"1 ,1990-02-28,F'), ("erp_cust_az12", ",,"),
        ("erp_cust_az12", "A,1990-02-30,F"), ("erp_cust_az12", "A,1990-2-3,F"),
        ("erp_cust_az12", ""), ("erp_cust_az12", "A,1990-01-01,F,"),
        ("erp_cust_az12", "x" * 51 + ",1990-01-01,F"), ("erp_cust_az12", "x" * 51 + ",never,F"),
        ("crm_prd_info", "1,K,N,3000000000,R,2020-01-01,"), ("crm_prd_info", "1,K,N,+3,R,2020-01-01,"),
        ("crm_prd_info", "1,K,N,-3,R,2020-01-01,"), ("crm_prd_info", "1,K,N,-3,R,2020-01-01,"),
        ("somewhere", "a,b"),
    ]
    wh = _warehouse(scratch, "lines")
    rejected = jobs.load_bronze_lines(
        spark, wh, spark.createDataFrame(lines, "table_name string, line string"), jobs.Run(M.PINNED_AS_OF))
    reasons = ["type", "type", "field_count", "field_count", "length", "type", "type", "type"]
    wanted = [(t, r, line) for (t, line), r in zip(lines[2:10], reasons)] + [("somewhere", "table", "a,b")]
    assert sorted(map(tuple, rejected.collect())) == sorted(wanted)
    loaded = spark.table(wh.table("bronze", "erp_cust_az12"))
    assert sorted((r.cid or "", str(r.bdate), r.gen) for r in loaded.collect()) == [
        ("", "None", None), ('NAS"1 ', "1990-02-28", "F")]
    assert [r.prd_cost for r in spark.table(wh.table("bronze", "crm_prd_info")).collect()] == [-3, -3]
