"""Load jobs: extracts to bronze, bronze to silver, silver to gold, and the audit trail.

Every table load is a full refresh through a new versioned folder (see
:mod:`strata.sources.tables`), so a failed load keeps the previous table and a rerun
after a stop gives the same result as one clean run. Each load appends one audit row
(status, rows written, whole seconds, error) before any failure is raised.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.cleanse import OnError
from strata.plans import model as M
from strata.plans.checks import ALL_CHECKS, STORED_CHECKS, TABLE_CHECKS, check_stored, count_found, row_rules
from strata.plans.silver import clean_table
from strata.plans.gold import Dimension
from strata.plans.keys import build_gold_with_stored_keys
from strata.plans.warehouse import Gold, Layer, build_gold
from strata.sources.extracts import CORRUPT_RECORD, REJECT_REASON, conform_schema, parse_lines, read_extract, reject_reason
from strata.sources.tables import (
    COMPRESSION,
    PART,
    Warehouse,
    point_table,
    append_rows,
    create_layers,
    full_refresh,
    has_part,
    keep_part,
    new_version,
    recreate_table,
    snapshot,
    table_location,
    write_counted,
    write_version,
)

META = "meta"
AUDIT_TABLE = "load_audit"
QUARANTINE_TABLE = "quarantine"

AUDIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows_written", T.LongType()),
    T.StructField("seconds", T.LongType()),
    T.StructField("error", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("finished_at", T.TimestampNTZType()),
])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("record", T.StringType()),
])

CHECKS_TABLE = "load_checks"
CHECKS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("violations", T.LongType()),
])

AUDIT_COLUMNS = ["layer", "table_name", "status", "rows_written", "seconds", "error"]


class LoadError(RuntimeError):
    """One or more table loads of a job failed; each failure is in the audit table."""


@dataclass
class Run:
    """One warehouse run: its id, its single as-of instant and its failures."""

    as_of: datetime
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    failures: list[str] = field(default_factory=list)


def _audit(spark: SparkSession, wh: Warehouse, run: Run, layer: str, table: str, status: str,
           rows: int, started: datetime, finished: datetime, error: str | None) -> None:
    seconds = max(0, int((finished - started).total_seconds()))
    append_rows(
        spark, f"{wh.root}/{META}/{AUDIT_TABLE}", wh.table(META, AUDIT_TABLE),
        [(run.run_id, layer, table, status, rows, seconds, error, started, finished)],
        AUDIT_SCHEMA,
    )


def _timed_load(spark: SparkSession, wh: Warehouse, run: Run, layer: str, table: str, load) -> int | None:
    """Run one table load, audit it, and remember a failure instead of hiding it."""
    started = datetime.now()
    try:
        rows = load()
    except Exception as exc:  # recorded in the audit table, raised by the job afterwards
        message = f"{type(exc).__name__}: {exc}"
        _audit(spark, wh, run, layer, table, "failed", 0, started, datetime.now(), message)
        run.failures.append(f"{layer}.{table}: {message}")
        return None
    _audit(spark, wh, run, layer, table, "succeeded", rows, started, datetime.now(), None)
    return rows


def _raise_failures(run: Run, what: str) -> None:
    if run.failures:
        raise LoadError(f"{what} failed for {len(run.failures)} table(s): " + "; ".join(run.failures))


# ---- setup --------------------------------------------------------------------------

def create_layer_tables(spark: SparkSession, wh: Warehouse,
                        source_schemas: Mapping[str, T.StructType] | None = None) -> DataFrame:
    """Create the six bronze and six silver tables empty, dropping same-named tables first.

    Bronze tables take the source schemas; silver tables add the cleansing changes.
    Returns one row per column: layer, table_name, position, column_name, data_type.
    """
    schemas = dict(source_schemas or M.BRONZE_SCHEMAS)
    create_layers(spark, wh, ("bronze", "silver", "gold", META))
    listing = []
    for layer in ("bronze", "silver"):
        for name in M.SOURCE_TABLES:
            schema = schemas[name] if layer == "bronze" else M.silver_schema(schemas[name], name)
            table = recreate_table(spark, wh, layer, name, schema)
            for pos, col in enumerate(spark.table(table).schema.fields, start=1):
                listing.append((layer, name, pos, col.name, col.dataType.simpleString()))
    return spark.createDataFrame(
        listing, "layer string, table_name string, position int, column_name string, data_type string"
    )


# ---- bronze -------------------------------------------------------------------------

def adopt_bronze(spark: SparkSession, wh: Warehouse, paths: Mapping[str, str],
                 schemas: Mapping[str, T.StructType] | None = None) -> None:
    """Register typed Parquet extracts, as they are, as the bronze tables (no copy)."""
    schemas = dict(schemas or M.BRONZE_SCHEMAS)
    create_layers(spark, wh, ("bronze", META))
    for name, path in paths.items():
        point_table(spark, wh.table("bronze", name), path, schemas[name])


def _quarantine(spark: SparkSession, wh: Warehouse, run: Run, rejected: DataFrame) -> None:
    path, table = f"{wh.root}/{META}/{QUARANTINE_TABLE}", wh.table(META, QUARANTINE_TABLE)
    rejected.select(F.lit(run.run_id).alias("run_id"), "*").write.mode("append").parquet(path)
    if spark.catalog.tableExists(table):
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=path, source="parquet", schema=QUARANTINE_SCHEMA)


def _load_extract(spark: SparkSession, wh: Warehouse, run: Run, name: str, path: str,
                  schema: T.StructType, counts: dict) -> int:
    parsed = read_extract(spark, path, schema)
    reason = reject_reason(parsed, schema, M.TEXT_WIDTH)
    return _load_parsed(spark, wh, run, name, parsed.withColumn(REJECT_REASON, reason), schema, counts)


def _load_parsed(spark: SparkSession, wh: Warehouse, run: Run, name: str, parsed: DataFrame,
                 schema: T.StructType, counts: dict) -> int:
    """Write loadable and rejected rows side by side in one pass, then switch the table over."""
    version = wh.new_version_path("bronze", name)
    tagged = parsed.withColumn(
        "load_status", F.when(F.col(REJECT_REASON).isNull(), F.lit("loaded")).otherwise(F.lit("rejected"))
    )
    seen = Observation(f"extract_{name}_{uuid.uuid4().hex[:8]}")
    (tagged.observe(seen, F.count(F.lit(1)).alias("read"), F.count(F.col(REJECT_REASON)).alias("rejected"))
     .write.partitionBy("load_status").mode("errorifexists").parquet(version, compression=COMPRESSION))
    read, rejected = int(seen.get["read"]), int(seen.get["rejected"])
    loaded_path = f"{version}/load_status=loaded"
    if read - rejected == 0:
        spark.createDataFrame([], schema).write.mode("errorifexists").parquet(loaded_path)
    if rejected:
        kept = spark.read.parquet(f"{version}/load_status=rejected")
        record = F.coalesce(F.col(CORRUPT_RECORD), F.to_json(F.struct(*[c.name for c in schema.fields])))
        _quarantine(spark, wh, run, kept.select(F.lit(name).alias("table_name"), F.col(REJECT_REASON).alias("reason"),
                                                record.alias("record")))
    point_table(spark, wh.table("bronze", name), loaded_path, schema)
    counts[name] = (read, read - rejected, rejected)
    return read - rejected


def load_bronze(spark: SparkSession, wh: Warehouse, sources: Mapping[str, str], run: Run,
                schemas: Mapping[str, T.StructType] | None = None) -> DataFrame:
    """Refresh the six bronze tables from their extracts (``{table: path}``).

    Rows with a text value over 50 characters, or malformed lines, are not loaded: they
    go to the quarantine table with the table name and the reason. Returns one row per
    table: table_name, rows_read, rows_loaded, rows_rejected.
    """
    schemas = dict(schemas or M.BRONZE_SCHEMAS)
    create_layers(spark, wh, ("bronze", META))
    counts: dict[str, tuple[int, int, int]] = {}
    for name in M.SOURCE_TABLES:
        if name not in sources:
            continue
        _timed_load(spark, wh, run, "bronze", name,
                    lambda n=name: _load_extract(spark, wh, run, n, sources[n], schemas[n], counts))
    _raise_failures(run, "bronze load")
    return spark.createDataFrame(
        [(n, *counts[n]) for n in M.SOURCE_TABLES if n in counts],
        "table_name string, rows_read bigint, rows_loaded bigint, rows_rejected bigint",
    )


def load_bronze_lines(spark: SparkSession, wh: Warehouse, lines: DataFrame, run: Run) -> DataFrame:
    """Refresh the six bronze tables from raw lines (``table_name``, ``line``), without headers.

    Every line is either loaded or quarantined. Returns the run's quarantine: table_name,
    reason (see :func:`strata.sources.extracts.parse_lines`; ``table`` if the line names none
    of the six) and line, its whole text.
    """
    create_layers(spark, wh, ("bronze", META))
    counts: dict[str, tuple[int, int, int]] = {}
    # Sorted by table in one pass, so that each load reads its own lines only.
    known = F.coalesce(F.col("table_name").isin(*M.SOURCE_TABLES), F.lit(False))
    sorted_path = f"{wh.root}/lines/{run.run_id}"
    lines.select("table_name", "line", F.when(known, F.col("table_name")).otherwise("other").alias("target")).write.partitionBy(
        "target").parquet(sorted_path)
    lines = spark.read.schema("table_name string, line string, target string").parquet(sorted_path)
    for name, schema in M.BRONZE_SCHEMAS.items():
        parsed = parse_lines(lines.filter(F.col("target") == name), schema, M.TEXT_WIDTH)
        _timed_load(spark, wh, run, "bronze", name,
                    lambda n=name, p=parsed, s=schema: _load_parsed(spark, wh, run, n, p, s, counts))
    other = lines.filter("target = 'other'")
    _quarantine(spark, wh, run, other.select("table_name", F.lit("table").alias("reason"), F.col("line").alias("record")))
    _raise_failures(run, "bronze load")
    return spark.table(wh.table(META, QUARANTINE_TABLE)).filter(F.col("run_id") == run.run_id).select(
        "table_name", "reason", F.col("record").alias("line"))


# ---- silver -------------------------------------------------------------------------

def load_silver(spark: SparkSession, wh: Warehouse, run: Run, on_error: OnError = "raise") -> DataFrame:
    """Refresh the six silver tables from the bronze ones, all with the run's as-of instant.

    The six loads are independent; each reads the bronze table's current version. A
    failed table keeps its previous contents, the others still load, and the job
    raises :class:`LoadError` once all are recorded. Returns table_name, rows_written.
    """
    create_layers(spark, wh, ("silver", META))
    written: dict[str, int] = {}
    for name in M.SOURCE_TABLES:
        def load(n=name):
            bronze = snapshot(spark, wh.table("bronze", n))
            rows = full_refresh(spark, wh, "silver", n, clean_table(n, bronze, run.as_of, on_error))
            written[n] = rows
            return rows
        _timed_load(spark, wh, run, "silver", name, load)
    _raise_failures(run, "silver load")
    return spark.createDataFrame([(n, written[n]) for n in M.SOURCE_TABLES],
                                 "table_name string, rows_written bigint")


def load_silver_gated(spark: SparkSession, wh: Warehouse, run: Run, on_error: OnError = "raise") -> DataFrame:
    """Refresh each silver table only if the quality checks find nothing in its new rows.

    All six are written first, beside the stored ones. Checks that judge rows alone are counted
    during that write; the others read only the columns they need. Then each table with no
    violation switches over, and the others keep their contents and are audited as failed.
    The counts of all checks go to the table ``load_checks``. Returns table_name, rows_checked,
    violations, loaded and rows_stored.
    """
    create_layers(spark, wh, ("silver", META))
    rules = {name: (table, broken) for name, (layer, table, broken) in row_rules().items()
             if layer == "silver" and name in STORED_CHECKS}
    started, paths, rows, found = {}, {}, {}, {}
    for name in M.SOURCE_TABLES:
        started[name], path = datetime.now(), wh.new_version_path("silver", name)
        new = clean_table(name, snapshot(spark, wh.table("bronze", name)), run.as_of, on_error)
        try:
            counts = write_counted(new, path, {check: broken for check, (table, broken) in rules.items() if table == name})
        except Exception as exc:  # recorded in the audit table, raised by the job afterwards
            message = f"{type(exc).__name__}: {exc}"
            _audit(spark, wh, run, "silver", name, "failed", 0, started[name], datetime.now(), message)
            run.failures.append(f"silver.{name}: {message}")
            continue
        paths[name], rows[name] = path, counts.pop("rows")
        found |= {(name, check): n for check, n in counts.items()}
    _raise_failures(run, "silver load")
    new = Layer(**{n: spark.read.schema(M.SILVER_SCHEMAS[n]).parquet(p) for n, p in paths.items()})
    others = [c for c in ALL_CHECKS if c.name in TABLE_CHECKS]
    for check, n in count_found(others, {}, lambda c: c.run(None, new, None, None)).select("check_name", "rows").collect():
        found[TABLE_CHECKS[check], check] = n
    append_rows(spark, f"{wh.root}/{META}/{CHECKS_TABLE}", wh.table(META, CHECKS_TABLE),
                [(run.run_id, table, check, n) for (table, check), n in found.items()], CHECKS_SCHEMA)
    out = []
    for name in M.SOURCE_TABLES:
        table, broken = wh.table("silver", name), {c: n for (t, c), n in found.items() if t == name and n}
        if broken:
            stored = spark.table(table).count() if spark.catalog.tableExists(table) else 0
            refused = "refused: " + ", ".join(f"{c} found {n}" for c, n in broken.items())
            _audit(spark, wh, run, "silver", name, "failed", 0, started[name], datetime.now(), refused)
        else:
            point_table(spark, table, paths[name], M.SILVER_SCHEMAS[name])
            stored = rows[name]
            _audit(spark, wh, run, "silver", name, "succeeded", stored, started[name], datetime.now(), None)
        out.append((name, rows[name], sum(broken.values()), not broken, stored))
    return spark.createDataFrame(out, "table_name string, rows_checked bigint, violations bigint, loaded boolean, "
                                      "rows_stored bigint")


# ---- gold ---------------------------------------------------------------------------

def read_silver_snapshot(spark: SparkSession, wh: Warehouse) -> Layer:
    """The six silver tables as of now, pinned to their current versions."""
    return Layer(**{n: snapshot(spark, wh.table("silver", n)) for n in M.SOURCE_TABLES})


def publish_gold(spark: SparkSession, wh: Warehouse, run: Run, delivery: str | None = None) -> DataFrame:
    """Publish dim_customers, dim_products and fact_sales from one silver snapshot.

    Keys are numbered 1 to N anew, or, if ``delivery`` names the data's delivery, are the stored
    ones that every customer and product keeps (see :mod:`strata.plans.keys`).

    All three are written as one version first, and only then do the tables switch to it: a
    failed write leaves the whole earlier star schema in place, so no fact ever meets
    dimensions with other keys. Returns object_name and the rows a reader of each
    published table sees.
    """
    create_layers(spark, wh, ("gold", META))
    silver = read_silver_snapshot(spark, wh)
    model = build_gold(silver) if delivery is None else build_gold_with_stored_keys(spark, wh, silver, delivery)
    objects = {
        M.DIM_CUSTOMERS: model.dim_customers.rows,
        M.DIM_PRODUCTS: model.dim_products.rows,
        M.FACT_SALES: model.fact_sales,
    }
    version = new_version()
    for name, df in objects.items():
        path = wh.new_version_path("gold", name, version)
        _timed_load(spark, wh, run, "gold", name, lambda d=df, p=path: write_version(d, p))
        _raise_failures(run, "gold publish")
    for name, df in objects.items():
        point_table(spark, wh.table("gold", name), wh.new_version_path("gold", name, version), df.schema)
    return layer_counts(spark, wh, {"gold": M.GOLD_OBJECTS}).select(
        F.col("table_name").alias("object_name"), "rows")


def read_gold(spark: SparkSession, wh: Warehouse) -> Gold:
    """The published star schema, pinned to its current versions, for reports.

    Dimension sizes are read from the tables (Parquet footers), so reports can size
    their lookups without scanning the rows. Raises :class:`LoadError` if the tables are
    of different versions, as when a publish was stopped while switching them over.
    """
    versions = {table_location(spark, wh.table("gold", n)).rstrip("/").rpartition("/")[2] for n in M.GOLD_OBJECTS}
    if len(versions) > 1:
        raise LoadError("the gold tables are of different versions; publish them again")
    customers = snapshot(spark, wh.table("gold", M.DIM_CUSTOMERS))
    products = snapshot(spark, wh.table("gold", M.DIM_PRODUCTS))
    return Gold(
        Dimension(customers, customers.count()),
        Dimension(products, products.count()),
        snapshot(spark, wh.table("gold", M.FACT_SALES)),
    )


def check_warehouse(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Violations per quality check of the stored silver and gold tables."""
    return check_stored(read_silver_snapshot(spark, wh), read_gold(spark, wh))


def layer_counts(spark: SparkSession, wh: Warehouse, tables: Mapping[str, tuple[str, ...]]) -> DataFrame:
    """Rows each stored table holds, read from the tables themselves."""
    parts = [
        spark.table(wh.table(layer, name)).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), F.col("rows").cast("long"))
        for layer, names in tables.items() for name in names
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# ---- later deliveries ---------------------------------------------------------------

def _add_part(spark: SparkSession, wh: Warehouse, layer: str, name: str, rows: DataFrame, delivery: str) -> int:
    """Write ``rows`` as the part ``delivery`` of a table, unless it has that part; returns rows added."""
    table = wh.table(layer, name)
    if has_part(spark, table, delivery):
        return 0
    path = wh.new_version_path(layer, name)
    added = write_version(rows, path)
    keep_part(spark, table, rows.schema, delivery, path)
    return added


def add_delivery(spark: SparkSession, wh: Warehouse, rows: Mapping[str, DataFrame], delivery: str, run: Run,
                 on_error: OnError = "raise") -> None:
    """Bring a loaded warehouse up to date with new and changed records, as a full refresh would.

    ``rows`` has the delivery's records by table, with columns in the bronze tables' order. They
    become parts of the bronze tables, named ``delivery``. Sales and ERP records are cleaned
    one by one, so only the new ones are, as parts of the silver tables. New customers and products may
    supersede stored ones; those two tables are cleaned again from all of bronze. Gold is then
    published. Running a delivery again after a stop adds only what is still missing.
    """
    create_layers(spark, wh, ("bronze", "silver", META))
    for name, new in rows.items():
        typed = conform_schema(new, M.BRONZE_SCHEMAS[name])
        _timed_load(spark, wh, run, "bronze", name, lambda n=name, df=typed: _add_part(spark, wh, "bronze", n, df, delivery))
    _raise_failures(run, "bronze load")
    for name in rows:
        bronze = wh.table("bronze", name)

        def load(n=name, bronze=bronze):
            if n in (M.CUSTOMERS, M.PRODUCTS):
                return full_refresh(spark, wh, "silver", n, clean_table(n, snapshot(spark, bronze), run.as_of, on_error))
            added = spark.table(bronze).filter(F.col(PART) == delivery).drop(PART)
            return _add_part(spark, wh, "silver", n, clean_table(n, added, run.as_of, on_error), delivery)
        _timed_load(spark, wh, run, "silver", name, load)
    _raise_failures(run, "silver load")
    publish_gold(spark, wh, run)


# ---- whole run ----------------------------------------------------------------------

def refresh_warehouse(spark: SparkSession, wh: Warehouse, sources: Mapping[str, str],
                      as_of: datetime | None = None, on_error: OnError = "raise") -> DataFrame:
    """Extracts to gold in order: bronze load, silver cleansing, gold publishing, audit.

    Returns layer, table_name and the rows each table holds after the run. Rerunning
    (also after a stop part way) rebuilds every table from the extracts.
    """
    run = Run(as_of or datetime.now().replace(microsecond=0))
    load_bronze(spark, wh, sources, run)
    load_silver(spark, wh, run, on_error)
    publish_gold(spark, wh, run)
    return layer_counts(spark, wh, {"bronze": M.SOURCE_TABLES, "silver": M.SOURCE_TABLES,
                                    "gold": M.GOLD_OBJECTS})


def audit_rows(spark: SparkSession, wh: Warehouse, run: Run) -> DataFrame:
    """The audit rows one run appended."""
    return spark.table(wh.table(META, AUDIT_TABLE)).filter(F.col("run_id") == run.run_id) \
        .select(*AUDIT_COLUMNS)
