"""Keep warehouse tables current as extract files or raw lines arrive.

Each micro-batch is parsed once. Its good rows become a part of the bronze table that the batch
jobs read, cleaned ones a part of the silver table if asked for, and broken lines a part of the
stream's quarantine, with reason and text. A part is named after the stream and the batch. If a
job stops after writing but before its progress is saved, the batch comes again with the same
name: what is in the tables then stays, and what isn't is added, so nothing is lost or doubled.
"""

from __future__ import annotations

import hashlib
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from strata.functions.cleanse import OnError
from strata.plans import model as M
from strata.plans.silver import clean_table
from strata.sources.extracts import CORRUPT_RECORD, EXTRACT_OPTIONS, REJECT_REASON, parse_lines, reject_reason
from strata.sources.tables import Warehouse, create_layers, grow_by_parts, has_part, keep_part

#: Broken lines of streams, beside the quarantine of the batch loads.
STREAM_QUARANTINE = "stream_quarantine"
QUARANTINE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ("table_name", "reason", "record")])


def extract_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parsed rows of the extracts of table ``name`` that arrive in ``folder``, with their reason
    for rejection. Fields bind to the table's schema by position, as in the batch load."""
    schema = M.BRONZE_SCHEMAS[name]
    reader = spark.readStream.options(**EXTRACT_OPTIONS).option("columnNameOfCorruptRecord", CORRUPT_RECORD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    parsed = reader.schema(T.StructType([*schema, T.StructField(CORRUPT_RECORD, T.StringType())])).csv(folder)
    return parsed.withColumn(REJECT_REASON, reject_reason(parsed, schema, M.TEXT_WIDTH))


def line_stream(lines: DataFrame, name: str) -> DataFrame:
    """Parsed rows of a stream of raw lines (``table_name``, ``line``) for table ``name``."""
    return parse_lines(lines.filter(F.col("table_name") == name), M.BRONZE_SCHEMAS[name], M.TEXT_WIDTH)


def _load_batch(batch: DataFrame, part: str, wh: Warehouse, name: str, as_of: datetime | None, on_error: OnError) -> None:
    """Add one micro-batch to the tables that don't have it yet."""
    spark, schema = batch.sparkSession, M.BRONZE_SCHEMAS[name]
    tables = {layer: wh.table(layer, name) for layer in ("bronze", "silver")[:1 if as_of is None else 2]}
    quarantine = wh.table("meta", STREAM_QUARANTINE)
    part_of_table = f"{part}-{name}"
    if all(has_part(spark, t, part) for t in tables.values()) and has_part(spark, quarantine, part_of_table):
        return
    path = f"{wh.root}/streams/{name}/{part}-{uuid.uuid4().hex[:8]}"
    record = F.coalesce(F.col(CORRUPT_RECORD), F.to_json(F.struct(*schema.names)))
    good = F.col(REJECT_REASON).isNull()
    sides = batch.withColumn("record", F.when(~good, record)).withColumn(
        "side", F.when(good, "loaded").otherwise("rejected"))
    sides.drop(CORRUPT_RECORD).write.partitionBy("side").parquet(path)
    # The folder's schema is stated, as a side without rows has no files.
    whole = spark.read.schema(T.StructType([*schema, T.StructField(REJECT_REASON, T.StringType()),
                                            T.StructField("record", T.StringType()), T.StructField("side", T.StringType())])).parquet(path)
    if whole.filter("side = 'loaded'").isEmpty():
        spark.createDataFrame([], schema).write.parquet(f"{path}/side=loaded")
    rejected = whole.filter("side = 'rejected'").select(F.lit(name).alias("table_name"), F.col(REJECT_REASON).alias("reason"), "record")
    rejected.write.parquet(f"{path}-rejected")
    keep_part(spark, quarantine, QUARANTINE_SCHEMA, part_of_table, f"{path}-rejected")
    if as_of is not None:
        clean = clean_table(name, whole.filter("side = 'loaded'").select(*schema.names), as_of, on_error)
        clean.write.parquet(f"{path}-silver")
        keep_part(spark, tables["silver"], M.SILVER_SCHEMAS[name], part, f"{path}-silver")
    keep_part(spark, tables["bronze"], schema, part, f"{path}/side=loaded")


def start_ingest(
    spark: SparkSession,
    wh: Warehouse,
    name: str,
    parsed: DataFrame,
    checkpoint: str,
    as_of: datetime | None = None,
    on_error: OnError = "raise",
    available_now: bool = True,
) -> StreamingQuery:
    """Start loading a stream of parsed rows into the warehouse table ``name``.

    ``parsed`` comes from :func:`extract_stream` or :func:`line_stream`; progress is kept in
    ``checkpoint``. With ``as_of``, each batch is also cleaned into the silver table. That is for
    tables whose rows are cleaned one by one, such as sales. ``available_now=True`` loads what
    has arrived and stops (a scheduled job); ``False`` keeps watching, one batch a minute.
    """
    if as_of is not None and name in (M.CUSTOMERS, M.PRODUCTS):
        raise ValueError(f"{name} is cleaned over all its rows; load the silver table from bronze instead")
    create_layers(spark, wh, ("bronze", "silver", "meta"))
    schemas = {wh.table("bronze", name): M.BRONZE_SCHEMAS[name], wh.table("meta", STREAM_QUARANTINE): QUARANTINE_SCHEMA}
    if as_of is not None:
        schemas[wh.table("silver", name)] = M.SILVER_SCHEMAS[name]
    for table, schema in schemas.items():  # here, as batches run in a session of their own
        grow_by_parts(spark, table, schema, f"{wh.root}/streams/{table}")
    stream = hashlib.sha256(checkpoint.encode()).hexdigest()[:12]
    writer = parsed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, n: _load_batch(batch, f"{stream}-{n}", wh, name, as_of, on_error))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def ingest_available(spark: SparkSession, wh: Warehouse, name: str, parsed: DataFrame, checkpoint: str,
                     as_of: datetime | None = None, on_error: OnError = "raise") -> None:
    """Load everything that has arrived and isn't loaded yet, then return."""
    start_ingest(spark, wh, name, parsed, checkpoint, as_of, on_error).awaitTermination()
