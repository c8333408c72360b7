"""Structured Streaming versions of the cleaning and counting steps.

Each job reads a raw table as a file stream, applies the same DataFrame steps as the batch
job, and writes to a sink whose progress is committed in a checkpoint folder on shared
storage.  Running a job again with the same folders resumes from the last committed
micro-batch, so a stop neither loses nor repeats a row.

* Stateless cleaning goes to the file sink, which records committed files in its own log;
  reading the sink folder back sees exactly the committed output.
* Per-key aggregates (per-stay vital statistics, flows per class) keep their state in the
  state store and emit the keys each micro-batch changed (update mode).  The
  :class:`KeyedUpdates` sink stores each micro-batch once, and the current value of a key
  is its row from the latest micro-batch.  No watermark is set: every late row still
  counts, and the state holds one row per key (stays, classes).
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitwright.operators.prepare import coerce_numeric, drop_missing, entity_stats, label_last
from splitwright.plans.datasets import VITAL_STAT_COLUMNS, VITAL_STATS
from splitwright.sources.storage import filesystem, list_files, new_run_id, path_exists, read_text_file, run_dir
from splitwright.sources.storage import write_text_file
from splitwright.sources.tables import POWER_MEASURES, RAW_SCHEMAS, VITAL_MEASURES, table_path


def read_table_stream(spark: SparkSession, tables: str, name: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """A raw table as a file stream with its declared schema.

    A table stored as a folder streams every file in it; a single file is matched by an
    exact glob, since a stream source takes a folder or a pattern.
    """
    path = table_path(tables, name)
    p, fs = filesystem(spark, path)
    source = path if fs.exists(p) and fs.getFileStatus(p).isDirectory() else path[:-1] + "[" + path[-1] + "]"
    return (spark.readStream.schema(RAW_SCHEMAS[name]).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(source))


class KeyedUpdates:
    """A ``foreachBatch`` sink for update-mode aggregates, safe to replay.

    Micro-batch ``b`` is written to ``<root>/batch=<b>/attempt=<id>`` and then recorded in
    ``<root>/_batches/<b>.json``.  A replayed micro-batch that is already recorded is
    skipped; an attempt that stopped before its record is ignored by readers.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def _record(self, batch_id: int) -> str:
        return f"{self.root}/_batches/{batch_id:020d}.json"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        record = self._record(batch_id)
        if path_exists(spark, record):
            return
        target = f"{self.root}/batch={batch_id}/attempt={new_run_id()}"
        batch.write.mode("errorifexists").parquet(target)
        write_text_file(spark, record, json.dumps({"batch": batch_id, "path": target}))

    def latest(self, spark: SparkSession, key: list[str], schema: str) -> DataFrame:
        """The current row of every key: its row from the latest recorded micro-batch."""
        records = sorted(p for p, _ in list_files(spark, f"{self.root}/_batches", ".json"))
        paths = [json.loads(read_text_file(spark, r))["path"] for r in records]
        if not paths:
            return spark.createDataFrame([], schema)
        rows = spark.read.schema(schema).parquet(*paths)
        batch = F.regexp_extract(F.col("_metadata.file_path"), r"/batch=([0-9]+)/", 1).cast("long")
        value_cols = [c for c in rows.columns if c not in key]
        latest = rows.select(*key, F.struct(*value_cols).alias("_v"), batch.alias("_b")).groupBy(*key).agg(
            F.max_by("_v", "_b").alias("_v"))
        return latest.select(*key, *[F.col("_v")[c].alias(c) for c in value_cols])


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def prepare_power_stream(stream: DataFrame) -> DataFrame:
    """The batch cleaning of meter readings, applied to a stream (stateless)."""
    parsed = drop_missing(coerce_numeric(stream, POWER_MEASURES), "global_active_power")
    return label_last(parsed, "global_active_power", key=("reading_id",))


def run_power_stream(spark: SparkSession, tables: str, sink: str, checkpoint: str) -> DataFrame:
    """Clean every reading that has arrived into a Parquet file sink; returns the sink's committed rows."""
    cleaned = prepare_power_stream(read_table_stream(spark, tables, "power_readings"))
    _run(cleaned.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)
    return spark.read.parquet(sink).select(*cleaned.columns)


def run_vitals_stream(spark: SparkSession, tables: str, sink: str, checkpoint: str) -> DataFrame:
    """Keep per-stay statistics of every vital row that has arrived; returns the current statistics."""
    vitals = coerce_numeric(read_table_stream(spark, tables, "ed_vitals").drop("rhythm"), VITAL_MEASURES)
    stats = entity_stats(vitals, "stay_id", VITAL_STATS).select("stay_id", *VITAL_STAT_COLUMNS)
    store = KeyedUpdates(sink)
    _run(stats.writeStream.outputMode("update").foreachBatch(store), checkpoint)
    schema = ", ".join(["stay_id bigint"] + [f"{c} {'bigint' if c.endswith('_count') else 'double'}"
                                             for c in VITAL_STAT_COLUMNS])
    return store.latest(spark, ["stay_id"], schema)


def run_flow_class_stream(spark: SparkSession, tables: str, sink: str, checkpoint: str) -> DataFrame:
    """Count flows per non-null attack type over every flow that has arrived."""
    flows = read_table_stream(spark, tables, "flow_records").where(F.col("attack_type").isNotNull())
    counts = flows.groupBy("attack_type").agg(F.count(F.lit(1)).alias("n"))
    store = KeyedUpdates(sink)
    _run(counts.writeStream.outputMode("update").foreachBatch(store), checkpoint)
    return store.latest(spark, ["attack_type"], "attack_type string, n bigint")


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    base = run_dir(spark, f"streams/{name}")
    return f"{base}/sink", f"{base}/checkpoint"


def power_readings_stream_prepared(spark: SparkSession, tables: str) -> DataFrame:
    """Stream-cleaned meter readings; the job is started twice on the same folders to resume without repeats."""
    sink, checkpoint = _folders(spark, "power_readings")
    run_power_stream(spark, tables, sink, checkpoint)
    return run_power_stream(spark, tables, sink, checkpoint)


def vitals_stream_stay_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per-stay vital statistics kept up to date by a stream; started twice to show a clean resume."""
    sink, checkpoint = _folders(spark, "vitals")
    run_vitals_stream(spark, tables, sink, checkpoint)
    return run_vitals_stream(spark, tables, sink, checkpoint)


def flow_stream_class_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Flows per attack type counted by a stream; started twice to show a clean resume."""
    sink, checkpoint = _folders(spark, "flow_classes")
    run_flow_class_stream(spark, tables, sink, checkpoint)
    return run_flow_class_stream(spark, tables, sink, checkpoint)
