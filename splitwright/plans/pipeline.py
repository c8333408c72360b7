"""Whole jobs: prepare, split, fold and export every dataset, then read the export back.

The export root defaults to a folder under the session's shared checkpoint folder that is
named after the input folder, so every job over the same tables sees the same export.
An export is reused only while the input files (names, sizes, modification times) and
the split settings are unchanged; otherwise it is written again as a new version.
"""

from __future__ import annotations

import hashlib
from datetime import datetime, timedelta
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from splitwright.functions.parsing import is_decimal_text
from splitwright.functions.percent import percent
from splitwright.operators.audit import audit_export
from splitwright.operators.clients import DEFAULT_CLIENT_COUNTS, client_sweep, cv_all_iterations, cv_iteration, union_folds
from splitwright.operators.dealing import deal_groups
from splitwright.plans.jobs import dataset_info as jobs_dataset_info
from splitwright.operators.splits import stratified_kfold, stratified_split
from splitwright.plans import datasets as ds
from splitwright.plans.specs import DATASETS, ED_VISITS, NET_FLOWS, DatasetSpec, assigned
from splitwright.sources import export as X
from splitwright.sources.file_tree import fold_file_listing, fold_files, read_fold_files, write_shared_fold_files
from splitwright.sources.storage import ensure_checkpoint_dir, fingerprint, list_dirs, path_exists, remove_dir, run_dir, shared_dir
from splitwright.sources.tables import read_table, table_path

K = 10
SEED = 42
HISTOGRAM_LIMIT = 50
#: Size of the bitmaps that Spark's ``bitmap_construct_agg`` makes.
BITMAP_BITS = 32_768

SUMMARY_SCHEMA = (
    "dataset string, task_type string, total_rows bigint, train_rows bigint, val_rows bigint, test_rows bigint, "
    "train_percent double, val_percent double, test_percent double, features int, num_folds int, "
    "status string, error string"
)


def export_root(spark: SparkSession, tables: str) -> str:
    """The default export folder for a table folder, under the shared checkpoint folder."""
    tag = hashlib.sha256(tables.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{shared_dir(spark)}/splitwright/exports/{tag}"


def input_fingerprint(spark: SparkSession, tables: str, spec: DatasetSpec, seed: int = SEED) -> str:
    files = fingerprint(spark, [table_path(tables, t) for t in spec.tables])
    return f"{files}-seed{seed}"


def export_dataset(spark: SparkSession, tables: str, spec: DatasetSpec, root: str, seed: int = SEED, k: int = K,
                   client_counts: Sequence[int] = DEFAULT_CLIENT_COUNTS, commit: bool = True, written_at: datetime | None = None) -> X.ExportInfo:
    """Prepare, split and fold one dataset and write it as a new committed export version."""
    prepared = spec.prepare(X.with_open_files(spark, k + 2), tables)  # its rows are written by split and fold
    rows = spec.assign(prepared, seed=seed, k=k)
    return X.write_export(
        rows, root, spec.name, spec.task_type, spec.label, spec.key, spec.features(prepared.columns),
        fingerprint=input_fingerprint(spark, tables, spec, seed), client_counts=client_counts, k=k, commit=commit, written_at=written_at,
    )


def _summary_row(spec: DatasetSpec, info: X.ExportInfo | None, error: str | None) -> tuple:
    if info is None:
        return (spec.name, spec.task_type, None, None, None, None, None, None, None, None, None, "failed", error)
    t = info.total_rows

    def pct(n: int) -> float:
        return 0.0 if t == 0 else ((20000 * n + t) // (2 * t)) / 100

    return (spec.name, spec.task_type, t, info.train_rows, info.val_rows, info.test_rows,
            pct(info.train_rows), pct(info.val_rows), pct(info.test_rows), len(info.features), info.k, "ok", None)


def run_datasets(spark: SparkSession, tables: str, root: str | None = None,
                 specs: Iterable[DatasetSpec] = tuple(DATASETS.values()), resume: bool = False,
                 seed: int = SEED, k: int = K, client_counts: Sequence[int] = DEFAULT_CLIENT_COUNTS,
                 check_files: bool = True, together: int = 4) -> DataFrame:
    """Export every dataset and return one summary row per dataset.

    ``together`` datasets run side by side, each in a scheduler pool of its own name, so that small
    jobs fill the tasks that a large one leaves free.  With ``spark.scheduler.mode`` FAIR they
    share the cluster evenly.

    A failing dataset is reported with status 'failed' and its error; the others go on.
    With ``resume``, a dataset whose committed export matches the current input and
    settings is kept, and every other dataset (missing, partly written, damaged or stale) is
    written again as a whole.  ``check_files`` counts the rows of every folder for that.
    """
    root = root or export_root(spark, tables)

    def export(spec: DatasetSpec) -> tuple:
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", spec.name)
        try:
            info = X.committed(spark, root, spec.name) if resume else None
            if not (resume and X.version_complete(spark, root, info, input_fingerprint(spark, tables, spec, seed),
                                                  client_counts, k)
                    and (not check_files or X.files_complete(spark, root, info))):
                info = export_dataset(spark, tables, spec, root, seed, k, client_counts)
            return _summary_row(spec, info, None)
        except Exception as e:  # one dataset's failure must not stop the others
            return _summary_row(spec, None, f"{type(e).__name__}: {e}")
        finally:
            spark.sparkContext.setLocalProperty("spark.scheduler.pool", None)

    with ThreadPoolExecutor(together) as pool:
        jobs = [pool.submit(inheritable_thread_target(spark)(export), spec) for spec in specs]
        return spark.createDataFrame([j.result() for j in jobs], SUMMARY_SCHEMA)


def ensure_exports(spark: SparkSession, tables: str, root: str | None = None) -> str:
    """Make sure every dataset has a current export under ``root``; returns the root.

    Files that went missing since are not replaced: reports show what is there.
    """
    root = root or export_root(spark, tables)
    failed = run_datasets(spark, tables, root, resume=True, check_files=False).where(F.col("status") != "ok").collect()
    if failed:
        raise RuntimeError(f"export failed for {[r['dataset'] for r in failed]}: {failed[0]['error']}")
    return root


# ---------------------------------------------------------------------------------------
# Per-dataset export jobs
# ---------------------------------------------------------------------------------------

def client_export(spark: SparkSession, tables: str, spec: DatasetSpec, root: str | None = None) -> DataFrame:
    """Write one dataset's client export as a new version and return its rows as read back."""
    root = root or export_root(spark, tables)
    info = export_dataset(spark, tables, spec, root)
    return X.read_export(spark, root, info)


def flow_records_client_export(spark: SparkSession, tables: str) -> DataFrame:
    return client_export(spark, tables, DATASETS["net_flows"])


def glyph_samples_client_export(spark: SparkSession, tables: str) -> DataFrame:
    return client_export(spark, tables, DATASETS["glyphs"])


def power_readings_client_export(spark: SparkSession, tables: str) -> DataFrame:
    return client_export(spark, tables, DATASETS["household_power"])


def ed_stays_client_export(spark: SparkSession, tables: str) -> DataFrame:
    return client_export(spark, tables, DATASETS["ed_visits"])


def ed_patient_client_export(spark: SparkSession, tables: str, root: str | None = None, seed: int = SEED, k: int = K) -> DataFrame:
    """The client export of the emergency visits split by patient: no patient's visits are spread over parts.

    Patients, not visits, share the quotas, stratified by whether any of their visits ended in
    admission.  The export lies in a folder of its own, so that of the visits stays as it is.
    """
    root = root or f"{export_root(spark, tables)}/by_patient"
    visits = ds.filled_stays(ds.stay_features_unfilled(spark, tables, keep=("subject_id",)))
    patients = visits.groupBy("subject_id").agg(F.max(ED_VISITS.label).alias("_admitted"))
    parts = stratified_split(patients, "_admitted", ["subject_id"], seed=seed, min_count=0, k=k).drop("_admitted")
    key = ("subject_id", *ED_VISITS.key)
    info = X.write_export(
        visits.join(parts, "subject_id"), root, ED_VISITS.name, ED_VISITS.task_type, ED_VISITS.label, key,
        [c for c in visits.columns if c not in (*key, ED_VISITS.label)], fingerprint=input_fingerprint(spark, tables, ED_VISITS, seed), k=k)
    return X.read_export(spark, root, info)


def flow_device_client_export(spark: SparkSession, tables: str, root: str | None = None, seed: int = SEED, k: int = K) -> DataFrame:
    """The client export of the flows for clients with data of their own: each device's training flows go to one client.

    The split is that of the flows, and every client gets all validation and test flows.  Each client's own
    training flows are cut into folds by attack type.  The export lies in a folder of its own.
    """
    root = root or f"{export_root(spark, tables)}/by_device"
    split = assigned(X.with_open_files(spark, 2 * sum(DEFAULT_CLIENT_COUNTS)), tables, NET_FLOWS, seed, k)
    stored = run_dir(spark, "assigned")
    split.write.options(**X.FILES).parquet(stored)
    flows = split.sparkSession.read.schema(split.schema).parquet(stored)
    columns = [c for c in flows.columns if c not in ("split", "fold")]
    own = deal_groups(flows.where("split = 'train'"), "orig_host", seed=seed)
    # Clients come first in the order of classes, so a client's flows are one run over the folds.
    own = own.withColumn("_class", F.struct("num_clients", "client_id", NET_FLOWS.label))
    train = stratified_kfold(own, "_class", NET_FLOWS.key, k, seed).withColumn("local_fold", F.col("fold"))
    shared = client_sweep(flows.where("split <> 'train'"), k=k)
    info = X.ExportInfo(NET_FLOWS.name, "", NET_FLOWS.task_type, NET_FLOWS.label, NET_FLOWS.key, tuple(NET_FLOWS.features(columns)), k,
                        DEFAULT_CLIENT_COUNTS, input_fingerprint(spark, tables, NET_FLOWS, seed), 0, 0, 0)
    info = X.write_client_rows(train.select(*X.PARTITIONS, *columns), root, info, own_train=True, shared=shared)
    remove_dir(spark, stored)
    return X.read_export(spark, root, info)


def erase_patients(spark: SparkSession, tables: str, patients: DataFrame, root: str | None = None, patient_root: str | None = None) -> list[str]:
    """Erase patients (``subject_id``) from the stored exports of the emergency visits, by visit and by patient.

    Nobody else's rows change: they keep their part, fold and filled values.  The export by visit names no
    patients, so the table of stays tells whose a visit is.  Returns the folders that still hold rows of theirs
    because another process wrote them (see :func:`.export.erase_rows`).
    """
    root = root or export_root(spark, tables)
    patients = patients.select("subject_id").distinct()
    visits = read_table(spark, tables, "ed_stays").join(patients, "subject_id", "left_semi")
    return [*X.erase_rows(spark, root, ED_VISITS.name, visits, "stay_id"),
            *X.erase_rows(spark, patient_root or f"{root}/by_patient", ED_VISITS.name, patients, "subject_id")]


def datasets_run_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Export every dataset afresh and report its sizes and status."""
    return run_datasets(spark, tables, resume=False)


def export_dataset_refresh(spark: SparkSession, tables: str, dataset: str = "glyphs",
                           root: str | None = None) -> DataFrame:
    """Export ``dataset`` again into an export that holds all datasets; rows per client afterwards.

    Only the chosen dataset gets a new version; the other datasets keep theirs.
    """
    root = ensure_exports(spark, tables, root)
    export_dataset(spark, tables, DATASETS[dataset], root)
    return client_row_counts(spark, root)


def clean_up_exports(spark: SparkSession, root: str, grace: timedelta = timedelta(days=7), now: datetime | None = None) -> DataFrame:
    """Remove superseded exports that are older than ``grace``; one row for each export that any dataset has had.

    ``rows`` are those that its files still hold.
    """
    X.remove_superseded(spark, root, grace, now)
    frames, gone = [], []
    for current in X.discover(spark, root):
        for i, info in enumerate(X.history(spark, root, current.dataset), 1):
            if path_exists(spark, X.version_dir(root, info.dataset, info.version)):
                rows = X.read_export(spark, root, info).agg(F.count(F.lit(1)).alias("rows"))
                frames.append(rows.select(F.lit(info.dataset).alias("dataset"), F.lit(i).alias("export_number"),
                                          F.lit(info.version == current.version).alias("is_current"), F.lit(False).alias("removed"), "rows"))
            else:
                gone.append((info.dataset, i, False, True, 0))
    return _union([*frames, spark.createDataFrame(gone, "dataset string, export_number int, is_current boolean, removed boolean, rows bigint")])


def client_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every client of every configuration of every current dataset export."""
    frames = []
    for info in X.discover(spark, root):
        rows = X.read_export(spark, root, info).groupBy("num_clients", "client_id").agg(
            F.count(F.lit(1)).alias("rows"))
        frames.append(rows.select(F.lit(info.dataset).alias("dataset"), "*"))
    return _union(frames)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def export_file_sizes(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Data files, bytes and rows per dataset, configuration and client of the current exports.

    Sizes come from Spark's per-file ``_metadata`` columns of the export scan; the scan
    needs no data column, so it reads only Parquet footers and row counts, and no file
    listing passes through the driver.
    """
    root = ensure_exports(spark, tables, root)
    frames = []
    for info in X.discover(spark, root):
        target = X.version_dir(root, info.dataset, info.version)
        scan = spark.read.option("basePath", target).parquet(target)
        per_file = scan.groupBy(
            F.col("num_clients").cast("int").alias("num_clients"), F.col("client_id").cast("int").alias("client_id"),
            F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_size").alias("file_size"),
        ).agg(F.count(F.lit(1)).alias("rows"))
        per_client = per_file.groupBy("num_clients", "client_id").agg(
            F.count(F.lit(1)).cast("long").alias("files"),
            F.sum("file_size").cast("long").alias("bytes"),
            F.sum("rows").cast("long").alias("rows"),
        )
        frames.append(per_client.select(F.lit(info.dataset).alias("dataset"), "*"))
    return _union(frames)


# ---------------------------------------------------------------------------------------
# Reading the export back
# ---------------------------------------------------------------------------------------

def folder_counts(spark: SparkSession, root: str, info: X.ExportInfo) -> DataFrame:
    """Rows of every folder of one export, counted from its files.

    Empty folders have no file; the manifest tells them from missing ones, for clients that have any
    file.  The count needs no data column, so the scan reads only Parquet row counts.
    """
    keys = list(X.PARTITIONS)
    data = X.read_export(spark, root, info).groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    clients = data.select("num_clients", "client_id").distinct()
    empty = X.read_manifest(spark, root, info).where("rows = 0").join(clients, ["num_clients", "client_id"], "left_semi")
    return data.unionByName(empty.select(*keys, "rows"))


def class_distribution(val: DataFrame, label: str, text_label: bool, limit: int = HISTOGRAM_LIMIT) -> DataFrame:
    """Per client with any: its validation rows' label counts as a map.

    The map is built only for text labels or when the client's validation rows hold fewer
    than ``limit`` distinct labels.  A bitmap of hashed labels, of fixed size for each task and
    client, never shows more labels than there are: clients above the limit are left out before any
    label moves, so a continuous one costs no more than its bitmaps.
    """
    client = ["num_clients", "client_id"]
    text = F.col(label).cast("string")
    if not text_label:
        slots = val.where(text.isNotNull()).groupBy(*client).agg(F.bitmap_count(F.bitmap_construct_agg(F.pmod(F.xxhash64(text), F.lit(BITMAP_BITS)))).alias("_slots"))
        few = [F.struct(F.lit(r[0]), F.lit(r[1])) for r in slots.where(F.col("_slots") < limit).collect()]  # a row for each client at most
        val = val.where(F.struct(*client).isin(few) if few else F.lit(False))
    counts = val.groupBy(*client, text.alias("_label")).agg(F.count(F.lit(1)).alias("_n"))
    distinct = counts.where(F.col("_label").isNotNull()).groupBy("num_clients", "client_id").agg(
        F.count(F.lit(1)).alias("_distinct"))
    small = distinct if text_label else distinct.where(F.col("_distinct") < limit)
    picked = counts.join(small.select("num_clients", "client_id"), ["num_clients", "client_id"], "left_semi")
    return picked.where(F.col("_label").isNotNull()).groupBy("num_clients", "client_id").agg(
        F.map_from_entries(F.collect_list(F.struct("_label", "_n"))).alias("class_distribution"))


def client_report(spark: SparkSession, root: str, info: X.ExportInfo) -> DataFrame:
    """One row per configuration and client of one export (see :func:`export_client_report`)."""
    rows = X.read_export(spark, root, info)
    n_features = len([c for c in rows.columns if c not in (*X.PARTITIONS, *info.key, info.label)])
    text_label = isinstance(rows.schema[info.label].dataType, T.StringType)
    dist = class_distribution(rows.where(F.col("split") == "val"), info.label, text_label)
    return summarise_clients(info.dataset, folder_counts(spark, root, info), n_features, dist)


def summarise_clients(dataset: str, folders: DataFrame, n_features: int, distribution: DataFrame) -> DataFrame:
    """One row per client from the ``rows`` of each of its parts and its :func:`class_distribution`."""
    per_client = folders.groupBy("num_clients", "client_id").agg(
        F.transform(F.array_sort(F.collect_list(F.when(F.col("split") == "train", F.struct("local_fold", "rows")))),
                    lambda s: s["rows"]).alias("fold_sizes"),
        F.coalesce(F.sum(F.when(F.col("split") == "val", F.col("rows"))), F.lit(0)).cast("long").alias("val_rows"),
        F.coalesce(F.sum(F.when(F.col("split") == "test", F.col("rows"))), F.lit(0)).cast("long").alias("test_rows"),
        F.max((F.col("split") == "train") & (F.col("local_fold") == 1)).alias("_has_fold_1"),
    )
    per_client = per_client.withColumn(
        "train_total", F.aggregate("fold_sizes", F.lit(0).cast("long"), lambda acc, x: acc + x))
    empty = F.create_map().cast("map<string,bigint>")
    out = per_client.join(distribution, ["num_clients", "client_id"], "left")
    return out.select(
        F.lit(dataset).alias("dataset"), "num_clients", "client_id", "fold_sizes", "train_total", "val_rows",
        "test_rows", F.when(F.col("_has_fold_1"), F.lit(n_features)).otherwise(0).cast("int").alias("features"),
        F.coalesce("class_distribution", empty).alias("class_distribution"),
    )


def export_client_report(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Read the written exports back and summarise every client of every configuration."""
    root = ensure_exports(spark, tables, root)
    return _union([client_report(spark, root, info) for info in X.discover(spark, root)])


def fold_tree_report(spark: SparkSession, root: str, k: int = K) -> DataFrame:
    """The client report of an existing tree of one CSV file per fold, from its files alone.

    A file with only a header counts as an empty part, a missing file is left out, and files
    and folders of other names are ignored.  The last column is the label.
    """
    frames = []
    for dataset in list_dirs(spark, root):
        files = fold_files(spark, root, dataset, k)
        if files:
            rows = read_fold_files(spark, list(files))
            label = [c for c in rows.columns if c not in X.PARTITIONS][-1]
            keys = list(X.PARTITIONS)
            there = spark.createDataFrame(list(files.values()), "num_clients int, client_id int, split string, local_fold int")
            folders = there.join(rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")), keys, "left").fillna(0, ["rows"])
            val = rows.where(F.col("split") == "val")
            text_label = bool(val.where(F.col(label).isNotNull() & ~is_decimal_text(F.col(label))).take(1))
            frames.append(summarise_clients(dataset, folders, len(rows.columns) - len(keys) - 1, class_distribution(val, label, text_label)))
    if not frames:
        raise FileNotFoundError(f"no client folders under {root}")
    return _union(frames)


def config_report(clients: DataFrame) -> DataFrame:
    """Per dataset and configuration, the summary of its first existing client (never summed)."""
    first = clients.groupBy("dataset", "num_clients").agg(F.min_by(F.struct("*"), "client_id").alias("c"))
    c = F.col("c")
    total = c["train_total"] + c["val_rows"] + c["test_rows"]
    n_folds = F.size(c["fold_sizes"])
    out = first.select(
        "dataset", "num_clients", c["train_total"].alias("train_rows"), c["val_rows"].alias("val_rows"),
        c["test_rows"].alias("test_rows"), total.cast("long").alias("total_rows"), c["features"].alias("features"),
        n_folds.cast("int").alias("num_folds"),
        F.when(n_folds > 0, F.call_function("div", c["train_total"], n_folds)).otherwise(0).cast("long").alias("avg_fold_size"),
        c["class_distribution"].alias("class_distribution"),
    )
    return out.select(
        "dataset", "num_clients", "train_rows", "val_rows", "test_rows", "total_rows", "features", "num_folds",
        "avg_fold_size", percent("train_rows", "total_rows").alias("train_percent"),
        percent("val_rows", "total_rows").alias("val_percent"), percent("test_rows", "total_rows").alias("test_percent"),
        "class_distribution",
    )


def export_config_report(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Summarise each configuration of the written exports from its first existing client."""
    return config_report(export_client_report(spark, tables, root))


def export_discovery(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Datasets and client configurations present in the export, with their number of clients."""
    root = ensure_exports(spark, tables, root)
    frames = []
    for info in X.discover(spark, root):
        folders = folder_counts(spark, root, info)
        frames.append(folders.groupBy("num_clients").agg(F.count_distinct("client_id").cast("int").alias("n_clients"))
                      .select(F.lit(info.dataset).alias("dataset"), "num_clients", "n_clients"))
    return _union(frames)


def shared_holdout_sizes(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Train, val and test rows of every client: the holdouts are shared, so all clients agree."""
    root = ensure_exports(spark, tables, root)
    frames = []
    for info in X.discover(spark, root):
        folders = folder_counts(spark, root, info)
        per_client = folders.groupBy("num_clients", "client_id").agg(
            *[F.coalesce(F.sum(F.when(F.col("split") == s, F.col("rows"))), F.lit(0)).cast("long").alias(f"{s}_rows")
              for s in ("train", "val", "test")])
        frames.append(per_client.select(F.lit(info.dataset).alias("dataset"), "num_clients", "client_id",
                                        "train_rows", "val_rows", "test_rows"))
    return _union(frames)


def dataset_rows(spark: SparkSession, tables: str, dataset: str, root: str | None = None) -> DataFrame:
    """All client copies of one dataset's current export, which is written first if need be."""
    root = root or export_root(spark, tables)
    info = X.committed(spark, root, dataset)
    if not X.version_complete(spark, root, info, input_fingerprint(spark, tables, DATASETS[dataset]),
                              DEFAULT_CLIENT_COUNTS, K):
        info = export_dataset(spark, tables, DATASETS[dataset], root)
    return X.read_export(spark, root, info)


def _client_rows(spark: SparkSession, tables: str, dataset: str, num_clients: int, client_id: int,
                 root: str | None) -> DataFrame:
    rows = dataset_rows(spark, tables, dataset, root)
    return rows.where((F.col("num_clients") == num_clients) & (F.col("client_id") == client_id))


def flow_cv_iteration(spark: SparkSession, tables: str, num_clients: int = 3, client_id: int = 2,
                      iteration: int = 4, root: str | None = None) -> DataFrame:
    """One client's local train and validate flows for one cross-validation iteration."""
    rows = _client_rows(spark, tables, "net_flows", num_clients, client_id, root)
    return cv_iteration(rows, iteration).select("flow_id", "attack_type", "role")


def flow_cv_all_iterations(spark: SparkSession, tables: str, num_clients: int = 3, client_id: int = 2,
                           k: int = K, root: str | None = None) -> DataFrame:
    """One client's local train and validate flows for all ten iterations at once."""
    rows = _client_rows(spark, tables, "net_flows", num_clients, client_id, root)
    return cv_all_iterations(rows, k).select("iteration", "flow_id", "attack_type", "role")


def power_stacked_folds(spark: SparkSession, tables: str, num_clients: int = 2, client_id: int = 2, folds: Sequence[int] = (3, 4, 5),
                        root: str | None = None) -> DataFrame:
    """Chosen local folds of one client's meter readings as one training table: by default the three latest blocks.

    Only the folders of those folds are read.
    """
    rows = union_folds(_client_rows(spark, tables, "household_power", num_clients, client_id, root), folds)
    return rows.drop("num_clients", "client_id", "split")


def power_cv_iteration_sizes(spark: SparkSession, tables: str, k: int = K, root: str | None = None) -> DataFrame:
    """Local train and validate row counts of every blocked CV iteration of every client.

    The export is counted per folder first; the iterations then expand that small table.
    """
    root = root or export_root(spark, tables)
    spec = DATASETS["household_power"]
    info = X.committed(spark, root, spec.name)
    if not X.version_complete(spark, root, info, input_fingerprint(spark, tables, spec), DEFAULT_CLIENT_COUNTS, k):
        info = export_dataset(spark, tables, spec, root)
    folders = folder_counts(spark, root, info).where(F.col("split") == "train")
    per_client = Window.partitionBy("num_clients", "client_id")
    folds = folders.select("num_clients", "client_id", F.col("local_fold").alias("iteration"),
                           F.col("rows").alias("validate_rows"), F.sum("rows").over(per_client).alias("_train"))
    grid = folders.select("num_clients", "client_id").distinct().select(
        "num_clients", "client_id", F.explode(F.sequence(F.lit(1), F.lit(k))).alias("iteration"))
    out = grid.join(folds, ["num_clients", "client_id", "iteration"], "left")
    total = F.max("_train").over(per_client)
    out = out.withColumn("validate_rows", F.coalesce("validate_rows", F.lit(0)).cast("long")).withColumn(
        "_total", F.coalesce(total, F.lit(0)))
    return out.select("num_clients", "client_id", F.col("iteration").cast("int"),
                      (F.col("_total") - F.col("validate_rows")).cast("long").alias("train_rows"), "validate_rows")


def split_audit(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Audit every dataset's written export against its prepared rows: one row per dataset and check."""
    root = ensure_exports(spark, tables, root)
    frames = []
    for info in X.discover(spark, root):
        spec = DATASETS[info.dataset]
        prepared = spec.prepare(spark, tables)
        rows = X.read_export(spark, root, info)
        checks = audit_export(prepared, rows, spec.label, spec.identity(prepared.columns), spec.stratified,
                              info.client_counts, info.k, spec.min_count)
        frames.append(checks.select(F.lit(info.dataset).alias("dataset"), "check", "violations"))
    return _union(frames)


def power_reference_layout_export(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Write the meter readings' client export as the one-file-per-fold CSV tree; one row per file.

    Files hold the prepared columns without ``reading_id``, label last, in ``reading_id`` order.
    """
    export = export_root(spark, tables) if root is None else root
    spec = DATASETS["household_power"]
    info = X.committed(spark, export, spec.name)
    if not X.version_complete(spark, export, info, input_fingerprint(spark, tables, spec), DEFAULT_CLIENT_COUNTS, K):
        info = export_dataset(spark, tables, spec, export)
    rows = X.read_export(spark, export, info)
    target = run_dir(spark, "fold_files")
    write_shared_fold_files(spark, export, info, target, order_by=["reading_id"], drop=["reading_id"])
    columns = [c for c in rows.columns if c not in X.PARTITIONS and c != "reading_id"]
    return fold_file_listing(spark, target, spec.name, columns)


def _sorted_by(array, field: str):
    """An array of structs sorted by one integer field (the structs hold maps, so they have no order of their own)."""
    return F.array_sort(array, lambda a, b: F.signum(a[field] - b[field]).cast("int"))


def split_report(spark: SparkSession, tables: str, root: str | None = None, generated_at: str | None = None,
                 base_path: str | None = None) -> DataFrame:
    """The whole export report, nested: one row per dataset with its description, and per
    configuration its summary and its clients.

    Built from the flat client report with ``collect_list`` over groups bounded by the
    number of clients and configurations; ``generated_at`` (ISO text) is passed in so a
    report can be reproduced, and defaults to the current time.
    """
    root = ensure_exports(spark, tables, root)
    ensure_checkpoint_dir(spark)
    # One row per client: stored once, so the nesting below does not re-plan every scan.
    clients = export_client_report(spark, tables, root).checkpoint(eager=True)
    configs = config_report(clients)
    client_struct = F.struct("client_id", "fold_sizes", "train_total", "val_rows", "test_rows", "features",
                             "class_distribution")
    per_config = clients.groupBy("dataset", "num_clients").agg(
        _sorted_by(F.collect_list(client_struct), "client_id").alias("clients"))
    summary = F.struct("train_rows", "val_rows", "test_rows", "total_rows", "features", "num_folds", "avg_fold_size",
                       "train_percent", "val_percent", "test_percent", "class_distribution")
    nested = configs.select("dataset", "num_clients", summary.alias("summary")).join(
        per_config, ["dataset", "num_clients"], "left")
    per_dataset = nested.groupBy("dataset").agg(_sorted_by(F.collect_list(
        F.struct("num_clients", "summary", "clients")), "num_clients").alias("configurations"))
    names = [i.dataset for i in X.discover(spark, root)]
    info = jobs_dataset_info(spark, tables, names)
    stamp = F.lit(generated_at).cast("timestamp") if generated_at else F.current_timestamp()
    out = per_dataset.join(info, "dataset", "left")
    return out.select(
        "dataset",
        F.struct("full_name", "target", "task_type", "domain", "description").alias("info"),
        "configurations",
        F.date_format(stamp, "yyyy-MM-dd'T'HH:mm:ss").alias("generated_at"),
        F.lit(base_path or root).alias("base_path"),
    )


def write_report_json(report: DataFrame, path: str) -> None:
    """Write a report as UTF-8 JSON lines, one dataset per line (fails if ``path`` exists)."""
    report.coalesce(1).write.mode("errorifexists").json(path)


def export_report_json(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Write the nested export report as JSON and return one JSON document per dataset."""
    now = spark.range(1).select(F.current_timestamp().cast("string")).first()[0]
    report = split_report(spark, tables, root, generated_at=now)
    write_report_json(report, run_dir(spark, "reports"))
    return report.select("dataset", F.to_json(F.struct(*[F.col(c) for c in report.columns])).alias("report_json"))
