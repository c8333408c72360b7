"""The client export: one copy of a split dataset per simulated client, on shared storage.

Layout under an export root::

    <root>/dataset=<name>/version=<run>/num_clients=K/client_id=c/split=s/local_fold=l/part-*.parquet
    <root>/dataset=<name>/version=<run>/_manifest.json      (expected rows of every folder)
    <root>/dataset=<name>/_commits/<run>.json               (written last: the version is complete)

Writers never delete or overwrite.  Every export of a dataset goes into a new ``version``
folder and becomes current only when its commit file appears, so

* re-exporting one dataset replaces it as a whole for every reader, and leaves the other
  datasets' folders untouched;
* a run that stops part-way leaves a version without a commit file, which readers ignore
  and a restart replaces;
* an executor lost during the write only costs the retry of its tasks.

Superseded versions stay on disk until :func:`remove_superseded` is called.

``val`` and ``test`` rows are written with ``local_fold=0`` (a null partition value would
become a placeholder folder name) and read back as null.  Folds without rows have no
folder; the manifest lists them with 0 rows so that reports still show them.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from splitwright.operators.clients import DEFAULT_CLIENT_COUNTS, client_sweep, local_fold
from splitwright.sources.storage import list_files, new_run_id, path_exists, read_text_file
from splitwright.sources.storage import list_dirs, remove_dir, write_text_file

#: Folders of the versions that this process has written: no other is ever removed.
_written: set[str] = set()

PARTITIONS = ("num_clients", "client_id", "split", "local_fold")
#: How files are written.  Small row groups bound the memory of a task that writes many files at once.
FILES = {"compression": "zstd", "parquet.compression.codec.zstd.level": "6", "parquet.block.size": str(16 << 20), "parquet.writer.version": "PARQUET_2_0"}
MANIFEST = "_manifest.json"
COMMITS = "_commits"


@dataclass(frozen=True)
class ExportInfo:
    """What a committed export holds; stored as its commit file."""

    dataset: str
    version: str
    task_type: str
    label: str
    key: tuple[str, ...]
    features: tuple[str, ...]
    k: int
    client_counts: tuple[int, ...]
    fingerprint: str
    train_rows: int
    val_rows: int
    test_rows: int
    written_at: str = ""
    #: Columns of the files, for exports that may hold no rows.
    schema: str = ""

    @property
    def total_rows(self) -> int:
        return self.train_rows + self.val_rows + self.test_rows

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @staticmethod
    def from_json(text: str) -> "ExportInfo":
        d = json.loads(text)
        d["key"], d["features"], d["client_counts"] = tuple(d["key"]), tuple(d["features"]), tuple(d["client_counts"])
        return ExportInfo(**d)


def dataset_dir(root: str, dataset: str) -> str:
    return f"{root.rstrip('/')}/dataset={dataset}"


def version_dir(root: str, dataset: str, version: str) -> str:
    return f"{dataset_dir(root, dataset)}/version={version}"


def _local_fold_or_zero(fold_col: str, k: int):
    lf = local_fold(F.col(fold_col), F.col("client_id"), F.col("num_clients"), k)
    return F.coalesce(lf, F.lit(0)).cast("int")


def folder_grid(client_counts: Sequence[int], k: int) -> list[tuple[int, int, str, int, int | None]]:
    """Every export folder ``(num_clients, client_id, split, local_fold, source_fold)``; follows from the settings alone."""
    grid = []
    for n in client_counts:
        for c in range(1, n + 1):
            start = ((c - 1) * (k // n)) % k
            grid += [(n, c, "train", lf, (start + lf - 1) % k + 1) for lf in range(1, k + 1)]
            grid += [(n, c, "val", 0, None), (n, c, "test", 0, None)]
    return grid


def with_open_files(spark: SparkSession, files: int) -> SparkSession:
    """A session like ``spark`` whose write tasks keep ``files`` files open, where others sort the rows by folder first."""
    own = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if own.conf.isModifiable(name):
            own.conf.set(name, value)
    own.conf.set("spark.sql.maxConcurrentOutputFileWriters", files + 1)  # Spark sorts the rest once it is reached
    return own


def write_export(
    assigned: DataFrame,
    root: str,
    dataset: str,
    task_type: str,
    label: str,
    key: Sequence[str],
    features: Sequence[str],
    fingerprint: str = "",
    client_counts: Sequence[int] = DEFAULT_CLIENT_COUNTS,
    k: int = 10,
    commit: bool = True,
    rows_per_file: int = 2_000_000,
    written_at: datetime | None = None,
) -> ExportInfo:
    """Write one dataset's client export as a new version and commit it.

    ``assigned`` holds the prepared columns plus ``split`` and ``fold``.  The first client numbers its
    folds as ``fold`` does, so its copy is written first and the copies of all others are made from
    its files: the rank is computed once for the counts and the write, a lost executor does not send
    the job back to the raw tables, and nothing is stored but the export itself.

    Each write task reads rows of one source fold, about ``rows_per_file`` at most, and writes the files
    of all other clients side by side as the rows pass.  So no row moves between tasks or is sorted for the
    write, and file sizes and task sizes stay bounded however large or skewed a fold is.
    """
    spark = assigned.sparkSession
    data_cols = [c for c in assigned.columns if c not in ("split", "fold")]
    version = new_run_id()
    target = version_dir(root, dataset, version)
    _written.add(target)
    first = f"{target}/num_clients={client_counts[0]}/client_id=1"
    rows = assigned.select("split", F.coalesce("fold", F.lit(0)).cast("int").alias("local_fold"), *data_cols)
    rows.write.mode("errorifexists").options(**FILES).partitionBy("split", "local_fold").parquet(first)
    own = with_open_files(spark, sum(client_counts))
    stable = own.read.schema(rows.schema).parquet(first)

    counts = {(r["split"], r["local_fold"]): int(r["rows"]) for r in
              stable.groupBy("split", "local_fold").agg(F.count(F.lit(1)).alias("rows")).collect()}
    folds = [stable.where((F.col("split") == split) & (F.col("local_fold") == fold)) for split, fold in counts]
    size = sum(n for _, n in list_files(spark, first, ".parquet")) * rows_per_file // max(1, sum(counts.values()))
    # A task reads up to ``size`` bytes of one fold, and no less if there are more.
    for name, value in {"maxPartitionBytes": max(1, size), "minPartitionNum": 1, "openCostInBytes": 0}.items():
        own.conf.set(f"spark.sql.files.{name}", value)
    source = reduce(DataFrame.unionByName, folds or [stable]).withColumn("fold", F.when(F.col("local_fold") > 0, F.col("local_fold")))
    copies = client_sweep(source.drop("local_fold"), client_counts, k, keep_fold=True)
    others = copies.where((F.col("num_clients") != client_counts[0]) | (F.col("client_id") != 1))
    others = others.withColumn("local_fold", _local_fold_or_zero("fold", k))
    others.select(*PARTITIONS, *data_cols).write.mode("append").options(**FILES).partitionBy(*PARTITIONS).parquet(target)

    manifest = [{"num_clients": n, "client_id": c, "split": split, "local_fold": lf,
                 "rows": counts.get((split, fold or 0), 0)} for n, c, split, lf, fold in folder_grid(client_counts, k)]
    write_text_file(spark, f"{target}/{MANIFEST}", json.dumps(manifest))
    totals = {s: sum(n for (split, _), n in counts.items() if split == s) for s in ("train", "val", "test")}
    info = ExportInfo(
        dataset=dataset, version=version, task_type=task_type, label=label, key=tuple(key),
        features=tuple(features), k=k, client_counts=tuple(client_counts), fingerprint=fingerprint,
        train_rows=totals["train"], val_rows=totals["val"], test_rows=totals["test"],
        written_at=(written_at or datetime.now(timezone.utc)).isoformat(),
    )
    if commit:
        write_text_file(spark, f"{dataset_dir(root, dataset)}/{COMMITS}/{version}.json", info.to_json())
    return info


def write_client_rows(rows: DataFrame, root: str, info: ExportInfo, own_train: bool = False, shared: DataFrame | None = None) -> ExportInfo:
    """Write rows that belong to clients already as a new version of the export that ``info`` describes, and commit it.

    ``rows`` have the columns that :func:`read_export` gives.  ``own_train`` says that each client has training
    rows of its own, so that those of a configuration add up.  Spark sizes the write tasks by folder,
    and splits folders that are too large for one.  ``shared`` are further rows outside training, in few
    folders: they are written where they are, as moving the copies of all clients costs more than the rows.
    """
    spark, version = rows.sparkSession, new_run_id()
    target = version_dir(root, info.dataset, version)
    _written.add(target)
    parts = [rows.hint("rebalance", *PARTITIONS), *([] if shared is None else [shared.select(*rows.columns)])]
    for mode, part in zip(("errorifexists", "append"), parts):
        part = part.withColumn("local_fold", F.coalesce("local_fold", F.lit(0)).cast("int"))
        part.write.mode(mode).options(**FILES).partitionBy(*PARTITIONS).parquet(target)
    rows = rows.withColumn("local_fold", F.coalesce("local_fold", F.lit(0)).cast("int"))
    info = replace(info, version=version, written_at=datetime.now(timezone.utc).isoformat(), schema=rows.schema.json())
    folders = read_export(spark, root, info).groupBy(*PARTITIONS).agg(F.count(F.lit(1)).alias("n")).collect()
    counts = {(r["num_clients"], r["client_id"], r["split"], r["local_fold"] or 0): r["n"] for r in folders}
    manifest = [{"num_clients": n, "client_id": c, "split": s, "local_fold": f, "rows": counts.get((n, c, s, f), 0)} for n, c, s, f, _ in folder_grid(info.client_counts, info.k)]
    write_text_file(spark, f"{target}/{MANIFEST}", json.dumps(manifest))
    one = [m for m in manifest if m["num_clients"] == info.client_counts[0]]
    total = lambda split, everyone=False: sum(m["rows"] for m in one if m["split"] == split and (everyone or m["client_id"] == 1))
    info = replace(info, train_rows=total("train", own_train), val_rows=total("val"), test_rows=total("test"))
    write_text_file(spark, f"{dataset_dir(root, info.dataset)}/{COMMITS}/{version}.json", info.to_json())
    return info


def erase_rows(spark: SparkSession, root: str, dataset: str, gone: DataFrame, key: str, own_train: bool = False) -> list[str]:
    """Take the rows whose ``key`` is in ``gone`` out of every stored export of ``dataset``; all others stay as they are.

    The current export is written again without them, in the same parts and folds, and then every version that
    held them is removed, superseded and unfinished ones included.  Versions that hold none stay, so erasing
    again changes nothing.  Only versions that this process wrote are removed: the result lists the
    folders of all others, for the owner of the storage to remove.  Don't export the dataset at the same time.
    """
    gone = gone.select(key).where(F.col(key).isNotNull()).distinct()
    done = {i.version: i for i in history(spark, root, dataset)}
    stored = [d.removeprefix("version=") for d in list_dirs(spark, dataset_dir(root, dataset)) if d.startswith("version=")]
    held = [v for v in stored if v not in done or not read_export(spark, root, done[v]).join(gone, key, "left_semi").isEmpty()]
    current = committed(spark, root, dataset)
    if current and current.version in held:
        rows = read_export(spark, root, current)
        left = rows.join(gone, key, "left_anti").select(*rows.columns)
        write_client_rows(left, root, current, own_train)
    foreign = []
    for target in (version_dir(root, dataset, v) for v in held):
        if target in _written:
            remove_dir(spark, target)
            _written.discard(target)
        else:
            foreign.append(target)
    return foreign


def _commits(spark: SparkSession, root: str, dataset: str) -> list[str]:
    return sorted(p for p, _ in list_files(spark, f"{dataset_dir(root, dataset)}/{COMMITS}", ".json"))


def committed(spark: SparkSession, root: str, dataset: str) -> ExportInfo | None:
    """The current (latest committed) export of ``dataset``, or None."""
    commits = _commits(spark, root, dataset)
    return ExportInfo.from_json(read_text_file(spark, commits[-1])) if commits else None


def history(spark: SparkSession, root: str, dataset: str) -> list[ExportInfo]:
    """Every committed export of ``dataset`` in order of writing, removed ones included; the last is current."""
    return [ExportInfo.from_json(read_text_file(spark, c)) for c in _commits(spark, root, dataset)]


def remove_superseded(spark: SparkSession, root: str, grace: timedelta = timedelta(days=7), now: datetime | None = None) -> list[ExportInfo]:
    """Remove the files of superseded exports written longer than ``grace`` ago, and return those exports.

    The current export of each dataset stays however old it is, and so do younger ones, which someone may still
    read, versions that were never committed, and all other files.  Commit records stay as the dataset's
    history.  Only versions that this process wrote are removed: those of earlier runs are left to the owner
    of the storage, who finds them with :func:`history`.
    """
    latest, removed = (now or datetime.now(timezone.utc)) - grace, []
    for current in discover(spark, root):
        for info in history(spark, root, current.dataset)[:-1]:
            target = version_dir(root, info.dataset, info.version)
            if target in _written and datetime.fromisoformat(info.written_at) < latest:
                remove_dir(spark, target)
                _written.discard(target)
                removed.append(info)
    return removed


def discover(spark: SparkSession, root: str) -> list[ExportInfo]:
    """Every dataset of the export root with a committed version (other folders and files are ignored).

    Only the top folders and the small commit folders are listed, never the data files.
    """
    out = []
    for name in list_dirs(spark, root):
        if name.startswith("dataset="):
            info = committed(spark, root, name[len("dataset="):])
            if info is not None:
                out.append(info)
    return out


def read_export(spark: SparkSession, root: str, info: ExportInfo) -> DataFrame:
    """Rows of a committed export: ``num_clients, client_id, split, local_fold`` then the data columns.

    Filters on the four partition columns prune folders before any file is opened.
    """
    target = version_dir(root, info.dataset, info.version)
    reader = spark.read.option("basePath", target)
    if info.schema:
        reader = reader.schema(T.StructType.fromJson(json.loads(info.schema)))
    df = reader.parquet(target)
    data_cols = [c for c in df.columns if c not in PARTITIONS]
    lf = F.when(F.col("local_fold") != 0, F.col("local_fold")).cast("int")
    return df.select(F.col("num_clients").cast("int").alias("num_clients"), F.col("client_id").cast("int").alias("client_id"),
                     F.col("split").cast("string").alias("split"), lf.alias("local_fold"), *data_cols)


def read_manifest(spark: SparkSession, root: str, info: ExportInfo) -> DataFrame:
    """Expected rows of every folder of a committed export (empty folds included)."""
    text = read_text_file(spark, f"{version_dir(root, info.dataset, info.version)}/{MANIFEST}")
    rows = [(r["num_clients"], r["client_id"], r["split"], r["local_fold"] or None, r["rows"]) for r in json.loads(text)]
    return spark.createDataFrame(rows, "num_clients int, client_id int, split string, local_fold int, rows bigint")


def files_complete(spark: SparkSession, root: str, info: ExportInfo) -> bool:
    """Whether the files of an export still hold, folder by folder, the rows its manifest promises."""
    keys = [F.col(c) for c in PARTITIONS]
    try:
        there = {tuple(r)[:-1]: r["n"] for r in read_export(spark, root, info).groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).collect()}
    except AnalysisException:  # no data file is left
        there = {}
    wanted = {tuple(r)[:-1]: r["rows"] for r in read_manifest(spark, root, info).collect() if r["rows"]}
    return there == wanted


def version_complete(spark: SparkSession, root: str, info: ExportInfo | None, fingerprint: str,
                     client_counts: Sequence[int], k: int) -> bool:
    """Whether a committed export is current for the given input fingerprint and settings."""
    return (
        info is not None
        and info.fingerprint == fingerprint
        and info.k == k
        and tuple(info.client_counts) == tuple(client_counts)
        and path_exists(spark, f"{version_dir(root, info.dataset, info.version)}/{MANIFEST}")
    )
