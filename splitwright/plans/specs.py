"""Dataset specifications: what to read, how to prepare it, and how to split it.

A specification replaces per-dataset ``if`` chains: adding a dataset means adding one
entry with its preparation function, label, identity columns and split kind.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from splitwright.operators.splits import sequential_split, sequential_split_counts, stratified_split, stratified_split_counts
from splitwright.plans import datasets as ds
from splitwright.sources.tables import GLYPH_FEATURES

CLASSIFICATION = "classification"
TIMESERIES = "timeseries"


@dataclass(frozen=True)
class DatasetSpec:
    """How one dataset is prepared and split.

    ``key`` columns identify a row and are carried but are not features (``key_unique``
    says whether they identify it alone).  ``labels`` gives the label column without the work
    that features take, for reports that only count, and ``schema`` a lazy table with the prepared columns
    (default for both: ``prepare``).  ``rank_key``
    feeds the seeded shuffle of a stratified split (defaults to ``key``); ``tie_break``
    orders rows that share it.  Time series are cut in ``order_by`` order instead.
    """

    name: str
    tables: tuple[str, ...]
    task_type: str
    label: str
    prepare: Callable[[SparkSession, str], DataFrame]
    key: tuple[str, ...] = ()
    rank_key: tuple[str, ...] = ()
    tie_break: tuple[str, ...] = ()
    order_by: tuple[str, ...] = ()
    min_count: int = 10
    key_unique: bool = True
    labels: Callable[[SparkSession, str], DataFrame] | None = None
    schema: Callable[[SparkSession, str], DataFrame] | None = None

    def identity(self, columns: list[str]) -> list[str]:
        """Columns that tell rows apart: the key, with the tie-break if it repeats, else every data column."""
        if self.key:
            return [*self.key, *(() if self.key_unique else self.tie_break)]
        return [c for c in columns if c not in ("split", "fold")]

    @property
    def stratified(self) -> bool:
        return self.task_type == CLASSIFICATION

    def features(self, columns: list[str]) -> list[str]:
        """Feature columns of a prepared table: all but key, label and assignment columns."""
        skip = {*self.key, self.label, "split", "fold", "num_clients", "client_id", "local_fold"}
        return [c for c in columns if c not in skip]

    def label_rows(self, spark: SparkSession, tables: str) -> DataFrame:
        """The label of every prepared row."""
        return (self.labels or self.prepare)(spark, tables).select(self.label)

    def columns(self, spark: SparkSession, tables: str) -> T.StructType:
        """The prepared table's columns, without building it."""
        return (self.schema or self.prepare)(spark, tables).schema

    def counts(self, spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
        """Rows of every part of the split, as ``label`` (text; null for time series), ``split``, ``fold`` and ``n``."""
        rows = self.label_rows(spark, tables)
        if self.stratified:
            counted = stratified_split_counts(rows, self.label, k=k, min_count=self.min_count)
        else:
            counted = sequential_split_counts(rows, k=k).withColumn(self.label, F.lit(None))
        return counted.select(F.col(self.label).cast("string").alias("label"), "split", "fold", "n")

    def assign(self, prepared: DataFrame, seed: int = 42, k: int = 10) -> DataFrame:
        """Prepared rows plus ``split`` and ``fold``; stratified datasets drop null labels and rare classes."""
        if self.stratified:
            out = stratified_split(
                prepared, self.label, list(self.rank_key or self.key), seed=seed, k=k,
                min_count=self.min_count, tie_break=list(self.tie_break),
            )
        else:
            out = sequential_split(prepared, list(self.order_by), k=k)
        return out.select(*prepared.columns, "split", "fold")


NET_FLOWS = DatasetSpec(
    name="net_flows", tables=("flow_records",), task_type=CLASSIFICATION, label="attack_type",
    prepare=ds.flow_records_prepared, key=("flow_id",),
)
GLYPHS = DatasetSpec(
    name="glyphs", tables=("glyph_samples",), task_type=CLASSIFICATION, label="letter",
    prepare=ds.glyph_samples_prepared, rank_key=("letter", *GLYPH_FEATURES),
)
HOUSEHOLD_POWER = DatasetSpec(
    name="household_power", tables=("power_readings",), task_type=TIMESERIES, label="global_active_power",
    prepare=ds.power_readings_prepared, key=("reading_id",), order_by=("reading_id",),
)


def ed_visits(cap: int | None = None) -> DatasetSpec:
    """The emergency visits: all labelled stays, or the first ``cap`` by ``stay_id``."""
    return DatasetSpec(
        name="ed_visits", tables=("ed_stays", "ed_vitals", "ed_triage"), task_type=CLASSIFICATION, label="disposition",
        prepare=partial(ds.ed_stay_features, cap=cap), key=("stay_id",), tie_break=("acuity",), key_unique=False,
        labels=partial(ds.stay_labels, cap=cap), schema=ds.stay_features_unfilled,
    )


#: As published: at most 100,000 rows.
ED_VISITS = ed_visits(ds.STAY_ROW_CAP)

DATASETS: dict[str, DatasetSpec] = {s.name: s for s in (NET_FLOWS, GLYPHS, HOUSEHOLD_POWER, ED_VISITS)}
CLASSIFICATION_DATASETS = tuple(s for s in DATASETS.values() if s.stratified)


def assigned(spark: SparkSession, tables: str, spec: DatasetSpec, seed: int = 42, k: int = 10) -> DataFrame:
    """Prepare and split one dataset."""
    return spec.assign(spec.prepare(spark, tables), seed=seed, k=k)
