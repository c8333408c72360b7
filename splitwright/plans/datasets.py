"""Preparation recipes of the four datasets, as lazy DataFrame plans.

* ``net_flows``        -- network flow records; classification of ``attack_type``.
* ``glyphs``           -- shape measures of printed letters; classification of ``letter``.
* ``household_power``  -- minute readings of household meters; time series of ``global_active_power``.
* ``ed_visits``        -- emergency-department stays with their vital signs and triage,
                          turned into one labelled row per stay (admitted versus sent home).

Each function takes the folder that holds the raw tables and returns the prepared table
that the splitting job receives: identity columns first, then features, then the label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from splitwright.operators.prepare import (
    cap_rows,
    coerce_numeric,
    drop_missing,
    encode_indicators,
    entity_stats,
    filter_labels,
    binarize_label,
    impute_median,
    label_last,
    median_table,
    nan_as_null,
)
from splitwright.sources.storage import ensure_checkpoint_dir
from splitwright.sources.tables import GLYPH_FEATURES, POWER_MEASURES, VITAL_MEASURES, read_table

# Per-stay statistics of the vital signs, in output order: measure -> statistics.
VITAL_STATS = {
    "heartrate": ("mean", "std", "min", "max", "count"),
    "resprate": ("mean", "std", "min", "max"),
    "o2sat": ("mean", "std", "min", "max"),
    "sbp": ("mean", "std", "min", "max"),
    "dbp": ("mean", "std", "min", "max"),
    "temperature": ("mean", "std"),
    "pain": ("mean", "max"),
}
VITAL_STAT_COLUMNS = tuple(f"{m}_{s}" for m, stats in VITAL_STATS.items() for s in stats)
STAY_INDICATORS = {"gender_encoded": ("gender", "M"), "transport_ambulance": ("arrival_transport", "AMBULANCE")}
STAY_LABELS = ("ADMITTED", "HOME")
STAY_POSITIVE = "ADMITTED"
# Size of the published per-stay table.  Only the jobs that promise that table pass it as a cap.
STAY_ROW_CAP = 100_000
# Columns whose nulls are filled by medians: every statistic that can be null, and acuity.
STAY_FILLED = tuple(c for c in VITAL_STAT_COLUMNS if not c.endswith("_count")) + ("acuity",)
# All numeric features of the per-stay table, as reported by the median tables.
STAY_NUMERIC = VITAL_STAT_COLUMNS + ("acuity", "gender_encoded", "transport_ambulance")


def stable(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the session's shared folder and continue from the stored copy.

    Used where several eager steps (medians, cap bounds, quotas) would otherwise each
    recompute the same joins, and so that a lost executor does not restart from the raw
    tables.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def flow_records_prepared(spark: SparkSession, tables: str) -> DataFrame:
    """Network flows as the splitting job receives them: ``flow_id`` key, features, ``attack_type`` last; NaN as null."""
    flows = nan_as_null(read_table(spark, tables, "flow_records"))
    return label_last(flows, "attack_type", key=("flow_id",))


def glyph_samples_prepared(spark: SparkSession, tables: str) -> DataFrame:
    """Glyph samples with the sixteen integer features first and ``letter`` last; repeated rows kept."""
    return read_table(spark, tables, "glyph_samples").select(*GLYPH_FEATURES, "letter")


def power_readings_parsed(spark: SparkSession, tables: str) -> DataFrame:
    """Meter readings with the seven measures parsed as doubles (junk as null), every row kept."""
    return coerce_numeric(read_table(spark, tables, "power_readings"), POWER_MEASURES)


def power_readings_prepared(spark: SparkSession, tables: str) -> DataFrame:
    """Readings whose target parses, measures as doubles, ``global_active_power`` last, in the source's row set."""
    parsed = drop_missing(power_readings_parsed(spark, tables), "global_active_power")
    return label_last(parsed, "global_active_power", key=("reading_id",))


def vitals_numeric(spark: SparkSession, tables: str) -> DataFrame:
    """Vital-sign rows with the seven measures parsed as doubles; ``rhythm`` dropped; repeats kept."""
    vitals = read_table(spark, tables, "ed_vitals").drop("rhythm")
    return coerce_numeric(vitals, VITAL_MEASURES)


def vital_stats(vitals: DataFrame) -> DataFrame:
    """Per stay: 25 statistics of its vital signs, parsed from text first, named ``<measure>_<stat>``."""
    parsed = coerce_numeric(vitals.drop("rhythm"), VITAL_MEASURES)
    return entity_stats(parsed, "stay_id", VITAL_STATS).select("stay_id", *VITAL_STAT_COLUMNS)


def stay_vital_stats(spark: SparkSession, tables: str) -> DataFrame:
    """The vital-sign statistics of every stay of ``ed_vitals``."""
    return vital_stats(read_table(spark, tables, "ed_vitals"))


def stay_indicators(spark: SparkSession, tables: str) -> DataFrame:
    """0/1 indicators of gender 'M' and arrival by 'AMBULANCE' (exact text) per stay."""
    stays = read_table(spark, tables, "ed_stays")
    return encode_indicators(stays, STAY_INDICATORS).select("stay_id", *STAY_INDICATORS)


def stay_binary_label(spark: SparkSession, tables: str) -> DataFrame:
    """Stays sent home (0) or admitted (1); every other disposition, and null, is dropped."""
    stays = filter_labels(read_table(spark, tables, "ed_stays"), "disposition", STAY_LABELS)
    return binarize_label(stays, "disposition", STAY_POSITIVE).select("stay_id", "disposition")


def stay_triage_acuity(spark: SparkSession, tables: str) -> DataFrame:
    """Stays with vital statistics, each matched to its triage rows (none: null acuity; two: two rows)."""
    stays = read_table(spark, tables, "ed_stays").select("stay_id", "subject_id")
    with_vitals = stays.join(stay_vital_stats(spark, tables).select("stay_id"), "stay_id", "inner")
    triage = read_table(spark, tables, "ed_triage").select("stay_id", "acuity")
    return with_vitals.join(triage, "stay_id", "left").select("stay_id", "subject_id", "acuity")


def labelled_stays(stays: DataFrame, vitals: DataFrame, triage: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Labelled per-stay rows before median filling, from the three source tables; ``keep`` columns of the stays come first.

    Stays join their vital statistics (inner: stays without vitals drop), then their triage
    rows (left: a stay with two triage rows gives two rows), then get their indicators and
    binary label.  The label filter is written last but Catalyst pushes it into the stays scan.
    """
    stays = stays.select(*keep, "stay_id", "gender", "arrival_transport", "disposition")
    joined = stays.join(vital_stats(vitals), "stay_id", "inner").join(triage.select("stay_id", "acuity"), "stay_id", "left")
    labelled = binarize_label(filter_labels(encode_indicators(joined, STAY_INDICATORS), "disposition", STAY_LABELS),
                              "disposition", STAY_POSITIVE)
    return labelled.select(*keep, "stay_id", *VITAL_STAT_COLUMNS, "acuity", *STAY_INDICATORS, "disposition")


def stay_features_unfilled(spark: SparkSession, tables: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """:func:`labelled_stays` of a folder of tables."""
    return labelled_stays(*[read_table(spark, tables, t) for t in ("ed_stays", "ed_vitals", "ed_triage")], keep=keep)


def stay_labels(spark: SparkSession, tables: str, cap: int | None = None) -> DataFrame:
    """The label of every row of the per-stay table (the first ``cap`` by ``stay_id``), without building its features."""
    rows = stay_features_unfilled(spark, tables).select("stay_id", "disposition")
    return (rows if cap is None else cap_rows(rows, cap, ["stay_id"])).select("disposition")


def stay_feature_medians(spark: SparkSession, tables: str, approx: bool = False) -> DataFrame:
    """Median and null count of each numeric feature of the labelled per-stay rows (before the cap)."""
    return median_table(stay_features_unfilled(spark, tables), STAY_NUMERIC, approx=approx)


def filled_stays(labelled: DataFrame, approx: bool = False, cap: int | None = None) -> DataFrame:
    """:func:`labelled_stays` with medians in place of nulls.

    With a ``cap``, only the first ``cap`` rows by ``stay_id`` stay; medians are of all rows.

    The result (one row per kept stay and triage row, far smaller than the vitals it is
    built from) is stored once, so the split, export and audit read it instead of each
    re-running the joins, the fill and the cap.
    """
    filled = impute_median(stable(labelled), STAY_FILLED, approx=approx)
    return stable(filled if cap is None else cap_rows(filled, cap, ["stay_id"]))


def ed_stay_features(spark: SparkSession, tables: str, approx: bool = False, cap: int | None = None) -> DataFrame:
    """The labelled per-stay feature table of a folder of tables."""
    return filled_stays(stay_features_unfilled(spark, tables), approx, cap)
