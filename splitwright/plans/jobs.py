"""Named jobs over a folder of raw tables.

Every job takes ``(spark, tables)``, where ``tables`` is the folder holding
``<name>.parquet`` for each raw table, and returns a lazy ``DataFrame``.  The jobs compose
the preparation recipes (:mod:`.datasets`), the dataset specifications (:mod:`.specs`) and
the operators; none of them collects data rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from splitwright.functions.parsing import DECIMAL_TEXT_PATTERN, is_decimal_text
from splitwright.operators import reports as R
from splitwright.operators.clients import forward_iterations
from splitwright.operators.ordering import LAG, LATE, late_rows
from splitwright.operators.splits import class_counts as split_class_counts
from splitwright.operators.splits import sequential_split, stratified_holdout, stratified_kfold
from splitwright.plans import datasets as ds
from splitwright.plans.specs import CLASSIFICATION_DATASETS, DATASETS, ED_VISITS, GLYPHS, HOUSEHOLD_POWER, NET_FLOWS
from splitwright.plans.specs import assigned
from splitwright.sources.tables import GLYPH_FEATURES, VITAL_MEASURES, read_table

K = 10

# ---------------------------------------------------------------------------------------
# Prepared tables
# ---------------------------------------------------------------------------------------

flow_records_prepared = ds.flow_records_prepared
glyph_samples_prepared = ds.glyph_samples_prepared
power_readings_prepared = ds.power_readings_prepared
vitals_numeric = ds.vitals_numeric
stay_vital_stats = ds.stay_vital_stats
stay_triage_acuity = ds.stay_triage_acuity
stay_indicators = ds.stay_indicators
stay_binary_label = ds.stay_binary_label


def stay_feature_medians(spark: SparkSession, tables: str) -> DataFrame:
    """Exact median and null count of every numeric feature of the labelled per-stay rows."""
    return ds.stay_feature_medians(spark, tables, approx=False)


def stay_feature_medians_approx(spark: SparkSession, tables: str) -> DataFrame:
    """As :func:`stay_feature_medians` with ``percentile_approx`` (rank error at most n / 10000)."""
    return ds.stay_feature_medians(spark, tables, approx=True)


def ed_stay_features(spark: SparkSession, tables: str) -> DataFrame:
    """The published per-stay table: at most its first 100,000 rows by ``stay_id``."""
    return ds.ed_stay_features(spark, tables, cap=ds.STAY_ROW_CAP)


def ed_stay_features_all(spark: SparkSession, tables: str) -> DataFrame:
    """The per-stay feature table with every labelled stay, however many there are."""
    return ds.ed_stay_features(spark, tables)


def ed_stay_features_approx_fill(spark: SparkSession, tables: str) -> DataFrame:
    """The per-stay feature table with nulls filled by approximate medians."""
    return ds.ed_stay_features(spark, tables, approx=True, cap=ds.STAY_ROW_CAP)


# ---------------------------------------------------------------------------------------
# Split assignments
# ---------------------------------------------------------------------------------------

def flow_split_assignment(spark: SparkSession, tables: str) -> DataFrame:
    """Stratified train/val/test split and ten folds of the labelled flows."""
    return assigned(spark, tables, NET_FLOWS).select("flow_id", "attack_type", "split", "fold")


def glyph_split_assignment(spark: SparkSession, tables: str) -> DataFrame:
    """Stratified split and folds of every glyph sample; repeated rows are separate rows."""
    return assigned(spark, tables, GLYPHS).select(*GLYPH_FEATURES, "letter", "split", "fold")


def ed_split_assignment(spark: SparkSession, tables: str) -> DataFrame:
    """Stratified split and folds of the per-stay feature rows by the binary label."""
    return assigned(spark, tables, ED_VISITS).select("stay_id", "disposition", "split", "fold")


def power_split_assignment(spark: SparkSession, tables: str) -> DataFrame:
    """File-order split of the cleaned readings with ten contiguous training folds."""
    return assigned(spark, tables, HOUSEHOLD_POWER).select("reading_id", "split", "fold")


def flow_stratified_holdout(spark: SparkSession, tables: str, seed: int = 42) -> DataFrame:
    """Two-way 80/20 stratified split of the flows; every non-null class is kept."""
    flows = ds.flow_records_prepared(spark, tables).select("flow_id", "attack_type")
    return stratified_holdout(flows, "attack_type", ["flow_id"], seed=seed).select("flow_id", "attack_type", "side")


def glyph_stratified_kfold(spark: SparkSession, tables: str, k: int = K, seed: int = 42) -> DataFrame:
    """Ten stratified folds over all glyph samples, no holdout."""
    glyphs = ds.glyph_samples_prepared(spark, tables)
    out = stratified_kfold(glyphs, "letter", ["letter", *GLYPH_FEATURES], k=k, seed=seed)
    return out.select(*GLYPH_FEATURES, "letter", "fold")


def reading_instant(date: str = "date", time: str = "time"):
    """The recorded instant of a reading from a day-first ``d/m/yyyy`` date and ``HH:MM:SS`` time.

    Returns ``(timestamp_ntz, seconds)``: the instant, and a whole number of seconds since
    1970-01-01 that never decreases with it (used to bucket the rank).  Malformed text gives null.
    """
    d = F.split(F.col(date), "/")
    t = F.split(F.col(time), ":")
    y, m, dd = d.getItem(2).try_cast("int"), d.getItem(1).try_cast("int"), d.getItem(0).try_cast("int")
    hh, mi, ss = t.getItem(0).try_cast("int"), t.getItem(1).try_cast("int"), t.getItem(2).try_cast("int")
    ts = F.try_make_timestamp_ntz(y, m, dd, hh, mi, ss)
    day = F.make_date(y, m, dd)
    seconds = F.datediff(day, F.lit("1970-01-01").cast("date")).cast("long") * 86400 + hh * 3600 + mi * 60 + ss
    return ts, F.when(ts.isNotNull(), seconds)


def power_time_ordered_split(spark: SparkSession, tables: str, k: int = K) -> DataFrame:
    """Split and blocked folds of the readings ranked by recorded instant, ties by ``reading_id``.

    Readings whose date and time form no instant come after all others, by ``reading_id``.
    """
    return time_ordered(ds.power_readings_prepared(spark, tables).select("reading_id", "date", "time"), k).select(
        "reading_id", "reading_at", "split", "fold")


def time_ordered(readings: DataFrame, k: int) -> DataFrame:
    """Readings with ``reading_at``, ``split`` and ``fold`` by recorded instant."""
    ts, seconds = reading_instant()
    readings = readings.select("*", ts.alias("reading_at"), seconds.alias("_seconds"))
    latest = readings.agg(F.max("_seconds")).first()[0] or 0
    readings = readings.withColumn("_seconds", F.coalesce("_seconds", F.lit(latest + 1)))
    return sequential_split(readings, ["_seconds", "reading_id"], bucket_value=F.col("_seconds"), k=k).drop("_seconds")


def power_forward_cv(spark: SparkSession, tables: str, k: int = K) -> DataFrame:
    """Cross-validation of the readings that never trains on the future: all earlier folds train, the next validates."""
    readings = ds.power_readings_prepared(spark, tables)
    rows = forward_iterations(time_ordered(readings, k).where(F.col("split") == "train"), k)
    return rows.select("iteration", "role", "reading_id", "reading_at", *[c for c in readings.columns if c != "reading_id"])


# ---------------------------------------------------------------------------------------
# Meter-reading reports
# ---------------------------------------------------------------------------------------

def _power_assigned_rows(spark: SparkSession, tables: str) -> DataFrame:
    return assigned(spark, tables, HOUSEHOLD_POWER)


def power_fold_sizes(spark: SparkSession, tables: str, k: int = K) -> DataFrame:
    """Training rows per blocked fold (0 when empty) and their total."""
    return R.fold_size_table(HOUSEHOLD_POWER.counts(spark, tables, k), k)


def power_fold_ranges(spark: SparkSession, tables: str, k: int = K) -> DataFrame:
    """First and last reading (id, date, time) of each training fold and of val and test."""
    rows = _power_assigned_rows(spark, tables)
    part = F.when(F.col("split") == "train", F.concat(F.lit("fold_"), F.col("fold").cast("string"))).otherwise(F.col("split"))
    stats = rows.groupBy(part.alias("part")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("reading_id").alias("first_reading_id"),
        F.max("reading_id").alias("last_reading_id"),
        F.min_by("date", "reading_id").alias("first_date"),
        F.min_by("time", "reading_id").alias("first_time"),
        F.max_by("date", "reading_id").alias("last_date"),
        F.max_by("time", "reading_id").alias("last_time"),
    )
    names = [f"fold_{i}" for i in range(1, k + 1)] + ["val", "test"]
    parts = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "part string, _order int")
    out = parts.join(stats, "part", "left").withColumn("rows", F.coalesce("rows", F.lit(0)).cast("long"))
    return out.orderBy("_order").drop("_order")


def meter_split_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Readings of each meter per split; one hash aggregate with map-side partials, so the hot meter is spread."""
    rows = _power_assigned_rows(spark, tables)
    return rows.groupBy("meter_id").agg(
        *[F.count_if(F.col("split") == s).cast("long").alias(f"{s}_rows") for s in R.SPLITS]
    )


def power_split_target_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Rows, target mean/min/max and missing voltage per split (empty splits included)."""
    rows = _power_assigned_rows(spark, tables)
    stats = rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("global_active_power").alias("mean_target"),
        F.min("global_active_power").alias("min_target"),
        F.max("global_active_power").alias("max_target"),
        F.count_if(F.col("voltage").isNull()).cast("long").alias("n_missing_voltage"),
    )
    names = spark.createDataFrame([(s, i) for i, s in enumerate(R.SPLITS)], "split string, _order int")
    out = names.join(stats, "split", "left").withColumns({
        "rows": F.coalesce("rows", F.lit(0)).cast("long"),
        "n_missing_voltage": F.coalesce("n_missing_voltage", F.lit(0)).cast("long"),
    })
    return out.orderBy("_order").select("split", "rows", "mean_target", "min_target", "max_target", "n_missing_voltage")


def power_dropped_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine of readings whose target does not parse, with the reason."""
    raw = read_table(spark, tables, "power_readings")
    target = F.col("global_active_power")
    dropped = raw.where(~is_decimal_text(target))
    reason = (
        F.when(target == "?", F.lit("unrecorded"))
        .when(target.isNull() | (target.rlike(r"^\s*$")), F.lit("empty"))
        .otherwise(F.lit("unparsable"))
    )
    return dropped.select("reading_id", "meter_id", target.alias("raw_value"), reason.alias("reason"))


def power_late_split_moves(spark: SparkSession, tables: str) -> DataFrame:
    """Per part of the file-order split, late readings whose recorded time belongs in an earlier part."""
    _, seconds = reading_instant()
    readings = ds.power_readings_prepared(spark, tables).select("meter_id", "reading_id", seconds.alias("_seconds"))
    late = late_rows(readings, "meter_id", "reading_id", "_seconds").select("reading_id", LATE)
    by_time = power_time_ordered_split(spark, tables).select("reading_id", F.col("split").alias("_time_split"))
    rows = power_split_assignment(spark, tables).join(by_time, "reading_id").join(late, "reading_id")
    order = lambda c: F.array_position(F.lit(list(R.SPLITS)), F.col(c))
    counts = rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col(LATE)).alias("late_rows"),
        F.count_if(F.col(LATE) & (order("_time_split") < order("split"))).alias("moved_rows"))
    names = spark.createDataFrame([(s,) for s in R.SPLITS], "split string")
    return names.join(counts, "split", "left").select("split", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows", "late_rows", "moved_rows")])


def power_late_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Per meter, readings recorded earlier than a reading that precedes them in file order.

    The file-order split assumes the file is in time order; a late line lands in a later
    part than its recorded time says.  ``max_lag_seconds`` is how far back the latest such
    line reaches; readings whose date or time does not parse are counted apart and never late.
    """
    _, seconds = reading_instant()
    readings = ds.power_readings_prepared(spark, tables).select("meter_id", "reading_id", seconds.alias("_seconds"))
    rows = late_rows(readings, "meter_id", "reading_id", "_seconds")
    return rows.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("_seconds").isNull()).cast("long").alias("unparsed_times"),
        F.count_if(F.col(LATE)).cast("long").alias("late_readings"),
        F.max(LAG).alias("max_lag_seconds"),
        F.min(F.when(F.col(LATE), F.col("reading_id"))).alias("first_late_reading_id"),
    )


# ---------------------------------------------------------------------------------------
# Per-stay table reports
# ---------------------------------------------------------------------------------------

def vitals_parse_failures(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct non-null raw vital value that does not parse, per measure, with its count."""
    vitals = read_table(spark, tables, "ed_vitals")
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in VITAL_MEASURES])
    long = vitals.select(F.inline(entries))
    bad = long.where(F.col("raw_value").isNotNull() & ~F.col("raw_value").rlike(DECIMAL_TEXT_PATTERN))
    return bad.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("n"))


def ed_join_losses(spark: SparkSession, tables: str, cap: int = ds.STAY_ROW_CAP) -> DataFrame:
    """Row counts at each step of building the per-stay table, in one row."""
    stays = read_table(spark, tables, "ed_stays").select("stay_id", "disposition")
    vitals = read_table(spark, tables, "ed_vitals").select("stay_id")
    triage = read_table(spark, tables, "ed_triage").select("stay_id")
    vital_counts = vitals.groupBy("stay_id").agg(F.count(F.lit(1)).alias("nv"))
    triage_counts = triage.groupBy("stay_id").agg(F.count(F.lit(1)).alias("nt"))
    per_stay = stays.join(vital_counts, "stay_id", "left").join(triage_counts, "stay_id", "left")
    labelled = F.col("disposition").isin(list(ds.STAY_LABELS))
    joined = F.when(F.col("nv").isNotNull(), F.greatest(F.coalesce("nt", F.lit(0)), F.lit(1)))
    stay_side = per_stay.agg(
        F.count(F.lit(1)).alias("stays"),
        F.count_if(F.col("nv").isNull()).cast("long").alias("stays_without_vitals"),
        F.count_if(F.col("nt").isNull()).cast("long").alias("stays_without_triage"),
        F.count_if(F.col("nt") >= 2).cast("long").alias("stays_with_several_triage"),
        F.coalesce(F.sum(joined), F.lit(0)).cast("long").alias("joined_rows"),
        F.coalesce(F.sum(F.when(labelled, joined)), F.lit(0)).cast("long").alias("labelled_rows"),
    )
    unknown = vital_counts.join(stays.select("stay_id"), "stay_id", "left_anti").agg(
        F.coalesce(F.sum("nv"), F.lit(0)).cast("long").alias("vital_rows_unknown_stay"))
    both = stay_side.unionByName(unknown, allowMissingColumns=True)
    out = both.agg(*[F.max(c).alias(c) for c in both.columns])
    return out.select("stays", "stays_without_vitals", "vital_rows_unknown_stay", "stays_without_triage",
                      "stays_with_several_triage", "joined_rows", "labelled_rows",
                      F.least("labelled_rows", F.lit(cap).cast("long")).alias("final_rows"))


def ed_duplicate_triage(spark: SparkSession, tables: str) -> DataFrame:
    """Stays with two or more triage rows, and which triage columns disagree between them.

    Each such stay gives one per-stay feature row per triage row.  A column differs when its
    rows hold more than one value, a missing value (null or NaN) counting as one value.  Only
    partial aggregates (count, min, max) are used, so a stay with very many rows is combined
    map-side before it moves.
    """
    triage = read_table(spark, tables, "ed_triage").where(F.col("stay_id").isNotNull())
    compared = [c for c in triage.columns if c != "stay_id"]
    floating = {f.name for f in triage.schema.fields if isinstance(f.dataType, (T.FloatType, T.DoubleType))}
    # Floating NaN is a missing value here, as everywhere else in the per-stay table.
    triage = triage.select("stay_id", *[F.nanvl(c, F.lit(None)).alias(c) if c in floating else F.col(c)
                                        for c in compared])
    per_stay = triage.groupBy("stay_id").agg(
        F.count(F.lit(1)).alias("triage_rows"),
        *[F.count(c).alias(f"_n_{c}") for c in compared],
        *[F.min(c).alias(f"_lo_{c}") for c in compared],
        *[F.max(c).alias(f"_hi_{c}") for c in compared],
    ).where(F.col("triage_rows") >= 2)

    def differs(c: str):
        n = F.col(f"_n_{c}")
        return (F.col(f"_lo_{c}") != F.col(f"_hi_{c}")) | ((n > 0) & (n < F.col("triage_rows")))

    names = F.filter(F.array(*[F.when(differs(c), F.lit(c)) for c in compared]), lambda x: x.isNotNull())
    return per_stay.select("stay_id", "triage_rows", names.alias("differing_columns"),
                           F.size(names).alias("differing_count"))


def ed_split_label_balance(spark: SparkSession, tables: str) -> DataFrame:
    """Admitted (1) and home (0) rows within each split of the per-stay table."""
    counts = ED_VISITS.counts(spark, tables).groupBy("split").agg(
        F.sum(F.when(F.col("label") == "1", F.col("n"))).alias("admitted"),
        F.sum(F.when(F.col("label") == "0", F.col("n"))).alias("home"),
    )
    names = spark.createDataFrame([(s, i) for i, s in enumerate(R.SPLITS)], "split string, _order int")
    out = names.join(counts, "split", "left").withColumns({
        "admitted": F.coalesce("admitted", F.lit(0)).cast("long"), "home": F.coalesce("home", F.lit(0)).cast("long")})
    return out.orderBy("_order").select("split", "admitted", "home")


# ---------------------------------------------------------------------------------------
# Classification-dataset reports
# ---------------------------------------------------------------------------------------

def _labelled(spark: SparkSession, tables: str) -> list[tuple[str, DataFrame]]:
    """Each classification dataset's prepared rows with the label as text in column ``label``."""
    out = []
    for spec in CLASSIFICATION_DATASETS:
        out.append((spec.name, spec.label_rows(spark, tables).select(R.label_text(spec.label).alias("label"))))
    return out


def _assigned_labelled(spark: SparkSession, tables: str) -> list[tuple[str, DataFrame]]:
    """Each classification dataset's counts of label, split and fold."""
    return [(spec.name, spec.counts(spark, tables)) for spec in CLASSIFICATION_DATASETS]


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def flow_rare_classes(spark: SparkSession, tables: str, min_count: int = NET_FLOWS.min_count) -> DataFrame:
    """Attack types with fewer than ``min_count`` flows, which the stratified split drops."""
    counts = split_class_counts(ds.flow_records_prepared(spark, tables), "attack_type")
    return counts.where(F.col("n") < min_count).select("attack_type", F.col("n").cast("long"))


def dataset_class_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Rows per non-null class of each classification dataset and their share."""
    frames = []
    for name, rows in _labelled(spark, tables):
        counts = rows.where(F.col("label").isNotNull()).groupBy("label").agg(F.count(F.lit(1)).alias("n"))
        frames.append(R.with_share(counts, []).select(F.lit(name).alias("dataset"), "label", "n", "share"))
    return _union(frames)


def dataset_class_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Classes, smallest class, kept rows and classes, and null labels of each classification dataset."""
    frames = []
    for spec, (name, rows) in zip(CLASSIFICATION_DATASETS, _labelled(spark, tables)):
        frames.append(R.class_summary(rows, "label", spec.min_count).select(F.lit(name).alias("dataset"), "*"))
    return _union(frames)


def dataset_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Rows, columns (features plus label), features and classes of each prepared dataset."""
    frames = []
    for spec in DATASETS.values():
        columns = len([c for c in spec.columns(spark, tables).names if c not in spec.key])
        classes = (F.count_distinct(spec.label) if spec.stratified else F.lit(None)).cast("long")
        frames.append(spec.label_rows(spark, tables).agg(
            F.lit(spec.name).alias("dataset"), F.count(F.lit(1)).alias("rows"),
            F.lit(columns).cast("int").alias("columns"), F.lit(columns - 1).cast("int").alias("features"),
            classes.alias("n_classes"),
        ))
    return _union(frames)


def prepared_schemas(spark: SparkSession, tables: str) -> DataFrame:
    """Column, Spark type and role (key, label, feature) of every prepared dataset, in column order.

    Only the schemas of the lazy plans are inspected; no data is read.
    """
    rows = []
    for spec in DATASETS.values():
        for pos, f in enumerate(spec.columns(spark, tables).fields, start=1):
            role = "key" if f.name in spec.key else "label" if f.name == spec.label else "feature"
            rows.append((spec.name, pos, f.name, f.dataType.simpleString(), role))
    return spark.createDataFrame(rows, "dataset string, position int, column_name string, data_type string, role string")


def top_classes(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent non-null classes of each classification dataset."""
    frames = []
    for name, rows in _labelled(spark, tables):
        counts = rows.where(F.col("label").isNotNull()).groupBy("label").agg(F.count(F.lit(1)).alias("n"))
        frames.append(R.top_k(counts, [], "label", k).select(F.lit(name).alias("dataset"), "rank", "label", "n"))
    return _union(frames)


def split_class_shares(spark: SparkSession, tables: str) -> DataFrame:
    """Class counts and shares within each split of every classification dataset."""
    frames = []
    for name, rows in _assigned_labelled(spark, tables):
        counts = rows.groupBy("split", "label").agg(F.sum("n").alias("n"))
        frames.append(R.with_share(counts, ["split"]).select(F.lit(name).alias("dataset"), "split", "label", "n", "share"))
    return _union(frames)


def top_classes_per_split(spark: SparkSession, tables: str, k: int = 3) -> DataFrame:
    """The ``k`` largest classes within each split of every classification dataset."""
    frames = []
    for name, rows in _assigned_labelled(spark, tables):
        counts = R.with_share(rows.groupBy("split", "label").agg(F.sum("n").alias("n")), ["split"])
        top = R.top_k(counts, ["split"], "label", k)
        frames.append(top.select(F.lit(name).alias("dataset"), "split", "rank", "label", "n", "share"))
    return _union(frames)


def fold_class_counts(spark: SparkSession, tables: str, k: int = K) -> DataFrame:
    """Class counts (0 included) and shares within each training fold of the classification datasets."""
    frames = []
    for name, rows in _assigned_labelled(spark, tables):
        frames.append(R.fold_class_table(rows, "label", k).select(F.lit(name).alias("dataset"), "fold", "label", "n", "share"))
    return _union(frames)


def stratified_fold_size_profile(spark: SparkSession, tables: str, k: int = K) -> DataFrame:
    """Training rows and the ten fold sizes in ascending order of each stratified dataset."""
    frames = []
    for name, rows in _assigned_labelled(spark, tables):
        frames.append(R.sorted_fold_sizes(rows, "fold", k).select(F.lit(name).alias("dataset"), "*"))
    return _union(frames)


def split_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """Rows and percentage per split of every dataset, empty splits included."""
    frames = []
    for spec in DATASETS.values():
        sizes = R.split_size_table(spec.counts(spark, tables))
        frames.append(sizes.select(F.lit(spec.name).alias("dataset"), "split", "rows", "percent"))
    return _union(frames)


def glyph_repeated_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Glyph samples that occur more than once, with their number of copies."""
    glyphs = read_table(spark, tables, "glyph_samples")
    cols = ["letter", *GLYPH_FEATURES]
    return glyphs.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def flow_missing_values(spark: SparkSession, tables: str) -> DataFrame:
    """Missing values per column of the prepared flows (NaN counted as missing)."""
    return R.missing_values(ds.flow_records_prepared(spark, tables))


def dataset_info(spark: SparkSession, tables: str, datasets=tuple(DATASETS)) -> DataFrame:
    """Descriptions of each exported dataset in every language present; datasets without notes get empty maps."""
    notes = read_table(spark, tables, "dataset_notes").dropDuplicates(["dataset", "lang"])
    info = notes.groupBy("dataset").agg(
        F.max(F.when(F.col("lang") == "en", F.col("full_name"))).alias("full_name"),
        F.max("target").alias("target"),
        F.max("task_type").alias("task_type"),
        F.map_from_entries(F.collect_list(F.struct("lang", "domain"))).alias("domain"),
        F.map_from_entries(F.collect_list(F.struct("lang", "description"))).alias("description"),
    )
    names = spark.createDataFrame([(d, i) for i, d in enumerate(datasets)], "dataset string, _order int")
    out = names.join(info, "dataset", "left")
    empty = F.create_map().cast("map<string,string>")
    return out.orderBy("_order").select(
        "dataset", "full_name", "target", "task_type",
        F.coalesce("domain", empty).alias("domain"), F.coalesce("description", empty).alias("description"))
