"""Independent SQL statements of what some jobs return, for checking them in DuckDB.

Each constant is plain SQL over the raw tables registered as views under their names.
They use simple windows and joins, without the bucketed ranks of the Spark jobs, so they
check those jobs independently.  Tests compare each job with its statement.
"""

from __future__ import annotations

from splitwright.functions.parsing import DECIMAL_TEXT_PATTERN
from splitwright.sources.tables import VITAL_MEASURES


def _number(c: str) -> str:
    return f"CAST(NULLIF(regexp_extract({c}, '{DECIMAL_TEXT_PATTERN}', 1), '') AS DOUBLE)"


VITALS_NUMERIC_SQL = (
    "SELECT subject_id, stay_id, charttime, "
    + ", ".join(f"{_number(c)} AS {c}" for c in VITAL_MEASURES)
    + " FROM ed_vitals"
)

STAY_INDICATORS_SQL = """
SELECT stay_id,
       CAST(coalesce(gender = 'M', false) AS INTEGER) AS gender_encoded,
       CAST(coalesce(arrival_transport = 'AMBULANCE', false) AS INTEGER) AS transport_ambulance
FROM ed_stays
"""

STAY_BINARY_LABEL_SQL = """
SELECT stay_id, CAST(disposition = 'ADMITTED' AS INTEGER) AS disposition
FROM ed_stays WHERE disposition IN ('ADMITTED', 'HOME')
"""

FLOW_RARE_CLASSES_SQL = """
SELECT attack_type, CAST(count(*) AS BIGINT) AS n
FROM flow_records WHERE attack_type IS NOT NULL
GROUP BY attack_type HAVING count(*) < 10
"""

POWER_DROPPED_READINGS_SQL = f"""
SELECT reading_id, meter_id, global_active_power AS raw_value,
       CASE WHEN global_active_power = '?' THEN 'unrecorded'
            WHEN global_active_power IS NULL OR regexp_full_match(global_active_power, '\\s*') THEN 'empty'
            ELSE 'unparsable' END AS reason
FROM power_readings
WHERE {_number('global_active_power')} IS NULL
"""

GLYPH_REPEATED_ROWS_SQL = (
    "SELECT letter, " + ", ".join(f"feature_{i}" for i in range(1, 17))
    + ", CAST(count(*) AS BIGINT) AS copies FROM glyph_samples GROUP BY ALL HAVING count(*) >= 2"
)

VITALS_PARSE_FAILURES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS raw_value, CAST(count(*) AS BIGINT) AS n FROM ed_vitals "
    f"WHERE {c} IS NOT NULL AND {_number(c)} IS NULL GROUP BY {c}"
    for c in VITAL_MEASURES
)

_POWER_RANKED = f"""
WITH kept AS (
    SELECT reading_id, meter_id FROM power_readings WHERE {_number('global_active_power')} IS NOT NULL
), ranked AS (
    SELECT reading_id, meter_id, row_number() OVER (ORDER BY reading_id) - 1 AS r, count(*) OVER () AS n FROM kept
), cut AS (
    SELECT *, (8 * n) // 10 AS train_n, n // 10 AS val_n, ((8 * n) // 10) // 10 AS size FROM ranked
)
SELECT reading_id, meter_id,
       CASE WHEN r < train_n THEN 'train' WHEN r < train_n + val_n THEN 'val' ELSE 'test' END AS split,
       CASE WHEN r < train_n THEN CAST(CASE WHEN size = 0 THEN 10 ELSE least(r // size, 9) + 1 END AS INTEGER) END AS fold
FROM cut
"""

POWER_SPLIT_ASSIGNMENT_SQL = f"SELECT reading_id, split, fold FROM ({_POWER_RANKED})"

POWER_FOLD_SIZES_SQL = f"""
WITH a AS ({_POWER_RANKED}),
folds AS (SELECT CAST(f AS INTEGER) AS fold FROM range(1, 11) t(f)),
per_fold AS (
    SELECT folds.fold, CAST(count(a.reading_id) AS BIGINT) AS rows
    FROM folds LEFT JOIN a ON a.fold = folds.fold GROUP BY folds.fold
)
SELECT fold, rows FROM per_fold
UNION ALL SELECT CAST(NULL AS INTEGER), CAST(sum(rows) AS BIGINT) FROM per_fold
"""

METER_SPLIT_COUNTS_SQL = f"""
SELECT meter_id,
       CAST(count(*) FILTER (WHERE split = 'train') AS BIGINT) AS train_rows,
       CAST(count(*) FILTER (WHERE split = 'val') AS BIGINT) AS val_rows,
       CAST(count(*) FILTER (WHERE split = 'test') AS BIGINT) AS test_rows
FROM ({_POWER_RANKED}) GROUP BY meter_id
"""

ED_JOIN_LOSSES_SQL = """
WITH v AS (SELECT stay_id, count(*) AS nv FROM ed_vitals GROUP BY stay_id),
t AS (SELECT stay_id, count(*) AS nt FROM ed_triage GROUP BY stay_id),
s AS (SELECT s.stay_id, s.disposition, v.nv, t.nt FROM ed_stays s
      LEFT JOIN v ON v.stay_id = s.stay_id LEFT JOIN t ON t.stay_id = s.stay_id),
joined AS (SELECT s.stay_id, s.disposition FROM ed_stays s
           JOIN (SELECT DISTINCT stay_id FROM ed_vitals) vv ON vv.stay_id = s.stay_id
           LEFT JOIN ed_triage tt ON tt.stay_id = s.stay_id)
SELECT
  CAST((SELECT count(*) FROM s) AS BIGINT) AS stays,
  CAST((SELECT count(*) FROM s WHERE nv IS NULL) AS BIGINT) AS stays_without_vitals,
  CAST((SELECT count(*) FROM ed_vitals WHERE stay_id NOT IN (SELECT stay_id FROM ed_stays)) AS BIGINT)
      AS vital_rows_unknown_stay,
  CAST((SELECT count(*) FROM s WHERE nt IS NULL) AS BIGINT) AS stays_without_triage,
  CAST((SELECT count(*) FROM s WHERE nt >= 2) AS BIGINT) AS stays_with_several_triage,
  CAST((SELECT count(*) FROM joined) AS BIGINT) AS joined_rows,
  CAST((SELECT count(*) FROM joined WHERE disposition IN ('ADMITTED', 'HOME')) AS BIGINT) AS labelled_rows,
  CAST(least((SELECT count(*) FROM joined WHERE disposition IN ('ADMITTED', 'HOME')), 100000) AS BIGINT) AS final_rows
"""

DATASET_CLASS_COUNTS_SQL = """
WITH ed AS (
    SELECT CAST(CAST(s.disposition = 'ADMITTED' AS INTEGER) AS VARCHAR) AS label, s.stay_id
    FROM ed_stays s
    JOIN (SELECT DISTINCT stay_id FROM ed_vitals) v ON v.stay_id = s.stay_id
    LEFT JOIN ed_triage t ON t.stay_id = s.stay_id
    WHERE s.disposition IN ('ADMITTED', 'HOME')
    ORDER BY s.stay_id LIMIT 100000
), labelled AS (
    SELECT 'net_flows' AS dataset, attack_type AS label FROM flow_records WHERE attack_type IS NOT NULL
    UNION ALL SELECT 'glyphs', letter FROM glyph_samples WHERE letter IS NOT NULL
    UNION ALL SELECT 'ed_visits', label FROM ed
), counts AS (
    SELECT dataset, label, CAST(count(*) AS BIGINT) AS n FROM labelled GROUP BY dataset, label
)
SELECT dataset, label, n, n / sum(n) OVER (PARTITION BY dataset) AS share FROM counts
"""

_STATS = {
    "heartrate": ("mean", "std", "min", "max", "count"),
    "resprate": ("mean", "std", "min", "max"),
    "o2sat": ("mean", "std", "min", "max"),
    "sbp": ("mean", "std", "min", "max"),
    "dbp": ("mean", "std", "min", "max"),
    "temperature": ("mean", "std"),
    "pain": ("mean", "max"),
}
_SQL_STAT = {"mean": "avg", "std": "stddev_samp", "min": "min", "max": "max", "count": "count"}

# Per-stay statistics of the parsed vital signs.  Means and deviations depend on summation
# order, so compare them after rounding.
STAY_VITAL_STATS_SQL = (
    "WITH v AS (" + VITALS_NUMERIC_SQL + ") SELECT stay_id, "
    + ", ".join(f"{_SQL_STAT[s]}({m}) AS {m}_{s}" for m, stats in _STATS.items() for s in stats)
    + " FROM v WHERE stay_id IS NOT NULL GROUP BY stay_id"
)

_STAY_NUMERIC = [f"{m}_{s}" for m, stats in _STATS.items() for s in stats] + [
    "acuity", "gender_encoded", "transport_ambulance"]

# Labelled per-stay rows before median filling and the row cap.
STAY_FEATURE_ROWS_SQL = (
    "WITH st AS (" + STAY_VITAL_STATS_SQL + ")"
    " SELECT st.*, t.acuity,"
    " CAST(coalesce(s.gender = 'M', false) AS INTEGER) AS gender_encoded,"
    " CAST(coalesce(s.arrival_transport = 'AMBULANCE', false) AS INTEGER) AS transport_ambulance"
    " FROM ed_stays s JOIN st ON st.stay_id = s.stay_id LEFT JOIN ed_triage t ON t.stay_id = s.stay_id"
    " WHERE s.disposition IN ('ADMITTED', 'HOME')"
)

# Exact median (mean of the two middle values) and null count of every numeric feature.
STAY_FEATURE_MEDIANS_SQL = (
    "WITH rows AS (" + STAY_FEATURE_ROWS_SQL + ") "
    + " UNION ALL ".join(
        f"SELECT '{c}' AS feature, CAST(quantile_cont(CAST({c} AS DOUBLE), 0.5) AS DOUBLE) AS median, "
        f"CAST(count(*) - count({c}) AS BIGINT) AS n_missing FROM rows"
        for c in _STAY_NUMERIC
    )
)

# Job name -> statement, for the jobs that have one.
POWER_LATE_READINGS_SQL = f"""
WITH readings AS (
    SELECT meter_id, reading_id,
           epoch(try_strptime(date || ' ' || time, '%d/%m/%Y %H:%M:%S'))::BIGINT AS s
    FROM power_readings WHERE {_number('global_active_power')} IS NOT NULL
), prior AS (
    SELECT *, max(s) OVER (PARTITION BY meter_id ORDER BY reading_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p
    FROM readings
), lagged AS (
    SELECT *, CASE WHEN s < p THEN p - s END AS lag FROM prior
)
SELECT meter_id, count(*) AS readings, count(*) FILTER (WHERE s IS NULL) AS unparsed_times,
       count(lag) AS late_readings, max(lag) AS max_lag_seconds,
       min(reading_id) FILTER (WHERE lag IS NOT NULL) AS first_late_reading_id
FROM lagged GROUP BY meter_id
"""

# Triage columns compared between the rows of one stay, in table order; True marks a
# floating column whose NaN counts as missing.
_TRIAGE_COMPARED = (("subject_id", False), ("temperature", True), ("heartrate", True), ("resprate", True),
                    ("o2sat", True), ("sbp", True), ("dbp", True), ("pain", False), ("acuity", True),
                    ("chiefcomplaint", False))


def _triage_value(c: str, floating: bool) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if floating else c


ED_DUPLICATE_TRIAGE_SQL = (
    "WITH t AS (SELECT stay_id, "
    + ", ".join(f"{_triage_value(c, f)} AS {c}" for c, f in _TRIAGE_COMPARED)
    + " FROM ed_triage WHERE stay_id IS NOT NULL), d AS (SELECT stay_id, count(*) AS triage_rows, list_filter(["
    + ", ".join(f"CASE WHEN count(DISTINCT {c}) > 1 OR (count({c}) > 0 AND count({c}) < count(*)) THEN '{c}' END"
                for c, _ in _TRIAGE_COMPARED)
    + "], lambda x: x IS NOT NULL) AS differing_columns FROM t GROUP BY stay_id HAVING count(*) >= 2) "
    "SELECT stay_id, triage_rows, differing_columns, len(differing_columns) AS differing_count FROM d"
)

REFERENCE_SQL = {
    "power_late_readings": POWER_LATE_READINGS_SQL,
    "ed_duplicate_triage": ED_DUPLICATE_TRIAGE_SQL,
    "vitals_numeric": VITALS_NUMERIC_SQL,
    "stay_indicators": STAY_INDICATORS_SQL,
    "stay_binary_label": STAY_BINARY_LABEL_SQL,
    "flow_rare_classes": FLOW_RARE_CLASSES_SQL,
    "power_dropped_readings": POWER_DROPPED_READINGS_SQL,
    "glyph_repeated_rows": GLYPH_REPEATED_ROWS_SQL,
    "vitals_parse_failures": VITALS_PARSE_FAILURES_SQL,
    "power_split_assignment": POWER_SPLIT_ASSIGNMENT_SQL,
    "power_fold_sizes": POWER_FOLD_SIZES_SQL,
    "meter_split_counts": METER_SPLIT_COUNTS_SQL,
    "ed_join_losses": ED_JOIN_LOSSES_SQL,
    "dataset_class_counts": DATASET_CLASS_COUNTS_SQL,
}
