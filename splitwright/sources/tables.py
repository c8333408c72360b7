"""Readers for the raw input tables, each with its declared schema.

Reading with an explicit schema avoids an inference pass and pins the types the
preparation steps rely on (measures that the source wrote as text stay text until they
are parsed).  Tables live as ``<root>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


POWER_MEASURES = (
    "global_active_power", "global_reactive_power", "voltage", "global_intensity",
    "sub_metering_1", "sub_metering_2", "sub_metering_3",
)
VITAL_MEASURES = ("temperature", "heartrate", "resprate", "o2sat", "sbp", "dbp", "pain")

FLOW_COLUMNS = (
    ("flow_id", _L), ("orig_host", _S), ("id_orig_p", _I), ("id_resp_p", _I), ("proto", _S), ("service", _S),
    ("flow_duration", _D), ("fwd_pkts_tot", _L), ("bwd_pkts_tot", _L), ("fwd_data_pkts_tot", _L),
    ("bwd_data_pkts_tot", _L), ("fwd_pkts_per_sec", _D), ("bwd_pkts_per_sec", _D), ("flow_pkts_per_sec", _D),
    ("down_up_ratio", _D), ("fwd_header_size_tot", _L), ("flow_fin_flag_count", _I), ("flow_syn_flag_count", _I),
    ("flow_rst_flag_count", _I), ("payload_bytes_per_second", _D), ("fwd_iat_avg", _D), ("active_avg", _D),
    ("idle_avg", _D), ("fwd_init_window_size", _I), ("attack_type", _S),
)
GLYPH_FEATURES = tuple(f"feature_{i}" for i in range(1, 17))

RAW_SCHEMAS: dict[str, T.StructType] = {
    "power_readings": _schema(("reading_id", _L), ("meter_id", _S), ("date", _S), ("time", _S),
                              *[(c, _S) for c in POWER_MEASURES]),
    "flow_records": _schema(*FLOW_COLUMNS),
    "glyph_samples": _schema(("letter", _S), *[(c, _I) for c in GLYPH_FEATURES]),
    "ed_stays": _schema(("subject_id", _L), ("hadm_id", _L), ("stay_id", _L), ("intime", _S), ("outtime", _S),
                        ("gender", _S), ("race", _S), ("arrival_transport", _S), ("disposition", _S)),
    "ed_vitals": _schema(("subject_id", _L), ("stay_id", _L), ("charttime", _S), ("temperature", _S),
                         ("heartrate", _S), ("resprate", _S), ("o2sat", _S), ("sbp", _S), ("dbp", _S),
                         ("rhythm", _S), ("pain", _S)),
    "ed_triage": _schema(("subject_id", _L), ("stay_id", _L), ("temperature", _D), ("heartrate", _D),
                         ("resprate", _D), ("o2sat", _D), ("sbp", _D), ("dbp", _D), ("pain", _S), ("acuity", _D),
                         ("chiefcomplaint", _S)),
    "dataset_notes": _schema(("dataset", _S), ("table_name", _S), ("target", _S), ("task_type", _S), ("lang", _S),
                             ("full_name", _S), ("domain", _S), ("description", _S)),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema (plain read for other tables)."""
    reader = spark.read
    if name in RAW_SCHEMAS:
        reader = reader.schema(RAW_SCHEMAS[name])
    return reader.parquet(table_path(root, name))
