"""Declared schemas of the campaign tables and of the products.

Reading with a declared schema avoids a footer-sampling pass over thousands of
files and makes a type drift in one run file fail loudly instead of widening
silently.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


L, D, S, I = LongType(), DoubleType(), StringType(), IntegerType()

RUN_FILES = _struct(
    ("file_id", L), ("campaign", S), ("file_name", S), ("job_index", L),
    ("first_event", L), ("written_at", TimestampType()), ("size_bytes", L), ("host", S),
)
CONFIGURATION = _struct(("file_id", L), ("param_key", S), ("param_value", S))
PARTICLES = _struct(
    ("file_id", L), ("event_id", L), ("particle_id", L), ("particle_name", S),
    ("primary", BooleanType()), ("mother_id", L), ("initial_x", D), ("initial_y", D),
    ("initial_z", D), ("initial_t", D), ("kin_energy", D), ("creator_proc", S),
    ("initial_volume", S),
)
SNS_RESPONSE = _struct(
    ("file_id", L), ("event_id", L), ("sensor_id", L), ("time_bin", L), ("charge", L),
)
SNS_POSITIONS = _struct(
    ("file_id", L), ("sensor_id", L), ("sensor_name", S), ("x", D), ("y", D), ("z", D),
)
HITS = _struct(
    ("file_id", L), ("event_id", L), ("particle_id", L), ("hit_id", L), ("x", D),
    ("y", D), ("z", D), ("time", D), ("energy", D), ("label", S),
)
POSITIONS = _struct(("file_id", L), ("x", D), ("y", D), ("z", D))
PMTS = _struct(
    ("sensor_id", L), ("channel_id", L), ("pmt_label", S), ("active", I), ("x", D),
    ("y", D), ("adc_to_pes", D), ("noise_rms", D), ("sigma", D),
)
SIPMS = _struct(
    ("sensor_id", L), ("channel_id", L), ("active", I), ("x", D), ("y", D),
    ("adc_to_pes", D), ("sigma", D),
)

TABLES: dict[str, StructType] = {
    "run_files": RUN_FILES,
    "configuration": CONFIGURATION,
    "particles": PARTICLES,
    "sns_response": SNS_RESPONSE,
    "sns_positions": SNS_POSITIONS,
    "hits": HITS,
    "positions": POSITIONS,
    "pmts": PMTS,
    "sipms": SIPMS,
}

# The five tables every simulator run file carries.
RUN_TABLES = ("particles", "sns_response", "configuration", "hits", "sns_positions")

MOMENTS = _struct(
    ("sensor_id", L), ("x", D), ("y", D), ("z", D), ("N", L), ("sum", D), ("sum2", D),
)
FILE_MOMENTS = _struct(
    ("file_id", L), ("sensor_id", L), ("x", D), ("y", D), ("z", D), ("N", L),
    ("sum", D), ("sum2", D),
)
METADATA = _struct(("parameter", S), ("value", S))
