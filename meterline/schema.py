"""Names, types and constants shared by every job.

A reading is one wide row per sensor tick of one home.  Sensor fields that a
message leaves out read as 0; sparse late rows carry only the water sensor.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Sensor columns of a reading with their Spark types, in message order.
SENSOR_TYPES: dict[str, T.DataType] = {
    "th1": T.IntegerType(),
    "th2": T.IntegerType(),
    "hvac1": T.IntegerType(),
    "hvac2": T.IntegerType(),
    "miac1": T.IntegerType(),
    "miac2": T.IntegerType(),
    "etot": T.LongType(),
    "mov1": T.IntegerType(),
    "w1": T.DoubleType(),
    "wtot": T.LongType(),
}
SENSORS: list[str] = list(SENSOR_TYPES)

READING_SCHEMA = T.StructType(
    [
        T.StructField("home_id", T.LongType(), False),
        T.StructField("seq", T.LongType(), False),
        T.StructField("timeday", T.LongType(), False),
        T.StructField("ts", T.TimestampType(), False),
    ]
    + [T.StructField(name, dtype, True) for name, dtype in SENSOR_TYPES.items()]
)
READING_COLUMNS: list[str] = [f.name for f in READING_SCHEMA.fields]

SECONDS_PER_DAY = 86_400

# Arrival-gap thresholds, in seconds: a row at most two days behind the row
# that arrived before it is admitted to the water series; exactly two days
# feeds the two-day-late series; seven days or more the ten-day-late series
# (a ten-day-late row follows a two-day-late one, so its gap is eight days).
ADMIT_MAX_GAP_S = 2 * SECONDS_PER_DAY
TWO_DAY_GAP_S = 2 * SECONDS_PER_DAY
TEN_DAY_MIN_GAP_S = 7 * SECONDS_PER_DAY

# Divisor of the coarse time key: epoch seconds divided by the number of
# milliseconds in a day, so one key spans 1,000 days.
TIME_BUCKET_DIVISOR = 86_400_000

# Stored point times below this value are epoch seconds written by older
# writers; all others are epoch milliseconds.
SECONDS_TIMESTAMP_LIMIT = 10_000_000_000

# The 26 published series names.
RAW_METRICS = ["th1", "th2", "hvac1", "hvac2", "miac1", "miac2", "etot", "mov1", "w1", "wtot"]
DAILY_METRICS = [
    "avgTh1",
    "avgTh2",
    "sumHvac1",
    "sumHvac2",
    "sumMiac1",
    "sumMiac2",
    "maxEtot",
    "sumMov1",
    "sumW1",
    "maxWtot",
]
DERIVED_METRICS = ["diffMaxEtot", "diffMaxWtot", "aggDiffWto_DayW1", "aggDayEtot_Hvac_Miac"]
LATE_METRICS = ["twoDaysLateStreamW1", "tenDaysLateStreamW1"]
ALL_METRICS = RAW_METRICS + DAILY_METRICS + DERIVED_METRICS + LATE_METRICS

# The daily report's metric columns, in output order.
REPORT_METRICS = [
    "avgTh1",
    "avgTh2",
    "sumHvac1",
    "sumHvac2",
    "sumMiac1",
    "sumMiac2",
    "maxEtot",
    "sumMov1",
    "sumW1",
    "maxWtot",
    "diffMaxEtot",
    "diffMaxWtot",
    "aggDiffWto_DayW1",
    "aggDayEtot_Hvac_Miac",
]

# Appliance sums in the order the running total accumulates them.
APPLIANCE_METRICS = ["sumHvac1", "sumHvac2", "sumMiac1", "sumMiac2"]
