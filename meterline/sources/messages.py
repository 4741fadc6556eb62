"""Queue messages: JSON bodies decoded into typed readings.

A body is valid when, ignoring surrounding white space, it is one JSON object
and nothing else, its ``timeday`` is an integer or a string holding only an
integer, and each sensor is a number that its column can hold.  Sensor
fields may be integers or decimals, quoted or not; unknown fields are
ignored; absent or null sensors read 0.  Redeliveries (same ``msg_id``) and resends (new
``msg_id``, same ``seq``) carry the same reading and collapse to one row per
``(home_id, seq)``.  Invalid bodies go to a rejects table with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.schema import READING_COLUMNS, SENSOR_TYPES, SENSORS

# Fields are read as text, so that quoted and bare numbers decode alike and a
# value that fits no column can be told from an absent one.
BODY_SCHEMA = T.StructType(
    [T.StructField("timeday", T.StringType(), True)]
    + [T.StructField(s, T.StringType(), True) for s in SENSORS]
)

INTEGER_TEXT = r"\A-?[0-9]+\z"

# Times of the years 1 to 9999, in epoch seconds.
FIRST_TIME, LAST_TIME = -62_135_596_800, 253_402_300_799

# Characters Java's regular-expression class \s counts as white space.
WHITE_SPACE = " \t\n\x0b\f\r"


def trimmed(body: str | Column) -> Column:
    """The body without surrounding white space (a character-set trim, no regex)."""
    c = F.col(body) if isinstance(body, str) else body
    return F.trim(c, F.lit(WHITE_SPACE))


def is_json_object(body: str | Column) -> Column:
    """The text is a JSON object with nothing after it.

    JSON functions stop at the end of the first value; a marker placed behind
    the body is found only if the body was that value.
    """
    c = F.col(body) if isinstance(body, str) else body
    marked = F.get_json_object(F.concat(F.lit("["), c, F.lit(',"~end~"]')), "$[1]")
    return F.json_object_keys(c).isNotNull() & F.coalesce(marked == "~end~", F.lit(False))


def with_parsed_body(rows: DataFrame, body: Column) -> DataFrame:
    """Add ``_p``, the fields of a JSON object as text and ``numbers``, its sensors as doubles; null if the body is no such object.

    Later steps refer to ``_p`` many times.  Spark would copy the parser into
    each place, so the parse stands in a generator, which runs once a row.  So
    does reading the sensors' text as numbers.
    """
    fields = F.when(is_json_object(body), F.from_json(body, BODY_SCHEMA))
    parsed = rows.select("*", F.explode(F.array(fields)).alias("_text"))
    numbers = F.struct(*[F.col(f"_text.{s}").try_cast("double").alias(s) for s in SENSORS])
    both = F.when(F.col("_text").isNotNull(), F.struct("_text.*", numbers.alias("numbers")))
    return parsed.select(*rows.columns, F.explode(F.array(both)).alias("_p"))


def sensor_value(parsed: str, sensor: str) -> Column:
    """A sensor's number in its column's type; null if absent or if it doesn't fit."""
    v = F.col(f"{parsed}.numbers.{sensor}")
    return F.when(F.abs(v) < float("inf"), v.try_cast(SENSOR_TYPES[sensor]))


def has_bad_sensor(parsed: str) -> Column:
    """Some sensor is present but no number that its column can hold."""
    bad = F.lit(False)
    for s in SENSORS:
        bad = bad | (F.col(f"{parsed}.{s}").isNotNull() & sensor_value(parsed, s).isNull())
    return bad


def sensor_values(parsed: str, *, fill_zero: bool) -> list[Column]:
    """Sensor columns of a parsed body cast to reading types."""
    out = []
    for s, dtype in SENSOR_TYPES.items():
        v = sensor_value(parsed, s)
        if fill_zero:
            v = F.coalesce(v, F.lit(0).cast(dtype))
        out.append(v.alias(s))
    return out


def classify_messages(messages: DataFrame) -> DataFrame:
    """Messages with ``_p`` (parsed body), ``timeday`` and ``reason`` (null if valid)."""
    parsed = with_parsed_body(messages, trimmed("body"))
    td = F.col("_p.timeday")
    seconds = td.try_cast("long")
    reason = (
        F.when(F.col("home_id").isNull() | F.col("seq").isNull(), F.lit("no home or place in its order"))
        .when(F.col("_p").isNull(), F.lit("body is not a JSON object"))
        .when(td.isNull(), F.lit("timeday missing"))
        .when(~td.rlike(INTEGER_TEXT), F.lit("timeday is not an integer"))
        .when(~F.coalesce(seconds.between(FIRST_TIME, LAST_TIME), F.lit(False)), F.lit("timeday out of range"))
        .when(has_bad_sensor("_p"), F.lit("a sensor is not a number in range"))
    )
    return parsed.withColumn("reason", reason).withColumn("timeday", F.when(F.col("reason").isNull(), seconds))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Typed readings, one per distinct ``(home_id, seq)`` with a valid message.

    De-duplication is a map-side-combined aggregate, so a message redelivered
    very many times collapses before the shuffle.
    """
    c = classify_messages(messages).filter(F.col("reason").isNull())
    return (
        c.select(
            "home_id",
            "seq",
            "timeday",
            F.timestamp_seconds("timeday").alias("ts"),
            *sensor_values("_p", fill_zero=True),
        )
        .dropDuplicates(["home_id", "seq"])
        .select(*READING_COLUMNS)
    )


def rejected_messages(messages: DataFrame) -> DataFrame:
    """``(msg_id, home_id, seq, body, reason)`` of messages that cannot be decoded."""
    return (
        classify_messages(messages)
        .filter(F.col("reason").isNotNull())
        .select("msg_id", "home_id", "seq", "body", "reason")
    )
