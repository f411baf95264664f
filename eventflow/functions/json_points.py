"""Sensor gateway messages: a JSON array of points ``{"p", "t", "v", "q"}``, all strings.

Parsing stays in Spark's JSON and VARIANT expressions. Spark's JSON readers stop
after the first complete value, so the payload is wrapped in an array and in an
object first: two arrays back to back, or trailing text, then fail to parse and
the message holds no points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.functions.time import col_of

POINT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
# Schema of a valid point: exactly the keys p, q, t, v, each a JSON string.
POINT_SHAPE = "OBJECT<p: STRING, q: STRING, t: STRING, v: STRING>"


def payload_elements(payload: str | Column) -> Column:
    """The elements of a payload that is exactly one JSON array, as variants.

    Null when the payload is null, empty, truncated, single-quoted or anything but one array. No
    text can close both wrappers early and still leave them whole, so brackets of its own don't
    help a broken payload. An object that repeats a key makes the whole payload invalid.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    text = col_of(payload)
    wrapped = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<array<variant>>", strict)
    closed = F.from_json(F.concat(F.lit('{"a":'), text, F.lit(',"z":1}')), "z int", strict)
    return F.when((F.size(wrapped) == 1) & (closed["z"] == 1), F.get(wrapped, 0))


def merge_concatenated_arrays(payload: str | Column) -> Column:
    """Messages written as arrays back to back: every ``][`` becomes ``,`` (also inside strings)."""
    return F.replace(col_of(payload), F.lit("]["), F.lit(","))


def explode_points(messages: DataFrame, payload: str = "payload", id_col: str = "msg_id") -> DataFrame:
    """One row per valid point: ``msg_id, pos, p, t_ms, v, q``.

    A point is kept when it is an object with exactly the string keys p, t, v, q,
    when ``trim(v)`` is not ``false``, and when ``t`` parses as
    ``yyyy-MM-dd HH:mm:ss.SSS`` (UTC, the session zone).
    """
    elems = messages.select(
        F.col(id_col).alias("msg_id"),
        F.posexplode(payload_elements(payload)).alias("pos", "j"),
    )
    shaped = elems.where(F.schema_of_variant("j") == POINT_SHAPE)
    points = shaped.select(
        "msg_id",
        "pos",
        F.variant_get("j", "$.p", "string").alias("p"),
        F.variant_get("j", "$.t", "string").alias("t"),
        F.variant_get("j", "$.v", "string").alias("v"),
        F.variant_get("j", "$.q", "string").alias("q"),
    )
    t_parsed = F.try_to_timestamp(F.col("t"), F.lit(POINT_TIME_FORMAT))
    return (
        points.where(F.trim(F.col("v")) != "false")
        .withColumn("t_ms", F.unix_millis(t_parsed))
        .where(F.col("t_ms").isNotNull() & F.regexp_like("t", F.lit(r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}\z")))
        .select("msg_id", F.col("pos").cast("int").alias("pos"), "p", "t_ms", "v", "q")
    )
