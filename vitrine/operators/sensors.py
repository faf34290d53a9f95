"""Turbine sensor files: first delivery per file name, validation, typed readings.

Each file name counts once: its earliest arrival (ties: the smallest body).
Winners and redeliveries are found by aggregation, so a file delivered many
times is reduced map-side rather than sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.timestamps import iso_ntz

REQUIRED_KEYS = ("idtemp", "powerfactor", "temperature", "timestamp")
PRESSURE_KEYS = ("hydraulicpressure", "hydraulicressure")  # preferred spelling first
TEXT_FIELDS = ("idtemp", "powerfactor", "hydraulicpressure", "temperature", "timestamp")
_PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?$"


def first_deliveries(readings: DataFrame) -> DataFrame:
    """One row per file name: the earliest arrival, ties broken by the smallest body."""
    win = readings.groupBy("file_name").agg(F.min(F.struct("arrived_at", "body")).alias("w"))
    return win.select("file_name", F.col("w.arrived_at").alias("arrived_at"), F.col("w.body").alias("body"))


def redeliveries(readings: DataFrame) -> DataFrame:
    """Every row of a file name other than the one that counts (exact copies included)."""
    groups = readings.groupBy("file_name", "arrived_at", "body").agg(F.count(F.lit(1)).alias("n"))
    win = first_deliveries(readings).select(
        "file_name", F.col("arrived_at").alias("w_at"), F.col("body").alias("w_body")
    )
    is_win = (F.col("arrived_at") == F.col("w_at")) & (F.col("body") == F.col("w_body"))
    extra = groups.join(win, "file_name").select(
        "file_name", "arrived_at", "body", (F.col("n") - F.when(is_win, 1).otherwise(0)).alias("extra")
    )
    return extra.where(F.col("extra") > 0).select(
        "file_name", "arrived_at", "body", F.explode(F.sequence(F.lit(1), F.col("extra"))).alias("_")
    ).drop("_")


def _value_text(body: Column, key: str) -> Column:
    """A top-level field's JSON text: strings unchanged, numbers as written, null as NULL.

    Parsing shortens numbers (``1.50`` to ``1.5``), so their text is looked up in the body: it
    is the one behind this key that has the parsed value.
    """
    value = F.col("fields")[key]
    is_number = F.schema_of_variant(F.try_variant_get("parsed", f"$.v.{key}", "variant")).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    written = F.regexp_extract_all(body, F.lit('"' + key + r'"\s*:\s*(-?[0-9][0-9.eE+\-]*)'), F.lit(1))
    # Within the filter, the type is looked up only where a number stands behind the key.
    same = F.filter(written, lambda x: is_number & (x.try_cast("double") == value.try_cast("double")))
    return F.coalesce(F.get(same, F.lit(0)), value)


def validate(deliveries: DataFrame) -> DataFrame:
    """Add ``reason`` (NULL when the body is a complete reading) and the five fields
    as JSON text, the pressure taken from either spelling."""
    body = F.col("body")
    # Within another object, text behind the body's first value is an error or adds a key.
    wrapped = F.concat(F.lit('{"v":'), body, F.lit(',"end":1}'))
    is_one_value = F.json_object_keys(wrapped).eqNullSafe(F.array(F.lit("v"), F.lit("end")))
    has = lambda k: F.coalesce(F.map_contains_key(F.col("fields"), F.lit(k)), F.lit(False))
    complete = F.lit(True)
    for key in REQUIRED_KEYS:
        complete = complete & has(key)
    complete = complete & (has(PRESSURE_KEYS[0]) | has(PRESSURE_KEYS[1]))
    # A filter on the reason doesn't pass an inline, so each body is parsed once.
    staged = deliveries.select("*", F.inline(F.array(F.struct(
        F.try_parse_json(wrapped).alias("parsed"), F.from_json(body, "map<string,string>").alias("fields")))))
    reason = (
        F.when(~body.rlike(r"(?U)\S"), F.lit("empty"))
        .when(F.col("parsed").isNull() | ~is_one_value, F.lit("not_json"))
        .when(F.col("fields").isNull(), F.lit("not_object"))
        .when(~complete, F.lit("missing_key"))
    )
    pressure = F.when(has(PRESSURE_KEYS[0]), _value_text(body, PRESSURE_KEYS[0])).otherwise(
        _value_text(body, PRESSURE_KEYS[1])
    )
    texts = {k: _value_text(body, k) for k in TEXT_FIELDS if k != "hydraulicpressure"}
    texts["hydraulicpressure"] = pressure
    return staged.select(
        *deliveries.columns, reason.alias("reason"), *[texts[k].alias(k) for k in TEXT_FIELDS]
    )


def sensor_rows(readings: DataFrame) -> DataFrame:
    """Accepted readings as text, one per file name (what the sensors table stores)."""
    checked = validate(first_deliveries(readings))
    return checked.where(F.col("reason").isNull()).select("file_name", *TEXT_FIELDS)


def _plain_double(c: Column) -> Column:
    return F.when(c.rlike(_PLAIN_NUMBER), c.try_cast("double"))


def parse_readings(readings: DataFrame) -> DataFrame:
    """Typed readings per accepted file: plain decimal numbers read as doubles,
    the reading time without zone, and whether the file arrived over an hour late."""
    return typed(validate(first_deliveries(readings)))


def typed(validated: DataFrame) -> DataFrame:
    """The complete readings of ``validated`` files, as :func:`parse_readings` returns them."""
    checked = validated.where(F.col("reason").isNull())
    ts = iso_ntz(F.col("timestamp"), fractions=False)
    return checked.select(
        "file_name", "idtemp",
        _plain_double(F.col("powerfactor")).alias("powerfactor"),
        _plain_double(F.col("hydraulicpressure")).alias("hydraulic_pressure"),
        _plain_double(F.col("temperature")).alias("temperature"),
        ts.alias("reading_ts"),
        "arrived_at",
        F.when(ts.isNotNull(), F.col("arrived_at") > ts + F.expr("INTERVAL 1 HOUR")).alias("late"),
    )


def rejects(readings: DataFrame) -> DataFrame:
    """Files that cannot be read as a complete reading, and redelivered copies."""
    bad = validate(first_deliveries(readings)).where(F.col("reason").isNotNull()).select(
        "file_name", "arrived_at", "reason", "body"
    )
    dups = redeliveries(readings).select("file_name", "arrived_at", F.lit("duplicate").alias("reason"), "body")
    return bad.unionByName(dups)
