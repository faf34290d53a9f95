"""Sensor files and catalog lines against brute-force readings in plain Python."""

import csv
import io
import json
import re

from tests.conftest import data_dir
from vitrine.operators import sensors
from vitrine.plans import connectors

KEYS = ("idtemp", "powerfactor", "temperature", "timestamp")


def brute_sensor(rows):
    first, dups = {}, []
    for r in sorted(rows, key=lambda r: (r["file_name"], r["arrived_at"], r["body"])):
        if r["file_name"] in first:
            dups.append(r)
        else:
            first[r["file_name"]] = r
    accepted, rejected = {}, {}
    for name, r in first.items():
        body = r["body"]
        if not body.strip():
            rejected[name] = "empty"
            continue
        try:
            obj = json.loads(body, parse_float=str, parse_int=str, parse_constant=lambda c: 1 / 0)
        except (ValueError, ZeroDivisionError):
            rejected[name] = "not_json"
            continue
        if not isinstance(obj, dict):
            rejected[name] = "not_object"
        elif any(k not in obj for k in KEYS) or ("hydraulicpressure" not in obj and "hydraulicressure" not in obj):
            rejected[name] = "missing_key"
        else:
            accepted[name] = obj
    return accepted, rejected, len(dups)


def _plain(v):
    return float(v) if isinstance(v, str) and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", v) else None


def test_sensor_parsing_matches_brute_force(spark):
    root = data_dir("sf0.01")
    rows = [r.asDict() for r in spark.read.parquet(f"{root}/sensor_readings.parquet").collect()]
    accepted, rejected, n_dups = brute_sensor(rows)
    got = {r.file_name: r for r in connectors.parse_sensor_readings(spark, root).collect()}
    assert set(got) == set(accepted)
    for name, obj in accepted.items():
        pressure = obj.get("hydraulicpressure", obj.get("hydraulicressure")) if "hydraulicpressure" in obj else obj.get("hydraulicressure")
        assert got[name].powerfactor == _plain(obj["powerfactor"])
        assert got[name].hydraulic_pressure == _plain(pressure)
        assert got[name].temperature == _plain(obj["temperature"])
    rej = connectors.sensor_rejects(spark, root).collect()
    assert {r.file_name: r.reason for r in rej if r.reason != "duplicate"} == rejected
    assert sum(1 for r in rej if r.reason == "duplicate") == n_dups


def brute_delimited(lines, pattern, sep, ncols):
    files = {}
    for r in lines:
        if re.match(pattern, r["file_name"]):
            files.setdefault(r["file_name"], []).append(r)
    out = {}
    for name, rs in files.items():
        for r in sorted(rs, key=lambda r: r["line_no"]):
            text = re.sub(r"\r$", "", r["line"])
            if r["line_no"] == 1 or text == "":
                continue
            fields = next(csv.reader(io.StringIO(text), delimiter=sep, quotechar='"', doublequote=True))
            fields = (fields + [None] * ncols)[:ncols]
            out[(name, r["line_no"])] = tuple(f if f else None for f in fields)
    return out


def test_catalog_parsing_matches_python_csv(spark):
    for sf in ("sf0.01", "odd"):
        root = data_dir(sf)
        lines = [r.asDict() for r in spark.read.parquet(f"{root}/catalog_lines.parquet").collect()]
        expected = brute_delimited(lines, r"^exports/catalogo_.*\.csv$", ";", 7)
        got = {(r.file_name, r.line_no): tuple(r)[2:] for r in connectors.convert_delimited_files(spark, root).collect()}
        assert got == expected
        feed = brute_delimited(lines, r"^exports/feed_.*\.csv$", ",", 6)
        copied = {(r.file_name, r.line_no): tuple(r)[2:] for r in connectors.csv_copy(spark, root).collect()}
        assert copied == feed


def test_catalog_json_round_trip(spark):
    root = data_dir("sf0.01")
    rows = {(r.file_name, r.line_no): r for r in connectors.convert_delimited_files(spark, root).collect()}
    for r in connectors.csv_to_json(spark, root).collect():
        src = rows[(r.file_name, r.line_no)].asDict()
        expected = {k: v for k, v in src.items() if k not in ("file_name", "line_no") and v is not None}
        assert json.loads(r.json) == expected


def test_odd_bodies_are_told_apart_and_each_is_parsed_once(spark):
    complete = '{"idtemp": "T1", "powerfactor": 1.50, "temperature": %s, "timestamp": null, "hydraulicressure": "2.0", "other": {"idtemp": 7}}'
    bodies = {  # made-up files
        complete % "3e1": (None, "T1", "1.50", "2.0", "3e1", None),
        complete % '"3.10"': (None, "T1", "1.50", "2.0", "3.10", None),
        complete.replace("idtemp", r"\u0069dtemp") % "true": (None, "T1", "1.50", "2.0", "true", None),
        None: ("not_json", *[None] * 5), " \n": ("empty", *[None] * 5), "[1]": ("not_object", *[None] * 5), "null": ("not_object", *[None] * 5),
        "{}": ("missing_key", *[None] * 5), '{"idtemp": 1.0} 2': ("not_json", "1.0", *[None] * 4), '{"idtemp": "a"},"x":1': ("not_json", "a", *[None] * 4),
        '{"idtemp": "a", "idtemp": "b"}': ("not_json", "a", *[None] * 4),
    }
    checked = sensors.validate(spark.createDataFrame([(b,) for b in bodies], "body string"))
    assert {r.body: tuple(r[1:]) for r in checked.select("body", "reason", *sensors.TEXT_FIELDS).collect()} == bodies
    plan = checked._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == plan.count("from_json(") == 1
