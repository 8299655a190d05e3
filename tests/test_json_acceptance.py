"""Which texts count as one JSON object, in the log and in the feed."""

import json

import pytest

from pyspark.sql import functions as F

from dockpulse import schemas
from dockpulse.operators import logdecode as ld
from dockpulse.schemas import FEED, INT_FIELDS, LOG, STATION_COLUMNS

# A made-up station record.
STATION = json.dumps({c: 1 if c in INT_FIELDS else "x" for c in STATION_COLUMNS})


@pytest.mark.parametrize("value, status", [
    (STATION, "ok"), (STATION + "\n", "ok"), ("\t" + STATION, "ok"), ("\r\n " + STATION + " \n", "ok"),
    (STATION + STATION, "malformed"), (STATION + "}", "malformed"), (STATION + " junk }", "malformed"),
    (STATION + ",1", "malformed"), (STATION + "]", "malformed"), ("[" + STATION + "]", "malformed"), ("7", "malformed"),
    (STATION.encode().replace(b'"x"', b'"\xff"', 1), "malformed"),
])
def test_log_values(spark, value, status):
    value = value if isinstance(value, bytes) else value.encode()
    log = spark.createDataFrame([(None, bytearray(value), "t", 0, 1, None)], LOG)
    assert ld.decode_log(log).first()["status"] == status


COMPACT = json.dumps(json.loads(STATION), separators=(",", ":"))


@pytest.mark.parametrize("value, compact, status", [
    (COMPACT, True, "ok"), (COMPACT.replace(',"light":1', ""), True, "ok"), (COMPACT.replace('"x"', '"\\"ñ\\n"'), True, "ok"),
    (STATION, False, "ok"), (COMPACT.replace('"x"', '"\\u00f1"'), False, "ok"), (COMPACT + " ", False, "ok"),
    (COMPACT + "{}", False, "malformed"), (COMPACT.replace("{", '{"id":1,'), False, "malformed"),
    (COMPACT.replace("{", '{"dock_type":1,'), False, "unknown_field"), (COMPACT.replace('"name":"x",', ""), False, "missing_field"),
    (COMPACT.replace('"light":1', '"light":null'), False, "bad_type"), (COMPACT.replace('"light":1', '"light":"1"'), False, "bad_type"),
    (COMPACT.replace('"light":1', '"light":1.0'), False, "bad_type"), (COMPACT.replace('"light":1', '"light":3000000000'), False, "bad_type"),
    (COMPACT.replace('"name":"x"', '"name":7'), False, "bad_type"),
])
def test_values_as_producers_write_them_are_read_directly(spark, value, compact, status):
    log = spark.createDataFrame([(None, bytearray(value.encode()), "t", 0, 1, None)], LOG)
    text = F.col("value").cast("string")
    read = log.select(ld.compact_station(text, F.from_json(text, schemas.STATION)).alias("s")).first()["s"]
    got = ld.decode_log(log).first()
    assert (read is not None, got["status"]) == (compact, status)
    if status == "ok":
        sent = json.loads(value)
        assert [got[c] for c in STATION_COLUMNS] == [sent.get(c, 0) for c in STATION_COLUMNS]
