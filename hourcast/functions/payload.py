"""Trip event messages: the JSON text published per trip and its tolerant decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourcast.functions.time import floor_to_bucket

# Accepted event times: ISO date, a space or "T", hours and minutes, optional seconds and
# an optional fraction of up to six digits; no offset.
ISO_LOCAL_TIME = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?$"
# Accepted zone text: an integer numeral, optionally signed.
INTEGER_NUMERAL = r"^[+-]?\d+$"


def encode_trip_event(zone, ts) -> Column:
    """``{"zone_id": Z, "timestamp": "YYYY-MM-DD HH:MM:SS[.ffffff]"}`` for one trip."""
    t = F.col(ts) if isinstance(ts, str) else ts
    z = F.col(zone) if isinstance(zone, str) else zone
    # Text of a naive timestamp without any time-zone step (``date_format`` goes through the
    # session zone and would move hours that do not exist on a daylight-saving day).
    micros = (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("long") % 1_000_000
    frac = F.lpad(micros.cast("string"), 6, "0")
    text = F.concat(F.substring(t.cast("string"), 1, 19),
                    F.when(micros != 0, F.concat(F.lit("."), frac)).otherwise(F.lit("")))
    return F.concat(F.lit('{"zone_id": '), z.cast("long").cast("string"),
                    F.lit(', "timestamp": "'), text, F.lit('"}'))


def decode_trip_event(payload) -> Column:
    """Struct ``(zone_id int, event_time timestamp_ntz, hour timestamp_ntz)``; fields are null
    when the payload cannot be decoded into a zone and a real instant.

    The JSON is read with string fields, so a bare integer and a quoted numeral decode alike,
    then checked and cast with ``try_cast``: a malformed message yields nulls instead of an
    error that would stop the stream.
    """
    p = F.col(payload) if isinstance(payload, str) else payload
    # The parser stops after the first value; as the only item of a list, a message with more text fails.
    whole = (F.json_array_length(F.concat(F.lit("["), p, F.lit("]"))) == 1) & p.rlike(r"\}\s*$")
    parsed = F.when(whole, F.from_json(p, "zone_id string, timestamp string", {"allowSingleQuotes": "false"}))
    ztext = parsed["zone_id"]
    ttext = parsed["timestamp"]
    zone = F.when(ztext.rlike(INTEGER_NUMERAL), ztext.try_cast("int"))
    event_time = F.when(ttext.rlike(ISO_LOCAL_TIME),
                        F.regexp_replace(ttext, "T", " ").try_cast("timestamp_ntz"))
    ok = zone.isNotNull() & event_time.isNotNull()
    return F.struct(
        F.when(ok, zone).alias("zone_id"),
        F.when(ok, event_time).alias("event_time"),
        F.when(ok, floor_to_bucket(event_time)).alias("hour"),
    )
