"""Declared schemas of the landed records.

Every JSON payload is decoded with a declared schema, never an inferred one.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 31 scalar string fields of an app report, in payload order.
REPORT_SCALARS = [
    "reportTime", "appKey", "pkgId", "appVersion", "appChannel", "clientId",
    "clientIdMd5", "appName", "deviceType", "appSource", "appInstallPkgSource",
    "appGps", "appIp", "appNetWork", "sdkVersion", "userId", "city", "region",
    "country", "deviceId", "deviceBrand", "deviceModel", "deviceOs", "deviceRes",
    "osVersion", "androidId", "imei", "mac", "idfa", "SimulateIDFA", "openudid",
]

HISTORY = T.StructType([
    T.StructField("page", T.StringType()),
    T.StructField("enterTime", T.LongType()),
    T.StructField("exitTime", T.LongType()),
    T.StructField("enterTimeStr", T.StringType()),
    T.StructField("exitTimeStr", T.StringType()),
    T.StructField("pageViewTimeLong", T.StringType()),
])
EVENT = T.StructType([
    T.StructField("eventId", T.StringType()),
    T.StructField("time", T.LongType()),
    T.StructField("timeStr", T.StringType()),
])
START = T.StructType([T.StructField("time", T.StringType())])

REPORT_ARRAYS = {
    "histories": T.ArrayType(HISTORY),
    "events": T.ArrayType(EVENT),
    "starts": T.ArrayType(START),
}

# Fields of a bill-import action record.
ACTION_FIELDS = [
    "sessionId", "actionType", "bankCode", "userName", "resultCode",
    "resultDesc", "resultType", "tag", "requestDate",
]

# Fields of a blacklist request found inside a service log line.
BLACKLIST_FIELDS = ["channelType", "cphone", "ipAddr", "yzmType"]


def json_schema(strings: list[str], arrays: dict[str, T.DataType] | None = None) -> T.StructType:
    """A payload schema with the named string fields and arrays."""
    fields = [T.StructField(name, T.StringType()) for name in strings]
    for name, dtype in (arrays or {}).items():
        fields.append(T.StructField(name, dtype))
    return T.StructType(fields)


def report_schema(strings: list[str] | None = None, arrays: list[str] | None = None) -> T.StructType:
    """Report schema narrowed to the fields a job reads (all fields by default)."""
    strings = REPORT_SCALARS if strings is None else strings
    arrays = list(REPORT_ARRAYS) if arrays is None else arrays
    return json_schema(strings, {a: REPORT_ARRAYS[a] for a in arrays})


ACTION_SCHEMA = json_schema(ACTION_FIELDS)
BLACKLIST_SCHEMA = json_schema(BLACKLIST_FIELDS)
LOG_LINE_SCHEMA = json_schema(["log", "stream", "time"])
