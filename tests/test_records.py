"""JSON records: numbers keep their text, and only real arrays and objects count as such."""

from __future__ import annotations

import datetime as dt

import pytest

from usagekit.operators.records import parse_records
from usagekit.plans import reports
from usagekit.schemas import report_schema

# Made-up payloads: the fields of a report that matter here, with appVersion and starts as decoded.
PAYLOADS = [
    ('{"appVersion":7.10,"appName":"x"}', "7.10", None),
    ('{"appVersion" : 1e3 , "appName":"x","starts":[{"time":"a"},{"time":1}]}', "1e3", ["a", "1"]),
    ('{"appName":"say \\":1.50,\\" [","appVersion":-0}', "-0", None),
    ('{"starts":[{"time":"]1.50"},[[2.50]],5],"appVersion":123456789012345678901234.50}', "123456789012345678901234.50", ["]1.50", None, None]),
    ('{"appVersion":"7.10","starts":"[{\\"time\\":\\"a\\"}]"}', "7.10", None),
    ('{"appVersion":7,"starts":["{\\"time\\":\\"a\\"}",{"time":"b"}]}', "7", [None, "b"]),
    ('{"appVersion":null,"starts":[]}', None, []),
]
BROKEN = ['{"appVersion":07.10}', '{"appVersion":7.}', "7.10", "[7.10]", '{"appVersion":7.10} x', '{"appVersion":7.10']


def test_numbers_and_arrays_are_read_as_sent(spark):
    rows = [(0, k, text) for k, text in enumerate([p[0] for p in PAYLOADS] + BROKEN)]
    raw = spark.createDataFrame(rows, "topic_partition INT, msg_offset BIGINT, value STRING")
    found = parse_records(raw, report_schema(["appVersion"], ["starts"])).orderBy("msg_offset").collect()
    times = lambda starts: None if starts is None else [s and s.time for s in starts]
    assert [(r.appVersion, times(r.starts)) for r in found[:len(PAYLOADS)]] == [p[1:] for p in PAYLOADS]
    assert [r.is_object for r in found] == [True] * len(PAYLOADS) + [False] * len(BROKEN)


@pytest.mark.parametrize("client,count", [('"7"', 1), ("7", 0), ("null", 0)])
def test_only_client_ids_sent_as_text_are_clients(spark, tmp_path, client, count):
    value = f'{{"reportTime":"2026-03-01 05:00:00","clientId":{client},"appName":"\\"clientId\\":\\"x\\""}}'
    raw = spark.createDataFrame([(0, 1, dt.datetime(2026, 3, 1, 5), value)],
                                "topic_partition INT, msg_offset BIGINT, arrival_ts TIMESTAMP_NTZ, value STRING")
    raw.write.parquet(str(tmp_path / "report_messages.parquet"))
    assert sum(r.d05 for r in reports.hourly_client_matrix(spark, str(tmp_path)).collect()) == count
