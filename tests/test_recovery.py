"""Saving records from damaged files. All files are made up for the tests, their damage included."""

from __future__ import annotations

import os
import tempfile

from feedforge.schema import RAW_FIELDS
from feedforge.sources.recovery import csv_records, json_records, recovered_records


def ids(records):
    return [r[0] for r in records]


def test_json_objects_are_found_between_damage():
    assert ids(json_records('[{"transaction_id": "a"} {"transaction_id": "b"}, {"transaction_id": "c", "amou')) == ["a", "b"]
    assert ids(json_records('{"transaction_id": "a"}\n{"transaction_id": \n{"transaction_id": "b"}')) == ["a", "b"]
    assert ids(json_records('{"page": {"transaction_id": "inner"}} {} {"status": "x",} {"transaction_id": NaN}')) == []
    assert ids(json_records('{"rows": [{"transaction_id": "a"}, {"transaction_id": "b"}')) == ["a", "b"]
    assert list(json_records("")) == list(json_records("{{{")) == []


def test_json_values_keep_their_text():
    (row,) = json_records('{"amount" : 19.50, "quantity":1e2, "region": {"x": [1.0, null]}, "category": "T\\u00e9 {", "status": null, "customer_id": true}')
    assert dict(zip(RAW_FIELDS, row)) == {
        "transaction_id": None, "timestamp": None, "customer_id": "true", "region": '{"x": [1.0, null]}',
        "amount": "19.50", "quantity": "1e2", "category": "Té {", "status": None,
    }


def test_csv_binds_by_name_only_under_a_whole_header():
    names = list(RAW_FIELDS)
    assert list(csv_records(",".join(names[::-1]) + "\r\n8,7,6,5,4,3,2,1\r\n")) == [list("12345678")]
    assert list(csv_records('a,,"x, ""y""",\n \nb,2,3,4,5,6,7,8,9\n')) == [
        ["a", None, 'x, "y"', None, None, None, None, None],
        ["b", *"2345678"],
    ]
    assert ids(csv_records(",".join(names[:7]) + "\nc\n")) == ["transaction_id", "c"]


def test_recovered_records_of_folders(spark):
    root = tempfile.mkdtemp(prefix="uploads-")
    files = {
        "json/2026/cut.json": b'\xef\xbb\xbf[{"transaction_id": "a"}, {"transaction_id": "b\\ud800"}, {"tr',
        "jsonl/empty.jsonl": b"",
        "csv/mark.csv": b"\xef\xbb\xbf" + ",".join(RAW_FIELDS).encode() + b"\nc,\xff\n",
    }
    for name, content in files.items():
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with open(f"{root}/{name}", "wb") as out:
            out.write(content)
    os.makedirs(f"{root}/none")
    found = recovered_records(spark, {f: f"{root}/{f}" for f in ("json", "jsonl", "csv")})
    assert sorted((r.transaction_id, r.timestamp) for r in found.collect()) == [("a", None), ("b?", None), ("c", "�")]
    assert recovered_records(spark, {"csv": f"{root}/none"}).count() == 0
