"""Fields and types of made-up uploads, some of them damaged."""

from __future__ import annotations

import datetime as dt

from feedforge.sources.drift import field_drift, fields_per_file


def test_new_fields_and_types_are_marked(spark, tmp_path):
    files = {
        "json/a b.json": '[{"transaction_id": "1", "amount": 5, "note": {"amount": true}}, {"transaction_id": 2, "amount": 5.50}]',
        "json/day=1/b.json": '﻿[{"transaction_id": "3", "amount": "5", "Amount": [1]}, {"transaction_id": "4", "amo',
        "json/none.json": "",
        "jsonl/c.txt": '{"transaction_id": null, "amount": false}\r\n{broken\r\n{"other": 1}\r\n{"transaction_id": "5", "note": {}}',
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    landed = [("a b.json", 2), ("day=1/b.json", 1), ("none.json", 1), ("c.txt", 2)]
    landings = spark.createDataFrame([(p, dt.datetime(2026, 7, d)) for p, d in landed], "file_path string, landed_at timestamp")
    fields = fields_per_file(spark, {f: str(tmp_path / f) for f in ("json", "jsonl")})
    assert {tuple(r) for r in field_drift(fields, landings).collect()} == {
        ("a b.json", "transaction_id", "string", 1, True, False),
        ("a b.json", "transaction_id", "number", 1, True, True),
        ("a b.json", "amount", "number", 2, True, True),
        ("a b.json", "note", "object", 1, False, True),
        ("day=1/b.json", "transaction_id", "string", 1, True, True),
        ("day=1/b.json", "amount", "string", 1, True, True),
        ("day=1/b.json", "Amount", "array", 1, False, True),
        ("c.txt", "transaction_id", "null", 1, True, True),
        ("c.txt", "amount", "boolean", 1, True, True),
        ("c.txt", "transaction_id", "string", 1, True, False),
        ("c.txt", "note", "object", 1, False, False),
    }
