"""The command-line jobs on a small landed JSON file. Its web orders are made up for the tests."""

from __future__ import annotations

import json
import os
import uuid

from feedforge.__main__ import main
from feedforge.workspace import shared_root

FIELDS = "transaction_id timestamp customer_id region amount quantity category status".split()
#: One order in three versions across two days, a refund, an order of an unnamed cart, and a plain one.
ORDERS = [
    ("web-0a1", "2026-07-09T23:59:59.5Z", "81 ", "Alpine", "20", "4", "Herbal Tea", "on_hold"),
    ("web-77f", "2026-07-10", "424242", "Coastal", "1.005", "1", "Sleep", "completed"),
    ("web-0a1", "2026-07-11T00:10:00+05:30", "81", "Alpine", "24.4", "5", "Herbal Tea", " Completed"),
    (None, "2026-07-10T08:00:00Z", "5", "Coastal", "9.99", "1", "Sleep", "completed"),
    ("web-0a1", "2026-07-10 12:00:00", "81", "Alpine", "22", "4", "Herbal Tea", "pending"),
    ("web-9c3", "2026-07-10T09:30:00Z", "6", "Coastal", "-12.5", "1", "Sleep", "refunded"),
]
COUNTS = {"bronze_rows": 6, "error_rows": 2, "silver_rows": 2, "revenue_categories": 2, "regions": 2}


def landed(spark) -> str:
    folder = f"{shared_root(spark)}/cli-{uuid.uuid4().hex[:8]}"
    local = folder.removeprefix("file:")
    os.makedirs(os.path.join(local, "landing"))
    with open(os.path.join(local, "landing", "orders.json"), "w") as out:
        json.dump([dict(zip(FIELDS, order)) for order in ORDERS], out)
    return folder


def test_incremental_job(spark):
    folder, schema = landed(spark), f"cli_{uuid.uuid4().hex[:8]}"
    assert main(["incremental", "--root", f"{folder}/wh", "--schema", schema, "--source", f"{folder}/landing"]) == COUNTS
    silver = {r.transaction_id: (r.amount, r.quantity, r.status) for r in spark.table(f"{schema}.silver_transactions").collect()}
    assert silver == {"web-0a1": (24.4, 5, "completed"), "web-77f": (1.01, 1, "completed")}


def test_csv_fields_may_hold_line_breaks(spark):
    folder, schema = landed(spark), f"cli_{uuid.uuid4().hex[:8]}"
    with open(os.path.join(folder.removeprefix("file:"), "orders.csv"), "w") as out:
        out.write(",".join(FIELDS) + '\nweb-1,2026-07-10,5,Coastal,9.5,1,"Herbal\nTea",completed\n')
    common = ["--root", f"{folder}/wh", "--source", f"{folder}/orders.csv", "--format", "csv"]
    assert main(["refresh", "--schema", schema, *common])["bronze_rows"] == 1
    assert main(["incremental", "--schema", f"{schema}_i", *common])["bronze_rows"] == 1


def test_bronze_takes_what_setup_landed(spark):
    folder, schema = landed(spark), f"cli_{uuid.uuid4().hex[:8]}"
    common = ["--root", f"{folder}/wh", "--schema", schema]
    for _ in range(2):  # a repeated setup lands the input once
        main(["setup", *common, "--source", f"{folder}/landing"])
    for stage in ("bronze", "silver"):
        main([stage, *common])
    assert main(["gold", *common]) == COUNTS
    main(["clean", *common])
    assert main(["gold", *common]) == COUNTS
