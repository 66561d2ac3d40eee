r"""DuckDB SQL stating what each deterministic job returns, used to test the Spark jobs.

Each constant reads the tables as views named ``txn_feed``, ``silver_prior`` and
``landing_files`` and returns the rows the job of the same name in ``runs`` returns, with
timestamps as UTC wall-clock values. Jobs whose output carries a run's own clock
(``processed_at``, ``quarantined_at``, ``_ingested_at``) have no constant here; their
tests compare every other column. Run with ``SET TimeZone = 'UTC'``.
"""

from __future__ import annotations


def _strip(x: str) -> str:
    """Remove leading and trailing characters from U+0000 to U+0020."""
    return rf"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def _reads_number(x: str) -> str:
    return (
        f"coalesce(regexp_full_match({_strip(x)}, "
        r"'[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)'), false)"
    )


def _number(x: str) -> str:
    return f"(CASE WHEN {_reads_number(x)} THEN TRY_CAST({_strip(x)} AS DOUBLE) END)"


def _amount(x: str) -> str:
    s = _strip(x)
    return (
        f"(CASE WHEN {_reads_number(x)} THEN coalesce("
        f"CAST(round(TRY_CAST({s} AS DECIMAL(38,18)), 2) AS DOUBLE), "
        f"round(TRY_CAST({s} AS DOUBLE), 2)) END)"
    )


def _int(x: str) -> str:
    s = _strip(x)
    return (
        rf"(CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN "
        rf"TRY_CAST(regexp_extract({s}, '^([+-]?)', 1) || '0' || "
        rf"regexp_extract({s}, '^[+-]?([0-9]*)', 1) AS INTEGER) END)"
    )


def _instant(x: str) -> str:
    s = _strip(x)
    canon = (
        f"substr({s}, 1, 10) || 'T' || "
        f"(CASE WHEN length({s}) = 10 THEN '00:00:00' ELSE substr({s}, 12) END) || "
        rf"(CASE WHEN regexp_matches({s}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') THEN '' ELSE 'Z' END)"
    )
    shape = (
        r"'[0-9]{4}-[0-9]{2}-[0-9]{2}"
        r"([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?)?'"
    )
    return (
        f"(CASE WHEN regexp_full_match({s}, {shape}) "
        f"THEN timezone('UTC', TRY_CAST({canon} AS TIMESTAMPTZ)) END)"
    )


MISSING = "(transaction_id IS NULL OR trim(transaction_id, ' ') = '')"
NEGATIVE = f"coalesce({_number('amount')} < 0, false)"
REASON = (
    f"concat_ws('; ', CASE WHEN {MISSING} THEN 'missing_transaction_id' END, "
    f"CASE WHEN {NEGATIVE} THEN 'negative_amount' END)"
)
VALID_ID = "(transaction_id IS NOT NULL AND trim(transaction_id, ' ') <> '')"
NON_NEGATIVE = "(amount IS NULL OR amount >= 0)"

SILVER_VALUES = "event_timestamp, event_date, customer_id, region, amount, quantity, category, status"
LATEST_FIRST = ", ".join(f"{c} DESC NULLS LAST" for c in SILVER_VALUES.split(", "))

# Every feed row typed, with both gate flags.
TYPED_FEED = f"""typed AS (
  SELECT transaction_id, "timestamp", {_instant('"timestamp"')} AS event_timestamp,
         CAST({_instant('"timestamp"')} AS DATE) AS event_date,
         {_int('customer_id')} AS customer_id, trim(region, ' ') AS region,
         {_amount('amount')} AS amount, {_int('quantity')} AS quantity,
         trim(category, ' ') AS category, lower(trim(status, ' ')) AS status,
         source_file, landed_at, {MISSING} AS missing, {NEGATIVE} AS negative
  FROM txn_feed)"""

# Imperative Silver: gate, then one latest row per id.
GATED_SILVER = f"""{TYPED_FEED},
gated AS (
  SELECT transaction_id, {SILVER_VALUES} FROM typed WHERE NOT missing AND NOT negative
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY {LATEST_FIRST}) = 1)"""

# Declarative Silver: one latest row per id over every record, then the expectations.
DECLARATIVE_SILVER = f"""{TYPED_FEED},
deduped AS (
  SELECT transaction_id, {SILVER_VALUES} FROM typed
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY {LATEST_FIRST}) = 1),
declared AS (SELECT * FROM deduped WHERE {VALID_ID} AND {NON_NEGATIVE})"""

PRIOR_UTC = """prior AS (
  SELECT transaction_id, timezone('UTC', event_timestamp) AS event_timestamp, event_date,
         customer_id, region, amount, quantity, category, status,
         timezone('UTC', processed_at) AS processed_at
  FROM silver_prior)"""

# Silver after one incremental run of the whole feed on top of silver_prior (no audit time).
LOADED_SILVER = f"""{GATED_SILVER},
{PRIOR_UTC},
loaded AS (
  SELECT transaction_id, {SILVER_VALUES} FROM prior p
  WHERE NOT EXISTS (SELECT 1 FROM gated g WHERE g.transaction_id = p.transaction_id)
  UNION ALL
  SELECT transaction_id, {SILVER_VALUES} FROM gated)"""


def _money_total(a: str) -> str:
    """Sum of 2-place amounts as an exact decimal; NaN and infinities as a double sum."""
    return (
        f"(CASE WHEN count({a}) = 0 THEN NULL "
        f"WHEN bool_or(isnan({a})) THEN CAST('NaN' AS DOUBLE) "
        f"WHEN bool_or(isinf({a})) THEN sum({a}) "
        f"ELSE CAST(round(sum(CAST(CASE WHEN NOT isnan({a}) AND NOT isinf({a}) THEN {a} END "
        f"AS DECIMAL(38,2))), 2) AS DOUBLE) END)"
    )


def _revenue(source: str) -> str:
    return (
        f"SELECT category, {_money_total('amount')} AS total_revenue, "
        f"count(*) AS transaction_count FROM {source} GROUP BY category"
    )


def _units(source: str) -> str:
    return (
        f"SELECT region, CAST(sum(quantity) AS BIGINT) AS total_units_sold, "
        f"count(*) AS transaction_count FROM {source} GROUP BY region"
    )


PARSE_TIMESTAMP = f"""SELECT "timestamp", {_instant('"timestamp"')} AS event_timestamp
FROM (SELECT DISTINCT "timestamp" FROM txn_feed)"""

DERIVE_EVENT_DATE = f"""SELECT "timestamp", CAST({_instant('"timestamp"')} AS DATE) AS event_date
FROM (SELECT DISTINCT "timestamp" FROM txn_feed)"""

CAST_INT = f"""SELECT raw_text, {_int('raw_text')} AS int_value
FROM (SELECT customer_id AS raw_text FROM txn_feed UNION SELECT quantity FROM txn_feed)
WHERE raw_text IS NOT NULL"""

CAST_AMOUNT = f"""SELECT amount_text, {_amount('amount_text')} AS amount
FROM (SELECT DISTINCT amount AS amount_text FROM txn_feed WHERE amount IS NOT NULL)"""

TRIM_LABELS = """SELECT raw_text, trim(raw_text, ' ') AS trimmed
FROM (SELECT region AS raw_text FROM txn_feed UNION SELECT category FROM txn_feed)
WHERE raw_text IS NOT NULL"""

NORMALIZE_STATUS = """SELECT raw_text, lower(trim(raw_text, ' ')) AS status
FROM (SELECT DISTINCT status AS raw_text FROM txn_feed WHERE status IS NOT NULL)"""

FLAG_MISSING_KEY = f"SELECT transaction_id, {MISSING} AS missing FROM txn_feed"

FLAG_NEGATIVE_AMOUNT = f"SELECT amount, {NEGATIVE} AS negative FROM txn_feed"

ERROR_REASON = f"SELECT transaction_id, amount, {REASON} AS error_reason FROM txn_feed"

VALID_ROWS = f"""SELECT transaction_id, "timestamp", customer_id, region, amount, quantity,
       category, status, source_file, timezone('UTC', landed_at) AS landed_at
FROM txn_feed WHERE NOT {MISSING} AND NOT {NEGATIVE}"""

EXPECT_OR_DROP = f"""WITH {TYPED_FEED}
SELECT transaction_id, {SILVER_VALUES} FROM typed WHERE {VALID_ID} AND {NON_NEGATIVE}"""

EXPECTATION_METRICS = f"""WITH {DECLARATIVE_SILVER}
SELECT 'valid_transaction_id' AS rule_name, count(*) FILTER (WHERE {VALID_ID}) AS passed_rows,
       count(*) FILTER (WHERE NOT {VALID_ID}) AS failed_rows FROM deduped
UNION ALL
SELECT 'non_negative_amount', count(*) FILTER (WHERE {NON_NEGATIVE}),
       count(*) FILTER (WHERE NOT {NON_NEGATIVE}) FROM deduped"""

QUARANTINE_REASON_COUNTS = f"""SELECT error_reason, count(*) AS rejected_rows,
       count(DISTINCT source_file) AS files
FROM (SELECT {REASON} AS error_reason, source_file FROM txn_feed WHERE {MISSING} OR {NEGATIVE})
GROUP BY error_reason"""

GATE_ACCOUNTING = f"""SELECT count(*) AS input_rows,
       count(*) FILTER (WHERE NOT ({MISSING} OR {NEGATIVE})) AS valid_rows,
       count(*) FILTER (WHERE {MISSING} OR {NEGATIVE}) AS error_rows,
       count(*) FILTER (WHERE {MISSING}) AS missing_id_rows,
       count(*) FILTER (WHERE {NEGATIVE}) AS negative_amount_rows,
       count(*) FILTER (WHERE {MISSING} AND {NEGATIVE}) AS both_rows,
       count(*) FILTER (WHERE NOT ({MISSING} OR {NEGATIVE}))
         + count(*) FILTER (WHERE {MISSING} OR {NEGATIVE}) = count(*) AS balanced
FROM txn_feed"""

REJECTS_BY_FILE = f"""SELECT source_file, timezone('UTC', landed_at) AS landed_at, count(*) AS input_rows,
       count(*) FILTER (WHERE {MISSING} OR {NEGATIVE}) AS rejected_rows
FROM txn_feed GROUP BY source_file, landed_at"""

DEDUP_LATEST = f"WITH {GATED_SILVER} SELECT * FROM gated"

SILVER_WITH_EXPECTATIONS = f"WITH {DECLARATIVE_SILVER} SELECT * FROM declared"

FULL_REFRESH = SILVER_WITH_EXPECTATIONS

DEDUP_DISCARDS = f"""WITH {TYPED_FEED},
valid AS (SELECT * FROM typed WHERE NOT missing AND NOT negative),
versions AS (SELECT transaction_id, count(*) AS n FROM valid
             GROUP BY transaction_id, {SILVER_VALUES})
SELECT transaction_id, CAST(sum(n) AS BIGINT) AS valid_rows,
       CAST(sum(n) - 1 AS BIGINT) AS discarded_rows, count(*) AS versions
FROM versions GROUP BY transaction_id HAVING sum(n) >= 2"""

REVENUE_FROM_RAW_FEED = f"WITH {GATED_SILVER} {_revenue('gated')}"

UNITS_FROM_RAW_FEED = f"WITH {GATED_SILVER} {_units('gated')}"

REVENUE_BY_CATEGORY = _revenue("silver_prior")

UNITS_BY_REGION = _units("silver_prior")

ORDER_BY_MEASURE = f"""WITH revenue AS ({_revenue('silver_prior')})
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST,
                                    category ASC NULLS LAST) AS INTEGER) AS position,
       category, total_revenue, transaction_count
FROM revenue"""

IMPERATIVE_VS_DECLARATIVE_DIFF = f"""WITH {DECLARATIVE_SILVER},
gated AS (
  SELECT transaction_id, {SILVER_VALUES} FROM typed WHERE NOT missing AND NOT negative
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY {LATEST_FIRST}) = 1)
SELECT coalesce(i.transaction_id, d.transaction_id) AS transaction_id,
       CASE WHEN d.transaction_id IS NULL THEN 'imperative_only'
            WHEN i.transaction_id IS NULL THEN 'declarative_only'
            ELSE 'different' END AS side
FROM gated i FULL OUTER JOIN declared d ON i.transaction_id = d.transaction_id
WHERE i.transaction_id IS NULL OR d.transaction_id IS NULL OR NOT (
  {' AND '.join(f'i.{c} IS NOT DISTINCT FROM d.{c}' for c in SILVER_VALUES.split(', '))})"""

STALE_OVERRIDES = f"""WITH {GATED_SILVER},
{PRIOR_UTC}
SELECT p.transaction_id, p.event_timestamp AS stored_event_timestamp,
       g.event_timestamp AS new_event_timestamp
FROM prior p JOIN gated g ON p.transaction_id = g.transaction_id
WHERE p.event_timestamp IS NOT NULL
  AND (g.event_timestamp IS NULL OR g.event_timestamp < p.event_timestamp)"""

READ_TABLE = f"WITH {PRIOR_UTC} SELECT * FROM prior"

ENSURE_TARGET = READ_TABLE

OVERWRITE_TABLE = REVENUE_BY_CATEGORY

MATERIALIZE_TABLE = REVENUE_BY_CATEGORY

STAGE_GOLD = f"""SELECT 'revenue_by_category' AS summary, category AS label, total_revenue,
       CAST(NULL AS BIGINT) AS total_units_sold, transaction_count
FROM ({_revenue('silver_prior')})
UNION ALL
SELECT 'units_by_region', region, CAST(NULL AS DOUBLE), total_units_sold, transaction_count
FROM ({_units('silver_prior')})"""

RESTART_AFTER_FAILURE = f"WITH {LOADED_SILVER} {_revenue('loaded')}"

RUN_METRICS = f"""WITH {LOADED_SILVER}
SELECT (SELECT count(*) FROM txn_feed) AS bronze_rows,
       (SELECT count(*) FROM txn_feed WHERE {MISSING} OR {NEGATIVE}) AS error_rows,
       (SELECT count(*) FROM loaded) AS silver_rows,
       (SELECT count(*) FROM (SELECT DISTINCT category FROM loaded)) AS revenue_categories,
       (SELECT count(*) FROM (SELECT DISTINCT region FROM loaded)) AS regions"""

SILVER_KEY_AUDIT = f"""WITH {LOADED_SILVER}
SELECT count(*) AS silver_rows, count(DISTINCT transaction_id) AS distinct_ids,
       count(*) FILTER (WHERE {MISSING}) AS blank_ids,
       count(*) = count(DISTINCT transaction_id) AND count(*) FILTER (WHERE {MISSING}) = 0 AS keys_ok
FROM loaded"""

GOLD_SILVER_RECONCILIATION = f"""WITH {LOADED_SILVER},
revenue AS ({_revenue('loaded')}),
units AS ({_units('loaded')}),
totals AS (
  SELECT (SELECT count(*) FROM loaded) AS silver_rows,
         (SELECT CAST(sum(transaction_count) AS BIGINT) FROM revenue) AS revenue_count_total,
         (SELECT CAST(sum(transaction_count) AS BIGINT) FROM units) AS units_count_total,
         (SELECT CAST(sum(quantity) AS BIGINT) FROM loaded) AS silver_units,
         (SELECT CAST(sum(total_units_sold) AS BIGINT) FROM units) AS gold_units)
SELECT *, revenue_count_total = silver_rows AND units_count_total = silver_rows
          AND gold_units IS NOT DISTINCT FROM silver_units AS reconciled
FROM totals"""

REVENUE_BY_EVENT_DATE = f"""SELECT event_date, {_money_total('amount')} AS total_revenue,
       CAST(sum(quantity) AS BIGINT) AS total_units_sold, count(*) AS transaction_count
FROM silver_prior GROUP BY event_date"""

REVENUE_BY_REGION_AND_CATEGORY = f"""SELECT region, category, {_money_total('amount')} AS total_revenue,
       CAST(sum(quantity) AS BIGINT) AS total_units_sold, count(*) AS transaction_count
FROM silver_prior GROUP BY region, category"""

LATE_ARRIVALS_BY_FILE = f"""WITH {TYPED_FEED},
lags AS (
  SELECT source_file, landed_at, event_timestamp,
         epoch(landed_at) - epoch(CAST(event_timestamp AS TIMESTAMPTZ)) AS lag
  FROM typed WHERE NOT missing AND NOT negative)
SELECT source_file, timezone('UTC', landed_at) AS landed_at, count(*) AS valid_rows,
       count(*) FILTER (WHERE lag > 86400) AS late_rows,
       count(*) FILTER (WHERE event_timestamp IS NULL) AS unreadable_time_rows,
       CAST(floor(max(lag) / 86400) AS BIGINT) AS max_lag_days
FROM lags GROUP BY source_file, landed_at"""

# Every constant above, by the name of the job it states.
BY_JOB = {
    "parse_timestamp": PARSE_TIMESTAMP,
    "derive_event_date": DERIVE_EVENT_DATE,
    "cast_int": CAST_INT,
    "cast_amount": CAST_AMOUNT,
    "trim_labels": TRIM_LABELS,
    "normalize_status": NORMALIZE_STATUS,
    "flag_missing_key": FLAG_MISSING_KEY,
    "flag_negative_amount": FLAG_NEGATIVE_AMOUNT,
    "error_reason": ERROR_REASON,
    "valid_rows": VALID_ROWS,
    "expect_or_drop": EXPECT_OR_DROP,
    "expectation_metrics": EXPECTATION_METRICS,
    "quarantine_reason_counts": QUARANTINE_REASON_COUNTS,
    "gate_accounting": GATE_ACCOUNTING,
    "rejects_by_file": REJECTS_BY_FILE,
    "dedup_latest": DEDUP_LATEST,
    "silver_with_expectations": SILVER_WITH_EXPECTATIONS,
    "full_refresh": FULL_REFRESH,
    "dedup_discards": DEDUP_DISCARDS,
    "revenue_from_raw_feed": REVENUE_FROM_RAW_FEED,
    "units_from_raw_feed": UNITS_FROM_RAW_FEED,
    "revenue_by_category": REVENUE_BY_CATEGORY,
    "units_by_region": UNITS_BY_REGION,
    "order_by_measure": ORDER_BY_MEASURE,
    "imperative_vs_declarative_diff": IMPERATIVE_VS_DECLARATIVE_DIFF,
    "stale_overrides": STALE_OVERRIDES,
    "read_table": READ_TABLE,
    "ensure_target": ENSURE_TARGET,
    "overwrite_table": OVERWRITE_TABLE,
    "materialize_table": MATERIALIZE_TABLE,
    "stage_gold": STAGE_GOLD,
    "restart_after_failure": RESTART_AFTER_FAILURE,
    "run_metrics": RUN_METRICS,
    "silver_key_audit": SILVER_KEY_AUDIT,
    "gold_silver_reconciliation": GOLD_SILVER_RECONCILIATION,
    "revenue_by_event_date": REVENUE_BY_EVENT_DATE,
    "late_arrivals_by_file": LATE_ARRIVALS_BY_FILE,
    "revenue_by_region_and_category": REVENUE_BY_REGION_AND_CATEGORY,
}
