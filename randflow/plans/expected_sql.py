"""DuckDB SQL stating what the jobs return, over views named after the tables.

Each constant is an independent statement of one job's result at the default
run settings (June 2025 billing, run date 2025-07-01, as of 2025-07-01),
written set-at-a-time in plain SQL. Tests run them with DuckDB on the same
Parquet tables and compare the rows with the Spark jobs.
"""

# Enrolments ranked per number: latest start, then earliest end, NULL end last.
_RANKED = """
ranked AS (
  SELECT *, RANK() OVER (PARTITION BY subscriber_msisdn
                         ORDER BY plan_start_date DESC, plan_end_date ASC NULLS LAST) AS rk
  FROM subscriber_plan),
first_ranked AS (
  SELECT subscriber_msisdn, COUNT(*) AS n, MIN(plan_id) AS any_plan
  FROM ranked WHERE rk = 1 GROUP BY subscriber_msisdn)"""

_JUNE_USAGE = """
june_usage AS (
  SELECT subscriber_msisdn AS msisdn,
         COALESCE(SUM(CASE WHEN call_type = 'VOICE' THEN call_duration_sec END), 0) AS voice_secs,
         COALESCE(SUM(CASE WHEN call_type = 'DATA' THEN call_duration_sec END), 0) AS data_mb,
         COUNT(CASE WHEN call_type = 'SMS' THEN 1 END) AS sms_count
  FROM call_detail_record
  WHERE call_start_time BETWEEN TIMESTAMP '2025-06-01 00:00:00' AND TIMESTAMP '2025-06-30 00:00:00'
  GROUP BY subscriber_msisdn)"""

_INPUTS = f"""
{_RANKED},
inputs AS (
  SELECT s.msisdn, s.subscriber_id, s.status, f.n,
         CASE WHEN f.n = 1 THEN f.any_plan END AS plan_id,
         t.plan_id AS tariff_id, t.call_rate_per_minute, t.sms_rate_per_message, t.data_rate_per_mb
  FROM subscriber s
  LEFT JOIN first_ranked f ON f.subscriber_msisdn = s.msisdn
  LEFT JOIN tariff_plan t ON t.plan_id = CASE WHEN f.n = 1 THEN f.any_plan END),
{_JUNE_USAGE.strip()},
rated AS (
  SELECT i.msisdn, i.subscriber_id, i.status, i.plan_id,
         CAST(CEIL(COALESCE(u.voice_secs, 0) / 60.0) AS BIGINT) AS voice_minutes,
         CAST(COALESCE(u.data_mb, 0) AS BIGINT) AS data_mb,
         CAST(COALESCE(u.sms_count, 0) AS BIGINT) AS sms_count,
         CAST(ROUND(CAST(CEIL(COALESCE(u.voice_secs, 0) / 60.0) AS DECIMAL(20,0)) * i.call_rate_per_minute
                    + CAST(COALESCE(u.data_mb, 0) AS DECIMAL(20,0)) * i.data_rate_per_mb
                    + CAST(COALESCE(u.sms_count, 0) AS DECIMAL(20,0)) * i.sms_rate_per_message, 2)
              AS DECIMAL(12,2)) AS amount
  FROM inputs i LEFT JOIN june_usage u ON u.msisdn = i.msisdn
  WHERE i.plan_id IS NOT NULL AND i.tariff_id IS NOT NULL AND i.call_rate_per_minute IS NOT NULL
    AND i.sms_rate_per_message IS NOT NULL AND i.data_rate_per_mb IS NOT NULL)"""

JUNE_USAGE_PER_SUBSCRIBER = f"""
WITH {_JUNE_USAGE.strip()}
SELECT s.msisdn,
       CAST(COALESCE(u.voice_secs, 0) AS BIGINT) AS voice_secs,
       CAST(COALESCE(u.data_mb, 0) AS BIGINT) AS data_mb,
       CAST(COALESCE(u.sms_count, 0) AS BIGINT) AS sms_count
FROM subscriber s LEFT JOIN june_usage u ON u.msisdn = s.msisdn
"""

FIRST_RANKED_ENROLMENTS = """
WITH ranked AS (
  SELECT *, RANK() OVER (PARTITION BY subscriber_msisdn
                         ORDER BY plan_start_date DESC, plan_end_date ASC NULLS LAST) AS rk
  FROM subscriber_plan)
SELECT subscriber_plan_id, subscriber_msisdn, plan_id, plan_start_date, plan_end_date,
       COUNT(*) OVER (PARTITION BY subscriber_msisdn) > 1 AS tied
FROM ranked WHERE rk = 1
"""

ACTIVE_BILLING_INPUTS = f"""
WITH {_INPUTS.strip()}
SELECT msisdn, subscriber_id, plan_id,
       CASE WHEN tariff_id IS NOT NULL THEN call_rate_per_minute END AS call_rate_per_minute,
       CASE WHEN tariff_id IS NOT NULL THEN sms_rate_per_message END AS sms_rate_per_message,
       CASE WHEN tariff_id IS NOT NULL THEN data_rate_per_mb END AS data_rate_per_mb
FROM inputs WHERE status = 'ACTIVE'
"""

JUNE_RATED_USAGE = f"""
WITH {_INPUTS.strip()}
SELECT msisdn, plan_id, voice_minutes, data_mb, sms_count, amount
FROM rated WHERE status = 'ACTIVE'
"""

JUNE_UNBILLABLE_SUBSCRIBERS = f"""
WITH {_INPUTS.strip()},
reasons AS (
  SELECT msisdn, subscriber_id,
         CASE WHEN n IS NULL THEN 'NO_PLAN' WHEN n > 1 THEN 'TIED_PLANS'
              WHEN tariff_id IS NULL THEN 'NO_TARIFF'
              WHEN call_rate_per_minute IS NULL OR sms_rate_per_message IS NULL
                   OR data_rate_per_mb IS NULL THEN 'NULL_RATE' END AS reason
  FROM inputs WHERE status = 'ACTIVE')
SELECT msisdn, subscriber_id, reason,
       CAST(CASE WHEN reason IN ('NO_PLAN', 'NO_TARIFF') THEN -20003 END AS INTEGER) AS error_code,
       CASE WHEN reason IN ('NO_PLAN', 'NO_TARIFF') THEN 'Subscriber or plan not found for MSISDN: ' || msisdn
            WHEN reason = 'TIED_PLANS' THEN 'Several latest plans for MSISDN: ' || msisdn
            ELSE 'Plan has no rate for a usage type for MSISDN: ' || msisdn END AS error_message
FROM reasons WHERE reason IS NOT NULL
"""

_NEW_JUNE_INVOICES = f"""
WITH {_INPUTS.strip()},
june AS (SELECT * FROM invoice WHERE billing_period_start = DATE '2025-06-01'
                                  AND billing_period_end = DATE '2025-06-30'),
fresh AS (
  SELECT r.subscriber_id, DATE '2025-06-01' AS billing_period_start, DATE '2025-06-30' AS billing_period_end,
         r.amount AS total_amount_due, DATE '2025-07-14' AS due_date, 'UNPAID' AS status
  FROM rated r WHERE r.status = 'ACTIVE'
    AND r.subscriber_id NOT IN (SELECT subscriber_id FROM june))"""

JUNE_PERIOD_INVOICES_AFTER_RUN = f"""
{_NEW_JUNE_INVOICES.strip()}
SELECT subscriber_id, billing_period_start, billing_period_end, total_amount_due, due_date, status,
       FALSE AS is_new FROM june
UNION ALL
SELECT subscriber_id, billing_period_start, billing_period_end, total_amount_due, due_date, status,
       TRUE AS is_new FROM fresh
"""

JUNE_MISSING_INVOICES = f"""
{_NEW_JUNE_INVOICES.strip()}
SELECT subscriber_id, billing_period_start, billing_period_end, total_amount_due, due_date FROM fresh
"""

JUNE_BILLING_ALERTS = f"""
{_NEW_JUNE_INVOICES.strip()}
SELECT subscriber_id, 'Billing alert' AS notification_type, 'EMAIL' AS channel, 'SENT' AS status,
       TIMESTAMP '2025-07-01 02:00:00' AS sent_date,
       'Your bill for ' || rpad(strftime(billing_period_start, '%B'), 9, ' ') || ' '
       || strftime(billing_period_start, '%Y') || ' is R'
       || CASE WHEN total_amount_due >= 1000000 THEN '###########'
               ELSE lpad(format('{{:,.2f}}', CAST(total_amount_due AS DOUBLE)), 11, ' ') END
       || '. Due date: ' || strftime(due_date, '%d-%b-%Y') AS message
FROM fresh
"""

# The payment batch folded request by request with a recursive CTE.
_PAYMENT_FOLD = """
RECURSIVE req AS (
  SELECT payment_seq, invoice_id, payment_date, CAST(ROUND(payment_amount, 2) AS DECIMAL(12,2)) AS amt,
         payment_method,
         ROW_NUMBER() OVER (PARTITION BY invoice_id ORDER BY payment_date, payment_seq) AS rn
  FROM payment_request),
fold AS (
  SELECT i.invoice_id, CAST(0 AS BIGINT) AS rn, CAST(i.total_amount_due AS DECIMAL(12,2)) AS bal,
         i.status AS st, CAST(NULL AS BIGINT) AS seq, CAST(NULL AS VARCHAR) AS outcome,
         CAST(NULL AS DECIMAL(12,2)) AS amt, CAST(NULL AS TIMESTAMP) AS pdate, CAST(NULL AS VARCHAR) AS method
  FROM invoice i WHERE i.invoice_id IN (SELECT invoice_id FROM req)
  UNION ALL
  SELECT f.invoice_id, r.rn,
         CASE WHEN (COALESCE(f.st, '') <> 'PAID' AND r.amt > 0 AND COALESCE(length(r.payment_method), 0) <= 20 AND r.amt <= f.bal) THEN CAST(f.bal - r.amt AS DECIMAL(12,2)) ELSE f.bal END,
         CASE WHEN (COALESCE(f.st, '') <> 'PAID' AND r.amt > 0 AND COALESCE(length(r.payment_method), 0) <= 20 AND r.amt <= f.bal)
              THEN CASE WHEN f.bal - r.amt = 0 THEN 'PAID' ELSE 'PARTIALLY_PAID' END ELSE f.st END,
         r.payment_seq,
         CASE WHEN f.st = 'PAID' THEN 'ALREADY_PAID'
              WHEN r.amt IS NULL OR r.amt <= 0 THEN 'BAD_AMOUNT'
              WHEN length(r.payment_method) > 20 THEN 'BAD_METHOD'
              WHEN r.amt > f.bal THEN 'OVERPAYMENT' ELSE 'ACCEPTED' END,
         r.amt, r.payment_date, r.payment_method
  FROM fold f JOIN req r ON r.invoice_id = f.invoice_id AND r.rn = f.rn + 1),
outcomes AS (
  SELECT seq AS payment_seq, invoice_id, outcome, bal AS balance_after, st AS status_after,
         amt AS payment_amount, pdate AS payment_date, method AS payment_method
  FROM fold WHERE rn > 0
  UNION ALL
  SELECT payment_seq, invoice_id, 'NO_INVOICE', NULL, NULL, amt, payment_date, payment_method
  FROM req WHERE invoice_id NOT IN (SELECT invoice_id FROM invoice))"""

PAYMENT_OUTCOMES = f"""
WITH {_PAYMENT_FOLD.strip()}
SELECT payment_seq, invoice_id, outcome, balance_after,
       CASE WHEN outcome = 'ACCEPTED' THEN 'REF-' || CAST(invoice_id AS VARCHAR) END AS reference_number
FROM outcomes
"""

SETTLED_INVOICES = f"""
WITH {_PAYMENT_FOLD.strip()},
last AS (
  SELECT invoice_id, COUNT(*) AS n,
         arg_max(balance_after, (payment_date, payment_seq)) AS bal,
         arg_max(status_after, (payment_date, payment_seq)) AS st
  FROM outcomes WHERE outcome = 'ACCEPTED' GROUP BY invoice_id)
SELECT i.invoice_id, CAST(COALESCE(l.bal, i.total_amount_due) AS DECIMAL(12,2)) AS total_amount_due,
       COALESCE(l.st, i.status) AS status, CAST(COALESCE(l.n, 0) AS BIGINT) AS accepted_payments
FROM invoice i LEFT JOIN last l ON l.invoice_id = i.invoice_id
"""

REVENUE_BY_MONTH = f"""
WITH {_PAYMENT_FOLD.strip()}
SELECT strftime(payment_date, '%Y-%m') AS month, CAST(SUM(payment_amount) AS DECIMAL(22,2)) AS revenue,
       CAST(COUNT(*) AS BIGINT) AS payments
FROM outcomes WHERE outcome = 'ACCEPTED' GROUP BY 1
"""

PAYMENT_ALERTS = f"""
WITH {_PAYMENT_FOLD.strip()}
SELECT o.payment_seq, i.subscriber_id, 'Payment alert' AS notification_type, 'SMS' AS channel,
       'SENT' AS status,
       'Payment received: R' || CASE WHEN o.payment_amount >= 10000 THEN '########'
                                     ELSE lpad(CAST(o.payment_amount AS VARCHAR), 8, ' ') END
       || ' Thank you :)' AS message
FROM outcomes o JOIN invoice i ON i.invoice_id = o.invoice_id WHERE o.outcome = 'ACCEPTED'
"""

PAYMENT_INSERTS = f"""
WITH {_PAYMENT_FOLD.strip()}
SELECT payment_seq, invoice_id, payment_date, payment_amount, payment_method,
       'REF-' || CAST(invoice_id AS VARCHAR) AS reference_number, 'INSERT' AS change_type
FROM outcomes WHERE outcome = 'ACCEPTED'
"""

INVOICE_BALANCE_CHECK = f"""
WITH {_PAYMENT_FOLD.strip()},
acc AS (SELECT invoice_id, SUM(payment_amount) AS total, COUNT(*) AS n,
               arg_max(balance_after, (payment_date, payment_seq)) AS bal
        FROM outcomes WHERE outcome = 'ACCEPTED' GROUP BY invoice_id)
SELECT i.invoice_id, i.total_amount_due AS original_balance,
       CAST(COALESCE(a.total, 0) AS DECIMAL(22,2)) AS accepted_total,
       CAST(COALESCE(a.bal, i.total_amount_due) AS DECIMAL(12,2)) AS new_balance,
       i.total_amount_due = COALESCE(a.bal, i.total_amount_due) + COALESCE(a.total, 0) AS holds
FROM invoice i LEFT JOIN acc a ON a.invoice_id = i.invoice_id
WHERE i.invoice_id IN (SELECT invoice_id FROM payment_request)
"""

BATCH_INVOICES_WITH_PAYMENTS = f"""
WITH {_PAYMENT_FOLD.strip()}
SELECT i.invoice_id, i.subscriber_id, i.billing_period_start, i.total_amount_due AS balance_before,
       i.status AS status_before, o.payment_seq, o.payment_amount
FROM invoice i
LEFT JOIN (SELECT * FROM outcomes WHERE outcome = 'ACCEPTED') o ON o.invoice_id = i.invoice_id
WHERE i.invoice_id IN (SELECT invoice_id FROM payment_request)
"""

DUPLICATE_CDR_GROUPS = """
SELECT MIN(cdr_id) AS min_cdr_id, subscriber_msisdn, call_type, call_start_time, call_end_time,
       CAST(call_duration_sec AS INTEGER) AS call_duration_sec, destination_number, call_cost,
       call_direction, CAST(COUNT(*) AS BIGINT) AS copies
FROM call_detail_record
GROUP BY subscriber_msisdn, call_type, call_start_time, call_end_time, call_duration_sec,
         destination_number, call_cost, call_direction
HAVING COUNT(*) >= 2
"""

TOP_OUTBOUND_DESTINATIONS = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY contacts DESC, destination_number) AS INTEGER) AS rank,
       destination_number, contacts, callers
FROM (SELECT destination_number, CAST(COUNT(*) AS BIGINT) AS contacts,
             CAST(COUNT(DISTINCT subscriber_msisdn) AS BIGINT) AS callers
      FROM call_detail_record
      WHERE call_direction = 'OUTBOUND' AND call_type IN ('VOICE', 'SMS') AND destination_number IS NOT NULL
      GROUP BY destination_number)
ORDER BY contacts DESC, destination_number LIMIT 20
"""

MONTHLY_USAGE_WITH_PREVIOUS = """
WITH m AS (
  SELECT subscriber_msisdn, strftime(call_start_time, '%Y-%m') AS call_month,
         CAST(COALESCE(SUM(CASE WHEN call_type = 'VOICE' THEN call_duration_sec END), 0) AS BIGINT) AS voice_secs,
         CAST(COALESCE(SUM(CASE WHEN call_type = 'DATA' THEN call_duration_sec END), 0) AS BIGINT) AS data_mb,
         CAST(COUNT(CASE WHEN call_type = 'SMS' THEN 1 END) AS BIGINT) AS sms_count
  FROM call_detail_record GROUP BY 1, 2),
first AS (SELECT MIN(call_month) AS first_month FROM m)
SELECT m.subscriber_msisdn, m.call_month, m.voice_secs, m.data_mb, m.sms_count,
       CASE WHEN m.call_month = first.first_month THEN NULL ELSE COALESCE(p.voice_secs, 0) END AS prev_voice_secs,
       CASE WHEN m.call_month = first.first_month THEN NULL ELSE COALESCE(p.data_mb, 0) END AS prev_data_mb,
       CASE WHEN m.call_month = first.first_month THEN NULL ELSE COALESCE(p.sms_count, 0) END AS prev_sms_count
FROM m CROSS JOIN first
LEFT JOIN m p ON p.subscriber_msisdn = m.subscriber_msisdn
             AND p.call_month = strftime(CAST(m.call_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
"""

INVOICES_BY_PERIOD_AND_STATUS = """
SELECT billing_period_start, status, CAST(COUNT(*) AS BIGINT) AS invoices,
       CAST(SUM(total_amount_due) AS DECIMAL(22,2)) AS amount_due,
       CAST(COUNT(CASE WHEN total_amount_due = 0 THEN 1 END) AS BIGINT) AS zero_invoices
FROM invoice GROUP BY billing_period_start, status
"""

DEBT_BY_AGE_BUCKET = """
WITH b(bucket, ord) AS (VALUES ('not_due', 0), ('1_30', 1), ('31_60', 2), ('61_90', 3), ('over_90', 4)),
o AS (
  SELECT CASE WHEN d <= 0 THEN 'not_due' WHEN d <= 30 THEN '1_30' WHEN d <= 60 THEN '31_60'
              WHEN d <= 90 THEN '61_90' ELSE 'over_90' END AS bucket, total_amount_due
  FROM (SELECT DATE '2025-07-01' - due_date AS d, total_amount_due FROM invoice
        WHERE status IS DISTINCT FROM 'PAID' AND total_amount_due > 0))
SELECT b.bucket, CAST(COUNT(o.bucket) AS BIGINT) AS invoices,
       CAST(COALESCE(SUM(o.total_amount_due), 0) AS DECIMAL(22,2)) AS amount
FROM b LEFT JOIN o ON o.bucket = b.bucket GROUP BY b.bucket, b.ord
"""

LATE_USAGE_AFTER_INVOICE = """
SELECT c.cdr_id, i.invoice_id, c.call_start_time, c.created_at,
       CAST(floor((epoch_us(c.created_at) - epoch_us(i.generated_date)) / 3600000000) AS BIGINT) AS lateness_hours
FROM call_detail_record c
JOIN subscriber s ON s.msisdn = c.subscriber_msisdn
JOIN invoice i ON i.subscriber_id = s.subscriber_id
 AND c.call_start_time BETWEEN CAST(i.billing_period_start AS TIMESTAMP) AND CAST(i.billing_period_end AS TIMESTAMP)
WHERE c.created_at > i.generated_date
"""

OVERDUE_INVOICES = """
SELECT invoice_id, subscriber_id, due_date, total_amount_due,
       CAST(DATE '2025-07-01' - due_date AS INTEGER) AS days_overdue, status AS previous_status
FROM invoice
WHERE status IN ('UNPAID', 'PARTIALLY_PAID') AND total_amount_due > 0 AND due_date < DATE '2025-07-01'
"""

OVERDUE_REMINDERS = """
SELECT subscriber_id, 'Payment reminder' AS notification_type, 'SMS' AS channel, 'SENT' AS status,
       CAST(COUNT(*) AS BIGINT) AS overdue_invoices, CAST(SUM(total_amount_due) AS DECIMAL(22,2)) AS overdue_amount
FROM invoice
WHERE status IN ('UNPAID', 'PARTIALLY_PAID') AND total_amount_due > 0 AND due_date < DATE '2025-07-01'
GROUP BY subscriber_id
"""

MISSING_PARENTS = """
SELECT 'subscriber_plan.subscriber_msisdn' AS relation, subscriber_plan_id AS child_key,
       subscriber_msisdn AS missing_value
FROM subscriber_plan WHERE subscriber_msisdn IS NOT NULL
  AND subscriber_msisdn NOT IN (SELECT msisdn FROM subscriber WHERE msisdn IS NOT NULL)
UNION ALL
SELECT 'subscriber_plan.plan_id', subscriber_plan_id, CAST(plan_id AS VARCHAR)
FROM subscriber_plan WHERE plan_id IS NOT NULL
  AND plan_id NOT IN (SELECT plan_id FROM tariff_plan WHERE plan_id IS NOT NULL)
UNION ALL
SELECT 'call_detail_record.subscriber_msisdn', cdr_id, subscriber_msisdn
FROM call_detail_record WHERE subscriber_msisdn IS NOT NULL
  AND subscriber_msisdn NOT IN (SELECT msisdn FROM subscriber WHERE msisdn IS NOT NULL)
UNION ALL
SELECT 'invoice.subscriber_id', invoice_id, CAST(subscriber_id AS VARCHAR)
FROM invoice WHERE subscriber_id IS NOT NULL
  AND subscriber_id NOT IN (SELECT subscriber_id FROM subscriber WHERE subscriber_id IS NOT NULL)
UNION ALL
SELECT 'payment_request.invoice_id', payment_seq, CAST(invoice_id AS VARCHAR)
FROM payment_request WHERE invoice_id IS NOT NULL
  AND invoice_id NOT IN (SELECT invoice_id FROM invoice WHERE invoice_id IS NOT NULL)
"""

TERMINATED_CASCADE = """
WITH d AS (SELECT subscriber_id, msisdn FROM subscriber WHERE status = 'TERMINATED')
SELECT 'subscriber' AS table_name, subscriber_id AS row_id FROM d
UNION ALL
SELECT 'subscriber_plan', subscriber_plan_id FROM subscriber_plan
WHERE subscriber_msisdn IN (SELECT msisdn FROM d)
UNION ALL
SELECT 'call_detail_record', cdr_id FROM call_detail_record
WHERE subscriber_msisdn IN (SELECT msisdn FROM d)
UNION ALL
SELECT 'invoice', invoice_id FROM invoice WHERE subscriber_id IN (SELECT subscriber_id FROM d)
"""

CDR_MONTH_PARTITIONS = """
SELECT strftime(call_start_time, '%Y-%m') AS call_month, CAST(COUNT(*) AS BIGINT) AS row_count,
       MIN(call_start_time) AS first_start, MAX(call_start_time) AS last_start
FROM call_detail_record GROUP BY 1
"""

RUN_DATE_CDR_FILE = """
SELECT * FROM cdr_feed WHERE source_file_name = 'cdr_data_20250701.csv'
"""

MSISDN_SCREEN = """
SELECT source_file_name, line_no, msisdn,
       COALESCE(regexp_full_match(msisdn, '\\+27[0-9]{9}'), FALSE) AS is_valid
FROM subscriber_feed
"""

FILES_NOT_ARCHIVED = """
WITH files AS (
  SELECT source_file_name, COUNT(*) AS line_count FROM cdr_feed GROUP BY 1
  UNION ALL SELECT source_file_name, COUNT(*) FROM subscriber_feed GROUP BY 1
  UNION ALL SELECT source_file_name, COUNT(*) FROM tariff_feed GROUP BY 1
  UNION ALL SELECT source_file_name, COUNT(*) FROM subscriber_plan_feed GROUP BY 1)
SELECT split_part(source_file_name, '_data_', 1) AS feed, source_file_name,
       CAST(line_count AS BIGINT) AS line_count
FROM files
WHERE source_file_name NOT IN (SELECT file_name FROM file_archive_log WHERE error_message IS NULL)
"""


# ---------------------------------------------------------------------------
# Feed scans and staging. A line is well formed when its required fields are
# present, text fits its width in bytes, dates and times have their exact
# form and exist, and numbers are plain decimals.

_DATE_RE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_RE = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-5][0-9]:[0-5][0-9]"
_NUMBER_RE = " *[+-]?[0-9]+([.][0-9]+)? *"
_WHOLE_RE = " *[+-]?[0-9]+ *"
_MSISDN_RE = "[+]27[0-9]{9}"


def _date(c):
    return f"CASE WHEN regexp_full_match({c}, '{_DATE_RE}') THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"


def _time(c):
    return f"CASE WHEN regexp_full_match({c}, '{_TIME_RE}') THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END"


def _number(c, t):
    return f"CASE WHEN regexp_full_match({c}, '{_NUMBER_RE}') THEN TRY_CAST(trim({c}) AS {t}) END"


def _width(c, n):
    return f"({c} IS NULL OR strlen({c}) <= {n})"


def _typed(c, expr):
    return f"({c} IS NULL OR ({expr}) IS NOT NULL)"


def _raw(cols, sep=","):
    return "concat_ws('" + sep + "', " + ", ".join(f"COALESCE({c}, '')" for c in cols) + ")"


SCAN_CDR = f"""
SELECT subscriber_msisdn, call_type, {_time('call_start_time')} AS call_start_time,
       {_time('call_end_time')} AS call_end_time,
       {_number('call_duration_sec', 'DECIMAL(38,10)')} AS call_duration_sec, destination_number,
       {_number('call_cost', 'DECIMAL(38,10)')} AS call_cost, call_direction, source_file_name, line_no,
       {_raw(['subscriber_msisdn', 'call_type', 'call_start_time', 'call_end_time', 'call_duration_sec',
              'destination_number', 'call_cost', 'call_direction'])} AS raw_record,
       subscriber_msisdn IS NOT NULL AND {_width('subscriber_msisdn', 20)} AND {_width('call_type', 20)}
       AND {_typed('call_start_time', _time('call_start_time'))} AND {_typed('call_end_time', _time('call_end_time'))}
       AND {_typed('call_duration_sec', _number('call_duration_sec', 'DECIMAL(38,10)'))}
       AND {_width('destination_number', 20)} AND {_typed('call_cost', _number('call_cost', 'DECIMAL(38,10)'))}
       AND {_width('call_direction', 10)} AND {_width('source_file_name', 255)} AS ok
FROM cdr_feed"""

SCAN_SUBSCRIBER = f"""
SELECT msisdn, first_name, last_name, {_date('date_of_birth')} AS date_of_birth, email_address,
       {_date('registration_date')} AS registration_date, status, source_file_name, line_no,
       {_raw(['msisdn', 'first_name', 'last_name', 'date_of_birth', 'email_address', 'registration_date',
              'status', 'source_file_name'])} AS raw_record,
       msisdn IS NOT NULL AND {_width('msisdn', 20)} AND {_width('first_name', 100)} AND {_width('last_name', 100)}
       AND {_typed('date_of_birth', _date('date_of_birth'))} AND {_width('email_address', 100)}
       AND {_typed('registration_date', _date('registration_date'))} AND {_width('status', 20)}
       AND {_width('source_file_name', 255)} AS ok
FROM subscriber_feed"""

_MONEY = ["monthly_fee", "call_rate_per_minute", "sms_rate_per_message", "data_rate_per_mb", "data_limit_mb",
          "voice_limit_minutes", "sms_limit"]

SCAN_TARIFF = f"""
SELECT plan_id, plan_name, description,
       {", ".join(_number(c, 'DECIMAL(10,2)') + ' AS ' + c for c in _MONEY)},
       {_date('valid_from')} AS valid_from, {_date('valid_to')} AS valid_to, source_file_name, line_no,
       {_raw(['plan_name', 'description', *_MONEY, 'valid_from', 'valid_to'])} AS raw_record,
       plan_id IS NOT NULL AND {_width('plan_id', 20)} AND {_width('plan_name', 100)}
       AND {_width('description', 255)}
       AND {" AND ".join(_typed(c, _number(c, 'DECIMAL(10,2)')) for c in _MONEY)}
       AND {_typed('valid_from', _date('valid_from'))} AND {_typed('valid_to', _date('valid_to'))}
       AND {_width('source_file_name', 255)} AS ok
FROM tariff_feed"""

SCAN_SUBSCRIBER_PLAN = f"""
SELECT subscriber_msisdn, plan_id, {_date('plan_start_date')} AS plan_start_date,
       {_date('plan_end_date')} AS plan_end_date, source_file_name, line_no,
       {_raw(['subscriber_msisdn', 'plan_id', 'plan_start_date', 'plan_end_date'], ', ')} AS raw_record,
       subscriber_msisdn IS NOT NULL AND plan_id IS NOT NULL AND {_width('subscriber_msisdn', 20)}
       AND {_width('plan_id', 20)} AND {_typed('plan_start_date', _date('plan_start_date'))}
       AND {_typed('plan_end_date', _date('plan_end_date'))} AND {_width('source_file_name', 255)} AS ok
FROM subscriber_plan_feed"""


def _whole(c):
    return (f"CASE WHEN regexp_full_match({c}, '{_WHOLE_RE}') "
            f"THEN TRY_CAST(TRY_CAST(trim({c}) AS DECIMAL(38,0)) AS BIGINT) END")


# All four loaders over every feed file, each row tagged with its first failing rule.
_STAGED = f"""
sub_scan AS (SELECT * FROM ({SCAN_SUBSCRIBER}) WHERE ok),
sub_first AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY msisdn ORDER BY source_file_name, line_no) AS rn,
         COUNT(*) OVER (PARTITION BY msisdn) - 1 AS dropped_lines
  FROM sub_scan),
sub_staged AS (
  SELECT *, CASE
      WHEN NOT COALESCE(regexp_full_match(msisdn, '{_MSISDN_RE}'), FALSE) THEN -20001
      WHEN status NOT IN ('ACTIVE', 'SUSPENDED', 'INACTIVE') THEN -20002
      WHEN NOT regexp_full_match(email_address, '(?i)[A-Z0-9._%+-]+@[A-Z0-9.-]+[.][A-Z]{{2,}}') THEN -20003
      WHEN first_name IS NULL OR last_name IS NULL THEN -1400 END AS error_code
  FROM sub_first WHERE rn = 1),
known AS (SELECT msisdn FROM sub_staged WHERE error_code IS NULL),
tar_scan AS (SELECT *, {_whole('plan_id')} AS pid FROM ({SCAN_TARIFF}) WHERE ok),
tar_rules AS (
  SELECT *, CASE
      WHEN monthly_fee IS NULL OR monthly_fee <= 0 THEN -20001
      WHEN plan_id IS NULL THEN -20002
      WHEN valid_to < valid_from THEN -20003
      WHEN pid IS NULL THEN -1722
      WHEN plan_name IS NULL OR valid_from IS NULL THEN -1400 END AS rule_code
  FROM tar_scan),
tar_staged AS (
  SELECT *, CASE WHEN rule_code IS NULL AND ROW_NUMBER() OVER (
                     PARTITION BY pid, rule_code IS NULL ORDER BY source_file_name, line_no) > 1
                 THEN -1 ELSE rule_code END AS error_code
  FROM tar_rules),
staged_ids AS (SELECT DISTINCT pid FROM tar_staged WHERE error_code IS NULL),
plan_staged AS (
  SELECT *, CASE
      WHEN NOT COALESCE(regexp_full_match(subscriber_msisdn, '{_MSISDN_RE}'), FALSE) THEN -20001
      WHEN plan_id IS NULL THEN -20002
      WHEN plan_start_date IS NULL THEN -20003
      WHEN plan_end_date <= plan_start_date THEN -20004
      WHEN pid IS NULL THEN -1722
      WHEN pid NOT IN (SELECT pid FROM staged_ids) THEN -2291 END AS error_code
  FROM (SELECT *, {_whole('plan_id')} AS pid FROM ({SCAN_SUBSCRIBER_PLAN}) WHERE ok)
  WHERE subscriber_msisdn IN (SELECT msisdn FROM known)),
cdr_staged AS (
  SELECT *, CASE
      WHEN NOT COALESCE(regexp_full_match(subscriber_msisdn, '{_MSISDN_RE}'), FALSE) THEN -20001
      WHEN call_start_time IS NULL THEN -20002
      WHEN call_type NOT IN ('VOICE', 'SMS', 'DATA') THEN -20003
      WHEN call_duration_sec < 0 THEN -20004
      WHEN call_direction NOT IN ('INBOUND', 'OUTBOUND') THEN -20005
      WHEN call_end_time <= call_start_time THEN -20006
      WHEN ROUND(call_duration_sec, 0) > 99999 THEN -1438
      WHEN call_cost IS NOT NULL AND TRY_CAST(ROUND(call_cost, 2) AS DECIMAL(10,2)) IS NULL THEN -1438 END
      AS error_code
  FROM ({SCAN_CDR}) WHERE ok AND subscriber_msisdn IN (SELECT msisdn FROM known)),
sub_out AS (
  SELECT msisdn, source_file_name, line_no, error_code IS NULL AS accepted, CAST(error_code AS INTEGER) AS error_code,
         CASE error_code
           WHEN -20001 THEN 'MSISDN is required or invalid: ' || COALESCE(msisdn, '')
           WHEN -20002 THEN 'Invalid status: ' || COALESCE(status, '')
           WHEN -20003 THEN 'Invalid email: ' || COALESCE(email_address, '')
           WHEN -1400 THEN 'Cannot insert NULL into STAGING_SUBSCRIBER name columns' END AS error_message,
         raw_record
  FROM sub_staged),
tar_out AS (
  SELECT plan_id, CASE WHEN error_code IS NULL THEN pid END AS staged_plan_id, source_file_name, line_no,
         error_code IS NULL AS accepted, CAST(error_code AS INTEGER) AS error_code,
         CASE error_code
           WHEN -20001 THEN 'Monthly fee is required or invalid for plan ID ' || COALESCE(plan_id, '')
           WHEN -20002 THEN 'Missing plan ID at record: ' || CAST(line_no AS VARCHAR)
           WHEN -20003 THEN 'Invalid date range for plan ID: ' || COALESCE(plan_id, '')
           WHEN -1722 THEN 'Invalid number in plan_id'
           WHEN -1400 THEN 'Cannot insert NULL into STAGING_TARIFF_PLAN required columns'
           WHEN -1 THEN 'Unique constraint violated: plan ID ' || COALESCE(plan_id, '') || ' is already staged'
         END AS error_message,
         raw_record
  FROM tar_staged),
plan_out AS (
  SELECT subscriber_msisdn, source_file_name, line_no, error_code IS NULL AS accepted,
         CAST(error_code AS INTEGER) AS error_code,
         CASE error_code
           WHEN -20001 THEN 'Invalid MSISDN: ' || COALESCE(subscriber_msisdn, '')
           WHEN -20002 THEN 'Missing plan ID for: ' || COALESCE(subscriber_msisdn, '')
           WHEN -20003 THEN 'Missing plan start date for: ' || COALESCE(subscriber_msisdn, '')
           WHEN -20004 THEN 'Plan start date must be before end date for: ' || COALESCE(subscriber_msisdn, '')
           WHEN -1722 THEN 'Invalid number in plan_id'
           WHEN -2291 THEN 'Parent key not found: plan ID ' || COALESCE(plan_id, '') || ' is not staged' END
           AS error_message,
         raw_record
  FROM plan_staged),
cdr_out AS (
  SELECT source_file_name, line_no, error_code IS NULL AS accepted, CAST(error_code AS INTEGER) AS error_code,
         CASE error_code
           WHEN -20001 THEN 'Subscriber_msisdn missing or wrong format'
           WHEN -20002 THEN 'Missing start time'
           WHEN -20003 THEN 'Invalid call type'
           WHEN -20004 THEN 'Negative duration'
           WHEN -20005 THEN 'Invalid call direction'
           WHEN -20006 THEN 'End time before start time'
           WHEN -1438 THEN CASE WHEN ROUND(call_duration_sec, 0) > 99999
                                THEN 'Value larger than specified precision allowed for call_duration_sec'
                                ELSE 'Value larger than specified precision allowed for call_cost' END END
           AS error_message,
         CASE WHEN error_code IS NULL THEN CAST(ROUND(call_duration_sec, 0) AS INTEGER) END AS call_duration_sec,
         CASE WHEN error_code IS NULL THEN CAST(ROUND(call_cost, 2) AS DECIMAL(10,2)) END AS call_cost,
         raw_record
  FROM cdr_staged)"""

SCANNED_CDR_LINES = f"""
SELECT subscriber_msisdn, call_type, call_start_time, call_end_time, call_duration_sec, destination_number,
       call_cost, call_direction, source_file_name, line_no FROM ({SCAN_CDR}) WHERE ok
"""

SCANNED_SUBSCRIBER_LINES = f"""
SELECT msisdn, first_name, last_name, date_of_birth, email_address, registration_date, status,
       source_file_name, line_no FROM ({SCAN_SUBSCRIBER}) WHERE ok
"""

SCANNED_TARIFF_LINES = f"""
SELECT plan_id, plan_name, description, {", ".join(_MONEY)}, valid_from, valid_to, source_file_name, line_no
FROM ({SCAN_TARIFF}) WHERE ok
"""

SCANNED_ENROLMENT_LINES = f"""
SELECT subscriber_msisdn, plan_id, plan_start_date, plan_end_date, source_file_name, line_no
FROM ({SCAN_SUBSCRIBER_PLAN}) WHERE ok
"""

MALFORMED_FEED_LINES = f"""
SELECT 'cdr' AS feed, source_file_name, line_no FROM ({SCAN_CDR}) WHERE NOT ok
UNION ALL SELECT 'subscriber', source_file_name, line_no FROM ({SCAN_SUBSCRIBER}) WHERE NOT ok
UNION ALL SELECT 'tariff_plan', source_file_name, line_no FROM ({SCAN_TARIFF}) WHERE NOT ok
UNION ALL SELECT 'subscriber_plan', source_file_name, line_no FROM ({SCAN_SUBSCRIBER_PLAN}) WHERE NOT ok
"""

FIRST_LINE_PER_NUMBER = f"""
WITH {_STAGED.strip()}
SELECT msisdn, source_file_name, line_no, dropped_lines FROM sub_first WHERE rn = 1
"""

STAGED_SUBSCRIBER_LINES = f"""
WITH {_STAGED.strip()}
SELECT msisdn, source_file_name, line_no, accepted, error_code, error_message FROM sub_out
"""

STAGED_TARIFF_LINES = f"""
WITH {_STAGED.strip()}
SELECT plan_id, staged_plan_id, source_file_name, line_no, accepted, error_code, error_message FROM tar_out
"""

STAGED_ENROLMENT_LINES = f"""
WITH {_STAGED.strip()}
SELECT subscriber_msisdn, source_file_name, line_no, accepted, error_code, error_message FROM plan_out
"""

STAGED_CDR_LINES = f"""
WITH {_STAGED.strip()}
SELECT source_file_name, line_no, accepted, error_code, error_message, call_duration_sec, call_cost FROM cdr_out
"""

_REJECTS = f"""
WITH {_STAGED.strip()},
rejects AS (
  SELECT 'PKG_LOAD_STAGING.LOAD_SUBSCRIBER_DATA' AS process, 'STAGING_SUBSCRIBER' AS affected_table,
         error_code, error_message, raw_record, source_file_name AS source_file, line_no
  FROM sub_out WHERE NOT accepted
  UNION ALL
  SELECT 'PKG_LOAD_STAGING.LOAD_TARIFF_DATA', 'STAGING_TARIFF_PLAN', error_code, error_message, raw_record,
         source_file_name, line_no FROM tar_out WHERE NOT accepted
  UNION ALL
  SELECT 'PKG_LOAD_STAGING.LOAD_SUBSCRIBER_PLAN_DATA', 'STAGING_SUBSCRIBER_PLAN', error_code, error_message,
         raw_record, source_file_name, line_no FROM plan_out WHERE NOT accepted
  UNION ALL
  SELECT 'PKG_LOAD_STAGING.LOAD_CDR_DATA', 'STAGING_CDR', error_code, error_message, raw_record,
         source_file_name, line_no FROM cdr_out WHERE NOT accepted)"""

QUARANTINED_REJECTS = f"""
{_REJECTS.strip()}
SELECT process, affected_table, TIMESTAMP '2025-07-01 06:00:00' AS error_time, error_message, raw_record,
       source_file, line_no FROM rejects
"""

REJECTS_BY_TABLE_FILE_AND_CODE = f"""
{_REJECTS.strip()}
SELECT affected_table, source_file, error_code, CAST(COUNT(*) AS BIGINT) AS rejects,
       MIN(line_no) AS first_line_no, arg_min(error_message, line_no) AS sample_message
FROM rejects GROUP BY affected_table, source_file, error_code
"""

KNOWN_NUMBER_LINES = f"""
WITH {_STAGED.strip()}
SELECT 'cdr' AS feed, source_file_name, line_no FROM ({SCAN_CDR})
WHERE ok AND subscriber_msisdn IN (SELECT msisdn FROM known)
UNION ALL
SELECT 'subscriber_plan', source_file_name, line_no FROM ({SCAN_SUBSCRIBER_PLAN})
WHERE ok AND subscriber_msisdn IN (SELECT msisdn FROM known)
"""

UNKNOWN_NUMBER_LINES = f"""
WITH {_STAGED.strip()},
lines AS (
  SELECT 'cdr' AS feed, source_file_name, line_no, subscriber_msisdn FROM ({SCAN_CDR}) WHERE ok
  UNION ALL
  SELECT 'subscriber_plan', source_file_name, line_no, subscriber_msisdn FROM ({SCAN_SUBSCRIBER_PLAN}) WHERE ok)
SELECT feed, source_file_name, line_no, subscriber_msisdn,
       subscriber_msisdn IN (SELECT msisdn FROM subscriber) AS in_core
FROM lines WHERE subscriber_msisdn NOT IN (SELECT msisdn FROM known)
"""

RUN_DATE_LOADER_SUMMARIES = f"""
WITH {_STAGED.strip().replace("FROM cdr_feed", "FROM cdr_feed WHERE source_file_name = 'cdr_data_20250701.csv'")
                      .replace("FROM subscriber_feed", "FROM subscriber_feed WHERE source_file_name = 'subscriber_data_20250701.csv'")
                      .replace("FROM tariff_feed", "FROM tariff_feed WHERE source_file_name = 'tariff_plan_data_20250701.csv'")
                      .replace("FROM subscriber_plan_feed", "FROM subscriber_plan_feed WHERE source_file_name = 'subscriber_plan_data_20250701.csv'")},
loaders AS (
  SELECT 'SUBSCRIBER_FILE' AS source_file, accepted, error_message, line_no FROM sub_out
  UNION ALL SELECT 'TARIFF_PLAN_FILE', accepted, error_message, line_no FROM tar_out
  UNION ALL SELECT 'SUBSCRIBER_PLAN_FILE', accepted, error_message, line_no FROM plan_out
  UNION ALL SELECT 'CDR_FILE', accepted, error_message, line_no FROM cdr_out),
labels(source_file) AS (VALUES ('SUBSCRIBER_FILE'), ('TARIFF_PLAN_FILE'), ('SUBSCRIBER_PLAN_FILE'), ('CDR_FILE'))
SELECT l.source_file, TIMESTAMP '2025-07-01 06:00:00' AS import_date,
       CAST(COUNT(CASE WHEN x.accepted THEN 1 END) AS BIGINT) AS record_count,
       CAST(COUNT(CASE WHEN NOT x.accepted THEN 1 END) AS BIGINT) AS error_count,
       CASE WHEN COUNT(CASE WHEN NOT x.accepted THEN 1 END) = 0 THEN 'SUCCESS' ELSE 'COMPLETED_WITH_ERRORS' END
         AS status,
       arg_max(CASE WHEN NOT x.accepted THEN x.error_message END,
               CASE WHEN NOT x.accepted THEN x.line_no END) AS error_message
FROM labels l LEFT JOIN loaders x ON x.source_file = l.source_file
GROUP BY l.source_file
"""

FEED_LINE_RECONCILIATION = f"""
WITH {_STAGED.strip()},
events AS (
  SELECT source_file_name, 'lines' AS k FROM cdr_feed
  UNION ALL SELECT source_file_name, 'lines' FROM subscriber_feed
  UNION ALL SELECT source_file_name, 'lines' FROM tariff_feed
  UNION ALL SELECT source_file_name, 'lines' FROM subscriber_plan_feed
  UNION ALL SELECT source_file_name, 'malformed' FROM ({MALFORMED_FEED_LINES})
  UNION ALL SELECT source_file_name, 'dedup_losers' FROM sub_first WHERE rn > 1
  UNION ALL SELECT source_file_name, 'orphans' FROM ({SCAN_CDR})
            WHERE ok AND subscriber_msisdn NOT IN (SELECT msisdn FROM known)
  UNION ALL SELECT source_file_name, 'orphans' FROM ({SCAN_SUBSCRIBER_PLAN})
            WHERE ok AND subscriber_msisdn NOT IN (SELECT msisdn FROM known)
  UNION ALL SELECT source_file_name, CASE WHEN accepted THEN 'accepted' ELSE 'rejected' END FROM sub_out
  UNION ALL SELECT source_file_name, CASE WHEN accepted THEN 'accepted' ELSE 'rejected' END FROM tar_out
  UNION ALL SELECT source_file_name, CASE WHEN accepted THEN 'accepted' ELSE 'rejected' END FROM plan_out
  UNION ALL SELECT source_file_name, CASE WHEN accepted THEN 'accepted' ELSE 'rejected' END FROM cdr_out),
counts AS (
  SELECT source_file_name,
         CAST(COUNT(CASE WHEN k = 'lines' THEN 1 END) AS BIGINT) AS lines,
         CAST(COUNT(CASE WHEN k = 'malformed' THEN 1 END) AS BIGINT) AS malformed,
         CAST(COUNT(CASE WHEN k = 'dedup_losers' THEN 1 END) AS BIGINT) AS dedup_losers,
         CAST(COUNT(CASE WHEN k = 'orphans' THEN 1 END) AS BIGINT) AS orphans,
         CAST(COUNT(CASE WHEN k = 'rejected' THEN 1 END) AS BIGINT) AS rejected,
         CAST(COUNT(CASE WHEN k = 'accepted' THEN 1 END) AS BIGINT) AS accepted
  FROM events GROUP BY source_file_name)
SELECT *, lines = malformed + dedup_losers + orphans + rejected + accepted AS balanced FROM counts
"""

BROKEN_STAGING_CONSTRAINTS = f"""
SELECT table_name, source_file_name, line_no, rule FROM (
  SELECT 'subscriber' AS table_name, source_file_name, line_no,
         unnest([CASE WHEN msisdn IS NULL THEN 'msisdn_required' END,
                 CASE WHEN strlen(msisdn) > 15 THEN 'msisdn_width' END,
                 CASE WHEN first_name IS NULL THEN 'first_name_required' END,
                 CASE WHEN last_name IS NULL THEN 'last_name_required' END]) AS rule
  FROM ({SCAN_SUBSCRIBER}) WHERE ok
  UNION ALL
  SELECT 'tariff_plan', source_file_name, line_no,
         unnest([CASE WHEN plan_id IS NOT NULL AND {_whole('plan_id')} IS NULL THEN 'plan_id_number' END,
                 CASE WHEN plan_name IS NULL THEN 'plan_name_required' END,
                 CASE WHEN monthly_fee IS NULL THEN 'monthly_fee_required' END,
                 CASE WHEN valid_from IS NULL THEN 'valid_from_required' END])
  FROM ({SCAN_TARIFF}) WHERE ok
  UNION ALL
  SELECT 'subscriber_plan', source_file_name, line_no,
         unnest([CASE WHEN strlen(subscriber_msisdn) > 15 THEN 'msisdn_width' END,
                 CASE WHEN plan_id IS NOT NULL AND {_whole('plan_id')} IS NULL THEN 'plan_id_number' END,
                 CASE WHEN plan_start_date IS NULL THEN 'start_required' END])
  FROM ({SCAN_SUBSCRIBER_PLAN}) WHERE ok
  UNION ALL
  SELECT 'cdr', source_file_name, line_no,
         unnest([CASE WHEN strlen(subscriber_msisdn) > 15 THEN 'msisdn_width' END,
                 CASE WHEN call_start_time IS NULL THEN 'start_required' END,
                 CASE WHEN call_type NOT IN ('VOICE', 'SMS', 'DATA') THEN 'type_domain' END,
                 CASE WHEN ROUND(call_duration_sec, 0) > 99999 THEN 'duration_precision' END])
  FROM ({SCAN_CDR}) WHERE ok)
WHERE rule IS NOT NULL
"""

RUN_DATE_CDR_COUNTS = f"""
WITH {_STAGED.strip()}
SELECT 'active_subscribers' AS metric, CAST(COUNT(*) AS BIGINT) AS value FROM subscriber WHERE status = 'ACTIVE'
UNION ALL
SELECT 'staged_cdrs', CAST(COUNT(*) AS BIGINT) FROM cdr_out
WHERE accepted AND source_file_name = 'cdr_data_20250701.csv'
UNION ALL
SELECT 'core_cdrs', CAST(COUNT(*) AS BIGINT) FROM call_detail_record
"""


# ---------------------------------------------------------------------------
# Merges into core at 06:00 on 2025-07-01 by LOADER. A merge commits all of
# its rows or none: any violating changed row keeps the old table.

_TARIFF_ATTRS = ["plan_name", "description", "monthly_fee", "call_rate_per_minute", "sms_rate_per_message",
                 "data_rate_per_mb", "data_limit_mb", "voice_limit_minutes", "sms_limit", "valid_from", "valid_to"]
_LIMITS = ["data_limit_mb", "voice_limit_minutes", "sms_limit"]


def _tariff_attr(c):
    src = f"CAST(ROUND(s.{c}, 0) AS BIGINT)" if c in _LIMITS else f"s.{c}"
    return f"CASE WHEN s.pid IS NOT NULL THEN {src} ELSE c.{c} END AS {c}"


def _tariff_merge(staged_filter: str = "") -> str:
    return f"""
tariff_src AS (SELECT * FROM tar_staged WHERE error_code IS NULL {staged_filter}),
tariff_cand AS (
  SELECT COALESCE(s.pid, c.plan_id) AS plan_id, {", ".join(_tariff_attr(c) for c in _TARIFF_ATTRS)},
         CASE WHEN c.plan_id IS NULL THEN TIMESTAMP '2025-07-01 06:00:00' ELSE c.created_at END AS created_at,
         CASE WHEN c.plan_id IS NULL THEN 'LOADER' ELSE c.created_by END AS created_by,
         CASE WHEN s.pid IS NULL THEN c.updated_at WHEN c.plan_id IS NULL THEN NULL
              ELSE TIMESTAMP '2025-07-01 06:00:00' END AS updated_at,
         CASE WHEN s.pid IS NULL THEN c.updated_by WHEN c.plan_id IS NULL THEN NULL ELSE 'LOADER' END AS updated_by,
         CASE WHEN s.pid IS NULL THEN NULL WHEN c.plan_id IS NULL THEN 'INSERT' ELSE 'UPDATE' END AS change
  FROM tariff_plan c FULL OUTER JOIN tariff_src s ON s.pid = c.plan_id),
tariff_bad AS (
  SELECT plan_id FROM tariff_cand WHERE change IS NOT NULL AND (
      plan_name IS NULL OR monthly_fee IS NULL OR valid_from IS NULL
      OR monthly_fee < 0 OR call_rate_per_minute < 0 OR sms_rate_per_message < 0 OR data_rate_per_mb < 0
      OR data_limit_mb < 0 OR voice_limit_minutes < 0 OR sms_limit < 0
      OR strlen(plan_name) > 50 OR strlen(description) > 255 OR valid_to < valid_from)
  UNION ALL
  SELECT plan_id FROM tariff_cand WHERE change IS NOT NULL
     AND plan_name IN (SELECT plan_name FROM tariff_cand GROUP BY plan_name HAVING COUNT(*) > 1)),
tariff_next AS (
  SELECT * FROM tariff_cand WHERE NOT EXISTS (SELECT 1 FROM tariff_bad)
  UNION ALL
  SELECT *, CAST(NULL AS VARCHAR) AS change FROM tariff_plan WHERE EXISTS (SELECT 1 FROM tariff_bad))"""


MERGED_TARIFFS = f"""
WITH {_STAGED.strip()},
{_tariff_merge().strip()}
SELECT * FROM tariff_next
"""

# Staged CDRs of every file that core does not hold under plain equality.
_NEW_CDRS = """
cdr_new AS (
  SELECT s.*, CAST(ROUND(s.call_duration_sec, 0) AS INTEGER) AS duration_int,
         CAST(ROUND(s.call_cost, 2) AS DECIMAL(10,2)) AS cost_cents
  FROM cdr_staged s
  WHERE s.error_code IS NULL AND NOT EXISTS (
    SELECT 1 FROM call_detail_record c
    WHERE c.subscriber_msisdn = s.subscriber_msisdn AND c.call_type = s.call_type
      AND c.call_start_time = s.call_start_time AND c.call_end_time = s.call_end_time))"""

NEW_CDRS_FROM_FEEDS = f"""
WITH {_STAGED.strip()},
{_NEW_CDRS.strip()}
SELECT source_file_name, line_no, subscriber_msisdn, call_type, call_start_time, call_end_time,
       duration_int AS call_duration_sec, cost_cents AS call_cost
FROM cdr_new WHERE NOT EXISTS (SELECT 1 FROM cdr_new WHERE cost_cents < 0)
"""

MERGE_BLOCKERS = f"""
WITH {_STAGED.strip()},
{_tariff_merge().strip()},
{_NEW_CDRS.strip()},
plan_src AS (SELECT *, pid AS plan_num FROM plan_staged WHERE error_code IS NULL),
plan_keys AS (
  SELECT plan_num, subscriber_msisdn, plan_start_date FROM plan_src
  GROUP BY ALL HAVING COUNT(*) > 1)
SELECT 'tariff_plan' AS table_name, source_file_name, line_no, 'negative_value' AS rule FROM tariff_src
WHERE monthly_fee < 0 OR call_rate_per_minute < 0 OR sms_rate_per_message < 0 OR data_rate_per_mb < 0
   OR ROUND(data_limit_mb, 0) < 0 OR ROUND(voice_limit_minutes, 0) < 0 OR ROUND(sms_limit, 0) < 0
UNION ALL
SELECT 'tariff_plan', source_file_name, line_no, 'plan_name_length' FROM tariff_src WHERE strlen(plan_name) > 50
UNION ALL
SELECT DISTINCT 'tariff_plan', s.source_file_name, s.line_no, 'plan_name_taken'
FROM tariff_src s JOIN tariff_cand c ON c.plan_name = s.plan_name AND c.plan_id <> s.pid
UNION ALL
SELECT 'subscriber_plan', p.source_file_name, p.line_no, 'multiple_match'
FROM plan_src p JOIN plan_keys k ON k.plan_num = p.plan_num AND k.subscriber_msisdn = p.subscriber_msisdn
                                 AND k.plan_start_date = p.plan_start_date
WHERE EXISTS (SELECT 1 FROM subscriber_plan c WHERE c.plan_id = p.plan_num
                AND c.subscriber_msisdn = p.subscriber_msisdn AND c.plan_start_date = p.plan_start_date)
UNION ALL
SELECT 'call_detail_record', source_file_name, line_no, 'negative_cost' FROM cdr_new WHERE cost_cents < 0
"""


def _run_date(sql: str) -> str:
    """Restrict every feed read of ``sql`` to the files of 2025-07-01."""
    for feed, prefix in (("cdr_feed", "cdr"), ("subscriber_feed", "subscriber"), ("tariff_feed", "tariff_plan"),
                         ("subscriber_plan_feed", "subscriber_plan")):
        sql = sql.replace(f"FROM {feed}\n", f"FROM {feed} WHERE source_file_name = '{prefix}_data_20250701.csv'\n")
        sql = sql.replace(f"FROM {feed})", f"FROM {feed} WHERE source_file_name = '{prefix}_data_20250701.csv')")
    return sql


RUN_DATE_STAGING_SUMMARY = f"""
WITH per_file AS ({RUN_DATE_LOADER_SUMMARIES})
SELECT source_file, record_count, error_count, status FROM per_file
UNION ALL
SELECT 'FULL_LOAD', CAST(SUM(record_count) AS BIGINT), CAST(SUM(error_count) AS BIGINT),
       CASE WHEN SUM(error_count) = 0 THEN 'SUCCESS' ELSE 'COMPLETED_WITH_ERRORS' END FROM per_file
"""

CORE_LOAD_SUMMARY = _run_date(f"""
WITH {_STAGED.strip()},
{_tariff_merge().strip()},
{_NEW_CDRS.strip()},
sub_src AS (SELECT * FROM sub_staged WHERE error_code IS NULL),
sub_bad AS (
  SELECT msisdn FROM sub_src WHERE strlen(msisdn) > 15 OR strlen(first_name) > 100 OR strlen(last_name) > 100
      OR strlen(email_address) > 100 OR NOT (email_address LIKE '%@%.%')
      OR status NOT IN ('ACTIVE', 'SUSPENDED', 'TERMINATED', 'INACTIVE')),
sub_ok AS (SELECT NOT EXISTS (SELECT 1 FROM sub_bad) AS ok),
numbers AS (
  SELECT msisdn FROM subscriber
  UNION SELECT msisdn FROM sub_src WHERE (SELECT ok FROM sub_ok)),
plan_ids AS (SELECT plan_id FROM tariff_next),
plan_src AS (SELECT *, pid AS plan_num FROM plan_staged WHERE error_code IS NULL),
plan_matches AS (
  SELECT c.subscriber_plan_id, COUNT(*) AS sources, arg_min(p.plan_end_date, (p.source_file_name, p.line_no)) AS new_end,
         ANY_VALUE(c.plan_start_date) AS plan_start_date
  FROM subscriber_plan c JOIN plan_src p ON p.plan_num = c.plan_id AND p.subscriber_msisdn = c.subscriber_msisdn
                                        AND p.plan_start_date = c.plan_start_date
  GROUP BY c.subscriber_plan_id),
plan_inserts AS (
  SELECT p.* FROM plan_src p WHERE NOT EXISTS (
    SELECT 1 FROM subscriber_plan c WHERE c.plan_id = p.plan_num AND c.subscriber_msisdn = p.subscriber_msisdn
      AND c.plan_start_date = p.plan_start_date)),
plan_ok AS (
  SELECT NOT EXISTS (SELECT 1 FROM plan_matches WHERE sources > 1 OR new_end < plan_start_date)
     AND NOT EXISTS (SELECT 1 FROM plan_inserts WHERE plan_end_date < plan_start_date
                       OR subscriber_msisdn NOT IN (SELECT msisdn FROM numbers)
                       OR plan_num NOT IN (SELECT plan_id FROM plan_ids)) AS ok),
cdr_ok AS (SELECT NOT EXISTS (SELECT 1 FROM cdr_new WHERE cost_cents < 0) AS ok),
tables AS (
  SELECT 'STAGING_SUBSCRIBER' AS source_file, (SELECT ok FROM sub_ok) AS ok,
         (SELECT COUNT(*) FROM sub_src) AS n
  UNION ALL
  SELECT 'STAGING_TARIFF_PLAN', NOT EXISTS (SELECT 1 FROM tariff_bad), (SELECT COUNT(*) FROM tariff_src)
  UNION ALL
  SELECT 'STAGING_SUBSCRIBER_PLAN', (SELECT ok FROM plan_ok),
         (SELECT COUNT(*) FROM plan_matches) + (SELECT COUNT(*) FROM plan_inserts)
  UNION ALL
  SELECT 'STAGING_CDR', (SELECT ok FROM cdr_ok), (SELECT COUNT(*) FROM cdr_new))
SELECT source_file, CAST(n AS BIGINT) AS record_count, CAST(0 AS BIGINT) AS error_count, 'SUCCESS' AS status
FROM tables WHERE ok
UNION ALL
SELECT 'ALL_STAGING_TABLES', CAST(COALESCE(SUM(CASE WHEN ok THEN n END), 0) AS BIGINT),
       CAST(COUNT(CASE WHEN NOT ok THEN 1 END) AS BIGINT),
       CASE WHEN COUNT(CASE WHEN NOT ok THEN 1 END) = 0 THEN 'SUCCESS' ELSE 'PARTIAL_SUCCESS' END
FROM tables
""")

STORED_NOTIFICATIONS = f"""
WITH RECURSIVE {_NEW_JUNE_INVOICES.strip().removeprefix('WITH ')},
{_PAYMENT_FOLD.strip().removeprefix('RECURSIVE ')},
alerts AS (
  SELECT 'billing' AS source, subscriber_id AS source_key, subscriber_id FROM fresh
  UNION ALL
  SELECT 'payment', o.payment_seq, i.subscriber_id
  FROM outcomes o JOIN invoice i ON i.invoice_id = o.invoice_id WHERE o.outcome = 'ACCEPTED')
SELECT source, source_key, subscriber_id IN (SELECT subscriber_id FROM subscriber) AS stored FROM alerts
"""


# ---------------------------------------------------------------------------
# Jobs that issue ids: new ids follow the stored maximum in key order.

JUNE_INVOICES_ALL_STATUSES = f"""
WITH {_INPUTS.strip()}
SELECT CAST((SELECT COALESCE(MAX(invoice_id), 0) FROM invoice) + ROW_NUMBER() OVER (ORDER BY subscriber_id NULLS FIRST)
            AS BIGINT) AS invoice_id, subscriber_id,
       DATE '2025-06-01' AS billing_period_start, DATE '2025-06-30' AS billing_period_end,
       amount AS total_amount_due, TIMESTAMP '2025-07-01 02:00:00' AS generated_date,
       DATE '2025-07-14' AS due_date, 'UNPAID' AS status, 'SYSTEM' AS created_by
FROM rated
"""

_SUBSCRIBER_ATTRS = ["first_name", "last_name", "date_of_birth", "email_address", "registration_date", "status"]

_SUBSCRIBER_MERGE = f"""
sub_src AS (SELECT * FROM sub_staged WHERE error_code IS NULL),
sub_cand AS (
  SELECT CASE WHEN c.msisdn IS NOT NULL THEN c.subscriber_id
              ELSE (SELECT COALESCE(MAX(subscriber_id), 0) FROM subscriber)
                   + ROW_NUMBER() OVER (PARTITION BY c.msisdn IS NULL ORDER BY s.msisdn NULLS FIRST) END
           AS subscriber_id,
         COALESCE(c.msisdn, s.msisdn) AS msisdn,
         {", ".join(f"CASE WHEN s.msisdn IS NOT NULL THEN s.{a} ELSE c.{a} END AS {a}" for a in _SUBSCRIBER_ATTRS)},
         CASE WHEN c.msisdn IS NULL THEN TIMESTAMP '2025-07-01 06:00:00' ELSE c.created_at END AS created_at,
         CASE WHEN c.msisdn IS NULL THEN 'LOADER' ELSE c.created_by END AS created_by,
         CASE WHEN s.msisdn IS NULL THEN c.updated_at WHEN c.msisdn IS NULL THEN NULL
              ELSE TIMESTAMP '2025-07-01 06:00:00' END AS updated_at,
         CASE WHEN s.msisdn IS NULL THEN c.updated_by WHEN c.msisdn IS NULL THEN NULL ELSE 'LOADER' END AS updated_by,
         CASE WHEN s.msisdn IS NULL THEN NULL WHEN c.msisdn IS NULL THEN 'INSERT' ELSE 'UPDATE' END AS change
  FROM subscriber c FULL OUTER JOIN sub_src s ON s.msisdn = c.msisdn),
sub_bad AS (
  SELECT msisdn FROM sub_cand WHERE change IS NOT NULL AND (
      msisdn IS NULL OR strlen(msisdn) > 15 OR first_name IS NULL OR strlen(first_name) > 100
      OR last_name IS NULL OR strlen(last_name) > 100 OR strlen(email_address) > 100
      OR NOT (email_address LIKE '%@%.%') OR status NOT IN ('ACTIVE', 'SUSPENDED', 'TERMINATED', 'INACTIVE'))
  UNION ALL
  SELECT msisdn FROM sub_src GROUP BY msisdn HAVING COUNT(*) > 1),
sub_next AS (
  SELECT * FROM sub_cand WHERE NOT EXISTS (SELECT 1 FROM sub_bad)
  UNION ALL
  SELECT *, CAST(NULL AS VARCHAR) AS change FROM subscriber WHERE EXISTS (SELECT 1 FROM sub_bad))"""

MERGED_SUBSCRIBERS = f"""
WITH {_STAGED.strip()},
{_SUBSCRIBER_MERGE.strip()}
SELECT * FROM sub_next
"""

SUBSCRIBER_CHANGES = f"""
WITH {_STAGED.strip()},
{_SUBSCRIBER_MERGE.strip()}
SELECT subscriber_id, msisdn, first_name, last_name, date_of_birth, email_address, registration_date, status,
       CAST(NULL AS VARCHAR) AS national_id, change AS change_type,
       TIMESTAMP '2025-07-01 06:00:00' AS change_timestamp, 'LOADER' AS changed_by
FROM sub_next WHERE change IS NOT NULL
"""

_ENROLMENT_MERGE = f"""
{_SUBSCRIBER_MERGE.strip()},
{_tariff_merge().strip()},
plan_src AS (SELECT *, pid AS plan_num FROM plan_staged WHERE error_code IS NULL),
plan_first AS (
  SELECT plan_num, subscriber_msisdn, plan_start_date, COUNT(*) AS sources,
         arg_min(plan_end_date, (source_file_name, line_no)) AS new_end
  FROM plan_src GROUP BY plan_num, subscriber_msisdn, plan_start_date),
plan_updated AS (
  SELECT c.subscriber_plan_id, c.subscriber_msisdn, c.plan_id, c.plan_start_date, f.new_end AS plan_end_date,
         c.created_at, c.created_by, c.updated_at, c.updated_by, 'UPDATE' AS change, f.sources
  FROM subscriber_plan c JOIN plan_first f ON f.plan_num = c.plan_id AND f.subscriber_msisdn = c.subscriber_msisdn
                                          AND f.plan_start_date = c.plan_start_date),
plan_kept AS (
  SELECT c.*, CAST(NULL AS VARCHAR) AS change FROM subscriber_plan c
  WHERE NOT EXISTS (SELECT 1 FROM plan_first f WHERE f.plan_num = c.plan_id
                      AND f.subscriber_msisdn = c.subscriber_msisdn AND f.plan_start_date = c.plan_start_date)),
plan_inserted AS (
  SELECT (SELECT COALESCE(MAX(subscriber_plan_id), 0) FROM subscriber_plan)
           + ROW_NUMBER() OVER (ORDER BY source_file_name NULLS FIRST, line_no NULLS FIRST) AS subscriber_plan_id,
         subscriber_msisdn, plan_num AS plan_id, plan_start_date, plan_end_date,
         TIMESTAMP '2025-07-01 06:00:00' AS created_at, 'LOADER' AS created_by,
         CAST(NULL AS TIMESTAMP) AS updated_at, CAST(NULL AS VARCHAR) AS updated_by, 'INSERT' AS change
  FROM plan_src p WHERE NOT EXISTS (
    SELECT 1 FROM subscriber_plan c WHERE c.plan_id = p.plan_num AND c.subscriber_msisdn = p.subscriber_msisdn
      AND c.plan_start_date = p.plan_start_date)),
plan_bad AS (
  SELECT subscriber_plan_id FROM plan_updated WHERE sources > 1 OR plan_end_date < plan_start_date
  UNION ALL
  SELECT subscriber_plan_id FROM plan_inserted WHERE plan_end_date < plan_start_date
     OR subscriber_msisdn NOT IN (SELECT msisdn FROM sub_next)
     OR plan_id NOT IN (SELECT plan_id FROM tariff_next)),
plan_next AS (
  SELECT subscriber_plan_id, subscriber_msisdn, plan_id, plan_start_date, plan_end_date, created_at, created_by,
         updated_at, updated_by, change FROM plan_updated WHERE NOT EXISTS (SELECT 1 FROM plan_bad)
  UNION ALL
  SELECT * FROM plan_kept WHERE NOT EXISTS (SELECT 1 FROM plan_bad)
  UNION ALL
  SELECT * FROM plan_inserted WHERE NOT EXISTS (SELECT 1 FROM plan_bad)
  UNION ALL
  SELECT *, CAST(NULL AS VARCHAR) FROM subscriber_plan WHERE EXISTS (SELECT 1 FROM plan_bad))"""

MERGED_ENROLMENTS = f"""
WITH {_STAGED.strip()},
{_ENROLMENT_MERGE.strip()}
SELECT subscriber_plan_id, subscriber_msisdn, plan_id, plan_start_date, plan_end_date, created_at, created_by,
       updated_at, updated_by, change FROM plan_next
"""

ENROLMENT_CHANGES = f"""
WITH {_STAGED.strip()},
{_ENROLMENT_MERGE.strip()}
SELECT subscriber_plan_id, subscriber_msisdn, plan_id, plan_start_date, plan_end_date, change AS change_type,
       TIMESTAMP '2025-07-01 06:00:00' AS change_timestamp, 'LOADER' AS changed_by
FROM plan_next WHERE change IS NOT NULL
"""

_CDR_IDS = f"""
{_NEW_CDRS.strip()},
cdr_ids AS (
  SELECT *, (SELECT COALESCE(MAX(cdr_id), 0) FROM call_detail_record)
              + ROW_NUMBER() OVER (ORDER BY source_file_name NULLS FIRST, line_no NULLS FIRST) AS cdr_id
  FROM cdr_new WHERE NOT EXISTS (SELECT 1 FROM cdr_new WHERE cost_cents < 0))"""

NEW_CDR_IDS = f"""
WITH {_STAGED.strip()},
{_CDR_IDS.strip()}
SELECT source_file_name, line_no, CAST(cdr_id AS BIGINT) AS cdr_id FROM cdr_ids
"""

CDR_INSERT_HISTORY = f"""
WITH {_STAGED.strip()},
{_CDR_IDS.strip()}
SELECT CAST(cdr_id AS BIGINT) AS cdr_id, subscriber_msisdn, call_type, call_start_time, call_end_time,
       duration_int AS call_duration_sec, destination_number, cost_cents AS call_cost, call_direction,
       'INSERT' AS change_type, TIMESTAMP '2025-07-01 06:00:00' AS change_timestamp, 'LOADER' AS changed_by
FROM cdr_ids
"""

INVOICE_CHANGES = f"""
WITH RECURSIVE {_NEW_JUNE_INVOICES.strip().removeprefix('WITH ')},
{_PAYMENT_FOLD.strip().removeprefix('RECURSIVE ')}
SELECT (SELECT MAX(invoice_id) FROM invoice) + ROW_NUMBER() OVER (ORDER BY subscriber_id NULLS FIRST) AS invoice_id,
       subscriber_id, billing_period_start, billing_period_end, total_amount_due, due_date, status,
       'INSERT' AS change_type, CAST(NULL AS BIGINT) AS payment_seq
FROM fresh
UNION ALL
SELECT o.invoice_id, i.subscriber_id, i.billing_period_start, i.billing_period_end, o.balance_after, i.due_date,
       o.status_after, 'UPDATE', o.payment_seq
FROM outcomes o JOIN invoice i ON i.invoice_id = o.invoice_id WHERE o.outcome = 'ACCEPTED'
"""


KEY_CONFLICTS = f"""
WITH sub AS (SELECT * FROM ({SCAN_SUBSCRIBER}) WHERE ok),
sub_first AS (SELECT msisdn, arg_min(source_file_name, (source_file_name, line_no)) AS first_file,
                      arg_min(line_no, (source_file_name, line_no)) AS first_line FROM sub GROUP BY msisdn),
tar AS (SELECT *, {_whole('plan_id')} AS pid FROM ({SCAN_TARIFF}) WHERE ok),
tar_first AS (SELECT pid, arg_min(source_file_name, (source_file_name, line_no)) AS first_file,
                      arg_min(line_no, (source_file_name, line_no)) AS first_line
              FROM tar WHERE pid IS NOT NULL GROUP BY pid)
SELECT 'subscriber' AS table_name, 'msisdn' AS key_column, s.msisdn AS key_value, s.source_file_name, s.line_no,
       'BATCH' AS conflict, f.first_line AS first_line_no
FROM sub s JOIN sub_first f ON f.msisdn = s.msisdn
WHERE NOT (s.source_file_name = f.first_file AND s.line_no = f.first_line)
UNION ALL
SELECT 'tariff_plan', 'plan_id', CAST(t.pid AS VARCHAR), t.source_file_name, t.line_no, 'BATCH', f.first_line
FROM tar t JOIN tar_first f ON f.pid = t.pid
WHERE NOT (t.source_file_name = f.first_file AND t.line_no = f.first_line)
UNION ALL
SELECT * FROM (
  SELECT 'tariff_plan', 'plan_name', a.plan_name, a.source_file_name, a.line_no, 'BATCH',
         (SELECT b.line_no FROM tar b
          WHERE b.plan_name = a.plan_name AND b.pid IS DISTINCT FROM a.pid
            AND (b.source_file_name < a.source_file_name
                 OR (b.source_file_name = a.source_file_name AND b.line_no < a.line_no))
          ORDER BY b.source_file_name, b.line_no LIMIT 1) AS first_line_no
  FROM tar a WHERE a.plan_name IS NOT NULL)
WHERE first_line_no IS NOT NULL
UNION ALL
SELECT 'tariff_plan', 'plan_name', t.plan_name, t.source_file_name, t.line_no, 'EXISTING', CAST(NULL AS BIGINT)
FROM tar t JOIN tariff_plan p ON p.plan_name = t.plan_name WHERE t.pid IS DISTINCT FROM p.plan_id
"""


def _not_archived(sql: str) -> str:
    """Leave out feed files the archive ledger records as archived cleanly."""
    done = "(SELECT file_name FROM file_archive_log WHERE error_message IS NULL)"
    return sql.replace(".csv'\n", f".csv' AND source_file_name NOT IN {done}\n").replace(
        ".csv')", f".csv' AND source_file_name NOT IN {done})")


DAILY_FILE_OUTCOMES = f"""
WITH summaries AS ({_not_archived(RUN_DATE_LOADER_SUMMARIES)}),
files(source_file_name, source_file) AS (VALUES
  ('subscriber_data_20250701.csv', 'SUBSCRIBER_FILE'), ('tariff_plan_data_20250701.csv', 'TARIFF_PLAN_FILE'),
  ('subscriber_plan_data_20250701.csv', 'SUBSCRIBER_PLAN_FILE'), ('cdr_data_20250701.csv', 'CDR_FILE')),
marked AS (
  SELECT f.source_file_name, f.source_file,
         f.source_file_name NOT IN (SELECT file_name FROM file_archive_log WHERE error_message IS NULL) AS loaded
  FROM files f)
SELECT m.source_file_name, m.loaded,
       CAST(CASE WHEN m.loaded THEN s.record_count ELSE 0 END AS BIGINT) AS accepted_rows,
       CAST(CASE WHEN m.loaded THEN s.error_count ELSE 0 END AS BIGINT) AS rejected_rows,
       m.loaded AND s.error_count = 0 AS archived
FROM marked m LEFT JOIN summaries s ON s.source_file = m.source_file
"""

USAGE_BY_BILLING_OUTCOME = """
WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS r FROM call_detail_record),
covering AS (
  SELECT c.r,
         bool_or(i.invoice_id IS NOT NULL AND c.call_start_time BETWEEN i.billing_period_start AND i.billing_period_end) AS covered,
         bool_or(i.invoice_id IS NOT NULL AND c.call_start_time BETWEEN i.billing_period_start AND i.billing_period_end
                 AND (c.created_at IS NULL OR i.generated_date IS NULL OR c.created_at <= i.generated_date)) AS billed,
         bool_or(CAST(c.call_start_time AS DATE) = i.billing_period_end) AS last_day,
         bool_or(s.msisdn IS NOT NULL) AS known
  FROM numbered c
  LEFT JOIN subscriber s ON s.msisdn = c.subscriber_msisdn
  LEFT JOIN invoice i ON i.subscriber_id = s.subscriber_id
  GROUP BY c.r)
SELECT strftime(c.call_start_time, '%Y-%m') AS call_month,
       CASE WHEN c.call_type IS NULL OR c.call_type NOT IN ('VOICE', 'SMS', 'DATA')
              OR (c.call_type <> 'SMS' AND c.call_duration_sec IS NULL) THEN 'UNPRICED'
            WHEN NOT v.known THEN 'NO_SUBSCRIBER' WHEN v.billed THEN 'BILLED' WHEN v.covered THEN 'LATE'
            WHEN v.last_day THEN 'PERIOD_END' ELSE 'NO_INVOICE' END AS outcome,
       CAST(COUNT(*) AS BIGINT) AS cdrs,
       CAST(COALESCE(SUM(c.call_duration_sec) FILTER (c.call_type = 'VOICE'), 0) AS BIGINT) AS voice_secs,
       CAST(COALESCE(SUM(c.call_duration_sec) FILTER (c.call_type = 'DATA'), 0) AS BIGINT) AS data_mb,
       CAST(COUNT(*) FILTER (c.call_type = 'SMS') AS BIGINT) AS sms_count
FROM numbered c JOIN covering v ON v.r = c.r GROUP BY 1, 2
"""

STATEMENT_LINES = f"""
WITH {_PAYMENT_FOLD.strip()},
lines AS (
  SELECT subscriber_id, 'INVOICE' AS line_type, invoice_id AS source_id, generated_date AS line_time,
         CAST(total_amount_due AS DECIMAL(12,2)) AS amount FROM invoice
  UNION ALL
  SELECT i.subscriber_id, 'PAYMENT', o.payment_seq, o.payment_date, CAST(-o.payment_amount AS DECIMAL(12,2))
  FROM outcomes o JOIN invoice i ON i.invoice_id = o.invoice_id WHERE o.outcome = 'ACCEPTED')
SELECT *, CAST(SUM(amount) OVER (PARTITION BY subscriber_id ORDER BY line_time NULLS FIRST, line_type, source_id, amount
                                 ROWS UNBOUNDED PRECEDING) AS DECIMAL(22,2)) AS running_balance
FROM lines
"""

STREAM_FILE_LAG = """
WITH files AS (
  SELECT file_name, MIN(event_time) FILTER (event = 'ARRIVED') AS arrived_at,
         MIN(event_time) FILTER (event = 'COMMITTED') AS committed_at,
         COUNT(DISTINCT batch_id) FILTER (event = 'FAILED') AS failed_batches
  FROM cdr_stream_log GROUP BY 1)
SELECT *, GREATEST(0, CAST(FLOOR((epoch_us(COALESCE(committed_at, (SELECT MAX(event_time) FROM cdr_stream_log)))
                                  - epoch_us(arrived_at)) / 1000000) AS BIGINT)) AS lag_seconds
FROM files WHERE arrived_at IS NOT NULL
"""

FILE_USAGE_SEEN_BEFORE = f"""
WITH lines AS ({SCANNED_CDR_LINES.strip()})
SELECT l.source_file_name, COUNT(*) AS usage_lines,
       COUNT(*) FILTER (
         EXISTS (SELECT 1 FROM call_detail_record c WHERE c.subscriber_msisdn IS NOT DISTINCT FROM l.subscriber_msisdn
                 AND c.call_type IS NOT DISTINCT FROM l.call_type AND c.call_start_time IS NOT DISTINCT FROM l.call_start_time
                 AND c.call_end_time IS NOT DISTINCT FROM l.call_end_time)
         OR EXISTS (SELECT 1 FROM lines e WHERE e.source_file_name < l.source_file_name
                    AND e.subscriber_msisdn IS NOT DISTINCT FROM l.subscriber_msisdn
                    AND e.call_type IS NOT DISTINCT FROM l.call_type AND e.call_start_time IS NOT DISTINCT FROM l.call_start_time
                    AND e.call_end_time IS NOT DISTINCT FROM l.call_end_time)) AS repeated_lines
FROM lines l GROUP BY 1
"""

USAGE_BY_PLAN_IN_FORCE = """
WITH numbered AS (SELECT *, row_number() OVER () AS r FROM call_detail_record),
ranked AS (
  SELECT c.r, p.plan_id,
         RANK() OVER (PARTITION BY c.r ORDER BY p.plan_start_date DESC, p.plan_end_date ASC NULLS LAST) AS rk
  FROM numbered c JOIN subscriber_plan p ON p.subscriber_msisdn = c.subscriber_msisdn
   AND CAST(c.call_start_time AS DATE) >= p.plan_start_date
   AND (p.plan_end_date IS NULL OR CAST(c.call_start_time AS DATE) <= p.plan_end_date)),
in_force AS (
  SELECT r, CASE WHEN MIN(plan_id) = MAX(plan_id) THEN MIN(plan_id) END AS plan_id FROM ranked WHERE rk = 1 GROUP BY r)
SELECT strftime(c.call_start_time, '%Y-%m') AS call_month, f.plan_id,
       COUNT(DISTINCT c.subscriber_msisdn) AS numbers, COUNT(*) AS cdrs,
       CAST(COALESCE(SUM(c.call_duration_sec) FILTER (c.call_type = 'VOICE'), 0) AS BIGINT) AS voice_secs,
       CAST(COALESCE(SUM(c.call_duration_sec) FILTER (c.call_type = 'DATA'), 0) AS BIGINT) AS data_mb,
       COUNT(*) FILTER (c.call_type = 'SMS') AS sms_count
FROM numbered c LEFT JOIN in_force f ON f.r = c.r GROUP BY 1, 2
"""

ALLOWANCES_USED_UP = f"""
WITH first_plan AS ({FIRST_RANKED_ENROLMENTS.strip()}),
limits AS (
  SELECT plan_id, 'VOICE' AS allowance, voice_limit_minutes * 60 AS allowed FROM tariff_plan
  UNION ALL SELECT plan_id, 'DATA', data_limit_mb FROM tariff_plan
  UNION ALL SELECT plan_id, 'SMS', sms_limit FROM tariff_plan),
running AS (
  SELECT c.subscriber_msisdn, strftime(c.call_start_time, '%Y-%m') AS call_month, l.allowance, l.plan_id, l.allowed,
         c.call_start_time,
         SUM(CASE WHEN c.call_type = 'SMS' THEN 1 ELSE c.call_duration_sec END) OVER (
           PARTITION BY c.subscriber_msisdn, strftime(c.call_start_time, '%Y-%m'), l.allowance
           ORDER BY c.call_start_time RANGE UNBOUNDED PRECEDING) AS used
  FROM call_detail_record c
  JOIN first_plan p ON p.subscriber_msisdn = c.subscriber_msisdn AND NOT p.tied
  JOIN limits l ON l.plan_id = p.plan_id AND l.allowance = c.call_type)
SELECT subscriber_msisdn, call_month, allowance, plan_id, MIN(call_start_time) AS crossed_at
FROM running WHERE used > allowed GROUP BY 1, 2, 3, 4
"""
