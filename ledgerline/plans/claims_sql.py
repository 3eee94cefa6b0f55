"""Reference SQL (DuckDB dialect) stating what the claims jobs return.

Cleaning is restated with DuckDB's own functions: regular expressions pick the date
layout, ``TRY(make_timestamp(...))`` rejects impossible dates, and money is cast from
its kept characters and rounded half up to two places.
"""

from __future__ import annotations


def _blank(c: str) -> str:
    return f"NULLIF(trim({c}), '')"


def _datetime(c: str) -> str:
    s = f"trim({c})"
    iso_ts = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})$"
    iso_d = r"^(\d{4})-(\d{1,2})-(\d{1,2})$"
    us_ts = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})$"
    us_d = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"

    def g(p, i):
        return f"CAST(regexp_extract({s}, '{p}', {i}) AS INTEGER)"

    def mk(y, mo, d, h="0", mi="0", sec="0"):
        guard = f"({h}) < 24 AND ({mi}) < 60 AND ({sec}) < 60"
        return f"CASE WHEN {guard} THEN TRY(make_timestamp({y}, {mo}, {d}, {h}, {mi}, {sec})) END"

    return f"""(CASE
      WHEN regexp_matches({s}, '{iso_ts}') THEN {mk(*[g(iso_ts, i) for i in range(1, 7)])}
      WHEN regexp_matches({s}, '{iso_d}') THEN {mk(g(iso_d, 1), g(iso_d, 2), g(iso_d, 3))}
      WHEN regexp_matches({s}, '{us_ts}') THEN {mk(g(us_ts, 3), g(us_ts, 1), g(us_ts, 2), g(us_ts, 4), g(us_ts, 5), g(us_ts, 6))}
      WHEN regexp_matches({s}, '{us_d}') THEN {mk(g(us_d, 3), g(us_d, 1), g(us_d, 2))}
    END)"""


def _money(c: str) -> str:
    k = f"regexp_replace({c}, '[^0-9.\\-]', '', 'g')"
    return (
        f"(CASE WHEN regexp_matches({k}, '^-?([0-9]+\\.?[0-9]*|\\.[0-9]+)$') THEN "
        f"TRY_CAST(round(TRY_CAST({k} AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)) END)"
    )


def _digits(c: str) -> str:
    k = f"regexp_replace({c}, '[^0-9]', '', 'g')"
    return f"(CASE WHEN {k} <> '' THEN TRY_CAST({k} AS BIGINT) END)"


CLAIMS_CLEANED = f"""
SELECT {_blank('claim_id')} AS claim_id, {_blank('patient_id')} AS patient_id,
       {_datetime('service_date')} AS service_date_ts,
       CAST({_datetime('service_date')} AS DATE) AS service_date,
       {_blank('service_type')} AS service_type, {_blank('procedure_code')} AS procedure_code,
       {_money('billed_amount')} AS billed_amount, {_blank('claim_status')} AS claim_status,
       {_money('approved_amount')} AS approved_amount
FROM claims_raw
"""

DEMOGRAPHICS_CLEANED = f"""
SELECT {_blank('patient_id')} AS patient_id, {_digits('age')} AS age, {_blank('gender')} AS gender,
       {_blank('state')} AS state, {_blank('medicare_plan')} AS medicare_plan
FROM demographics_raw
"""

DIAGNOSES_CLEANED = f"""
SELECT {_blank('patient_id')} AS patient_id, {_datetime('diagnosis_date')} AS diagnosis_date_ts,
       CAST({_datetime('diagnosis_date')} AS DATE) AS diagnosis_date,
       {_blank('diagnosis_code')} AS diagnosis_code, {_blank('severity')} AS severity
FROM diagnoses_raw
"""

PAYMENTS_CLEANED = f"""
SELECT {_blank('claim_id')} AS claim_id, {_datetime('payment_date')} AS payment_date_ts,
       CAST({_datetime('payment_date')} AS DATE) AS payment_date, {_blank('payer')} AS payer,
       {_money('patient_payment')} AS patient_payment
FROM payments_raw
"""

CLEAN_CTES = f"""
claims_c AS (SELECT DISTINCT * FROM ({CLAIMS_CLEANED})),
claims_acc AS (
  SELECT c.* FROM claims_c c
  JOIN (SELECT claim_id, count(*) AS n FROM claims_c WHERE claim_id IS NOT NULL GROUP BY 1) v
    USING (claim_id)
  WHERE v.n = 1 AND c.patient_id IS NOT NULL AND length(c.claim_id) <= 64
    AND length(c.patient_id) <= 64
    AND (c.service_type IS NULL OR length(c.service_type) <= 100)
    AND (c.procedure_code IS NULL OR length(c.procedure_code) <= 32)
    AND (c.claim_status IS NULL OR length(c.claim_status) <= 50)),
demo_c AS (SELECT DISTINCT * FROM ({DEMOGRAPHICS_CLEANED})),
demo_acc AS (
  SELECT d.patient_id, CAST(d.age AS SMALLINT) AS age, d.gender, d.state, d.medicare_plan
  FROM demo_c d
  JOIN (SELECT patient_id, count(*) AS n FROM demo_c WHERE patient_id IS NOT NULL GROUP BY 1) v
    USING (patient_id)
  WHERE v.n = 1 AND length(d.patient_id) <= 64 AND (d.age IS NULL OR d.age <= 255)
    AND (d.gender IS NULL OR length(d.gender) <= 6) AND (d.state IS NULL OR length(d.state) <= 3)
    AND (d.medicare_plan IS NULL OR length(d.medicare_plan) <= 10)),
diag_acc AS (
  SELECT * FROM ({DIAGNOSES_CLEANED})
  WHERE patient_id IS NOT NULL AND length(patient_id) <= 64
    AND (diagnosis_code IS NULL OR length(diagnosis_code) <= 20)
    AND (severity IS NULL OR length(severity) <= 20)),
pay_acc AS (
  SELECT * FROM ({PAYMENTS_CLEANED})
  WHERE claim_id IS NOT NULL AND length(claim_id) <= 64 AND (payer IS NULL OR length(payer) <= 25))
"""

CLEAN_CLAIMS_SQL = f"WITH {CLEAN_CTES} SELECT * FROM claims_acc"
CLEAN_DEMOGRAPHICS_SQL = f"WITH {CLEAN_CTES} SELECT * FROM demo_acc"
CLEAN_DIAGNOSES_SQL = f"WITH {CLEAN_CTES} SELECT * FROM diag_acc"
CLEAN_PAYMENTS_SQL = f"WITH {CLEAN_CTES} SELECT * FROM pay_acc"

CLAIMS_KEY_SPACES_SQL = """
SELECT patient_id, claim_id, service_date, service_type, procedure_code, billed_amount,
       claim_status, approved_amount
FROM claims_raw WHERE contains(claim_id, ' ') OR contains(patient_id, ' ')
"""

CLAIMS_NULL_IDS_SQL = "SELECT count_if(claim_id IS NULL) AS null_claim_ids FROM claims_raw"

CLAIMS_DUPLICATE_IDS_SQL = """
SELECT claim_id, count(*) AS c FROM claims_raw GROUP BY claim_id HAVING count(*) > 1
ORDER BY c DESC, claim_id ASC NULLS FIRST LIMIT 50
"""

DEMOGRAPHICS_TYPE_VIOLATIONS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM ({DEMOGRAPHICS_CLEANED}))
SELECT patient_id, 'age_range' AS rule, CAST(age AS VARCHAR) AS value FROM d WHERE age > 255
UNION ALL SELECT patient_id, 'gender_length', gender FROM d WHERE length(gender) > 6
UNION ALL SELECT patient_id, 'state_length', state FROM d WHERE length(state) > 3
UNION ALL SELECT patient_id, 'plan_length', medicare_plan FROM d WHERE length(medicare_plan) > 10
UNION ALL SELECT patient_id, 'patient_id_length', patient_id FROM d WHERE length(patient_id) > 64
"""

CLAIMS_WITHOUT_DEMOGRAPHICS_SQL = f"""
WITH {CLEAN_CTES}
SELECT patient_id, count(*) AS claims, CAST(sum(billed_amount) AS DECIMAL(28,2)) AS billed_total
FROM claims_acc WHERE patient_id NOT IN (SELECT patient_id FROM demo_acc)
GROUP BY patient_id
"""

PAYMENTS_WITHOUT_CLAIMS_SQL = f"""
WITH {CLEAN_CTES}
SELECT claim_id, count(*) AS payments, CAST(sum(patient_payment) AS DECIMAL(28,2)) AS paid_total,
       min(payment_date) AS first_payment_date
FROM pay_acc WHERE claim_id NOT IN (SELECT claim_id FROM claims_acc)
GROUP BY claim_id
"""

APPROVED_BY_SERVICE_SQL = f"""
WITH {CLEAN_CTES}
SELECT min(service_type) AS service_type,
       CAST(sum(approved_amount) AS DECIMAL(28,2)) AS approved_amount
FROM claims_acc WHERE lower(claim_status) = 'approved'
GROUP BY lower(service_type) ORDER BY approved_amount DESC
"""

MONTHLY_CLAIMS_SQL = f"""
WITH {CLEAN_CTES}
SELECT strftime(service_date, '%Y-%m') AS yr_mo, count(*) AS claims
FROM claims_acc GROUP BY 1 ORDER BY 1 ASC NULLS FIRST
"""

SERVICE_MIX_SQL = f"""
WITH {CLEAN_CTES}
SELECT min(service_type) AS service_type, count(*) AS claims
FROM claims_acc GROUP BY lower(service_type) ORDER BY claims DESC
"""

TOP_PROCEDURES_SQL = f"""
WITH {CLEAN_CTES}
SELECT procedure_code, count(*) AS claims,
       CAST(sum(billed_amount) AS DECIMAL(28,2)) AS billed_total,
       CAST(sum(approved_amount) AS DECIMAL(28,2)) AS approved_total
FROM claims_acc GROUP BY procedure_code
ORDER BY approved_total DESC NULLS LAST, procedure_code ASC NULLS FIRST LIMIT 10
"""

PATIENT_PAY_TOTAL_SQL = f"""
WITH {CLEAN_CTES}
SELECT CAST(sum(patient_payment) AS DECIMAL(28,2)) AS patient_pay_total FROM pay_acc
"""

ENRICHED = """
enriched AS (
  SELECT c.claim_id, c.patient_id, c.service_date, c.service_type, c.procedure_code,
         c.billed_amount, c.approved_amount, c.claim_status, d.age,
         CASE WHEN d.age IS NULL THEN 'Unknown' WHEN d.age <= 17 THEN '00-17'
              WHEN d.age <= 34 THEN '18-34' WHEN d.age <= 49 THEN '35-49'
              WHEN d.age <= 64 THEN '50-64' ELSE '65+' END AS age_band,
         d.gender, d.state, d.medicare_plan,
         CASE WHEN c.approved_amount > 0 AND upper(coalesce(c.claim_status, '')) <> 'DENIED'
              THEN 1 ELSE 0 END AS is_approved,
         CASE WHEN c.approved_amount = 0 OR upper(coalesce(c.claim_status, '')) = 'DENIED'
              THEN 1 ELSE 0 END AS is_denied
  FROM claims_acc c LEFT JOIN demo_acc d USING (patient_id))
"""

CLAIMS_DEMOGRAPHICS_SQL = f"WITH {CLEAN_CTES}, {ENRICHED} SELECT * FROM enriched"

CLAIMS_PAYMENT_RECONCILIATION_SQL = f"""
WITH {CLEAN_CTES},
paid AS (SELECT claim_id, count(*) AS payments, sum(patient_payment) AS paid_total,
                max(payment_date) AS last_payment_date FROM pay_acc GROUP BY claim_id)
SELECT c.claim_id, c.billed_amount, c.approved_amount, coalesce(p.payments, 0) AS payments,
       CAST(p.paid_total AS DECIMAL(28,2)) AS paid_total, p.last_payment_date,
       CAST(c.approved_amount - coalesce(p.paid_total, 0) AS DECIMAL(29,2)) AS outstanding
FROM claims_acc c LEFT JOIN paid p USING (claim_id)
"""

PATIENT_CLAIM_SUMMARY_SQL = f"""
WITH {CLEAN_CTES}, {ENRICHED}
SELECT patient_id, count(*) AS claims, CAST(sum(billed_amount) AS DECIMAL(28,2)) AS billed_total,
       CAST(sum(approved_amount) AS DECIMAL(28,2)) AS approved_total,
       CAST(sum(is_denied) AS BIGINT) AS denied_claims,
       min(service_date) AS first_service_date, max(service_date) AS last_service_date,
       any_value(age_band) AS age_band, any_value(state) AS state
FROM enriched GROUP BY patient_id
"""

APPROVAL_RATE_BY_AGE_BAND_SQL = f"""
WITH {CLEAN_CTES}, {ENRICHED}
SELECT age_band, medicare_plan, count(*) AS claims, CAST(sum(is_approved) AS BIGINT) AS approved,
       CAST(sum(is_denied) AS BIGINT) AS denied,
       CAST(sum(is_approved) AS DOUBLE) / count(*) AS approval_rate
FROM enriched GROUP BY age_band, medicare_plan
"""

DENIAL_RATE_BY_PROCEDURE_SQL = f"""
WITH {CLEAN_CTES}, {ENRICHED}
SELECT procedure_code, count(*) AS claims, CAST(sum(is_denied) AS BIGINT) AS denied,
       CAST(sum(is_denied) AS DOUBLE) / count(*) AS denial_rate
FROM enriched GROUP BY procedure_code
"""

DIAGNOSIS_SEVERITY_PROFILE_SQL = f"""
WITH {CLEAN_CTES}
SELECT d.state, lower(g.severity) AS severity, count(*) AS diagnoses,
       count(DISTINCT g.patient_id) AS patients
FROM diag_acc g LEFT JOIN demo_acc d USING (patient_id)
GROUP BY 1, 2
"""

CLAIMS_COST_BY_DIAGNOSIS_SQL = f"""
WITH {CLEAN_CTES},
d AS (SELECT patient_id, diagnosis_date, min(diagnosis_code) AS diagnosis_code FROM diag_acc
      WHERE diagnosis_code IS NOT NULL AND diagnosis_date IS NOT NULL GROUP BY 1, 2)
SELECT d.diagnosis_code, count(*) AS claims, count(DISTINCT c.patient_id) AS patients,
       CAST(sum(billed_amount) AS DECIMAL(28,2)) AS billed_total,
       CAST(sum(approved_amount) AS DECIMAL(28,2)) AS approved_total
FROM claims_acc c ASOF LEFT JOIN d
  ON c.patient_id = d.patient_id AND c.service_date >= d.diagnosis_date
GROUP BY 1
"""
