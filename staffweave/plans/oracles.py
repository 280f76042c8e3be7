"""DuckDB statements of what several jobs return, used to test them.

Each constant is one query over the landed tables registered as views under
their names.  The small helpers below spell the cleansing rules once as SQL
expressions, so every query reads a value the same way.
"""

from __future__ import annotations

_SPACE = r"[\s\p{Z}\x{FEFF}]"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def _lenient_float(x: str) -> str:
    s = _strip(f"CAST({x} AS VARCHAR)")
    return (
        f"(CASE WHEN {s} = 'true' THEN 1.0 WHEN {s} = 'false' THEN 0.0 "
        f"WHEN regexp_full_match({s}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"AND isfinite(TRY_CAST({s} AS DOUBLE)) THEN TRY_CAST({s} AS DOUBLE) END)"
    )


def _lenient_int(x: str) -> str:
    f = _lenient_float(x)
    return f"(CASE WHEN trunc({f}) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc({f}) AS INTEGER) END)"


def _clean_text(x: str, n: int | None) -> str:
    s = _strip(x)
    v = f"(CASE WHEN {s} IN ('', '-') THEN NULL ELSE {s} END)"
    return v if n is None else f"substr({v}, 1, {n})"


def _clean_date(x: str) -> str:
    head = f"substr({x}, 1, 10)"
    pat = "^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"
    parts = ", ".join(f"CAST(regexp_extract({head}, '{pat}', {i}) AS INTEGER)" for i in (1, 2, 3))
    return f"(CASE WHEN regexp_matches({head}, '{pat}') THEN TRY_CAST(printf('%04d-%02d-%02d', {parts}) AS DATE) END)"


def _clean_timestamp(x: str) -> str:
    s = _strip(x)
    s = f"regexp_replace(replace({s}, 'T', ' '), 'Z$', '')"
    s = f"(CASE WHEN strpos({s}, '.') > 0 THEN split_part({s}, '.', 1) ELSE {s} END)"
    pat = "^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$"
    parts = ", ".join(f"CAST(regexp_extract({s}, '{pat}', {i}) AS INTEGER)" for i in range(1, 7))
    return (
        f"(CASE WHEN regexp_matches({s}, '{pat}') THEN "
        f"TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:%02d', {parts}) AS TIMESTAMP) END)"
    )


def _norm_rut(x: str) -> str:
    s = f"regexp_replace(lower({_strip(x)}), '[.\\s\\p{{Z}}]', '', 'g')"
    return f"(CASE WHEN {s} IN ('', '-') THEN NULL ELSE {s} END)"


def _first_non_empty(*cols: str) -> str:
    return "coalesce(" + ", ".join(f"nullif({c}, '')" for c in cols) + ")"


_MEASURES = (
    "worked_days, noworked_days, income_gross, income_net, income_afp, income_ips, total_income_taxable, "
    "total_income_notaxable, total_legal_discounts, total_other_discounts, liquid_reach, taxable_base"
).split(", ")

CLEAN_NUMBERS_SQL = (
    "SELECT record_id, "
    + f"{_lenient_int('year')} AS year, {_lenient_int('month')} AS month, "
    + ", ".join(f"{_lenient_float(m)} AS {m}" for m in _MEASURES)
    + " FROM payslip_records"
)

CLEAN_TEXT_SQL = (
    "SELECT extracted_at, page, position, "
    + ", ".join(
        f"{_clean_text(c, n)} AS {c}"
        for c, n in (("rut", 20), ("account_number", None), ("email", 255), ("phone", 50), ("bank", 100), ("status", 50))
    )
    + " FROM staff_records"
)

NORMALIZE_NATIONAL_ID_SQL = f"SELECT DISTINCT rut, {_norm_rut('rut')} AS rut_norm FROM staff_records WHERE rut IS NOT NULL"

FILTER_VALID_ACCOUNTS_SQL = (
    f"SELECT extracted_at, page, position, id, rut, {_clean_text('account_number', None)} AS account_number "
    f"FROM staff_records WHERE {_clean_text('account_number', None)} IS NOT NULL"
)

_SNAPSHOT = "CAST(timezone('UTC', extracted_at) AS DATE)"
_LOOSE_ACTIVE = f"coalesce(lower({_strip('status')}) = 'activo', false)"

CURRENT_EMPLOYEE_PER_PERSON_SQL = f"""
WITH newest AS (
  SELECT * FROM staff_records WHERE {_SNAPSHOT} = (SELECT max({_SNAPSHOT}) FROM staff_records)
    AND person_id IS NOT NULL
), ranked AS (
  SELECT person_id, id, {_LOOSE_ACTIVE} AS active,
         row_number() OVER (PARTITION BY person_id ORDER BY {_LOOSE_ACTIVE} DESC, id DESC) AS rn
  FROM newest
)
SELECT person_id, id AS employee_id, active FROM ranked WHERE rn = 1
"""

DEDUPE_LAST_WINS_SQL = """
SELECT rut, id, person_id, status, extracted_at FROM (
  SELECT *, row_number() OVER (PARTITION BY rut ORDER BY extracted_at DESC, page DESC, position DESC) AS rn
  FROM staff_records WHERE rut IS NOT NULL
) WHERE rn = 1
"""

NULL_DANGLING_AREA_SQL = """
SELECT s.extracted_at, s.page, s.position, s.id, s.current_job.area_id AS area_id_sent,
       CASE WHEN EXISTS (SELECT 1 FROM org_units o WHERE o.id = s.current_job.area_id) THEN s.current_job.area_id END AS area_id,
       s.current_job.area_id IS NOT NULL
         AND NOT EXISTS (SELECT 1 FROM org_units o WHERE o.id = s.current_job.area_id) AS dangling
FROM staff_records s
"""

_AREA_RULES = (
    "id IS NOT NULL AND coalesce(length(name) <= 255, true) AND coalesce(length(first_level_name) <= 255, true) "
    "AND coalesce(length(second_level_name) <= 255, true) AND coalesce(length(cost_center) <= 100, true) "
    "AND coalesce(length(city) <= 100, true) AND coalesce(length(status) <= 50, true)"
)

AREA_SYNC_SQL = f"""
SELECT id, name, address, first_level_id, first_level_name, second_level_id, second_level_name,
       cost_center, status, city,
       TIMESTAMP '2026-12-22 00:00:00' AS created_at, TIMESTAMP '2026-12-22 00:00:00' AS updated_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC, page DESC, position DESC) AS rn
  FROM org_units WHERE {_AREA_RULES}
) WHERE rn = 1
"""

DISTINCT_ORG_DIMENSION_SQL = f"""
SELECT id AS area_id, name AS area_name, second_level_id AS subarea_id, second_level_name AS subarea_name,
       first_level_id AS empresa_id, first_level_name AS empresa_name
FROM ({AREA_SYNC_SQL}) WHERE name IS NOT NULL AND name <> ''
"""

_TYPE = (
    "CASE feed WHEN 'permissions' THEN permission_type_code WHEN 'licences' THEN licence_type "
    "WHEN 'absences' THEN absence_type_code ELSE "
    + _first_non_empty("type_permission", "permission_type_code", "licence_type", "absence_type_code")
    + " END"
)

NORMALIZE_INCIDENTS_SQL = f"""
SELECT id, employee_id, feed,
       coalesce({_lenient_int('days_count')},
                CAST(({_clean_date('end_date')} - {_clean_date('start_date')}) + 1 AS INTEGER)) AS days_count,
       substr(day_percent, 1, 5) AS day_percent,
       substr({_TYPE}, 1, 100) AS type_permission,
       substr(status, 1, 50) AS status,
       {_clean_date('start_date')} AS start_date,
       {_clean_date('end_date')} AS end_date,
       {_clean_timestamp(_first_non_empty('created_at', 'requested_at', 'approved_at'))} AS created_at,
       extracted_at, page, position
FROM absence_records
WHERE id IS NOT NULL AND id <> 0 AND employee_id IS NOT NULL AND employee_id <> 0
"""

INCIDENT_DURATION_SQL = f"""
SELECT DISTINCT id, start_date, end_date, CAST((end_date - start_date) + 1 AS INTEGER) AS dias_duracion
FROM ({NORMALIZE_INCIDENTS_SQL}) WHERE start_date IS NOT NULL AND end_date IS NOT NULL
"""

LOOKBACK_WINDOWS_SQL = f"""
SELECT * FROM ({NORMALIZE_INCIDENTS_SQL})
WHERE start_date <= DATE '2026-12-22' AND end_date >= DATE '2026-12-22' - INTERVAL 7 DAY
"""

_RANKED_INCIDENTS = f"""
SELECT *, CASE feed WHEN 'licences' THEN 1 WHEN 'absences' THEN 2 WHEN 'permissions' THEN 3 ELSE 4 END AS feed_rank
FROM ({NORMALIZE_INCIDENTS_SQL})
"""

SUPERSEDE_INCIDENTS_SQL = f"""
WITH n AS ({_RANKED_INCIDENTS}),
last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC, feed_rank DESC, page DESC, position DESC) AS rn
    FROM n
  ) WHERE rn = 1
)
SELECT r.id, r.employee_id, r.start_date, r.end_date, r.status, r.type_permission, r.days_count
FROM last r
WHERE NOT EXISTS (
  SELECT 1 FROM n b
  WHERE b.employee_id = r.employee_id
    AND (b.extracted_at, b.feed_rank, b.page, b.position) > (r.extracted_at, r.feed_rank, r.page, r.position)
    AND r.start_date <= b.start_date AND r.end_date >= b.end_date
)
"""

INCIDENTS_KNOWN_EMPLOYEE_SQL = f"""
SELECT n.id, n.employee_id, n.feed, n.extracted_at, n.page, n.position,
       n.employee_id IN (SELECT id FROM staff_records) AS known
FROM ({NORMALIZE_INCIDENTS_SQL}) n
"""

PRIORITIZE_ACTIVE_SQL = f"""
WITH v AS (
  SELECT {_SNAPSHOT} AS snapshot, page, position, id, status,
         CASE WHEN rut IS NULL OR rut = '' THEN {_clean_text('account_number', None)} ELSE rut END AS person_key
  FROM staff_records WHERE {_clean_text('account_number', None)} IS NOT NULL
), g AS (
  SELECT *, max(coalesce(status = 'activo', false)) OVER (PARTITION BY snapshot, person_key) AS has_active,
         row_number() OVER (PARTITION BY snapshot, person_key ORDER BY page, position) AS rn
  FROM v
)
SELECT snapshot, page, position, id, person_key,
       CASE WHEN coalesce(status = 'activo', false) THEN status ELSE 'inactivo' END AS status
FROM g WHERE (has_active AND coalesce(status = 'activo', false)) OR (NOT has_active AND rn = 1)
"""


# -- the employee load, the incident consolidation and the absenteeism report ---------

_EMP_DATES = (
    "active_since", "active_until", "start_date", "end_date", "birthday",
    "contract_finishing_date_1", "contract_finishing_date_2",
)
_EMP_LIMITS = {
    **{c: 50 for c in ("rut", "rut_boss", "status", "phone", "gender", "account_type", "account_number",
                       "payment_method", "civil_status", "afc", "contract_type")},
    **{c: 100 for c in ("first_name", "last_name", "district", "region", "bank", "nationality")},
    **{c: 255 for c in ("full_name", "name_role", "email", "personal_email", "university", "degree",
                        "health_company", "pension_regime", "pension_fund", "retirement_regime",
                        "termination_reason", "cost_center", "ctrlit_recinto")},
}
_EMP_TEXT = (
    "rut", "rut_boss", "status", "phone", "gender", "account_type", "account_number", "payment_method",
    "civil_status", "afc", "contract_type", "first_name", "last_name", "district", "region", "bank",
    "nationality", "full_name", "name_role", "email", "personal_email", "university", "degree",
    "health_company", "pension_regime", "pension_fund", "retirement_regime", "termination_reason",
    "cost_center", "ctrlit_recinto", "address", "picture_url",
)

_FLAT_STAFF = f"""
SELECT {_SNAPSHOT} AS snapshot, extracted_at, page, position, id, person_id, current_job.area_id AS area_id,
       rut, full_name,
       CASE WHEN regexp_extract(first_name, '^[\\s\\p{{Z}}]*([^\\s\\p{{Z}}]+)', 1) <> ''
            THEN regexp_extract(first_name, '^[\\s\\p{{Z}}]*([^\\s\\p{{Z}}]+)', 1) END AS first_name,
       surname AS last_name, active_since, active_until, status, email, personal_email, address, district, region,
       phone, gender, birthday, university, degree, bank, account_type,
       {_clean_text('account_number', None)} AS account_number,
       payment_method, nationality, civil_status, health_company, pension_regime, pension_fund, afc, retired,
       retirement_regime, termination_reason, picture_url,
       current_job.start_date AS start_date, current_job.end_date AS end_date, current_job.base_wage AS base_wage,
       current_job.contract_type AS contract_type, current_job.contract_finishing_date_1 AS contract_finishing_date_1,
       current_job.contract_finishing_date_2 AS contract_finishing_date_2, current_job.cost_center AS cost_center,
       current_job."role".name AS name_role, current_job.boss.rut AS rut_boss,
       current_job.custom_attributes.ctrlit_recinto AS ctrlit_recinto
FROM staff_records
"""

_EMP_OK = " AND ".join(
    [f"NOT (NOT coalesce({_strip(c)} = '', true) AND {_clean_date(c)} IS NULL)" for c in _EMP_DATES]
    + ["id IS NOT NULL", "person_id IS NOT NULL", "full_name IS NOT NULL"]
    + [f"coalesce(length({c}) <= {n}, true)" for c, n in _EMP_LIMITS.items()]
)

_EMP_OUT = (
    "id, person_id, area_id, base_wage, retired, "
    + ", ".join(_EMP_DATES)
    + ", "
    + ", ".join(_EMP_TEXT)
)

EMPLOYEE_SYNC_SQL = f"""
WITH runs AS (
  SELECT {_SNAPSHOT} AS snapshot, min(timezone('UTC', extracted_at)) AS run_ts FROM staff_records GROUP BY 1
), areas AS ({AREA_SYNC_SQL}),
flat AS (
  SELECT *, CASE WHEN rut IS NULL OR rut = '' THEN account_number ELSE rut END AS person_key
  FROM ({_FLAT_STAFF}) WHERE account_number IS NOT NULL
), w1 AS (
  SELECT *, max(coalesce(status = 'activo', false)) OVER (PARTITION BY snapshot, person_key) AS has_active,
         row_number() OVER (PARTITION BY snapshot, person_key ORDER BY extracted_at, page, position) AS rn
  FROM flat
), kept AS (
  SELECT * REPLACE (CASE WHEN coalesce(status = 'activo', false) THEN status ELSE 'inactivo' END AS status)
  FROM w1 WHERE (has_active AND coalesce(status = 'activo', false)) OR (NOT has_active AND rn = 1)
), valid AS (
  SELECT k.* REPLACE (
           CASE WHEN k.area_id IN (SELECT id FROM areas) THEN k.area_id END AS area_id,
           {_lenient_int('k.base_wage')} AS base_wage,
           CASE lower({_strip('k.retired')}) WHEN 'true' THEN true WHEN 'false' THEN false END AS retired,
           {", ".join(f"{_clean_date('k.' + c)} AS {c}" for c in _EMP_DATES)}
         )
  FROM kept k WHERE {_EMP_OK}
), per AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot, id ORDER BY extracted_at DESC, page DESC, position DESC) AS r
    FROM valid
  ) WHERE r = 1
), stamped AS (
  SELECT p.*, runs.run_ts FROM per p JOIN runs USING (snapshot)
)
SELECT {_EMP_OUT}, created_at, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC, page DESC, position DESC) AS last,
         min(run_ts) OVER (PARTITION BY id) AS created_at, max(run_ts) OVER (PARTITION BY id) AS updated_at
  FROM stamped
) WHERE last = 1
"""

INCIDENT_SYNC_SQL = f"""
WITH n AS (SELECT * FROM ({_RANKED_INCIDENTS}) WHERE employee_id IN (SELECT id FROM ({EMPLOYEE_SYNC_SQL}))),
last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC, feed_rank DESC, page DESC, position DESC) AS rn
    FROM n
  ) WHERE rn = 1
)
SELECT r.id, r.employee_id, r.days_count, r.day_percent, r.type_permission, r.status, r.start_date, r.end_date, r.created_at
FROM last r
WHERE NOT EXISTS (
  SELECT 1 FROM n b
  WHERE b.employee_id = r.employee_id
    AND (b.extracted_at, b.feed_rank, b.page, b.position) > (r.extracted_at, r.feed_rank, r.page, r.position)
    AND r.start_date <= b.start_date AND r.end_date >= b.end_date
)
"""

ABSENTEEISM_REPORT_SQL = f"""
WITH e AS (SELECT * FROM ({EMPLOYEE_SYNC_SQL}) WHERE rut IS NOT NULL),
i AS ({INCIDENT_SYNC_SQL}),
g AS (
  SELECT e.rut, e.full_name, e.active_since,
         coalesce(sum(CASE WHEN i.start_date IS NOT NULL AND i.end_date IS NOT NULL
                           THEN (i.end_date - i.start_date) + 1 ELSE coalesce(i.days_count, 0) END), 0) AS total,
         coalesce(sum(i.days_count), 0) AS working
  FROM e LEFT JOIN i ON i.employee_id = e.id
  GROUP BY e.rut, e.full_name, e.active_since
)
SELECT rut, full_name, active_since,
       CAST(greatest(0, DATE '2026-12-22' - coalesce(active_since, DATE '2026-12-22')) AS INTEGER) AS dias_corridos_contratado,
       CAST(greatest(0, ((DATE '2026-12-22' - coalesce(active_since, DATE '2026-12-22')) * 5) // 7) AS INTEGER)
         AS dias_habiles_transcurridos,
       CAST(total AS INTEGER) AS dias_totales_ausentismo,
       CAST(working AS INTEGER) AS dias_totales_habiles_ausentismo,
       TIMESTAMP '2026-12-22 00:00:00' AS created_at, TIMESTAMP '2026-12-22 00:00:00' AS updated_at
FROM g
"""


PAYSLIP_BACKFILL_SQL = f"""
WITH months AS (
  SELECT strftime(m, '%Y-%m') AS fetch_period, CAST(year(m) AS INTEGER) AS anio, CAST(month(m) AS INTEGER) AS mes
  FROM generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2026-12-01', INTERVAL 1 MONTH) t(m)
), h AS (
  SELECT * FROM payslip_records WHERE fetch_period IN (SELECT fetch_period FROM months)
), newest AS (
  SELECT h.* FROM h JOIN (SELECT fetch_period, max(extracted_at) AS ts FROM h GROUP BY 1) n
    ON h.fetch_period = n.fetch_period AND h.extracted_at = n.ts
), flat AS (
  SELECT *, {_lenient_int('year')} AS y, {_lenient_int('month')} AS m FROM newest
), tagged AS (
  SELECT *, coalesce(y IS NOT NULL AND m IS NOT NULL AND y <> 0 AND m BETWEEN 1 AND 12
                     AND printf('%04d-%02d', y, m) = fetch_period, false) AS ok
  FROM flat
), per AS (
  SELECT fetch_period, count(*) FILTER (WHERE ok) AS headers, count(*) FILTER (WHERE NOT ok) AS quarantined
  FROM tagged GROUP BY 1
), items AS (
  SELECT t.fetch_period, count(*) AS items
  FROM tagged t JOIN payslip_lines l ON l.record_id = t.record_id WHERE t.ok GROUP BY 1
), fetched AS (SELECT DISTINCT fetch_period FROM h)
SELECT months.anio, months.mes,
       CASE WHEN coalesce(per.headers, 0) > 0 THEN 'ok' WHEN fetched.fetch_period IS NULL THEN 'empty' ELSE 'error' END AS status,
       CAST(coalesce(per.headers, 0) AS BIGINT) AS headers,
       CAST(coalesce(items.items, 0) AS BIGINT) AS items,
       CAST(coalesce(per.quarantined, 0) AS BIGINT) AS quarantined
FROM months
LEFT JOIN per USING (fetch_period)
LEFT JOIN items USING (fetch_period)
LEFT JOIN fetched USING (fetch_period)
"""


_LOADED_HEADERS = f"""
WITH months AS (
  SELECT strftime(m, '%Y-%m') AS fetch_period
  FROM generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2026-12-01', INTERVAL 1 MONTH) t(m)
), h AS (
  SELECT * FROM payslip_records WHERE fetch_period IN (SELECT fetch_period FROM months)
), newest AS (
  SELECT h.* FROM h JOIN (SELECT fetch_period, max(extracted_at) AS ts FROM h GROUP BY 1) n
    ON h.fetch_period = n.fetch_period AND h.extracted_at = n.ts
), flat AS (
  SELECT *, {_lenient_int('year')} AS y, {_lenient_int('month')} AS m FROM newest
)
SELECT employee_id, y AS anio, m AS mes, {_lenient_float('income_gross')} AS ingreso_bruto,
       {_lenient_float('income_net')} AS ingreso_neto
FROM flat
WHERE coalesce(y IS NOT NULL AND m IS NOT NULL AND y <> 0 AND m BETWEEN 1 AND 12
               AND printf('%04d-%02d', y, m) = fetch_period, false)
"""

EMPLOYEE_COSTS_SQL = f"""
WITH hd AS ({_LOADED_HEADERS}),
per AS (
  SELECT employee_id, anio, mes, count(*) AS payslips,
         CAST(sum(CAST(ingreso_bruto AS DECIMAL(38,6))) AS DOUBLE) AS ingreso_bruto,
         CAST(sum(CAST(ingreso_neto AS DECIMAL(38,6))) AS DOUBLE) AS ingreso_neto
  FROM hd WHERE employee_id IS NOT NULL GROUP BY 1, 2, 3
), e AS ({EMPLOYEE_SYNC_SQL}), a AS ({AREA_SYNC_SQL})
SELECT per.employee_id, per.anio, per.mes, per.payslips, per.ingreso_bruto, per.ingreso_neto,
       CASE WHEN a.id IS NOT NULL THEN e.area_id END AS area_id,
       CASE WHEN a.id IS NOT NULL THEN a.name END AS area_name,
       CASE WHEN a.id IS NOT NULL THEN e.cost_center END AS cost_center
FROM per LEFT JOIN e ON e.id = per.employee_id LEFT JOIN a ON a.id = e.area_id
"""
