"""Flatteners: nested API records to the flat shapes the loads work on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffweave.functions import cleanse as C
from staffweave.schemas import MEASURES

# Top-level staff fields copied as sent, in stored order.
EMPLOYEE_TOP_FIELDS = (
    "rut",
    "full_name",
    "active_since",
    "active_until",
    "status",
    "email",
    "personal_email",
    "address",
    "district",
    "region",
    "phone",
    "gender",
    "birthday",
    "university",
    "degree",
    "bank",
    "account_type",
    "account_number",
    "payment_method",
    "nationality",
    "civil_status",
    "health_company",
    "pension_regime",
    "pension_fund",
    "afc",
    "retired",
    "retirement_regime",
    "termination_reason",
    "picture_url",
)

# Fields lifted from current_job as sent.
CURRENT_JOB_FIELDS = (
    "start_date",
    "end_date",
    "base_wage",
    "contract_type",
    "contract_finishing_date_1",
    "contract_finishing_date_2",
    "cost_center",
)

EMPLOYEE_DATE_FIELDS = (
    "active_since",
    "active_until",
    "start_date",
    "end_date",
    "birthday",
    "contract_finishing_date_1",
    "contract_finishing_date_2",
)


def flatten_employees(staff: DataFrame) -> DataFrame:
    """One flat, still textual row per staff record; current_job's fields lifted up.

    A null struct anywhere on a path yields null, never an error.
    """
    cj = "current_job"
    return staff.select(
        "extracted_at",
        "page",
        "position",
        "id",
        "person_id",
        F.col(f"{cj}.area_id").alias("area_id"),
        "rut",
        "full_name",
        C.first_word("first_name").alias("first_name"),
        F.col("surname").alias("last_name"),
        *[F.col(c) for c in EMPLOYEE_TOP_FIELDS if c not in ("rut", "full_name")],
        *[F.col(f"{cj}.{c}").alias(c) for c in CURRENT_JOB_FIELDS],
        F.col(f"{cj}.role.name").alias("name_role"),
        F.col(f"{cj}.boss.rut").alias("rut_boss"),
        F.col(f"{cj}.custom_attributes.ctrlit_recinto").alias("ctrlit_recinto"),
    )


def flatten_areas(units: DataFrame, *keep: str) -> DataFrame:
    """The ten area columns, from active and inactive units alike."""
    return units.select(
        *keep,
        "id",
        "name",
        "address",
        "first_level_id",
        "first_level_name",
        "second_level_id",
        "second_level_name",
        "cost_center",
        "status",
        "city",
    )


def normalize_incidents(absences: DataFrame) -> DataFrame:
    """Every leave feed row in one incident shape, rows without ids dropped.

    The type comes from the feed's own column; a feed outside the known three
    takes the first non-empty of the type columns.  A sent day count wins, even
    0; otherwise the inclusive length of the interval is used.
    """
    other_type = C.first_non_empty_sql("type_permission", "permission_type_code", "licence_type", "absence_type_code")
    type_permission = (
        "CASE feed WHEN 'permissions' THEN permission_type_code WHEN 'licences' THEN licence_type "
        f"WHEN 'absences' THEN absence_type_code ELSE {other_type} END"
    )
    start = C.clean_date_sql("start_date")
    end = C.clean_date_sql("end_date")
    days = f"coalesce({C.lenient_int_sql('days_count')}, CAST(datediff({end}, {start}) + 1 AS INT))"
    created = C.clean_timestamp_sql(C.first_non_empty_sql("created_at", "requested_at", "approved_at"))
    return absences.where("id IS NOT NULL AND id <> 0 AND employee_id IS NOT NULL AND employee_id <> 0").select(
        "id",
        "employee_id",
        "feed",
        F.expr(days).alias("days_count"),
        F.expr("substring(day_percent, 1, 5)").alias("day_percent"),
        F.expr(f"substring({type_permission}, 1, 100)").alias("type_permission"),
        F.expr("substring(status, 1, 50)").alias("status"),
        F.expr(start).alias("start_date"),
        F.expr(end).alias("end_date"),
        F.expr(created).alias("created_at"),
        "extracted_at",
        "page",
        "position",
    )


def explode_jobs(staff: DataFrame) -> DataFrame:
    """One row per job of each record: current_job at list position 0, then ``jobs``.

    Null jobs and null or empty lists add nothing; jobs without id are dropped.
    """
    jobs = F.concat(
        F.array(F.col("current_job")), F.coalesce(F.col("jobs"), F.array().cast(staff.schema["jobs"].dataType))
    )
    return (
        staff.select(
            "extracted_at",
            "page",
            "position",
            "id",
            "person_id",
            "rut",
            F.posexplode(jobs).alias("job_pos", "job"),
        )
        .where(F.col("job").isNotNull() & F.col("job.id").isNotNull())
        .select(
            F.col("job.id").alias("job_id"),
            "person_id",
            F.col("id").alias("employee_id"),
            "rut",
            F.col("job.boss.id").alias("boss_person_id"),
            F.col("job.boss.rut").alias("boss_rut"),
            F.col("job.role.name").alias("name_role"),
            F.col("job.area_id").alias("area_id"),
            F.col("job.base_wage").alias("base_wage"),
            F.col("job.start_date").alias("start_date"),
            F.col("job.end_date").alias("end_date"),
            F.struct("extracted_at", "page", "position", "job_pos").alias("_arrival"),
        )
    )


SETTLEMENT_SENT_FIELDS = (
    "liquidacion_id",
    "employee_id",
    "rut",
    "year",
    "month",
    "closed",
    *[raw for raw, _ in MEASURES],
)


def flatten_settlements(headers: DataFrame, *keep: str) -> DataFrame:
    """Payslip header: period fields, the twelve measures, closed flag, raw payload.

    A missing, zero or out-of-range year or month nulls all four period fields.
    Values are trimmed once, parsed once and only then combined, in three
    projections, so no parse is repeated inside the generated code.
    """
    numeric = ["year", "month", *[raw for raw, _ in MEASURES]]
    trimmed = headers.select(
        *keep,
        "record_id",
        "liquidacion_id",
        "employee_id",
        "rut",
        C.flag("closed").alias("cerrada"),
        F.to_json(F.struct(*SETTLEMENT_SENT_FIELDS)).alias("raw_payload"),
        *[C.strip(f"CAST({c} AS STRING)").alias(f"_s_{c}") for c in numeric],
    )
    parsed = trimmed.select(
        *keep,
        "record_id",
        "liquidacion_id",
        "employee_id",
        "rut",
        "cerrada",
        "raw_payload",
        *[F.expr(C.lenient_float_of_stripped_sql(f"_s_{c}")).alias(f"_f_{c}") for c in numeric],
    )
    typed = parsed.select(
        *keep,
        "record_id",
        "liquidacion_id",
        "employee_id",
        "rut",
        "cerrada",
        "raw_payload",
        F.expr(C.int_of_float_sql("_f_year")).alias("_y"),
        F.expr(C.int_of_float_sql("_f_month")).alias("_m"),
        *[F.col(f"_f_{raw}").alias(stored) for raw, stored in MEASURES],
    )
    ok = "(_y IS NOT NULL AND _m IS NOT NULL AND _y <> 0 AND _m BETWEEN 1 AND 12)"
    return typed.select(
        *keep,
        "record_id",
        "liquidacion_id",
        "employee_id",
        "rut",
        F.expr(f"CASE WHEN {ok} THEN format_string('%02d-%04d', _m, _y) END").alias("periodo"),
        F.expr(f"CASE WHEN {ok} THEN _y END").alias("anio"),
        F.expr(f"CASE WHEN {ok} THEN _m END").alias("mes"),
        F.expr(f"CASE WHEN {ok} THEN CAST(try_make_timestamp_ntz(_y, _m, 1, 0, 0, 0) AS DATE) END").alias("pay_period"),
        *[stored for _, stored in MEASURES],
        "cerrada",
        "raw_payload",
    )


def type_settlement_items(lines: DataFrame) -> DataFrame:
    """Typed payslip lines, still keyed by their landing header ``record_id``."""
    return lines.select(
        "record_id",
        "line_no",
        F.col("type").alias("item_type"),
        "income_type",
        "subtype",
        "name",
        C.lenient_float("amount").alias("amount"),
        C.flag("taxable").alias("taxable"),
        C.lenient_float("imponible").alias("imponible"),
        C.lenient_float("anticipo").alias("anticipo"),
        "credit_type",
        "institution",
        "description",
        "code",
        "item_code",
    )


ITEM_COLUMNS = (
    "record_id",
    "line_no",
    "liquidacion_id",
    "employee_id",
    "rut",
    "item_type",
    "income_type",
    "subtype",
    "name",
    "amount",
    "taxable",
    "imponible",
    "anticipo",
    "credit_type",
    "institution",
    "description",
    "code",
    "item_code",
)


def explode_settlement_items(headers: DataFrame, lines: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per line of a known header, with the header's payslip id, employee and rut.

    Lines and headers both grow with the payroll, so they are merged on the landing id and
    headers are never broadcast; the hot item codes do not matter because the join key is the header.
    """
    h = headers.select("record_id", "liquidacion_id", "employee_id", "rut", *carry)
    return type_settlement_items(lines).join(h.hint("merge"), "record_id", "inner").select(*ITEM_COLUMNS, *carry)
