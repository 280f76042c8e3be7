"""Declared schemas of the stored HR tables.

Each table is a list of ``Col`` entries: name, Spark SQL type, whether NULL is
allowed and, for text, the longest value the column accepts.  The same registry
drives table creation, column rules for quarantine and empty reads.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Col:
    name: str
    type: str
    nullable: bool = True
    max_len: int | None = None


def _text(n: int | None, *names: str) -> list[Col]:
    return [Col(x, "string", True, n) for x in names]


def _typed(t: str, *names: str) -> list[Col]:
    return [Col(x, t) for x in names]


AUDIT = [Col("created_at", "timestamp_ntz"), Col("updated_at", "timestamp_ntz")]

EMPLOYEES = (
    [Col("id", "bigint", False), Col("person_id", "bigint", False), Col("area_id", "bigint")]
    + [Col("base_wage", "int"), Col("retired", "boolean")]
    + _typed(
        "date",
        "active_since",
        "active_until",
        "start_date",
        "end_date",
        "birthday",
        "contract_finishing_date_1",
        "contract_finishing_date_2",
    )
    + _text(
        50,
        "rut",
        "rut_boss",
        "status",
        "phone",
        "gender",
        "account_type",
        "account_number",
        "payment_method",
        "civil_status",
        "afc",
        "contract_type",
    )
    + _text(100, "first_name", "last_name", "district", "region", "bank", "nationality")
    + [Col("full_name", "string", False, 255)]
    + _text(
        255,
        "name_role",
        "email",
        "personal_email",
        "university",
        "degree",
        "health_company",
        "pension_regime",
        "pension_fund",
        "retirement_regime",
        "termination_reason",
        "cost_center",
        "ctrlit_recinto",
    )
    + _text(None, "address", "picture_url")
    + AUDIT
)

AREAS = (
    [Col("id", "bigint", False)]
    + [Col("name", "string", True, 255), Col("address", "string")]
    + [Col("first_level_id", "bigint"), Col("first_level_name", "string", True, 255)]
    + [Col("second_level_id", "bigint"), Col("second_level_name", "string", True, 255)]
    + [Col("cost_center", "string", True, 100), Col("status", "string", True, 50)]
    + [Col("city", "string", True, 100)]
    + AUDIT
)

INCIDENTS = [
    Col("id", "bigint", False),
    Col("employee_id", "bigint"),
    Col("days_count", "int"),
    Col("day_percent", "string", True, 5),
    Col("type_permission", "string", True, 100),
    Col("status", "string", True, 50),
    Col("start_date", "date"),
    Col("end_date", "date"),
    Col("created_at", "timestamp_ntz"),
]

VACATIONS = (
    [Col("id", "bigint", False), Col("employee_id", "bigint"), Col("working_days", "int")]
    + _text(50, "workday_stage", "type", "status")
    + _typed("date", "start_date", "end_date")
    + AUDIT
)

JOB_HISTORY = (
    [Col("job_id", "bigint", False), Col("person_id", "bigint", False), Col("boss_id", "bigint")]
    + _text(20, "rut", "boss_rut")
    + [Col("name_role", "string", True, 255), Col("base_wage", "double")]
    + _typed("date", "start_date", "end_date")
    + AUDIT
)

CONTRACT_ALERTS = (
    [Col("employee_id", "bigint", False), Col("rut", "string", True, 50)]
    + _text(255, "employee_name", "employee_role", "email")
    + [Col("employee_contract_type", "string", True, 50), Col("employee_start_date", "date")]
    + [Col("alert_type", "string", True, 50), Col("alert_date", "date")]
    + [Col("alert_reason", "string"), Col("expiration", "int"), Col("days_since_start", "int")]
    + _text(255, "boss_name", "boss_email", "boss_of_boss_name", "boss_of_boss_email")
    + _typed("boolean", "first_alert_sent", "second_alert_sent")
    + AUDIT
)

MEASURES = [
    ("worked_days", "dias_trabajados"),
    ("noworked_days", "dias_no_trabajados"),
    ("income_gross", "ingreso_bruto"),
    ("income_net", "ingreso_neto"),
    ("income_afp", "ingreso_afp"),
    ("income_ips", "ingreso_ips"),
    ("total_income_taxable", "total_ingresos_imponibles"),
    ("total_income_notaxable", "total_ingresos_no_imponibles"),
    ("total_legal_discounts", "total_descuentos_legales"),
    ("total_other_discounts", "total_otros_descuentos"),
    ("liquid_reach", "liquido_a_pagar"),
    ("taxable_base", "base_imponible"),
]

SETTLEMENTS = (
    [Col("liquidacion_id", "bigint"), Col("employee_id", "bigint", False)]
    + [Col("rut", "string", True, 20), Col("periodo", "string", True, 16)]
    + [Col("anio", "int"), Col("mes", "int"), Col("pay_period", "date")]
    + [Col(stored, "double") for _, stored in MEASURES]
    + [Col("cerrada", "boolean"), Col("raw_payload", "string"), Col("created_at", "timestamp_ntz")]
)

SETTLEMENT_ITEMS = (
    [Col("liquidacion_id", "bigint"), Col("employee_id", "bigint"), Col("rut", "string", True, 20)]
    + _text(100, "item_type", "income_type", "subtype", "credit_type", "institution")
    + _text(100, "code", "item_code")
    + [Col("name", "string", True, 255)]
    + _typed("double", "amount", "taxable", "imponible", "anticipo")
    + [Col("description", "string"), Col("create_at", "timestamp_ntz")]
)

ABSENTEEISM_REPORT = (
    [Col("rut", "string", False, 20), Col("full_name", "string", True, 200)]
    + [Col("active_since", "date")]
    + _typed(
        "int",
        "dias_corridos_contratado",
        "dias_habiles_transcurridos",
        "dias_totales_ausentismo",
        "dias_totales_habiles_ausentismo",
    )
    + AUDIT
)

SELECTION_PROCESSES = (
    [Col("id_proceso", "bigint", False), Col("name_role", "string", True, 255)]
    + _typed("bigint", "area_id", "company_id")
    + _text(255, "workday")
    + [Col("hours_by_week", "decimal(5,2)"), Col("article_22", "boolean")]
    + [Col("status", "string", True, 255)]
    + _typed("date", "start_date", "end_date")
    + [Col("created_at", "timestamp")]
    + _typed("bigint", "supervisor_id", "recruiter_id")
    + [Col("fecha_actualizacion", "timestamp_ntz")]
)

QUARANTINE = [
    Col("timestamp", "timestamp_ntz", False),
    Col("entidad", "string", False),
    Col("clave", "string"),
    Col("error", "string"),
    Col("payload", "string"),
]

STORED_TABLES: dict[str, list[Col]] = {
    "employees": EMPLOYEES,
    "areas": AREAS,
    "consolidado_incidencias": INCIDENTS,
    "vacations": VACATIONS,
    "job_history": JOB_HISTORY,
    "contract_alerts": CONTRACT_ALERTS,
    "historical_settlements": SETTLEMENTS,
    "historical_settlement_items": SETTLEMENT_ITEMS,
    "reporte_ausentismo_empleados": ABSENTEEISM_REPORT,
    "selection_processes": SELECTION_PROCESSES,
    "quarantine": QUARANTINE,
}


def names(cols: list[Col]) -> list[str]:
    return [c.name for c in cols]


def struct_type(cols: list[Col]) -> T.StructType:
    """The Spark schema of a column list."""
    ddl = ", ".join(f"`{c.name}` {c.type}" + ("" if c.nullable else " NOT NULL") for c in cols)
    return T.StructType.fromDDL(ddl)


def length_limits(cols: list[Col]) -> dict[str, int]:
    return {c.name: c.max_len for c in cols if c.max_len is not None}
