"""Publishing personnel to the downstream store with its own dimension ids.

The downstream store keys areas, sub-areas and companies by its own generated
ids and matches them by name.  Source dimensions are listed from the areas
table, names already downstream reuse their id, new names get fresh ids above
the largest one of their kind, and personnel rows are published by rut with
their ids swapped for downstream ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffweave.operators.windows import last_per_key

KINDS = ("area", "subarea", "empresa")


def distinct_org_dimension(areas: DataFrame) -> DataFrame:
    """Area, sub-area and company names and ids of every named area, as stored."""
    return areas.where(F.col("name").isNotNull() & (F.col("name") != "")).select(
        F.col("id").alias("area_id"),
        F.col("name").alias("area_name"),
        F.col("second_level_id").alias("subarea_id"),
        F.col("second_level_name").alias("subarea_name"),
        F.col("first_level_id").alias("empresa_id"),
        F.col("first_level_name").alias("empresa_name"),
    )


def source_pairs(dimension: DataFrame) -> DataFrame:
    """(kind, source_id, name) per kind; a source id with two names keeps its highest area's."""
    parts = []
    for kind, id_col, name_col in (
        ("area", "area_id", "area_name"),
        ("subarea", "subarea_id", "subarea_name"),
        ("empresa", "empresa_id", "empresa_name"),
    ):
        pairs = dimension.where(
            F.col(id_col).isNotNull() & F.col(name_col).isNotNull() & (F.col(name_col) != "")
        ).select(
            F.lit(kind).alias("kind"),
            F.col(id_col).alias("source_id"),
            F.col(name_col).alias("name"),
            F.col("area_id").alias("_area"),
        )
        parts.append(pairs)
    allp = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return last_per_key(allp, ["kind", "source_id"], "_area").drop("_area")


def assign_surrogate_keys(dimension: DataFrame, downstream: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one row per kind and source id with its target id, the new downstream rows).

    Names equal to a downstream name of the kind reuse its id (the lowest when a
    name is there twice).  New names are numbered above the kind's largest id;
    only the new names of a kind are ranked, so the ranking covers dimension
    names, never fact rows.
    """
    pairs = source_pairs(dimension)
    existing = downstream.groupBy("kind", "name").agg(F.min("target_id").alias("_existing"))
    top = downstream.groupBy("kind").agg(F.max("target_id").alias("_top"))
    matched = pairs.join(existing, ["kind", "name"], "left")
    new_names = matched.where(F.col("_existing").isNull()).select("kind", "name").distinct()
    numbered = (
        new_names.join(top, "kind", "left")
        .withColumn(
            "_new",
            F.coalesce(F.col("_top"), F.lit(0))
            + F.dense_rank().over(Window.partitionBy("kind").orderBy("name")),
        )
        .select("kind", "name", F.col("_new").cast("long").alias("_new"))
    )
    keyed = matched.join(numbered, ["kind", "name"], "left").select(
        "kind",
        "source_id",
        "name",
        F.coalesce("_existing", "_new").alias("target_id"),
        F.col("_existing").isNull().alias("created"),
    )
    created_rows = numbered.select("kind", F.col("_new").alias("target_id"), "name")
    return keyed, created_rows


def personnel_extract(employees: DataFrame, areas: DataFrame) -> DataFrame:
    """Employees with their area's sub-area and company, fit for the downstream store."""
    a = areas.select(
        F.col("id").alias("_aid"),
        F.col("second_level_id").alias("subarea_id"),
        F.col("first_level_id").alias("empresa_id"),
    )
    j = employees.join(a, employees["area_id"] == a["_aid"], "inner")
    j = j.where(
        F.col("rut").isNotNull()
        & F.col("full_name").isNotNull()
        & F.col("name_role").isNotNull()
        & F.col("area_id").isNotNull()
        & F.col("subarea_id").isNotNull()
        & F.col("empresa_id").isNotNull()
    )
    activo = F.when(F.col("status").isNull(), F.lit(None).cast("boolean")).otherwise(F.col("status") == "activo")
    return j.select(
        F.col("id").alias("employee_id"),
        "rut",
        "full_name",
        "name_role",
        "area_id",
        "subarea_id",
        "empresa_id",
        "picture_url",
        activo.alias("activo"),
    )


def remap_personnel_keys(extract: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows with all three ids swapped for target ids, skipped rows with any unmapped id)."""
    out = extract
    for kind, col in (("area", "area_id"), ("subarea", "subarea_id"), ("empresa", "empresa_id")):
        m = keys.where(F.col("kind") == kind).select(
            F.col("source_id").alias(f"_src_{kind}"), F.col("target_id").alias(f"_tgt_{kind}")
        )
        out = out.join(m, out[col] == m[f"_src_{kind}"], "left").drop(f"_src_{kind}")
    mapped = F.col("_tgt_area").isNotNull() & F.col("_tgt_subarea").isNotNull() & F.col("_tgt_empresa").isNotNull()
    ok = out.where(mapped).withColumns(
        {"area_id": F.col("_tgt_area"), "subarea_id": F.col("_tgt_subarea"), "empresa_id": F.col("_tgt_empresa")}
    )
    ok = ok.drop("_tgt_area", "_tgt_subarea", "_tgt_empresa").withColumn("mapped", F.lit(True))
    skipped = out.where(~mapped).drop("_tgt_area", "_tgt_subarea", "_tgt_empresa")
    return ok, skipped


def personnel_rows(remapped: DataFrame) -> DataFrame:
    """One downstream personnel row per raw rut: active first, then the highest employee id."""
    rank = F.struct(F.coalesce(F.col("activo"), F.lit(False)).alias("_a"), F.col("employee_id").alias("_i"))
    best = (
        remapped.groupBy("rut")
        .agg(F.max_by(F.struct(*[F.col(c) for c in remapped.columns]), rank).alias("_r"))
        .select("_r.*")
    )
    return best.select(
        "rut",
        F.col("full_name").alias("nombre_completo"),
        F.col("name_role").alias("cargo"),
        "area_id",
        "subarea_id",
        "empresa_id",
        "activo",
        F.col("picture_url").alias("url_picture"),
    )


def upsert_personnel(target: DataFrame, rows: DataFrame) -> DataFrame:
    """Upsert by rut into the downstream personnel table; rows there are never deleted."""
    keep = target.join(rows.select("rut"), "rut", "left_anti")
    return keep.unionByName(rows.select(*target.columns))


def upsert_dated(target: DataFrame, rows: DataFrame, day: dt.date) -> DataFrame:
    """``upsert_personnel`` that also keeps the dates of a rut's first and last publish."""
    known = target.select("rut", "first_published")
    today = F.lit(day)
    dated = rows.join(known, "rut", "left").withColumns({"first_published": F.coalesce("first_published", today), "last_published": today})
    return upsert_personnel(target, dated)
