"""Mapping catalog: how each change-feed table becomes target rows.

A mapping entry is one of: a rename of a source column, a NULL constant, a
lookup of a name through a key in another table, or a derived fallback (the
first non-NULL of several expressions).  `apply_mapping` turns a spec into
one select plus left joins; the catalog below states the warehouse's
mappings for the replicated tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rename:
    source: str


@dataclass(frozen=True)
class Null:
    type: str = "string"


@dataclass(frozen=True)
class Lookup:
    key: str  # columns of the source row, separated by commas
    table: str  # lookup table name (passed to apply_mapping)
    table_key: str  # the lookup table's columns of the same meaning
    value: str


@dataclass(frozen=True)
class Fallback:
    expressions: tuple[str, ...]  # SQL expressions, first non-NULL wins


@dataclass
class TableMapping:
    source: str
    target: str
    key: str
    columns: dict[str, object] = field(default_factory=dict)


PERIOD = Lookup("id_partido,id_cuarto", "cuartos", "id_partido,id_cuarto", "nro_cuarto")
START = Lookup("id_partido", "partidos", "id_Partido", "FechaHora")

CATALOG: dict[str, TableMapping] = {
    "Localidades": TableMapping("Localidades", "dim_localidad", "id_Localidad", {
        "nk_localidad_id": Rename("id_Localidad"), "nombre": Rename("Nombre"), "ciudad": Null(), "pais": Null(),
    }),
    "Equipos": TableMapping("Equipos", "dim_equipo", "id_Equipo", {
        "nk_equipo_id": Rename("id_Equipo"), "nombre": Fallback(("nullif(Nombre, '')", "''")), "ciudad": Rename("Ciudad"),
        "codigo": Null(), "activo": Fallback(("true",)),
    }),
    "Jugadores": TableMapping("Jugadores", "dim_jugador", "id_Jugador", {
        "nk_jugador_id": Rename("id_Jugador"), "nombre": Fallback(("nullif(Nombre, '')", "''")), "apellido": Rename("Apellido"),
        "numero": Rename("Numero_jugador"), "posicion": Null(), "edad": Rename("edad"), "estatura_cm": Rename("altura"),
        "nacionalidad": Rename("nacionalidad"), "equipo_actual": Lookup("id_Equipo", "equipos", "id_Equipo", "Nombre"),
    }),
    "Partidos": TableMapping("Partidos", "dim_partido", "id_Partido", {
        "nk_partido_id": Rename("id_Partido"), "fecha_hora": Rename("FechaHora"),
        "equipo_local": Lookup("id_Local", "equipos", "id_Equipo", "Nombre"),
        "equipo_visita": Lookup("id_Visitante", "equipos", "id_Equipo", "Nombre"),
        "localidad": Lookup("id_Localidad", "localidades", "id_Localidad", "Nombre"),
        "torneo": Null(), "temporada": Null(),
    }),
    "Anotacion": TableMapping("Anotacion", "fact_anotacion", "id", {
        "sk_anotacion": Rename("id"), "nk_partido_id": Rename("id_partido"), "nk_jugador_id": Rename("id_jugador"),
        "id_cuarto": Rename("id_cuarto"), "cuarto": PERIOD, "ts_evento": START, "puntos": Rename("total_anotaciones"), "tipo_tiro": Null(),
    }),
    "Falta": TableMapping("Falta", "fact_falta", "id", {
        "sk_falta": Rename("id"), "nk_partido_id": Rename("id_partido"), "nk_jugador_id": Rename("id_jugador"),
        "id_cuarto": Rename("id_cuarto"), "cuarto": PERIOD, "ts_evento": START, "cantidad": Rename("total_falta"), "tipo_falta": Null(),
    }),
}


def apply_mapping(rows: DataFrame, mapping: TableMapping, lookups: dict[str, DataFrame], keep: tuple[str, ...] = ()) -> DataFrame:
    """Source-shaped rows -> target rows by `mapping`, after the columns to `keep` as they are.

    Lookup tables join on their key (left), so no row is lost; they need one row per key.
    """
    out = rows
    exprs: list[Column] = [F.col(c) for c in keep]
    for i, (target, spec) in enumerate(mapping.columns.items()):
        if isinstance(spec, Rename):
            exprs.append(F.col(spec.source).alias(target))
        elif isinstance(spec, Null):
            exprs.append(F.lit(None).cast(spec.type).alias(target))
        elif isinstance(spec, Fallback):
            exprs.append(F.coalesce(*[F.expr(e) for e in spec.expressions]).alias(target))
        elif isinstance(spec, Lookup):
            keys = list(zip(spec.key.split(","), spec.table_key.split(",")))
            t = lookups[spec.table].select(*(F.col(k).alias(f"_lk{i}_{j}") for j, (_, k) in enumerate(keys)), F.col(spec.value).alias(f"_lv{i}"))
            out = out.join(t, [out[k] == t[f"_lk{i}_{j}"] for j, (k, _) in enumerate(keys)], "left")
            exprs.append(F.col(f"_lv{i}").alias(target))
    return out.select(*exprs)
