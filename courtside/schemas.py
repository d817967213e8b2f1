"""Declared schemas of the source tables, the change feed and the warehouse."""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
I = T.IntegerType()
S = T.StringType()
TS = T.TimestampNTZType()
B = T.BooleanType()
D = T.DateType()
BIN = T.BinaryType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


AUDIT = (("FechaCrea", TS), ("FechaActualiza", TS))

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "localidades": _struct(("id_Localidad", L), ("Nombre", S), *AUDIT),
    "equipos": _struct(("id_Equipo", L), ("Nombre", S), ("Ciudad", S), ("id_Localidad", L), *AUDIT),
    "jugadores": _struct(
        ("id_Jugador", L), ("Nombre", S), ("Apellido", S), ("Numero_jugador", I), ("edad", I),
        ("altura", I), ("nacionalidad", S), ("id_Equipo", L), *AUDIT,
    ),
    "partidos": _struct(
        ("id_Partido", L), ("FechaHora", TS), ("id_Local", L), ("id_Visitante", L),
        ("id_Localidad", L), ("torneo", S), ("temporada", S), *AUDIT,
    ),
    "cuartos": _struct(("id_partido", L), ("id_cuarto", L), ("id_equipo", L), ("nro_cuarto", I), *AUDIT),
    "anotaciones": _struct(
        ("id", L), ("id_partido", L), ("id_jugador", L), ("id_cuarto", L), ("total_anotaciones", I), *AUDIT,
    ),
    "faltas": _struct(("id", L), ("id_partido", L), ("id_jugador", L), ("id_cuarto", L), ("total_falta", I), *AUDIT),
}

# Key columns of each source table (cuartos has no enforced key).
SOURCE_KEYS: dict[str, tuple[str, ...]] = {
    "localidades": ("id_Localidad",),
    "equipos": ("id_Equipo",),
    "jugadores": ("id_Jugador",),
    "partidos": ("id_Partido",),
    "cuartos": ("id_partido", "id_cuarto", "id_equipo"),
    "anotaciones": ("id",),
    "faltas": ("id",),
}

# Change feed: envelope plus one row-image struct per source table.
# table_name value -> (image column, source table)
FEED_TABLES: dict[str, tuple[str, str]] = {
    "Localidades": ("localidad", "localidades"),
    "Equipos": ("equipo", "equipos"),
    "Jugadores": ("jugador", "jugadores"),
    "Partidos": ("partido", "partidos"),
    "Cuartos": ("cuarto", "cuartos"),
    "Anotacion": ("anotacion", "anotaciones"),
    "Falta": ("falta", "faltas"),
}

# Order in which a batch of changes is applied: dimensions before facts.
APPLY_ORDER = ("Localidades", "Equipos", "Jugadores", "Partidos", "Cuartos", "Anotacion", "Falta")

CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("lsn", BIN, True),
        T.StructField("seq", L, True),
        T.StructField("operation", I, True),
        T.StructField("table_name", S, True),
        T.StructField("commit_ts", TS, True),
    ]
    + [T.StructField(img, SOURCE_SCHEMAS[src], True) for img, src in FEED_TABLES.values()]
)

OP_DELETE, OP_INSERT, OP_BEFORE, OP_AFTER = 1, 2, 3, 4

# Warehouse tables.  _lsn/_seq record the last change-feed position applied to a
# row, so replayed or out-of-order changes never overwrite newer state.
POS = (("_lsn", BIN), ("_seq", L))

DIM_EQUIPO = _struct(
    ("sk_equipo", L), ("nk_equipo_id", L), ("nombre", S), ("ciudad", S), ("codigo", S), ("activo", B),
    ("vigente_desde", TS), ("vigente_hasta", TS), *POS,
)
DIM_JUGADOR = _struct(
    ("sk_jugador", L), ("nk_jugador_id", L), ("nombre", S), ("apellido", S), ("numero", I), ("posicion", S),
    ("edad", I), ("estatura_cm", I), ("nacionalidad", S), ("equipo_actual", S),
    ("vigente_desde", TS), ("vigente_hasta", TS), *POS,
)
DIM_PARTIDO = _struct(
    ("sk_partido", L), ("nk_partido_id", L), ("fecha_hora", TS), ("equipo_local", S), ("equipo_visita", S),
    ("localidad", S), ("torneo", S), ("temporada", S), ("vigente_desde", TS), ("vigente_hasta", TS),
    # source ids kept beside the names so that facts can resolve their home team
    ("id_local", L), ("id_visitante", L), *POS,
)
DIM_LOCALIDAD = _struct(("sk_localidad", L), ("nk_localidad_id", L), ("nombre", S), ("ciudad", S), ("pais", S))
DIM_TIEMPO = _struct(
    ("sk_tiempo", L), ("fecha", D), ("anio", I), ("mes", I), ("dia", I), ("trimestre", I), ("hora", I),
    ("minuto", I), ("segundo", I), ("nombre_mes", S), ("nombre_dia", S),
)

_FACT_KEYS = (
    ("sk_partido", L), ("sk_tiempo", L), ("sk_equipo", L), ("sk_jugador", L),
    ("nk_partido_id", L), ("nk_equipo_id", L), ("nk_jugador_id", L), ("cuarto", I),
)
FACT_ANOTACION = _struct(
    ("sk_anotacion", L), *_FACT_KEYS, ("puntos", I), ("tipo_tiro", S), ("ts_evento", TS), *POS, ("mes_evento", S),
)
FACT_FALTA = _struct(
    ("sk_falta", L), *_FACT_KEYS, ("tipo_falta", S), ("cantidad", I), ("ts_evento", TS), *POS, ("mes_evento", S),
)

# Parked and rejected records keep the raw source record in a common shape.
RAW_FACT = _struct(
    ("fact", S), ("id", L), ("id_partido", L), ("id_jugador", L), ("id_cuarto", L), ("measure", I),
    ("FechaCrea", TS), ("FechaActualiza", TS), *POS,
)
PENDING_FACTS = T.StructType(RAW_FACT.fields + [T.StructField("reason", S), T.StructField("parked_at", TS)])
REJECTED_FACTS = T.StructType(RAW_FACT.fields + [T.StructField("reason", S), T.StructField("rejected_at", TS)])

# Current period rows: one per (match, period id, team), the period number of the latest candidate.
PERIODOS = _struct(
    ("id_partido", L), ("id_cuarto", L), ("id_equipo", L), ("nro_cuarto", I), ("FechaActualiza", TS), *POS,
)

# Distinct changes applied so far, the history that as-of lookups of the feed read.
CHANGE_LOG = T.StructType(CHANGE_SCHEMA.fields + [T.StructField("batch_id", L, True)])

QUARANTINE = _struct(("target", S), ("nk", L), ("col", S), ("rule", S), ("value", S), ("found_at", TS))

CONTROL_ETL = _struct(("proceso", S), ("last_run_ts", TS), ("note", S), ("created_at", TS))
CONTROL_REPLICATION = _struct(
    ("batch_id", L), ("table_name", S), ("last_lsn", BIN), ("last_run_ts", TS), ("processed", L), ("note", S),
)
METRICS_REPLICATION = _struct(
    ("batch_id", L), ("run_at", TS), ("table_name", S), ("from_lsn", BIN), ("to_lsn", BIN), ("rows_read", L),
    ("rows_applied", L), ("rows_parked", L), ("rows_rejected", L), ("status", S), ("message", S),
)

# Staging: one latest row per team and per player from snapshot and feed.
STG_EQUIPOS = _struct(("nk_equipo_id", L), ("nombre", S), ("ciudad", S), ("updated_at", TS))
STG_JUGADORES = _struct(
    ("nk_jugador_id", L), ("nombre", S), ("apellido", S), ("numero", I), ("posicion", S), ("edad", I),
    ("estatura_cm", I), ("nacionalidad", S), ("equipo_actual", S), ("updated_at", TS),
)

# Stored reports.
REPORTS = {
    "report_match_history": _struct(
        ("sk_partido", L), ("nk_partido_id", L), ("fecha_hora", TS), ("equipo_local", S), ("equipo_visita", S),
        ("localidad", S), ("torneo", S), ("temporada", S), ("puntos_local", L), ("puntos_visita", L),
    ),
    "report_match_roster": _struct(
        ("nk_partido_id", L), ("sk_jugador", L), ("nk_jugador_id", L), ("nombre", S), ("apellido", S), ("equipo", S),
    ),
    "report_top_scorers": _struct(("temporada", S), ("nk_jugador_id", L), ("nombre", S), ("apellido", S), ("total_puntos", L)),
    "report_team_fouls_30d": _struct(("equipo", S), ("faltas_30d", L)),
}

# The latest image of every source key, with its log position; `cubo` is the hash bucket it is stored in.
CURRENT_ROWS = {
    f"actual_{image}": T.StructType(SOURCE_SCHEMAS[source].fields + list(_struct(("lsn", BIN), ("seq", L), ("borrado", T.BooleanType()), ("cubo", S)).fields))
    for image, source in FEED_TABLES.values()
}
# Matches that a scoring change ever named, for the live scoreboard.
SCORED_MATCHES = _struct(("id_partido", L), ("ultimo_cambio", TS), ("cubo", S))

# Findings of the value reconciliation, and their number per label.
FINDINGS = _struct(("label", S), ("nk", L), ("issue", S), ("col", S))
FINDING_COUNTS = _struct(("label", S), ("findings", L))

# Where each record's fact is stored: its event month and the folder `parte` of the fact table.
FACT_PLACES = _struct(("id", L), ("mes", D), ("parte", S), ("cubo", S))

# The steps of nightly runs, and the reconciliation that ends them.
RUN_LOG = _struct(("inicio", TS), ("orden", I), ("paso", S), ("estado", S), ("filas", L), ("mensaje", S))
RECONCILIATION = _struct(("label", S), ("source_rows", L), ("target_rows", L), ("matched", T.BooleanType()), ("mismatches_total", I))

# The change feed as target rows, a staging table for each source table.
_FACT_CHANGE = (("nk_partido_id", L), ("nk_jugador_id", L), ("id_cuarto", L), ("cuarto", I), ("ts_evento", TS))
STAGED_CHANGES = {
    f"cambios_{image}": _struct(("lsn", BIN), ("seq", L), *columns)
    for image, columns in {
        "localidad": (("nk_localidad_id", L), ("nombre", S), ("ciudad", S), ("pais", S)),
        "equipo": (("nk_equipo_id", L), ("nombre", S), ("ciudad", S), ("codigo", S), ("activo", T.BooleanType()), ("vigente_desde", TS)),
        "jugador": (
            ("nk_jugador_id", L), ("nombre", S), ("apellido", S), ("numero", I), ("posicion", S), ("edad", I), ("estatura_cm", I),
            ("nacionalidad", S), ("equipo_actual", S), ("vigente_desde", TS),
        ),
        "partido": (
            ("nk_partido_id", L), ("fecha_hora", TS), ("equipo_local", S), ("equipo_visita", S), ("localidad", S), ("torneo", S),
            ("temporada", S), ("vigente_desde", TS),
        ),
        "anotacion": (("sk_anotacion", L), *_FACT_CHANGE, ("puntos", I), ("tipo_tiro", S)),
        "falta": (("sk_falta", L), *_FACT_CHANGE, ("cantidad", I), ("tipo_falta", S)),
    }.items()
}

WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "dim_equipo": DIM_EQUIPO,
    "dim_jugador": DIM_JUGADOR,
    "dim_partido": DIM_PARTIDO,
    "dim_localidad": DIM_LOCALIDAD,
    "dim_tiempo": DIM_TIEMPO,
    "fact_anotacion": FACT_ANOTACION,
    "fact_falta": FACT_FALTA,
    "pending_facts": PENDING_FACTS,
    "rejected_facts": REJECTED_FACTS,
    "periodos": PERIODOS,
    "change_log": CHANGE_LOG,
    "deferred_changes": CHANGE_SCHEMA,
    "quarantine": QUARANTINE,
    "control_etl": CONTROL_ETL,
    "control_replication": CONTROL_REPLICATION,
    "metrics_replication": METRICS_REPLICATION,
    "stg_equipos": STG_EQUIPOS,
    "stg_jugadores": STG_JUGADORES,
    "marcador": SCORED_MATCHES,
    "diferencias": FINDINGS,
    "diferencias_total": FINDING_COUNTS,
    "meses_anotacion": FACT_PLACES,
    "meses_falta": FACT_PLACES,
    "corridas": RUN_LOG,
    "conciliacion": RECONCILIATION,
    **CURRENT_ROWS,
    **STAGED_CHANGES,
    **REPORTS,
}

# Fact tables are partitioned by event month, tables looked up by key by a bucket of the key.
PARTITION_COLUMN = {"fact_anotacion": "mes_evento", "fact_falta": "mes_evento"} | {
    t: "cubo" for t in ("marcador", "meses_anotacion", "meses_falta", *CURRENT_ROWS)
}
# Tables that grow with the source are split by blocks of this key, so that a batch rewrites only the blocks it changes.
BLOCK_KEY = {"dim_jugador": "nk_jugador_id", "dim_partido": "nk_partido_id", "periodos": "id_partido"}
