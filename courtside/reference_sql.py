"""Reference SQL (DuckDB dialect) over the source tables, one statement per query.

Each statement restates, in plain SQL over the tables `localidades`,
`equipos`, `jugadores`, `partidos`, `cuartos`, `anotaciones`, `faltas` and
`cambios_cdc`, what a job returns.  Tests run it with DuckDB and compare it
with the Spark job.  Queries whose output carries surrogate key values (which
are free to differ) or depends on run history have no statement here.
"""

# Period rows per (match, period id): distinct teams (NULL counted), the team,
# the period number of the most recently updated row.
_PERIODS = """
periods AS (
  SELECT id_partido, id_cuarto,
         count(DISTINCT id_equipo) + max(CASE WHEN id_equipo IS NULL THEN 1 ELSE 0 END) AS n_teams,
         arg_max(id_equipo, k) AS team, arg_max(nro_cuarto, k) AS nro
  FROM (SELECT *, strftime(FechaActualiza, '%Y%m%d%H%M%S%f') || lpad(CAST(nro_cuarto AS VARCHAR), 4, '0') AS k FROM cuartos)
  GROUP BY id_partido, id_cuarto
)"""

# The dimensions a full load writes (rows breaking a column rule set aside).
_DIMS = """
dim_equipo AS (
  SELECT e.id_Equipo AS nk, coalesce(nullif(e.Nombre, ''), '') AS nombre, l.Nombre AS ciudad
  FROM equipos e LEFT JOIN localidades l ON e.id_Localidad = l.id_Localidad
  WHERE length(coalesce(nullif(e.Nombre, ''), '')) <= 120 AND coalesce(length(l.Nombre), 0) <= 120
),
dim_jugador AS (
  SELECT j.id_Jugador AS nk, coalesce(nullif(j.Nombre, ''), '') AS nombre, j.Apellido AS apellido, e.Nombre AS equipo_actual
  FROM jugadores j JOIN equipos e ON j.id_Equipo = e.id_Equipo
  WHERE length(coalesce(nullif(j.Nombre, ''), '')) <= 120 AND coalesce(length(j.Apellido), 0) <= 120
    AND coalesce(length(e.Nombre), 0) <= 120 AND coalesce(length(j.nacionalidad), 0) <= 80
),
dim_partido AS (
  SELECT m.id_Partido AS nk, m.id_Local, m.FechaHora, h.Nombre AS equipo_local, a.Nombre AS equipo_visita,
         v.Nombre AS localidad, m.torneo, m.temporada
  FROM partidos m
  LEFT JOIN equipos h ON m.id_Local = h.id_Equipo
  LEFT JOIN equipos a ON m.id_Visitante = a.id_Equipo
  LEFT JOIN localidades v ON m.id_Localidad = v.id_Localidad
  WHERE m.FechaHora IS NOT NULL AND coalesce(length(h.Nombre), 0) <= 120 AND coalesce(length(a.Nombre), 0) <= 120
    AND coalesce(length(v.Nombre), 0) <= 120 AND coalesce(length(m.torneo), 0) <= 120 AND coalesce(length(m.temporada), 0) <= 20
)"""

# Every scoring and foul record with its full-load outcome.
_RESOLVED = """
recs AS (
  SELECT 'anotacion' AS fact, id, id_partido, id_jugador, id_cuarto, total_anotaciones AS measure FROM anotaciones
  UNION ALL
  SELECT 'falta', id, id_partido, id_jugador, id_cuarto, total_falta FROM faltas
),
res AS (
  SELECT r.*, d.nk IS NOT NULL AS match_found, coalesce(p.n_teams, 0) > 1 AS ambiguous,
         coalesce(p.team, d.id_Local) AS team, p.nro AS cuarto, d.FechaHora AS ts_evento
  FROM recs r
  LEFT JOIN dim_partido d ON r.id_partido = d.nk
  LEFT JOIN periods p ON p.id_partido = r.id_partido AND p.id_cuarto = r.id_cuarto
),
disp AS (
  SELECT res.*,
    CASE WHEN NOT match_found THEN 'parked' WHEN ambiguous THEN 'rejected'
         WHEN team IS NULL OR team NOT IN (SELECT nk FROM dim_equipo) THEN 'parked'
         WHEN measure IS NULL THEN 'rejected' ELSE 'loaded' END AS outcome,
    CASE WHEN NOT match_found THEN 'match_unknown' WHEN ambiguous THEN 'ambiguous_period'
         WHEN team IS NULL OR team NOT IN (SELECT nk FROM dim_equipo) THEN 'team_unknown'
         WHEN measure IS NULL THEN 'measure_null' END AS reason
  FROM res
),
facts AS (
  SELECT d.fact, d.id, d.id_partido AS nk_partido_id, d.team AS nk_equipo_id,
         CASE WHEN j.nk IS NOT NULL THEN d.id_jugador END AS nk_jugador_id,
         CAST(strftime(date_trunc('second', d.ts_evento), '%Y%m%d%H%M%S') AS BIGINT) AS sk_tiempo,
         d.cuarto, d.measure, d.ts_evento
  FROM disp d LEFT JOIN dim_jugador j ON d.id_jugador = j.nk
  WHERE d.outcome = 'loaded'
)"""

_WAREHOUSE = "WITH " + ",".join([_PERIODS, _DIMS, _RESOLVED])

EXTRACT_TEAMS_SQL = """
SELECT e.id_Equipo AS id_equipo, e.Nombre AS nombre, l.Nombre AS ciudad, CAST(NULL AS VARCHAR) AS codigo
FROM equipos e LEFT JOIN localidades l ON e.id_Localidad = l.id_Localidad
"""

EXTRACT_PLAYERS_SQL = """
SELECT j.id_Jugador AS id_jugador, j.Nombre AS nombre, j.Apellido AS apellido, j.Numero_jugador AS numero,
       CAST(NULL AS VARCHAR) AS posicion, j.edad, j.altura AS estatura_cm, j.nacionalidad,
       e.Nombre AS equipo_nombre, j.id_Equipo AS id_equipo
FROM jugadores j JOIN equipos e ON j.id_Equipo = e.id_Equipo
"""

EXTRACT_MATCHES_SQL = """
SELECT m.id_Partido AS id_partido, m.FechaHora AS fecha_hora, h.Nombre AS local_nombre, a.Nombre AS visita_nombre,
       v.Nombre AS localidad, m.torneo, m.temporada
FROM partidos m
LEFT JOIN equipos h ON m.id_Local = h.id_Equipo
LEFT JOIN equipos a ON m.id_Visitante = a.id_Equipo
LEFT JOIN localidades v ON m.id_Localidad = v.id_Localidad
"""


def _extract_records(table: str, measure: str, alias: str, kind: str) -> str:
    return f"""WITH {_PERIODS}
SELECT r.id, r.id_partido AS nk_partido_id, coalesce(p.team, m.id_Local) AS nk_equipo_id, r.id_jugador AS nk_jugador_id,
       p.nro AS cuarto, r.{measure} AS {alias}, m.FechaHora AS ts_evento, CAST(NULL AS VARCHAR) AS {kind}
FROM {table} r JOIN partidos m ON r.id_partido = m.id_Partido
LEFT JOIN periods p ON p.id_partido = r.id_partido AND p.id_cuarto = r.id_cuarto
WHERE coalesce(p.n_teams, 0) <= 1
"""


EXTRACT_SCORES_SQL = _extract_records("anotaciones", "total_anotaciones", "puntos", "tipo_tiro")
EXTRACT_FOULS_SQL = _extract_records("faltas", "total_falta", "cantidad", "tipo_falta")

AUDIT_WINDOW_ROWS_SQL = """
SELECT 'equipos' AS table_name, id_Equipo AS id FROM equipos
  WHERE FechaActualiza BETWEEN TIMESTAMP '2024-12-01' AND TIMESTAMP '2024-12-31' OR FechaCrea BETWEEN TIMESTAMP '2024-12-01' AND TIMESTAMP '2024-12-31'
UNION ALL SELECT 'jugadores', id_Jugador FROM jugadores
  WHERE FechaActualiza BETWEEN TIMESTAMP '2024-12-01' AND TIMESTAMP '2024-12-31' OR FechaCrea BETWEEN TIMESTAMP '2024-12-01' AND TIMESTAMP '2024-12-31'
UNION ALL SELECT 'anotaciones', id FROM anotaciones
  WHERE FechaActualiza BETWEEN TIMESTAMP '2024-12-01' AND TIMESTAMP '2024-12-31' OR FechaCrea BETWEEN TIMESTAMP '2024-12-01' AND TIMESTAMP '2024-12-31'
UNION ALL SELECT 'faltas', id FROM faltas
  WHERE FechaActualiza BETWEEN TIMESTAMP '2024-12-01' AND TIMESTAMP '2024-12-31' OR FechaCrea BETWEEN TIMESTAMP '2024-12-01' AND TIMESTAMP '2024-12-31'
"""

EVENT_WINDOW_MATCHES_SQL = """
SELECT id_Partido AS id_partido, FechaHora AS fecha_hora FROM partidos
WHERE FechaHora BETWEEN TIMESTAMP '2024-12-01' AND TIMESTAMP '2024-12-31'
"""

UTC_MATCH_STARTS_SQL = """
SELECT id_Partido AS id_partido, FechaHora + INTERVAL 6 HOUR AS fecha_hora_utc FROM partidos
"""

FACT_DISPOSITION_SQL = _WAREHOUSE + """
SELECT fact, id, outcome, reason FROM disp
"""

SCORING_FACTS_SQL = _WAREHOUSE + """
SELECT id AS sk_anotacion, nk_partido_id, nk_equipo_id, nk_jugador_id, sk_tiempo, cuarto, measure AS puntos,
       CAST(NULL AS VARCHAR) AS tipo_tiro, ts_evento
FROM facts WHERE fact = 'anotacion'
"""

FOUL_FACTS_SQL = _WAREHOUSE + """
SELECT id AS sk_falta, nk_partido_id, nk_equipo_id, nk_jugador_id, sk_tiempo, cuarto, measure AS cantidad,
       CAST(NULL AS VARCHAR) AS tipo_falta, ts_evento
FROM facts WHERE fact = 'falta'
"""

TIME_DIMENSION_SQL = """
SELECT CAST(strftime(s, '%Y%m%d%H%M%S') AS BIGINT) AS sk_tiempo, CAST(s AS DATE) AS fecha,
       CAST(year(s) AS INTEGER) AS anio, CAST(month(s) AS INTEGER) AS mes, CAST(day(s) AS INTEGER) AS dia,
       CAST(quarter(s) AS INTEGER) AS trimestre, CAST(hour(s) AS INTEGER) AS hora, CAST(minute(s) AS INTEGER) AS minuto,
       CAST(second(s) AS INTEGER) AS segundo, strftime(s, '%b') AS nombre_mes, strftime(s, '%a') AS nombre_dia
FROM (SELECT DISTINCT date_trunc('second', FechaHora) AS s FROM partidos WHERE FechaHora IS NOT NULL)
"""

TIME_ROW_COUNT_SQL = """
SELECT CAST(count(DISTINCT date_trunc('second', FechaHora)) AS BIGINT) AS rows_tiempo FROM partidos
"""

MATCH_TOTALS_SQL = _WAREHOUSE + """
SELECT f.nk_partido_id,
       CAST(sum(CASE WHEN e.nombre = d.equipo_local THEN f.measure ELSE 0 END) AS BIGINT) AS puntos_local,
       CAST(sum(CASE WHEN e.nombre = d.equipo_visita THEN f.measure ELSE 0 END) AS BIGINT) AS puntos_visita
FROM facts f JOIN dim_equipo e ON f.nk_equipo_id = e.nk JOIN dim_partido d ON f.nk_partido_id = d.nk
WHERE f.fact = 'anotacion'
GROUP BY f.nk_partido_id
"""

PLAYERS_PER_TEAM_NAME_SQL = "WITH " + _DIMS + """
SELECT e.nombre AS equipo, CAST(count(*) AS BIGINT) AS jugadores
FROM dim_jugador j JOIN dim_equipo e ON e.nombre = j.equipo_actual
GROUP BY e.nombre
"""

SEASON_POINTS_SQL = _WAREHOUSE + """
SELECT d.temporada, j.nk AS nk_jugador_id, j.nombre, j.apellido, CAST(sum(f.measure) AS BIGINT) AS total_puntos
FROM facts f JOIN dim_jugador j ON f.nk_jugador_id = j.nk JOIN dim_partido d ON f.nk_partido_id = d.nk
WHERE f.fact = 'anotacion'
GROUP BY d.temporada, j.nk, j.nombre, j.apellido
"""

TEAM_FOULS_LAST_30_DAYS_SQL = _WAREHOUSE + """
SELECT e.nombre AS equipo, CAST(count(*) AS BIGINT) AS faltas_30d
FROM facts f JOIN dim_equipo e ON f.nk_equipo_id = e.nk
WHERE f.fact = 'falta' AND CAST(f.ts_evento AS DATE) >= DATE '2024-12-02'
GROUP BY e.nombre
"""

ROW_COUNT_RECONCILIATION_SQL = _WAREHOUSE + """,
s AS (
  SELECT 'Equipos' AS label, (SELECT count(*) FROM equipos) AS source_rows, (SELECT count(*) FROM dim_equipo) AS target_rows
  UNION ALL SELECT 'Jugadores', (SELECT count(*) FROM jugadores), (SELECT count(*) FROM dim_jugador)
  UNION ALL SELECT 'Partidos', (SELECT count(*) FROM partidos), (SELECT count(*) FROM dim_partido)
  UNION ALL SELECT 'Anotacion', (SELECT count(*) FROM anotaciones), (SELECT count(*) FROM facts WHERE fact = 'anotacion')
  UNION ALL SELECT 'Falta', (SELECT count(*) FROM faltas), (SELECT count(*) FROM facts WHERE fact = 'falta')
)
SELECT label, CAST(source_rows AS BIGINT) AS source_rows, CAST(target_rows AS BIGINT) AS target_rows,
       source_rows = target_rows AS matched FROM s
"""

MISMATCHED_TABLES_SQL = "WITH rc AS (" + ROW_COUNT_RECONCILIATION_SQL + ") SELECT CAST(count(*) FILTER (WHERE NOT matched) AS INTEGER) AS mismatches FROM rc"

DUPLICATE_SOURCE_KEYS_SQL = """
SELECT 'localidades' AS table_name, CAST(id_Localidad AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS rows FROM localidades GROUP BY id_Localidad HAVING count(*) > 1
UNION ALL SELECT 'equipos', CAST(id_Equipo AS VARCHAR), count(*) FROM equipos GROUP BY id_Equipo HAVING count(*) > 1
UNION ALL SELECT 'jugadores', CAST(id_Jugador AS VARCHAR), count(*) FROM jugadores GROUP BY id_Jugador HAVING count(*) > 1
UNION ALL SELECT 'partidos', CAST(id_Partido AS VARCHAR), count(*) FROM partidos GROUP BY id_Partido HAVING count(*) > 1
UNION ALL SELECT 'anotaciones', CAST(id AS VARCHAR), count(*) FROM anotaciones GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'faltas', CAST(id AS VARCHAR), count(*) FROM faltas GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'cuartos', CAST(id_partido AS VARCHAR) || ':' || CAST(id_cuarto AS VARCHAR), count(*) FROM cuartos GROUP BY id_partido, id_cuarto HAVING count(*) > 1
"""


def _orphans(child: str, fk: str, parent: str, pk: str) -> str:
    return (
        f"SELECT '{child}.{fk}' AS relation, c.{fk} AS missing_id, CAST(count(*) AS BIGINT) AS rows FROM {child} c "
        f"WHERE c.{fk} IS NOT NULL AND c.{fk} NOT IN (SELECT {pk} FROM {parent} WHERE {pk} IS NOT NULL) GROUP BY c.{fk}"
    )


DANGLING_REFERENCES_SQL = "\nUNION ALL ".join(
    _orphans(*r)
    for r in [
        ("equipos", "id_Localidad", "localidades", "id_Localidad"),
        ("partidos", "id_Localidad", "localidades", "id_Localidad"),
        ("jugadores", "id_Equipo", "equipos", "id_Equipo"),
        ("partidos", "id_Local", "equipos", "id_Equipo"),
        ("partidos", "id_Visitante", "equipos", "id_Equipo"),
        ("cuartos", "id_equipo", "equipos", "id_Equipo"),
        ("cuartos", "id_partido", "partidos", "id_Partido"),
        ("anotaciones", "id_partido", "partidos", "id_Partido"),
        ("faltas", "id_partido", "partidos", "id_Partido"),
        ("anotaciones", "id_jugador", "jugadores", "id_Jugador"),
        ("faltas", "id_jugador", "jugadores", "id_Jugador"),
    ]
)

# -- change feed ------------------------------------------------------------------------

_DISTINCT_FEED = "(SELECT DISTINCT ON (lsn, seq, operation) * FROM cambios_cdc)"

UPSERT_CHANGE_COUNTS_SQL = """
SELECT table_name, operation, CAST(count(*) AS BIGINT) AS changes FROM cambios_cdc
WHERE operation IN (2, 4) GROUP BY table_name, operation
"""

REDELIVERED_CHANGES_SQL = """
SELECT table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT (lsn, seq, operation)) AS BIGINT) AS changes,
       CAST(count(*) - count(DISTINCT (lsn, seq, operation)) AS BIGINT) AS redelivered
FROM cambios_cdc GROUP BY table_name
"""

FEED_POSITION_BOUNDS_SQL = """
SELECT table_name, min(lsn) AS min_lsn, max(lsn) AS max_lsn, arg_min(commit_ts, lsn) AS min_commit_ts, arg_max(commit_ts, lsn) AS max_commit_ts
FROM cambios_cdc GROUP BY table_name
"""

LAST_UPSERT_PER_KEY_SQL = f"""
WITH d AS {_DISTINCT_FEED},
k AS (
  SELECT table_name, lsn, seq,
         CASE table_name WHEN 'Equipos' THEN equipo.id_Equipo WHEN 'Jugadores' THEN jugador.id_Jugador
              WHEN 'Partidos' THEN partido.id_Partido WHEN 'Anotacion' THEN anotacion.id WHEN 'Falta' THEN falta.id END AS nk
  FROM d WHERE operation IN (2, 4) AND table_name IN ('Equipos', 'Jugadores', 'Partidos', 'Anotacion', 'Falta')
)
SELECT table_name, nk, arg_max(lsn, (lsn, seq)) AS lsn, arg_max(seq, (lsn, seq)) AS seq FROM k GROUP BY table_name, nk
"""

SCORE_CHANGE_PAYLOAD_SQL = f"""
SELECT lsn, seq, anotacion.id AS id, anotacion.id_partido AS nk_partido_id, anotacion.id_jugador AS nk_jugador_id,
       anotacion.id_cuarto AS id_cuarto, anotacion.total_anotaciones AS puntos
FROM {_DISTINCT_FEED} WHERE table_name = 'Anotacion' AND operation IN (2, 4)
"""

PLAYER_CHANGES_IN_RANGE_SQL = """
WITH j AS (SELECT * FROM cambios_cdc WHERE table_name = 'Jugadores')
SELECT j.lsn, j.seq, j.operation, j.commit_ts, j.jugador.id_Jugador AS id_jugador
FROM j
WHERE j.lsn > (SELECT max(lsn) FROM j WHERE commit_ts < TIMESTAMP '2025-01-10')
  AND j.lsn <= (SELECT max(lsn) FROM j WHERE commit_ts < TIMESTAMP '2025-01-20')
"""

LAG_PER_TABLE_SQL = """
SELECT table_name, arg_max(commit_ts, lsn) AS newest_commit_ts,
       greatest(epoch_us(TIMESTAMP '2025-02-01') - epoch_us(arg_max(commit_ts, lsn)), 0) / 1000000.0 AS lag_seconds
FROM cambios_cdc GROUP BY table_name
"""

STALE_CACHE_KEYS_SQL = """
SELECT 'api:v1:roster_partido:' || sha256('{"nk_partido_id": ' || CAST(m AS VARCHAR) || '}') AS cache_key, m AS nk_partido_id
FROM (SELECT DISTINCT coalesce(anotacion.id_partido, falta.id_partido) AS m FROM cambios_cdc
      WHERE table_name IN ('Anotacion', 'Falta') AND coalesce(anotacion.id_partido, falta.id_partido) IS NOT NULL)
UNION ALL
SELECT 'api:v1:historial_partidos:' || sha256('{"desde": null, "hasta": null}'), CAST(NULL AS BIGINT)
"""

STAMPED_TEAM_AUDIT_SQL = """
SELECT e.id_Equipo AS id_equipo, e.FechaCrea AS fecha_crea,
       CASE WHEN e.id_Equipo IN (SELECT equipo.id_Equipo FROM cambios_cdc WHERE table_name = 'Equipos' AND operation = 4)
            THEN TIMESTAMP '2025-02-01' ELSE e.FechaActualiza END AS fecha_actualiza
FROM equipos e
"""

ORACLES: dict[str, str] = {
    "extract_teams": EXTRACT_TEAMS_SQL,
    "extract_players": EXTRACT_PLAYERS_SQL,
    "extract_matches": EXTRACT_MATCHES_SQL,
    "extract_scores": EXTRACT_SCORES_SQL,
    "extract_fouls": EXTRACT_FOULS_SQL,
    "filter_audit_window": AUDIT_WINDOW_ROWS_SQL,
    "filter_event_window": EVENT_WINDOW_MATCHES_SQL,
    "normalize_utc": UTC_MATCH_STARTS_SQL,
    "fact_disposition": FACT_DISPOSITION_SQL,
    "build_fact_anotacion": SCORING_FACTS_SQL,
    "build_fact_falta": FOUL_FACTS_SQL,
    "build_dim_tiempo": TIME_DIMENSION_SQL,
    "check_time_rows": TIME_ROW_COUNT_SQL,
    "check_match_totals": MATCH_TOTALS_SQL,
    "check_players_per_team": PLAYERS_PER_TEAM_NAME_SQL,
    "top_scorers": SEASON_POINTS_SQL,
    "team_fouls_30d": TEAM_FOULS_LAST_30_DAYS_SQL,
    "reconcile_counts": ROW_COUNT_RECONCILIATION_SQL,
    "reconcile_mismatch_total": MISMATCHED_TABLES_SQL,
    "check_unique_keys": DUPLICATE_SOURCE_KEYS_SQL,
    "check_foreign_keys": DANGLING_REFERENCES_SQL,
    "cdc_filter_ops": UPSERT_CHANGE_COUNTS_SQL,
    "cdc_dedupe_replays": REDELIVERED_CHANGES_SQL,
    "cdc_lsn_bounds": FEED_POSITION_BOUNDS_SQL,
    "cdc_net_changes": LAST_UPSERT_PER_KEY_SQL,
    "cdc_map_columns": SCORE_CHANGE_PAYLOAD_SQL,
    "cdc_read_range": PLAYER_CHANGES_IN_RANGE_SQL,
    "replication_lag": LAG_PER_TABLE_SQL,
    "stale_report_keys": STALE_CACHE_KEYS_SQL,
    "stamp_audit_columns": STAMPED_TEAM_AUDIT_SQL,
}

TEAM_STAGING_SQL = """
WITH c AS (
  SELECT id_Equipo AS k, Nombre, Ciudad, FechaActualiza, 0 AS src, CAST('' AS BLOB) AS lsn, CAST(-1 AS BIGINT) AS seq FROM equipos
  UNION ALL
  SELECT DISTINCT equipo.id_Equipo, equipo.Nombre, equipo.Ciudad, equipo.FechaActualiza, 1, lsn, seq
  FROM cambios_cdc WHERE table_name = 'Equipos' AND operation IN (2, 4)
),
w AS (SELECT k, arg_max({'n': Nombre, 'c': Ciudad, 'u': FechaActualiza}, (FechaActualiza, src, lsn, seq)) AS b FROM c GROUP BY k)
SELECT k AS nk_equipo_id, b.n AS nombre, b.c AS ciudad, b.u AS updated_at FROM w
"""

CURRENT_PERIOD_ROWS_SQL = """
WITH c AS (
  SELECT id_partido, id_cuarto, id_equipo, nro_cuarto, FechaActualiza, CAST('' AS BLOB) AS lsn, CAST(-1 AS BIGINT) AS seq FROM cuartos
  UNION ALL
  SELECT DISTINCT cuarto.id_partido, cuarto.id_cuarto, cuarto.id_equipo, cuarto.nro_cuarto, cuarto.FechaActualiza, lsn, seq
  FROM cambios_cdc WHERE table_name = 'Cuartos' AND operation IN (2, 4)
)
SELECT id_partido, id_cuarto, id_equipo, arg_max({'n': nro_cuarto}, (lsn, seq, FechaActualiza, nro_cuarto)).n AS nro_cuarto
FROM c GROUP BY id_partido, id_cuarto, id_equipo
"""

_TEAM_IMAGES = f"""
d AS {_DISTINCT_FEED},
t AS (SELECT lsn, seq, equipo.id_Equipo AS id, equipo.Nombre AS nombre FROM d WHERE table_name = 'Equipos' AND operation IN (2, 4)),
v AS (SELECT lsn, seq, localidad.id_Localidad AS id, localidad.Nombre AS nombre FROM d WHERE table_name = 'Localidades' AND operation IN (2, 4))"""

PLAYER_CHANGE_TEAM_NAMES_SQL = "WITH " + _DIMS + "," + _TEAM_IMAGES + """,
p AS (SELECT lsn, seq, jugador.id_Jugador AS id_jugador, jugador.id_Equipo AS id_equipo FROM d WHERE table_name = 'Jugadores' AND operation IN (2, 4)),
best AS (SELECT p.lsn, p.seq, arg_max({'n': t.nombre}, (t.lsn, t.seq)) AS b FROM p JOIN t ON t.id = p.id_equipo AND t.lsn <= p.lsn GROUP BY p.lsn, p.seq)
SELECT p.lsn, p.seq, p.id_jugador, p.id_equipo, CASE WHEN best.b IS NOT NULL THEN best.b.n ELSE e.nombre END AS equipo_nombre
FROM p LEFT JOIN best ON best.lsn = p.lsn AND best.seq = p.seq LEFT JOIN dim_equipo e ON e.nk = p.id_equipo
"""

MATCH_CHANGE_NAMES_SQL = "WITH " + _TEAM_IMAGES + """,
m AS (SELECT lsn, seq, partido.id_Partido AS id_partido, partido.id_Local AS h, partido.id_Visitante AS a, partido.id_Localidad AS l
      FROM d WHERE table_name = 'Partidos' AND operation IN (2, 4)),
bh AS (SELECT m.lsn, m.seq, arg_max({'n': t.nombre}, (t.lsn, t.seq)) AS b FROM m JOIN t ON t.id = m.h AND t.lsn <= m.lsn GROUP BY 1, 2),
ba AS (SELECT m.lsn, m.seq, arg_max({'n': t.nombre}, (t.lsn, t.seq)) AS b FROM m JOIN t ON t.id = m.a AND t.lsn <= m.lsn GROUP BY 1, 2),
bl AS (SELECT m.lsn, m.seq, arg_max({'n': v.nombre}, (v.lsn, v.seq)) AS b FROM m JOIN v ON v.id = m.l AND v.lsn <= m.lsn GROUP BY 1, 2)
SELECT m.lsn, m.seq, m.id_partido,
       CASE WHEN bh.b IS NOT NULL THEN bh.b.n ELSE eh.Nombre END AS local_nombre,
       CASE WHEN ba.b IS NOT NULL THEN ba.b.n ELSE ea.Nombre END AS visita_nombre,
       CASE WHEN bl.b IS NOT NULL THEN bl.b.n ELSE lo.Nombre END AS localidad
FROM m
LEFT JOIN bh ON bh.lsn = m.lsn AND bh.seq = m.seq
LEFT JOIN ba ON ba.lsn = m.lsn AND ba.seq = m.seq
LEFT JOIN bl ON bl.lsn = m.lsn AND bl.seq = m.seq
LEFT JOIN equipos eh ON eh.id_Equipo = m.h
LEFT JOIN equipos ea ON ea.id_Equipo = m.a
LEFT JOIN localidades lo ON lo.id_Localidad = m.l
"""

HOURLY_LAG_ALERTS_SQL = """
WITH h AS (SELECT unnest(generate_series(TIMESTAMP '2025-01-01 01:00:00', TIMESTAMP '2025-02-01 00:00:00', INTERVAL 1 HOUR)) AS h),
r AS (SELECT c.table_name, h.h, max(c.commit_ts) AS newest FROM h JOIN cambios_cdc c ON c.commit_ts <= h.h GROUP BY c.table_name, h.h),
l AS (SELECT table_name, (epoch_us(h) - epoch_us(newest)) / 1000000.0 AS lag FROM r)
SELECT table_name, CAST(count(*) AS BIGINT) AS readings, avg(lag) AS avg_lag_seconds, max(lag) AS max_lag_seconds,
       avg(lag) < 60 AS meets_target, max(lag) > 300 AS alert
FROM l GROUP BY table_name
"""


def _profile(table: str, null_key: str, key_cols: str) -> str:
    return f"""SELECT '{table}' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE {null_key}) AS BIGINT) AS null_keys,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT {key_cols} FROM {table})) AS BIGINT) AS duplicate_keys,
       CAST(count(*) FILTER (WHERE FechaCrea IS NULL OR FechaActualiza IS NULL) AS BIGINT) AS null_audit,
       CAST(count(*) FILTER (WHERE FechaActualiza < FechaCrea) AS BIGINT) AS audit_backwards
FROM {table}"""


SOURCE_PROFILE_SQL = "\nUNION ALL ".join(
    [
        _profile("localidades", "id_Localidad IS NULL", "id_Localidad"),
        _profile("equipos", "id_Equipo IS NULL", "id_Equipo"),
        _profile("jugadores", "id_Jugador IS NULL", "id_Jugador"),
        _profile("partidos", "id_Partido IS NULL", "id_Partido"),
        _profile("cuartos", "id_partido IS NULL OR id_cuarto IS NULL", "id_partido, id_cuarto, id_equipo"),
        _profile("anotaciones", "id IS NULL", "id"),
        _profile("faltas", "id IS NULL", "id"),
    ]
)

COLUMN_RULE_VIOLATIONS_SQL = "WITH " + _PERIODS + """,
te AS (SELECT coalesce(nullif(e.Nombre, ''), '') AS nombre, l.Nombre AS ciudad FROM equipos e LEFT JOIN localidades l ON e.id_Localidad = l.id_Localidad),
tj AS (SELECT coalesce(nullif(j.Nombre, ''), '') AS nombre, j.Apellido AS apellido, e.Nombre AS equipo_actual, j.nacionalidad
       FROM jugadores j JOIN equipos e ON j.id_Equipo = e.id_Equipo),
tp AS (SELECT m.FechaHora AS fecha_hora, h.Nombre AS equipo_local, a.Nombre AS equipo_visita, v.Nombre AS localidad, m.torneo, m.temporada
       FROM partidos m LEFT JOIN equipos h ON m.id_Local = h.id_Equipo LEFT JOIN equipos a ON m.id_Visitante = a.id_Equipo
       LEFT JOIN localidades v ON m.id_Localidad = v.id_Localidad),
sa AS (SELECT r.total_anotaciones AS puntos FROM anotaciones r JOIN partidos m ON r.id_partido = m.id_Partido
       LEFT JOIN periods p ON p.id_partido = r.id_partido AND p.id_cuarto = r.id_cuarto WHERE coalesce(p.n_teams, 0) <= 1),
sf AS (SELECT r.total_falta AS cantidad FROM faltas r JOIN partidos m ON r.id_partido = m.id_Partido
       LEFT JOIN periods p ON p.id_partido = r.id_partido AND p.id_cuarto = r.id_cuarto WHERE coalesce(p.n_teams, 0) <= 1)
SELECT 'dim_equipo' AS target, 'nombre' AS col, 'not_null' AS rule, CAST(count(*) FILTER (WHERE nombre IS NULL) AS BIGINT) AS violations FROM te
UNION ALL SELECT 'dim_equipo', 'nombre', 'max_length_120', count(*) FILTER (WHERE length(nombre) > 120) FROM te
UNION ALL SELECT 'dim_equipo', 'ciudad', 'max_length_120', count(*) FILTER (WHERE length(ciudad) > 120) FROM te
UNION ALL SELECT 'dim_jugador', 'nombre', 'not_null', count(*) FILTER (WHERE nombre IS NULL) FROM tj
UNION ALL SELECT 'dim_jugador', 'nombre', 'max_length_120', count(*) FILTER (WHERE length(nombre) > 120) FROM tj
UNION ALL SELECT 'dim_jugador', 'apellido', 'max_length_120', count(*) FILTER (WHERE length(apellido) > 120) FROM tj
UNION ALL SELECT 'dim_jugador', 'equipo_actual', 'max_length_120', count(*) FILTER (WHERE length(equipo_actual) > 120) FROM tj
UNION ALL SELECT 'dim_jugador', 'nacionalidad', 'max_length_80', count(*) FILTER (WHERE length(nacionalidad) > 80) FROM tj
UNION ALL SELECT 'dim_partido', 'fecha_hora', 'not_null', count(*) FILTER (WHERE fecha_hora IS NULL) FROM tp
UNION ALL SELECT 'dim_partido', 'equipo_local', 'max_length_120', count(*) FILTER (WHERE length(equipo_local) > 120) FROM tp
UNION ALL SELECT 'dim_partido', 'equipo_visita', 'max_length_120', count(*) FILTER (WHERE length(equipo_visita) > 120) FROM tp
UNION ALL SELECT 'dim_partido', 'localidad', 'max_length_120', count(*) FILTER (WHERE length(localidad) > 120) FROM tp
UNION ALL SELECT 'dim_partido', 'torneo', 'max_length_120', count(*) FILTER (WHERE length(torneo) > 120) FROM tp
UNION ALL SELECT 'dim_partido', 'temporada', 'max_length_20', count(*) FILTER (WHERE length(temporada) > 20) FROM tp
UNION ALL SELECT 'fact_anotacion', 'puntos', 'not_null', count(*) FILTER (WHERE puntos IS NULL) FROM sa
UNION ALL SELECT 'fact_falta', 'cantidad', 'not_null', count(*) FILTER (WHERE cantidad IS NULL) FROM sf
"""

FULL_LOAD_COUNTS_SQL = _WAREHOUSE + """
SELECT 'dim_equipo' AS target, CAST((SELECT count(*) FROM dim_equipo) AS BIGINT) AS rows
UNION ALL SELECT 'dim_jugador', (SELECT count(*) FROM dim_jugador)
UNION ALL SELECT 'dim_partido', (SELECT count(*) FROM dim_partido)
UNION ALL SELECT 'dim_tiempo', (SELECT count(DISTINCT date_trunc('second', FechaHora)) FROM partidos)
UNION ALL SELECT 'fact_anotacion', (SELECT count(*) FROM facts WHERE fact = 'anotacion')
UNION ALL SELECT 'fact_falta', (SELECT count(*) FROM facts WHERE fact = 'falta')
UNION ALL SELECT 'pending_facts', (SELECT count(*) FROM disp WHERE outcome = 'parked')
UNION ALL SELECT 'rejected_facts', (SELECT count(*) FROM disp WHERE outcome = 'rejected')
"""

TEAM_DELETE_STATE_SQL = "WITH " + _DIMS + f""",
d AS {_DISTINCT_FEED},
e AS (SELECT equipo.id_Equipo AS k, operation, lsn, seq FROM d WHERE table_name = 'Equipos' AND operation IN (1, 2, 4)),
last AS (SELECT k, arg_max(operation, (lsn, seq)) AS op FROM e GROUP BY k),
present AS (SELECT nk FROM dim_equipo UNION SELECT k FROM e WHERE operation IN (2, 4))
SELECT last.k AS nk_equipo_id, last.op <> 1 AS activo FROM last
WHERE last.k IN (SELECT k FROM e WHERE operation = 1) AND last.k IN (SELECT nk FROM present)
"""

ORACLES.update({
    "stage_latest": TEAM_STAGING_SQL,
    "cdc_current_periods": CURRENT_PERIOD_ROWS_SQL,
    "cdc_enrich_players": PLAYER_CHANGE_TEAM_NAMES_SQL,
    "cdc_enrich_matches": MATCH_CHANGE_NAMES_SQL,
    "lag_alerts": HOURLY_LAG_ALERTS_SQL,
    "load_source_snapshot": SOURCE_PROFILE_SQL,
    "check_column_rules": COLUMN_RULE_VIOLATIONS_SQL,
    "batch_full_load": FULL_LOAD_COUNTS_SQL,
    "soft_delete_dimension": TEAM_DELETE_STATE_SQL,
})

_IN_WINDOW = "(FechaActualiza BETWEEN TIMESTAMP '2024-12-01' AND TIMESTAMP '2024-12-31' OR FechaCrea BETWEEN TIMESTAMP '2024-12-01' AND TIMESTAMP '2024-12-31')"

RANGE_EXTRACT_COUNTS_SQL = "WITH " + _PERIODS + f"""
SELECT 'teams' AS source, CAST(count(*) AS BIGINT) AS extracted FROM equipos WHERE {_IN_WINDOW}
UNION ALL SELECT 'players', count(*) FROM jugadores j WHERE {_IN_WINDOW} AND j.id_Equipo IN (SELECT id_Equipo FROM equipos)
UNION ALL SELECT 'matches', count(*) FROM partidos WHERE {_IN_WINDOW} OR FechaHora BETWEEN TIMESTAMP '2024-12-01' AND TIMESTAMP '2024-12-31'
UNION ALL SELECT 'scores', count(*) FROM anotaciones r JOIN partidos m ON r.id_partido = m.id_Partido
  LEFT JOIN periods p ON p.id_partido = r.id_partido AND p.id_cuarto = r.id_cuarto
  WHERE (r.FechaActualiza BETWEEN TIMESTAMP '2024-12-01' AND TIMESTAMP '2024-12-31' OR r.FechaCrea BETWEEN TIMESTAMP '2024-12-01' AND TIMESTAMP '2024-12-31')
    AND coalesce(p.n_teams, 0) <= 1
UNION ALL SELECT 'fouls', count(*) FROM faltas r JOIN partidos m ON r.id_partido = m.id_Partido
  LEFT JOIN periods p ON p.id_partido = r.id_partido AND p.id_cuarto = r.id_cuarto
  WHERE (r.FechaActualiza BETWEEN TIMESTAMP '2024-12-01' AND TIMESTAMP '2024-12-31' OR r.FechaCrea BETWEEN TIMESTAMP '2024-12-01' AND TIMESTAMP '2024-12-31')
    AND coalesce(p.n_teams, 0) <= 1
"""

ORACLES["batch_range_load"] = RANGE_EXTRACT_COUNTS_SQL
ORACLES["batch_incremental_load"] = FULL_LOAD_COUNTS_SQL

# Each corrected image resolved as the full load resolves records; the last one that loads gives the points.
CORRECTED_SCORES_SQL = _WAREHOUSE + f""",
img AS (
  SELECT DISTINCT ON (lsn, seq) lsn, seq, anotacion.id AS id, anotacion.id_partido AS id_partido, anotacion.id_cuarto AS id_cuarto,
         anotacion.total_anotaciones AS measure
  FROM cambios_cdc WHERE table_name = 'Anotacion' AND operation = 4
),
good AS (
  SELECT i.id, arg_max(i.measure, (i.lsn, i.seq)) AS puntos
  FROM img i JOIN dim_partido d ON i.id_partido = d.nk
  LEFT JOIN periods p ON p.id_partido = i.id_partido AND p.id_cuarto = i.id_cuarto
  WHERE coalesce(p.n_teams, 0) <= 1 AND i.measure IS NOT NULL AND coalesce(p.team, d.id_Local) IN (SELECT nk FROM dim_equipo)
  GROUP BY i.id
)
SELECT f.id AS sk_anotacion, CAST(coalesce(g.puntos, f.measure) AS INTEGER) AS puntos
FROM facts f LEFT JOIN good g ON g.id = f.id
WHERE f.fact = 'anotacion' AND f.id IN (SELECT id FROM img)
"""

ORACLES["upsert_facts"] = CORRECTED_SCORES_SQL

SAVED_POSITIONS_SQL = """
SELECT table_name, max(lsn) AS last_lsn FROM cambios_cdc GROUP BY table_name
"""

COERCED_RECORDS_SQL = """
SELECT 'anotacion' AS fact, id, id_partido, id_jugador, id_cuarto, CAST(total_anotaciones AS INTEGER) AS measure FROM anotaciones
UNION ALL
SELECT 'falta', id, id_partido, id_jugador, id_cuarto, CAST(total_falta AS INTEGER) FROM faltas
"""

ORACLES["cdc_checkpoints"] = SAVED_POSITIONS_SQL
ORACLES["coerce_numeric"] = COERCED_RECORDS_SQL

# -- histories, live scores and schedules ---------------------------------------------------

def _latest(source: str, image: str, table: str, key: str, operations: str) -> str:
    """The latest row of each key: its last change with one of the operations, else the snapshot row."""
    return f"""(
  SELECT k, arg_max({{'r': r, 'op': op, 'lsn': lsn, 'seq': seq}}, (lsn, seq)) AS b FROM (
    SELECT {key} AS k, {source} AS r, 0 AS op, CAST('' AS BLOB) AS lsn, CAST(-1 AS BIGINT) AS seq FROM {source}
    UNION ALL BY NAME
    SELECT {image}.{key} AS k, {image} AS r, operation AS op, lsn, seq FROM cambios_cdc
    WHERE table_name = '{table}' AND operation IN ({operations}) AND {image}.{key} IS NOT NULL
  ) GROUP BY k)"""


CURRENT_SOURCE_ROWS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, k AS nk, CASE WHEN b.op > 0 THEN b.lsn END AS lsn, CASE WHEN b.op > 0 THEN b.seq END AS seq,
       b.r.FechaActualiza AS FechaActualiza, b.op = 1 AS borrado FROM {_latest(source, image, table, key, '1, 2, 4')}"""
    for table, image, source, key in (
        ("Localidades", "localidad", "localidades", "id_Localidad"), ("Equipos", "equipo", "equipos", "id_Equipo"),
        ("Jugadores", "jugador", "jugadores", "id_Jugador"), ("Partidos", "partido", "partidos", "id_Partido"),
        ("Anotacion", "anotacion", "anotaciones", "id"), ("Falta", "falta", "faltas", "id"),
    )
)

LIVE_SCORES_SQL = f"""
WITH per AS (
  SELECT id_partido, id_cuarto, count(*) AS n, max(id_equipo) AS team, min(nro_cuarto) AS nro, max(nro_cuarto) AS high
  FROM ({CURRENT_PERIOD_ROWS_SQL}) GROUP BY id_partido, id_cuarto
),
m AS (SELECT k AS id_partido, b.r.id_Local AS home, b.r.id_Visitante AS away FROM {_latest("partidos", "partido", "Partidos", "id_Partido", "2, 4")}),
named AS (
  SELECT anotacion.id_partido AS id_partido, max(commit_ts) AS ultimo_cambio FROM cambios_cdc
  WHERE table_name = 'Anotacion' AND operation IN (1, 2, 4) AND anotacion.id IS NOT NULL AND anotacion.id_partido IS NOT NULL GROUP BY 1
),
r AS (
  SELECT b.r.id_partido AS id_partido, b.r.id_cuarto AS id_cuarto, b.r.total_anotaciones AS p
  FROM {_latest("anotaciones", "anotacion", "Anotacion", "id", "1, 2, 4) AND anotacion.id_partido IS NOT NULL AND operation IN (1, 2, 4")} WHERE b.op <> 1
),
s AS (
  SELECT m.id_partido, r.p, CASE WHEN coalesce(per.n, 1) = 1 THEN coalesce(per.team, m.home) END AS team, m.home, m.away, named.ultimo_cambio
  FROM named JOIN m USING (id_partido) LEFT JOIN r ON r.id_partido = m.id_partido
  LEFT JOIN per ON per.id_partido = r.id_partido AND per.id_cuarto = r.id_cuarto
)
SELECT id_partido, CAST(coalesce(sum(p) FILTER (WHERE team = home), 0) AS BIGINT) AS puntos_local,
       CAST(coalesce(sum(p) FILTER (WHERE team = away AND team IS DISTINCT FROM home), 0) AS BIGINT) AS puntos_visita, max(ultimo_cambio) AS ultimo_cambio
FROM s GROUP BY id_partido
"""

STAGED_FACT_CHANGES_SQL = f"""
WITH per AS (
  SELECT id_partido, id_cuarto, min(nro_cuarto) AS nro FROM ({CURRENT_PERIOD_ROWS_SQL})
  GROUP BY id_partido, id_cuarto HAVING min(nro_cuarto) = max(nro_cuarto)
),
m AS (SELECT k AS id_partido, b.r.FechaHora AS ts FROM {_latest("partidos", "partido", "Partidos", "id_Partido", "2, 4")}),
c AS (
  SELECT 'anotacion' AS fact, lsn, seq, anotacion.id AS id, anotacion.id_partido AS id_partido, anotacion.id_jugador AS id_jugador,
         anotacion.id_cuarto AS id_cuarto, anotacion.total_anotaciones AS medida
  FROM {_DISTINCT_FEED} WHERE table_name = 'Anotacion' AND operation IN (2, 4)
  UNION ALL
  SELECT 'falta', lsn, seq, falta.id, falta.id_partido, falta.id_jugador, falta.id_cuarto, falta.total_falta
  FROM {_DISTINCT_FEED} WHERE table_name = 'Falta' AND operation IN (2, 4)
)
SELECT fact, lsn, seq, id, c.id_partido AS nk_partido_id, id_jugador AS nk_jugador_id, per.nro AS cuarto, medida, CAST(NULL AS VARCHAR) AS tipo, m.ts AS ts_evento
FROM c LEFT JOIN per ON per.id_partido = c.id_partido AND per.id_cuarto = c.id_cuarto LEFT JOIN m ON m.id_partido = c.id_partido
"""

PLAYER_TEAM_STAYS_SQL = """
WITH s AS (
  SELECT id_Jugador AS p, id_Equipo AS t, false AS gone, CAST('' AS BLOB) AS lsn, CAST(NULL AS TIMESTAMP) AS ts FROM jugadores
  UNION ALL
  SELECT jugador.id_Jugador, CASE WHEN arg_max(operation, seq) <> 1 THEN arg_max({'t': jugador.id_Equipo}, seq).t END, arg_max(operation, seq) = 1, lsn, max(commit_ts)
  FROM cambios_cdc WHERE table_name = 'Jugadores' AND operation IN (1, 2, 4) AND jugador.id_Jugador IS NOT NULL GROUP BY jugador.id_Jugador, lsn
),
f AS (
  SELECT *, row_number() OVER w = 1 OR gone <> lag(gone) OVER w OR t IS DISTINCT FROM lag(t) OVER w AS turns FROM s WINDOW w AS (PARTITION BY p ORDER BY lsn)
),
v AS (SELECT *, lead(ts) OVER (PARTITION BY p ORDER BY lsn) AS until FROM f WHERE turns)
SELECT p AS id_jugador, t AS id_equipo, ts AS desde, until AS hasta FROM v WHERE NOT gone
"""

LEAGUE_TABLE_SQL = f"""
WITH t AS ({MATCH_TOTALS_SQL}),
h AS (SELECT m.id_Partido AS nk, m.temporada, m.torneo, a.Nombre AS home, b.Nombre AS away FROM partidos m
      LEFT JOIN equipos a ON m.id_Local = a.id_Equipo LEFT JOIN equipos b ON m.id_Visitante = b.id_Equipo),
s AS (
  SELECT temporada, torneo, home AS equipo, puntos_local AS own, puntos_visita AS other FROM t JOIN h ON h.nk = t.nk_partido_id
  UNION ALL
  SELECT temporada, torneo, away, puntos_visita, puntos_local FROM t JOIN h ON h.nk = t.nk_partido_id
)
SELECT temporada, torneo, equipo, count(*) AS jugados, count(*) FILTER (WHERE own > other) AS ganados, count(*) FILTER (WHERE own < other) AS perdidos,
       CAST(sum(own) AS BIGINT) AS puntos_favor, CAST(sum(other) AS BIGINT) AS puntos_contra
FROM s WHERE equipo IS NOT NULL GROUP BY temporada, torneo, equipo
"""

BOX_SCORES_SQL = _WAREHOUSE + """
SELECT f.nk_partido_id, f.nk_equipo_id, f.nk_jugador_id, j.nombre, j.apellido,
       CAST(coalesce(sum(measure) FILTER (WHERE fact = 'anotacion'), 0) AS BIGINT) AS puntos, CAST(coalesce(sum(measure) FILTER (WHERE fact = 'falta'), 0) AS BIGINT) AS faltas
FROM facts f LEFT JOIN dim_jugador j ON f.nk_jugador_id = j.nk GROUP BY ALL
"""

UNSCORED_PERIODS_SQL = """
WITH m AS (SELECT id_Partido AS id_partido, FechaHora AS fecha_hora FROM partidos WHERE FechaHora < TIMESTAMP '2025-01-01'),
p AS (SELECT id_partido, CAST(unnest([1, 2, 3, 4]) AS INTEGER) AS nro_cuarto FROM m UNION SELECT id_partido, nro_cuarto FROM cuartos)
SELECT id_partido, nro_cuarto, fecha_hora,
       CASE WHEN EXISTS (SELECT 1 FROM cuartos c WHERE c.id_partido = p.id_partido AND c.nro_cuarto = p.nro_cuarto) THEN 'sin_puntos' ELSE 'sin_cuarto' END AS motivo
FROM p JOIN m USING (id_partido)
WHERE NOT EXISTS (
  SELECT 1 FROM anotaciones a JOIN cuartos c ON a.id_partido = c.id_partido AND a.id_cuarto = c.id_cuarto
  WHERE a.total_anotaciones IS NOT NULL AND c.id_partido = p.id_partido AND c.nro_cuarto = p.nro_cuarto)
"""

SCHEDULE_CONFLICTS_SQL = f"""
WITH m AS (SELECT k, b.r AS r FROM {_latest("partidos", "partido", "Partidos", "id_Partido", "1, 2, 4")} WHERE b.op <> 1),
u AS (
  SELECT k, r.FechaHora AS at, 'localidad' AS tipo, r.id_Localidad AS id FROM m
  UNION SELECT k, r.FechaHora, 'equipo', r.id_Local FROM m UNION SELECT k, r.FechaHora, 'equipo', r.id_Visitante FROM m
)
SELECT a.tipo, a.id, a.k AS partido_1, b.k AS partido_2, CAST(abs(epoch_us(a.at) - epoch_us(b.at)) // 60000000 AS INTEGER) AS minutos
FROM u a JOIN u b ON a.tipo = b.tipo AND a.id = b.id AND a.k < b.k AND abs(epoch_us(a.at) - epoch_us(b.at)) < 7200000000
"""

ORACLES |= {
    "current_source_rows": CURRENT_SOURCE_ROWS_SQL,
    "live_scoreboard": LIVE_SCORES_SQL,
    "stage_change_feed": STAGED_FACT_CHANGES_SQL,
    "player_team_history": PLAYER_TEAM_STAYS_SQL,
    "season_standings": LEAGUE_TABLE_SQL,
    "match_box_score": BOX_SCORES_SQL,
    "unscored_periods": UNSCORED_PERIODS_SQL,
    "schedule_conflicts": SCHEDULE_CONFLICTS_SQL,
}
