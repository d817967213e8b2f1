"""Source extracts: the star schema's joins over the source tables.

Team and venue lookups are small; the planner broadcasts them when their
estimated size is under the broadcast threshold and falls back to a shuffle
join otherwise.  Scoring and foul records are the large tables: they are
resolved against a per-match context (the match row plus a map of its period
rows) with a single equi-join on the match id, so the records are shuffled at
most once and a hot match is split by adaptive skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def extract_teams(equipos: DataFrame, localidades: DataFrame) -> DataFrame:
    """Every team, with its home venue's name as city and no code."""
    v = localidades.select(F.col("id_Localidad").alias("_vid"), F.col("Nombre").alias("_vname"))
    return (
        equipos.join(v, equipos["id_Localidad"] == v["_vid"], "left")
        .select(
            F.col("id_Equipo").alias("id_equipo"),
            F.col("Nombre").alias("nombre"),
            F.col("_vname").alias("ciudad"),
            F.lit(None).cast("string").alias("codigo"),
        )
    )


def extract_players(jugadores: DataFrame, equipos: DataFrame) -> DataFrame:
    """Players of an existing team, with that team's name; teamless players are dropped."""
    t = equipos.select(F.col("id_Equipo").alias("_tid"), F.col("Nombre").alias("equipo_nombre"))
    return (
        jugadores.join(t, jugadores["id_Equipo"] == t["_tid"], "inner")
        .select(
            F.col("id_Jugador").alias("id_jugador"),
            F.col("Nombre").alias("nombre"),
            F.col("Apellido").alias("apellido"),
            F.col("Numero_jugador").alias("numero"),
            F.lit(None).cast("string").alias("posicion"),
            F.col("edad"),
            F.col("altura").alias("estatura_cm"),
            F.col("nacionalidad"),
            F.col("equipo_nombre"),
            F.col("id_Equipo").alias("id_equipo"),
        )
    )


def extract_matches(partidos: DataFrame, equipos: DataFrame, localidades: DataFrame) -> DataFrame:
    """Every match with home, away and venue names looked up (NULL when unknown)."""
    home = equipos.select(F.col("id_Equipo").alias("_hid"), F.col("Nombre").alias("local_nombre"))
    away = equipos.select(F.col("id_Equipo").alias("_aid"), F.col("Nombre").alias("visita_nombre"))
    ven = localidades.select(F.col("id_Localidad").alias("_vid"), F.col("Nombre").alias("localidad"))
    return (
        partidos.join(home, partidos["id_Local"] == home["_hid"], "left")
        .join(away, partidos["id_Visitante"] == away["_aid"], "left")
        .join(ven, partidos["id_Localidad"] == ven["_vid"], "left")
        .select(
            F.col("id_Partido").alias("id_partido"),
            F.col("FechaHora").alias("fecha_hora"),
            F.col("local_nombre"),
            F.col("visita_nombre"),
            F.col("localidad"),
            F.col("torneo"),
            F.col("temporada"),
            F.col("id_Local").alias("id_local"),
            F.col("id_Visitante").alias("id_visitante"),
        )
    )


def _latest_order(updated: str = "FechaActualiza", nro: str = "nro_cuarto"):
    """Orders rows by update time, then period number."""
    return F.struct(F.col(updated), F.coalesce(F.col(nro), F.lit(0)))


def period_summary(cuartos: DataFrame) -> DataFrame:
    """Per (match, period id): how many distinct teams name it (NULL is a value), the team and period number.

    First one row per (match, period id, team): identical repeats collapse and
    the most recently updated row's number wins.  Then the teams are counted
    per (match, period id); the team and number are meaningful when one team
    remains.
    """
    per_team = cuartos.groupBy("id_partido", "id_cuarto", "id_equipo").agg(
        F.max_by("nro_cuarto", _latest_order()).alias("nro")
    )
    return per_team.groupBy("id_partido", "id_cuarto").agg(
        F.count(F.lit(1)).alias("n_teams"),
        F.struct(F.max("id_equipo").alias("team"), F.max("nro").alias("nro")).alias("p"),
    )


def match_context(matches: DataFrame, periods: DataFrame) -> DataFrame:
    """One row per match: id, home team, start, and a map period id -> (n_teams, team, nro).

    `matches` needs id_partido, id_local and fecha_hora (other columns pass
    through).  The period map is built by grouping on the match id, which
    co-partitions it with the match rows for the join.
    """
    pm = periods.groupBy("id_partido").agg(
        F.map_from_entries(
            F.collect_list(F.struct("id_cuarto", F.struct("n_teams", F.col("p.team").alias("team"), F.col("p.nro").alias("nro"))))
        ).alias("periods")
    )
    return matches.join(pm, "id_partido", "left")


def resolve_records(records: DataFrame, ctx: DataFrame, how: str = "inner") -> DataFrame:
    """Attach match and period context to raw records (id_partido, id_cuarto, ...).

    Adds: match_found, ambiguous, nk_equipo_id (period team, else home team),
    cuarto (period number), ts_evento (match start) and every ctx column.
    """
    c = ctx.withColumnRenamed("id_partido", "_mid")
    j = records.join(c, records["id_partido"] == c["_mid"], how)
    per = F.when(F.col("id_cuarto").isNotNull() & F.col("periods").isNotNull(), F.try_element_at(F.col("periods"), F.col("id_cuarto")))
    return (
        j.withColumn("_per", per)
        .withColumn("match_found", F.col("_mid").isNotNull())
        .withColumn("ambiguous", F.coalesce(F.col("_per.n_teams") > 1, F.lit(False)))
        .withColumn("nk_equipo_id", F.coalesce(F.col("_per.team"), F.col("id_local")))
        .withColumn("cuarto", F.col("_per.nro").cast("int"))
        .withColumn("ts_evento", F.col("fecha_hora"))
        .drop("_per", "_mid", "periods")
    )


def raw_scores(anotaciones: DataFrame) -> DataFrame:
    return anotaciones.select(
        F.lit("anotacion").alias("fact"), "id", "id_partido", "id_jugador", "id_cuarto",
        F.col("total_anotaciones").alias("measure"), "FechaCrea", "FechaActualiza",
    )


def raw_fouls(faltas: DataFrame) -> DataFrame:
    return faltas.select(
        F.lit("falta").alias("fact"), "id", "id_partido", "id_jugador", "id_cuarto",
        F.col("total_falta").alias("measure"), "FechaCrea", "FechaActualiza",
    )


def _source_match_context(partidos: DataFrame, cuartos: DataFrame) -> DataFrame:
    m = partidos.select(
        F.col("id_Partido").alias("id_partido"), F.col("id_Local").alias("id_local"), F.col("FechaHora").alias("fecha_hora")
    )
    return match_context(m, period_summary(cuartos))


def extract_scores(anotaciones: DataFrame, partidos: DataFrame, cuartos: DataFrame) -> DataFrame:
    """Scoring records of existing matches, team from the period row else the home team; ambiguous ones left out."""
    r = resolve_records(raw_scores(anotaciones), _source_match_context(partidos, cuartos))
    return r.where(~F.col("ambiguous")).select(
        "id",
        F.col("id_partido").alias("nk_partido_id"),
        "nk_equipo_id",
        F.col("id_jugador").alias("nk_jugador_id"),
        "cuarto",
        F.col("measure").alias("puntos"),
        "ts_evento",
        F.lit(None).cast("string").alias("tipo_tiro"),
    )


def extract_fouls(faltas: DataFrame, partidos: DataFrame, cuartos: DataFrame) -> DataFrame:
    """Foul records as extract_scores, with total_falta as cantidad."""
    r = resolve_records(raw_fouls(faltas), _source_match_context(partidos, cuartos))
    return r.where(~F.col("ambiguous")).select(
        "id",
        F.col("id_partido").alias("nk_partido_id"),
        "nk_equipo_id",
        F.col("id_jugador").alias("nk_jugador_id"),
        "cuarto",
        F.col("measure").alias("cantidad"),
        "ts_evento",
        F.lit(None).cast("string").alias("tipo_falta"),
    )
