"""Team names are copied into matches and players when these load. After a rename, the copies are renewed here."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.columns import id_blocks, name_or_empty
from courtside.operators import cdc as C
from courtside.sources.warehouse import Warehouse


def renamed_teams(names: DataFrame, changes: DataFrame) -> DataFrame:
    """Teams (nk_equipo_id) that went by more than one name: in `names` (nk_equipo_id, nombre) or any image of the feed."""
    images = C.filter_ops(C.images(changes, "Equipos")).select(F.col("id_Equipo").alias("nk_equipo_id"), name_or_empty(F.col("Nombre")).alias("nombre"))
    every = names.select("nk_equipo_id", "nombre").unionByName(images)
    return every.groupBy("nk_equipo_id").agg(F.min("nombre").alias("low"), F.max("nombre").alias("high")).where("low <> high").select("nk_equipo_id")


def renewed_matches(dim_partido: DataFrame, dim_equipo: DataFrame, renamed: DataFrame) -> DataFrame:
    """The matches of a renamed team, with the present names of both sides."""
    sides = [dim_partido.join(renamed.withColumnRenamed("nk_equipo_id", side), side, "left_semi").select("nk_partido_id") for side in ("id_local", "id_visitante")]
    rows = dim_partido.join(sides[0].union(sides[1]), "nk_partido_id", "left_semi")
    for side, name in (("id_local", "equipo_local"), ("id_visitante", "equipo_visita")):
        rows = rows.drop(name).join(dim_equipo.select(F.col("nk_equipo_id").alias(side), F.col("nombre").alias(name)), side, "left")
    return rows.select(*dim_partido.columns)


def renewed_players(dim_jugador: DataFrame, dim_equipo: DataFrame, team_of: DataFrame, renamed: DataFrame) -> DataFrame:
    """The players of a renamed team, with its present name; `team_of` has (nk_jugador_id, nk_equipo_id)."""
    names = dim_equipo.join(renamed, "nk_equipo_id", "left_semi").select("nk_equipo_id", F.col("nombre").alias("equipo_actual"))
    return dim_jugador.drop("equipo_actual").join(team_of.join(names, "nk_equipo_id"), "nk_jugador_id").select(*dim_jugador.columns)


def reload_renamed(wh: Warehouse, renamed: DataFrame, team_of: DataFrame) -> DataFrame:
    """Rewrite the matches and players of renamed teams in both dimensions; returns the matches (nk_partido_id).

    Facts, surrogate keys and all other columns stay. A second run writes the same rows.
    """
    teams = wh.read("dim_equipo")
    matches = renewed_matches(wh.read("dim_partido"), teams, renamed).checkpoint()
    players = renewed_players(wh.read("dim_jugador"), teams, team_of, renamed).checkpoint()
    wh.begin()
    for table, key, rows in (("dim_partido", "nk_partido_id", matches), ("dim_jugador", "nk_jugador_id", players)):
        (blocks,) = id_blocks(rows, key)
        wh.write(table, wh.read(table, blocks).join(rows.select(key), key, "left_anti").unionByName(rows), blocks)
    wh.commit()
    return matches.select("nk_partido_id")
