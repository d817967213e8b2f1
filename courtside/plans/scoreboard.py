"""The live scoreboard: every match's score while scoring records, corrections and deletes stream in.

The state is stored: the latest image of each scoring record, match and period row, and the matches that changes named.
A batch updates the state by its own changes. The board is read from the state, so a match or period that arrives after
its records corrects their score, and a restart goes on where the last batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators import cdc as C
from courtside.plans import current
from courtside.sources.snapshot import SourceTables
from courtside.sources.warehouse import Warehouse

TABLES = ["Anotacion", "Partidos", "Cuartos"]


def start_board(wh: Warehouse, src: SourceTables) -> None:
    wh.begin()
    current.store_snapshot(wh, src, TABLES)
    wh.commit()


def update_board(wh: Warehouse, changes: DataFrame) -> None:
    """Apply a batch of the change feed; a batch that is delivered again changes nothing."""
    # a deleted match stays on the board, as its facts stay in the warehouse
    changes = changes.where("table_name <> 'Partidos' OR operation <> 1")
    changes = changes.where("table_name <> 'Anotacion' OR (anotacion.id IS NOT NULL AND anotacion.id_partido IS NOT NULL)")
    wh.begin()
    current.update(wh, changes, TABLES)
    scored = C.images(changes, "Anotacion").where(F.col("operation").isin(C.OP_DELETE, *C.UPSERT_OPS))
    scored = scored.groupBy("id_partido").agg(F.max("commit_ts").alias("ultimo_cambio")).withColumn("cubo", current.folder_of("id_partido"))
    touched = [r[0] for r in scored.select("cubo").distinct().collect()]
    if touched:
        known = wh.read("marcador", touched).unionByName(scored)
        wh.write("marcador", known.groupBy("id_partido", "cubo").agg(F.max("ultimo_cambio").alias("ultimo_cambio")).repartition("cubo"), parts=touched)
    wh.commit()


def read_board(wh: Warehouse) -> DataFrame:
    """id_partido, puntos_local, puntos_visita and ultimo_cambio of each existing match that a scoring change named.

    A record's team is its period row's, else the home team. Points count for neither side if the period names several
    teams or a third one.
    """
    board = wh.read("marcador").join(wh.read("actual_partido").select(F.col("id_Partido").alias("id_partido"), "id_Local", "id_Visitante"), "id_partido")
    periods = wh.read("actual_cuarto").join(board.select("id_partido"), "id_partido", "left_semi").groupBy("id_partido", "id_cuarto").agg(
        F.count("*").alias("teams"), F.max("id_equipo").alias("team")
    )
    points = wh.read("actual_anotacion").where(~F.col("borrado")).groupBy("id_partido", "id_cuarto").agg(F.sum("total_anotaciones").alias("points"))
    sides = board.join(points, "id_partido", "left").join(periods, ["id_partido", "id_cuarto"], "left")
    team = F.when(F.coalesce("teams", F.lit(1)) == 1, F.coalesce("team", "id_Local"))
    home, away = F.coalesce(team == F.col("id_Local"), F.lit(False)), F.coalesce(team == F.col("id_Visitante"), F.lit(False))
    return sides.groupBy("id_partido").agg(
        F.coalesce(F.sum(F.when(home, F.col("points"))), F.lit(0)).alias("puntos_local"),
        F.coalesce(F.sum(F.when(~home & away, F.col("points"))), F.lit(0)).alias("puntos_visita"),
        F.max("ultimo_cambio").alias("ultimo_cambio"),
    )
