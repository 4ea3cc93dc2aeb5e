"""Suggest for each misnamed result file the manifest id it was most likely meant for.

The nearest id is the one with the smallest edit distance, found without comparing every file with
every id.  An edit changes at most three of a text's three-character pieces, so texts within ``d`` edits share
all but ``3 * d`` of them.  When both list their pieces from the rarest on, the first
``3 * d + 1`` of one list and of the other must then have one in common, and only such pairs are compared.
Files without an id that near are tried again with a larger ``d``, and the few that are like no
id at all are compared with every id of their batch that has no file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchgate.operators.diagnose import match_sides
from batchgate.session import materialize

PIECE = 3
DISTANCES = (2, 8)


def pieces(text: Column | str) -> Column:
    """The distinct pieces of PIECE characters; a shorter text is one piece."""
    text = F.col(text) if isinstance(text, str) else text
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - PIECE + 1, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.substr(text, i, F.lit(PIECE))))


def _nearest(pairs: DataFrame) -> DataFrame:
    """The nearest id of each file, the first in code point order among equals."""
    best = F.min(F.struct("distance", F.col("experiment_id").alias("suggested_id"))).alias("best")
    return pairs.groupBy("batch_id", "filename_id").agg(best).select("batch_id", "filename_id", "best.suggested_id", "best.distance")


def _rarest(side: DataFrame, name: str, counts: DataFrame, n: int) -> DataFrame:
    """(batch_id, name, piece) for the ``n`` rarest pieces of each text."""
    rows = side.select("batch_id", name, F.explode(pieces(name)).alias("piece")).join(counts, ["batch_id", "piece"], "left")
    order = Window.partitionBy("batch_id", name).orderBy(F.coalesce("n", F.lit(0)), "piece")
    return rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= n).select("batch_id", name, "piece")


def nearest_within(files: DataFrame, ids: DataFrame, counts: DataFrame, most: int) -> DataFrame:
    """The nearest id of each file that has one within ``most`` edits.

    Texts too short to be sure of a common piece are left out.  ``files`` is (batch_id, filename_id, file_key),
    ``ids`` (batch_id, experiment_id, id_key), ``counts`` how many ids of a batch hold a piece."""
    n = PIECE * most + 1
    long = files.where(F.size(pieces("file_key")) >= n).select("batch_id", "file_key").distinct()
    near = _rarest(long, "file_key", counts, n).join(_rarest(ids.select("batch_id", "id_key").distinct(), "id_key", counts, n), ["batch_id", "piece"])
    near = near.where(F.abs(F.length("file_key") - F.length("id_key")) <= most).select("batch_id", "file_key", "id_key").distinct()
    near = near.withColumn("distance", F.levenshtein("file_key", "id_key", most)).where("distance >= 0")
    return _nearest(near.join(files, ["batch_id", "file_key"]).join(ids, ["batch_id", "id_key"]))


def suggest_renames(files: DataFrame, manifest_ids: DataFrame) -> DataFrame:
    """For every file id that matches no manifest id, even normalized: the nearest id without a file.

    ``files`` and ``manifest_ids`` are (batch_id, experiment_id).  suggested_id and distance are NULL in a
    batch where every manifest id has its file."""
    file_side, manifest_side = match_sides(files, manifest_ids)
    keys = ["batch_id", "normalized_id"]
    lost = file_side.join(manifest_side.select(*keys), keys, "left_anti")
    lost = materialize(lost.select("batch_id", F.col("experiment_id").alias("filename_id"), F.col("normalized_id").alias("file_key")), "misnamed")
    free = manifest_side.join(file_side.select(*keys), keys, "left_anti")
    free = materialize(free.select("batch_id", "experiment_id", F.col("normalized_id").alias("id_key")).distinct(), "ids_without_file")
    counts = free.select("batch_id", F.explode(pieces("id_key")).alias("piece")).groupBy("batch_id", "piece").agg(F.count(F.lit(1)).alias("n"))
    found, left = None, lost
    for most in DISTANCES:
        near = materialize(nearest_within(left, free, counts, most), "near_ids")
        found = near if found is None else found.unionByName(near)
        left = left.join(near, ["batch_id", "filename_id"], "left_anti")
    rest = left.join(free, "batch_id").withColumn("distance", F.levenshtein("file_key", "id_key"))
    return lost.select("batch_id", "filename_id").join(found.unionByName(_nearest(rest)), ["batch_id", "filename_id"], "left")
