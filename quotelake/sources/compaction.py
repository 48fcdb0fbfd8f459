"""Packing the many small files of the snapshot lake into few.

Daily extractions leave a file each, and every reload opens them all. Compaction
packs the files of a day folder, in order, into as many as their rows fill, and
switches to the packed folders at once (:mod:`quotelake.sources.daystore`). The
lake's own files are only read, so every row stays readable whatever happens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.casts import instant
from quotelake.functions.timeparts import date_parts, utc_day
from quotelake.operators.series import attach_per_key
from quotelake.operators.snapshots import folder_date
from quotelake.session import MOST_ROWS_PER_WRITER, checkpointed
from quotelake.sources import daystore
from quotelake.sources.lake import LAKE_PARTITIONS


def compact_snapshots(snapshots: DataFrame, store: str, rows_per_file: int = MOST_ROWS_PER_WRITER) -> DataFrame:
    """Write snapshot rows, each naming its file in ``source_file``, into
    packed day folders; returns files before and after and the rows read back,
    per folder.

    Rows stay in the folder that their file lies in, unchanged and with
    repeats. Old files are never split, so a folder doesn't gain any. Without a
    day in its name, a folder's rows go to the day of their own stamp.
    """
    folder = F.regexp_extract("source_file", "^(.*)/", 1)
    files = checkpointed(snapshots.groupBy(folder.alias("folder"), "source_file").agg(F.count(F.lit(1)).alias("n")))
    # One row per file: where in its folder it begins, and so its packed file.
    earlier = Window.partitionBy("folder").orderBy("source_file").rowsBetween(Window.unboundedPreceding, -1)
    packed = files.select("source_file", F.floor(F.coalesce(F.sum("n").over(earlier), F.lit(0)) / rows_per_file).alias("_pack"))
    rows = attach_per_key(snapshots, packed, ["source_file"])
    parts = date_parts(F.coalesce(folder_date("source_file"), utc_day(instant("extracted_at"))))
    daystore.write_folders(rows.select(*snapshots.columns, "_pack"), dict(zip(LAKE_PARTITIONS, parts)), store,
                           {"folder": folder, "pack": F.col("_pack")}, keep_others=False, without=("_pack",))
    written = daystore.read_version(snapshots.sparkSession, store)
    after = written.select(folder.alias("folder"), F.input_file_name().alias("file")).groupBy("folder").agg(
        F.countDistinct("file").alias("n_files_after"), F.count(F.lit(1)).alias("n_rows"))
    before = files.groupBy("folder").agg(F.count(F.lit(1)).alias("n_files_before"))
    return before.join(after, "folder").select("folder", "n_files_before", "n_files_after", "n_rows")
