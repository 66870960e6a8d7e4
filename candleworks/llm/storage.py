"""Tables that a job writes between its steps, in the folder all executors share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleworks.session import new_run_dir

ID_SLOTS = 1 << 20


def written(df: DataFrame, name: str, compression: str = "zstd", row_group_bytes: int = 128 << 20) -> DataFrame:
    """Write the rows as Parquet under the session's checkpoint folder and read them back.

    Cuts the lineage: later steps never recompute the rows, also after lost executors.
    Each writing task holds up to `row_group_bytes` in memory.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.option("compression", compression).option("parquet.block.size", row_group_bytes).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def perhaps_among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop most documents whose doc_id is not in the one column of `ids`, without moving any text.

    The ids are hashed to 2**20 slots at most, so what is broadcast is bounded whatever their
    number; an exact join must follow. With many more ids than slots nearly all rows stay.
    """

    def slot(column: Column) -> Column:
        return F.pmod(F.xxhash64(column.cast("long")), F.lit(ID_SLOTS)).cast("int")

    slots = ids.select(slot(F.col(ids.columns[0])).alias("id_slot")).distinct()
    return docs.join(F.broadcast(slots), slot(docs["doc_id"]) == F.col("id_slot"), "left_semi")
