"""Messages with what was said around them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatguard.operators.chunking import number_rows

ROWS_PER_BLOCK = 10_000


def with_context(chat: DataFrame, wanted: Column, n: int = 5, order: tuple[str, ...] = ("received_at", "frame_id"),
                 shown: tuple[str, ...] = ("frame_id", "user", "text")) -> DataFrame:
    """The rows of ``chat`` for which ``wanted`` is true, with the columns
    ``shown`` of the ``n`` rows before and after each in ``before`` and ``after``.

    Both are in the order of ``order``, shorter at the ends of the chat and
    never null.  The chat is numbered and cut into blocks, which also get the
    ``n`` rows on either side, so no task needs the whole chat in order.
    """
    numbered = number_rows(chat.withColumn("_order", F.struct(*order)).withColumn("_wanted", F.coalesce(wanted, F.lit(False))),
                           "_order", out_col="_place")

    def block(place: Column) -> Column:
        return F.floor(place / F.lit(ROWS_PER_BLOCK))

    place = F.col("_place")
    in_order = Window.partitionBy("_block").orderBy("_place")
    said = F.collect_list(F.struct(*shown))
    return (numbered.withColumn("_block", F.explode(F.sequence(block(place - n), block(place + n))))
            .withColumn("before", said.over(in_order.rowsBetween(-n, -1)))
            .withColumn("after", said.over(in_order.rowsBetween(1, n)))
            .where(F.col("_wanted") & (F.col("_block") == block(place)))
            .drop("_order", "_wanted", "_place", "_block"))
