"""Record types of the moderation data and binding rows to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField,
                               StructType)

# A chat message: the five fields every route is bound to.
MESSAGE_SCHEMA = StructType([
    StructField("type", StringType()),
    StructField("id", StringType()),
    StructField("text", StringType()),
    StructField("user", StringType()),
    StructField("is_hateful", IntegerType()),
])
MESSAGE_FIELDS = [f.name for f in MESSAGE_SCHEMA.fields]

# One model verdict per message id.
VERDICT_SCHEMA = StructType([
    StructField("id", StringType()),
    StructField("is_hateful", IntegerType()),
])

# What the message store keeps of a labelled message.
STORED_FIELDS = ["id", "is_hateful", "text", "user"]

USER_STATS_SCHEMA = StructType([
    StructField("user", StringType()),
    StructField("hateful_count", LongType()),
    StructField("total_count", LongType()),
])

WORD_COUNT_SCHEMA = StructType([
    StructField("word", StringType()),
    StructField("count", LongType()),
])


def digits_to_int(c: Column) -> Column:
    """An integer from a text label made only of ASCII digits; null otherwise.

    ``'1'`` gives 1, while ``''``, ``'1.0'``, ``' yes'`` and null give null.
    """
    return F.when(c.rlike(r"\A[0-9]+\z"), c.try_cast(IntegerType()))


def conform_messages(df: DataFrame) -> DataFrame:
    """Bind a frame by column name to :data:`MESSAGE_SCHEMA`.

    Every message column must be present (raises ``ValueError`` otherwise);
    extra columns are dropped.  String labels are read as digit strings, so
    anything but a plain non-negative integer becomes null.
    """
    missing = [name for name in MESSAGE_FIELDS if name not in df.columns]
    if missing:
        raise ValueError(f"message columns missing: {missing}")
    cols = []
    for field in MESSAGE_SCHEMA.fields:
        source = df.schema[field.name].dataType
        c = F.col(field.name)
        if field.name == "is_hateful" and isinstance(source, StringType):
            cols.append(digits_to_int(c).alias(field.name))
        elif source == field.dataType:
            cols.append(c)
        else:
            cols.append(c.try_cast(field.dataType).alias(field.name))
    return df.select(*cols)


def stored_columns(df: DataFrame) -> DataFrame:
    """The four columns the message store keeps."""
    return df.select(*STORED_FIELDS)
