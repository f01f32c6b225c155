"""The live feed: one JSON object per frame.

Frames are decoded with Spark's VARIANT parser, which tells apart text that
is not JSON, JSON that is not an object, and objects whose label is not an
integer.  Works the same on batch and streaming frames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatguard.schemas import MESSAGE_FIELDS

INTEGER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]

# Why a frame was set apart.
NOT_JSON = "not_json"
NOT_OBJECT = "not_object"
BAD_LABEL = "bad_label"


# The message fields read from a frame in one VARIANT extraction; the label
# stays a VARIANT so its JSON type can be checked.
_FRAME_STRUCT = "struct<type string, id string, text string, user string, is_hateful variant>"


def parse_frames(frames: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the message fields and a ``reason`` column (null for good frames).

    Each frame is parsed once, as the first element of an array that ends with
    the frame's own digest, which no frame can contain: where it does not come
    second, the frame held more than one value.  The fields are read by exact key in one
    extraction, a missing key or JSON null giving null.  Escaped and raw
    Unicode decode to the same text.  ``reason`` is ``not_json`` for text
    that is not exactly one JSON value, ``not_object`` for JSON that is not an object and
    ``bad_label`` for an object whose ``is_hateful`` is neither an integer
    nor null.
    """
    value = F.col(value_col)
    marked = F.concat(F.lit("["), value, F.lit(',"'), F.md5(value), F.lit('"]'))
    # The one-element explode keeps later steps from parsing the frame again.
    parsed = frames.select("*", F.explode(F.array(F.try_parse_json(marked))).alias("_v"))
    fields = parsed.select("*", F.try_variant_get("_v", "$[0]", _FRAME_STRUCT).alias("_m"),
                           F.try_variant_get("_v", "$[1]", "string").alias("_end"))
    label_kind = F.schema_of_variant(F.col("_m.is_hateful"))
    reason = (F.when(~F.coalesce(F.col("_end") == F.md5(value), F.lit(False)), F.lit(NOT_JSON))
              .when(F.col("_m").isNull(), F.lit(NOT_OBJECT))
              .when(label_kind.isNotNull() & (label_kind != "VOID") & ~label_kind.isin(*INTEGER_KINDS),
                    F.lit(BAD_LABEL)))
    out = fields.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    return out.select(
        *frames.columns, "reason",
        *[F.when(ok, F.col(f"_m.{name}")).alias(name) for name in ("type", "id", "text", "user")],
        F.when(ok, F.try_variant_get("_m.is_hateful", "$", "int")).alias("is_hateful"))


def decode_frames(frames: DataFrame, value_col: str = "value",
                  keep: tuple[str, ...] = ("frame_id", "received_at")) -> DataFrame:
    """Frames that decode to one message object, with the message fields."""
    carried = [c for c in keep if c in frames.columns]
    return (parse_frames(frames, value_col)
            .where(F.col("reason").isNull())
            .select(*carried, *MESSAGE_FIELDS))


def quarantine_frames(frames: DataFrame, value_col: str = "value") -> DataFrame:
    """Frames that do not decode to a message, unchanged, with the reason."""
    return (parse_frames(frames, value_col)
            .where(F.col("reason").isNotNull())
            .select(*[c for c in frames.columns], "reason"))


def inbound_only(messages: DataFrame) -> DataFrame:
    """Keep messages whose type is exactly ``inbound`` (the feed's filter)."""
    return messages.where(F.col("type") == "inbound")
