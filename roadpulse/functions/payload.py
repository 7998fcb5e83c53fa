"""The JSON payload staged with each detection: confidence and bounding box."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAYLOAD = T.StructType([
    T.StructField("confidence", T.DoubleType()),
    T.StructField("bbox", T.ArrayType(T.IntegerType())),
])


def pack_payload(confidence: Column | str, bbox: Column | str) -> Column:
    """``{"confidence": c, "bbox": [...]}`` with a NULL bbox written as JSON null."""
    c = F.col(confidence) if isinstance(confidence, str) else confidence
    b = F.col(bbox) if isinstance(bbox, str) else bbox
    return F.to_json(F.struct(c.alias("confidence"), b.alias("bbox")), {"ignoreNullFields": "false"})


#: Follows the payload in an array. It is only found there if the payload is one whole value.
END = "end of payload"
FOLLOWED = T.ArrayType(T.StructType([*PAYLOAD.fields, T.StructField("end", T.StringType())]))


def unpack_payload(raw: Column | str) -> Column:
    """struct(confidence, bbox, payload_ok) read from a staged payload.

    confidence and bbox are NULL when the payload is NULL, invalid JSON, or the
    key is absent or of the wrong kind; payload_ok tells invalid text apart.
    Other keys don't matter, repeated or not.
    """
    r = F.col(raw) if isinstance(raw, str) else raw
    # The parser stops after the first value, so anything behind it only shows
    # in what should follow. Fields of the wrong JSON kind are NULL on their own.
    strict = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}
    parsed = F.from_json(F.concat(F.lit("["), r, F.lit(f', {{"end": "{END}"}}]')), FOLLOWED, strict)

    def read(values: Column) -> Column:
        payload = F.get(values, F.lit(0))
        ok = F.coalesce((F.size(values) == 2) & payload.isNotNull() & (F.get(values, F.lit(1))["end"] == END), F.lit(False))
        return F.struct(F.when(ok, payload["confidence"]).alias("confidence"), F.when(ok, payload["bbox"]).alias("bbox"),
                        F.when(r.isNotNull(), ok).alias("payload_ok"))

    # a lambda over one value lets the text be parsed once for all three fields
    return F.get(F.transform(F.array(parsed), read), F.lit(0))
