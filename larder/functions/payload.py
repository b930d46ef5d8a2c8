"""JSON payload decoding and encoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, VariantType

from larder.schemas import EVENT_PAYLOAD

_JSON_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}
# Non-numeric number tokens the JSON reader accepts: NaN, Infinity, INF, signed.
NON_NUMERIC_NUMBER = r"(?<![A-Za-z0-9_.])[+-]?(NaN|Infinity|INF)(?![A-Za-z0-9_])"


# Fields read as variants first, and the test of their JSON type for each kind.  The plain
# reader would take a number for a text, and the text "NaN" for a number.
_ACCEPTED = {
    StringType(): lambda json_type: json_type == "STRING",
    DoubleType(): lambda json_type: json_type.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"),
}


def parse_payload(raw_json: Column, schema: StructType = EVENT_PAYLOAD, strict_text: bool = True) -> Column:
    """Parse a JSON object into a struct of the declared fields (text and prices as variants).

    Parsing is permissive and never fails the job: fields are matched by exact
    name, a field that is absent, null or of the wrong JSON type is NULL on its
    own (a quantity sent as text or beyond 32 bits, a price sent as text), and
    text that is not a JSON object yields a NULL struct.  Bare ``NaN`` prices
    are accepted and stay NaN.  Unknown fields are ignored.

    With ``strict_text`` (the default) text and price fields come back as variants, to
    be narrowed by :func:`payload_fields`, and text after the object (a
    second value, junk) voids the record.  ``strict_text=False`` reads text
    fields straight as text and ignores trailing text, which is faster but
    keeps the JSON text of a number or object sent in place of text.
    """
    if not strict_text:
        return F.from_json(raw_json, schema, _JSON_OPTIONS)
    as_read = StructType(
        [StructField(f.name, VariantType() if f.dataType in _ACCEPTED else f.dataType) for f in schema.fields]
    )
    return F.when(_single_value(raw_json), F.from_json(raw_json, as_read, _JSON_OPTIONS))


def _single_value(raw_json: Column) -> Column:
    """Whether the text holds one complete JSON value and nothing after it.

    Wrapped in brackets, only such a text is an array of exactly one element.
    Bare NaN and infinities, which the parse accepts, are turned into 0 for this test.
    """
    maybe_non_numeric = raw_json.contains("NaN") | raw_json.contains("Inf") | raw_json.contains("INF")
    plain = F.when(maybe_non_numeric, F.regexp_replace(raw_json, NON_NUMERIC_NUMBER, "0")).otherwise(raw_json)
    return F.json_array_length(F.concat(F.lit("["), plain, F.lit("]"))) == F.lit(1)


def sent_fields(raw_json: Column) -> Column:
    """The distinct ``field`` and ``json_type`` pairs of a JSON object, whatever its fields.

    NULL for text that is not one complete object.
    """
    parsed = F.map_entries(F.from_json(raw_json, "map<string, variant>", _JSON_OPTIONS))

    def json_type(value: Column) -> Column:
        kind = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
        return (
            F.when(value.isNull() | (kind == "VOID"), "null")
            .when(kind.isin("STRING", "BOOLEAN", "OBJECT", "ARRAY"), F.lower(kind))
            .otherwise("number")
        )

    pairs = F.transform(parsed, lambda e: F.struct(e["key"].alias("field"), json_type(e["value"]).alias("json_type")))
    return F.when(_single_value(raw_json), F.array_distinct(pairs))


def payload_fields(parsed: str, schema: StructType = EVENT_PAYLOAD, strict_text: bool = True) -> list[Column]:
    """The declared fields of a struct column made by :func:`parse_payload`.

    A text field keeps its value only when the JSON value was a string, a price
    only when it was a number.  Use
    it in a projection after the one that parses, so each record is parsed
    once however many fields are read.
    """
    out = []
    for f in schema.fields:
        value = F.col(parsed).getField(f.name)
        if strict_text and f.dataType in _ACCEPTED:
            accepted = _ACCEPTED[f.dataType](F.schema_of_variant(value))
            value = F.when(accepted, F.variant_get(value, "$", f.dataType.simpleString()))
        out.append(value.alias(f.name))
    return out


def encode_payload(columns: list[str]) -> Column:
    """Encode the given columns as one JSON object, leaving NULL fields out.

    An all-NULL row encodes as ``{}``.  NaN prices are written as a bare ``NaN``,
    which :func:`parse_payload` reads back as NaN; the JSON writer would quote
    it, and a quoted price is a text.  Quotes inside texts are escaped, so the
    replacement meets prices only.
    """
    prices = "|".join(f.name for f in EVENT_PAYLOAD.fields if f.dataType == DoubleType())
    encoded = F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "true"})
    return F.regexp_replace(encoded, rf'"({prices})":"(NaN|-?Infinity)"', '"$1":$2')
