"""Decoding of JSON message payloads with a quarantine column.

A payload that is not exactly one JSON object (truncated text, text after the
object, single quotes, arrays, bare scalars, the literal null) goes to the
corrupt record column and leaves every declared field null, so bad payloads
are kept aside instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

CORRUPT = "_corrupt_record"
_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def decode_object(text: Column, schema: StructType) -> Column:
    """Struct of ``schema`` plus ``_corrupt_record`` for non-object payloads.

    The result is null only when ``text`` itself is null.
    """
    # The parser stops after the first value and so accepts what follows it.  Only
    # a single object is valid both as the one element of an array and as a field.
    in_array = F.from_json(F.concat(F.lit("["), text, F.lit("]")), ArrayType(schema), _STRICT)
    in_field = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), StructType([StructField("v", schema)]), _STRICT)

    def fields(parsed: Column) -> Column:
        first = parsed["a"][0]
        single = F.coalesce((F.size(parsed["a"]) == 1) & first.isNotNull() & parsed["f"]["v"].isNotNull(), F.lit(False))
        return F.struct(*[F.when(single, first[f.name]).alias(f.name) for f in schema.fields], F.when(~single, parsed["t"]).alias(CORRUPT))

    # A lambda's argument is computed once, however many fields are taken from it.
    parsed = F.array(F.struct(in_array.alias("a"), in_field.alias("f"), text.alias("t")))
    return F.when(text.isNotNull(), F.transform(parsed, fields)[0])


def is_object(decoded: Column) -> Column:
    """True when the decoded payload was a well-formed JSON object."""
    return decoded.isNotNull() & decoded.getField(CORRUPT).isNull()


def text_fields(text: Column, names: list[str]) -> Column:
    """Decode a JSON object reading every named field as text.

    Declaring the fields as strings means no field value can fail the
    parse: numbers keep their JSON spelling, nested values their JSON text,
    JSON null stays null.  Only payloads that are not JSON objects end up
    in ``_corrupt_record``.  Field names match exactly, case included.
    """
    return decode_object(text, StructType([StructField(n, StringType()) for n in names]))
