"""Reading the source payload (the raw JSON text of a message)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer written as JSON text: optional sign and ASCII digits only.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
METRIC_FIELDS = ("views", "forwards")


def integer_or_null(json_value_text: Column) -> Column:
    """A top-level JSON value, as extracted text, to int.

    An integer or integer text converts; JSON null, a missing key, a
    fractional number, a boolean or any other text gives NULL.
    """
    return F.when(json_value_text.rlike(INTEGER_TEXT), json_value_text.try_cast("int"))


def metric_texts(raw: Column, fields=METRIC_FIELDS) -> Column:
    """Top-level payload fields as text, parsed in one pass.

    A struct of string fields: a JSON value of any type arrives as its text
    (numbers as written, strings unquoted); JSON null, a missing key, '{}'
    or text that is not one JSON object give NULL fields.
    """
    schema = ", ".join(f"`{f}`: STRING" for f in fields)
    mark = _mark(raw)
    last = F.concat(F.lit(f'{{"{fields[0]}":'), mark, F.lit("}"))
    values = F.from_json(_listed(raw, last), f"ARRAY<STRUCT<{schema}>>", {"mode": "PERMISSIVE"})
    whole = (F.size(values) == 2) & (F.get(values, F.lit(1))[fields[0]] == mark)
    return F.when(whole, F.get(values, F.lit(0)))


def _mark(raw: Column) -> Column:
    """A number that the text can't hold but by chance."""
    return F.xxhash64(raw).cast("string")


def _listed(raw: Column, last: Column) -> Column:
    """A JSON list of the text and a closing value.

    Parsers ignore what follows a value, and a stray bracket in the text ends
    the list early; either way the closing value isn't found second.
    """
    return F.concat(F.lit("["), raw, F.lit(","), last, F.lit("]"))


def payload_variant(raw: Column) -> Column:
    """The payload as a VARIANT; NULL when the text is not one valid JSON value."""
    mark = _mark(raw)
    values = F.try_parse_json(_listed(raw, mark))
    whole = (F.try_variant_get(values, "$[1]", "string") == mark) & F.try_variant_get(values, "$[2]", "variant").isNull()
    return F.when(whole, F.try_variant_get(values, "$[0]", "variant"))


def is_json_object(variant: Column) -> Column:
    """True when a VARIANT holds a JSON object."""
    return F.coalesce(F.schema_of_variant(variant).startswith("OBJECT"), F.lit(False))


def is_integer_value(variant_field: Column) -> Column:
    """True for a JSON integer or a string of an optional sign and ASCII digits."""
    kind = F.schema_of_variant(variant_field)
    as_text = F.variant_get(variant_field, "$", "string")
    return kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | (
        # an integer beyond 64 bits is a decimal of at least 19 digits
        kind.rlike(r"^DECIMAL\((19|[23][0-9]),0\)$") | (kind == "STRING")) & as_text.rlike(INTEGER_TEXT)


def field_present(variant_field: Column) -> Column:
    """True when a payload field exists and is not JSON null."""
    return variant_field.isNotNull() & ~F.is_variant_null(variant_field)
