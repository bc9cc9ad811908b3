"""Decode and encode JSON bytes by a schema that the caller declares.

A field that is not nullable is required.  A text decodes as a whole or not at
all: it must be exactly one JSON object that has every required member, and each
declared member must be of its declared type.  An optional member may be absent
or null.  Members that aren't declared don't matter, and the last of a repeated
member counts.

=====================  =====================================================
Declared type          JSON
=====================  =====================================================
string                 a string, kept exactly
tinyint to bigint      a number, or a string holding one, that is whole and fits
decimal                a number, or a string holding one, that fits after rounding
float, double          a number, or a string holding one
boolean                ``true`` or ``false``
array                  an array; null elements only if the array may contain them
struct                 an object, read by these same rules
=====================  =====================================================
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructType,
)

from stockflow.functions.json_codec import (
    closes_object,
    is_whole,
    long_number_is_whole,
    parse_object,
    single_object,
    utf8_text,
)

_WHOLE = (ByteType, ShortType, IntegerType, LongType)
_NUMBERS = (*_WHOLE, DecimalType, FloatType, DoubleType)


def _kind(member: Column) -> Column:
    """The JSON type of a variant: STRING, BOOLEAN, ARRAY, OBJECT, VOID or a number's type."""
    return F.regexp_extract(F.schema_of_variant(member), r"^\w+", 0)


def _is_null(member: Column) -> Column:
    return member.isNull() | F.is_variant_null(member)


def _value(member: Column, dtype: DataType) -> Column:
    """The value of a variant that is not null, or null if it has another type."""
    kind = _kind(member)
    if isinstance(dtype, StringType):
        return F.when(kind == "STRING", F.variant_get(member, "$", "string"))
    if isinstance(dtype, BooleanType):
        return F.when(kind == "BOOLEAN", F.variant_get(member, "$", "boolean"))
    if isinstance(dtype, _NUMBERS):
        number = F.when(~kind.isin("BOOLEAN", "ARRAY", "OBJECT"), F.variant_get(member, "$", "string"))
        if isinstance(dtype, _WHOLE):
            return F.when(is_whole(number), number.try_cast("decimal(38,18)").try_cast(dtype))
        return F.when(number.rlike(r"^\s*[+-]?[\d.]"), number.try_cast(dtype))
    if isinstance(dtype, ArrayType):
        items = F.when(kind == "ARRAY", F.variant_get(member, "$", "array<variant>"))
        bad = F.exists(items, lambda item: ~_fits(item, dtype.elementType, dtype.containsNull))
        return F.when(~bad, F.transform(items, lambda item: _optional(item, dtype.elementType)))
    if isinstance(dtype, StructType):
        members = {f.name: F.try_variant_get(member, f"$[{_quoted(f.name)}]", "variant") for f in dtype}
        return F.when((kind == "OBJECT") & _all_fit(members, dtype), _struct(members, dtype))
    raise TypeError(f"{dtype.simpleString()} can't be read from JSON")


def _quoted(name: str) -> str:
    return '"' + name + '"' if "'" in name else "'" + name + "'"


def _optional(member: Column, dtype: DataType) -> Column:
    return F.when(~_is_null(member), _value(member, dtype))


def _fits(member: Column, dtype: DataType, nullable: bool) -> Column:
    return F.when(_is_null(member), F.lit(nullable)).otherwise(_value(member, dtype).isNotNull())


def _all_fit(members: dict[str, Column], schema: StructType) -> Column:
    fits = F.lit(True)
    for field in schema:
        fits = fits & _fits(members[field.name], field.dataType, field.nullable)
    return fits


def _struct(members: dict[str, Column], schema: StructType) -> Column:
    return F.struct(*[_optional(members[f.name], f.dataType).alias(f.name) for f in schema])


# Digits that every number of a whole type can have.
_DIGITS = {ByteType: 2, ShortType: 4, IntegerType: 9, LongType: 18}
_GAP = r"[ \t\n\r]*+"


def plain_pattern(schema: StructType) -> str | None:
    """A pattern for objects with just the declared members in their order, or None.

    It takes strings without escapes and short whole numbers, and captures each member's value with
    the quote before it.  Schemas with other types, or whose first member is optional, have none.
    """
    pattern = rf"\A{_GAP}\{{{_GAP}"
    for number, field in enumerate(schema):
        digits = _DIGITS.get(type(field.dataType))
        if not digits and field.dataType != StringType() or not number and field.nullable or not field.name.isidentifier():
            return None
        value = rf"-?(?:0|[1-9][0-9]{{0,{digits - 1}}}+)" if digits else r'"[^"\\\x00-\x1f]*+'
        member = rf'"{field.name}"{_GAP}:{_GAP}({value}){"" if digits else chr(34)}{_GAP}'
        pattern += rf"(?:{',' + _GAP if number else ''}{member}){'?+' if field.nullable else ''}"
    return rf"{pattern}\}}{_GAP}\z" if len(schema) else None


def plain_values(text: Column, schema: StructType) -> Column:
    """What :func:`plain_pattern` captures, after an empty first element; null if the text isn't plain."""
    pattern = plain_pattern(schema)
    if not pattern:
        return F.lit(None).cast("array<string>")
    # No JSON text starts with the separator, and no plain string holds it.
    values = F.regexp_replace(text, pattern, "".join(f"\x01${n}" for n in range(1, len(schema) + 1)))
    return F.when(~F.startswith(text, F.lit("\x01")) & F.startswith(values, F.lit("\x01")), F.split(values, "\x01"))


def _plain_struct(values: Column, schema: StructType) -> Column:
    members = []
    for number, field in enumerate(schema, 1):
        value = F.get(values, F.lit(number))
        value = F.substring(value, 2, 2**31 - 1) if field.dataType == StringType() else value.cast(field.dataType)
        members.append(F.when(F.get(values, F.lit(number)) != "", value).alias(field.name))
    return F.struct(*members)


def decode_declared(records: DataFrame, declared: dict[str, StructType]) -> DataFrame:
    """Replace byte columns by structs with the declared members; null where one doesn't decode.

    ``declared`` maps a column (such as ``key`` or ``value``) to its schema.  Other
    columns pass through.  Plain texts are read by a pattern, and only the others are parsed,
    which takes some hundred times as long.  Parsing and reading are separate projections, so
    that each text is parsed once.
    """
    passed = [c for c in records.columns if c not in declared]
    plain = {c: f"_plain_{c}" for c in declared}
    others = [*passed, *plain.values()]
    texts = records.select(*passed, *[utf8_text(c).alias(c) for c in declared])
    texts = texts.select("*", *[plain_values(F.col(c), schema).alias(plain[c]) for c, schema in declared.items()])
    texts = texts.select(*others, *[F.when(F.col(plain[c]).isNull(), F.col(c)).alias(c) for c in declared])
    parsed = texts.select(*others, *[
        F.struct(
            single_object(parse_object(F.col(c), {f.name: "variant" for f in schema}), closes_object(F.col(c))).alias("o"),
            _long_literals_are_whole(F.col(c), schema).alias("whole"),
        ).alias(c) for c, schema in declared.items()
    ])
    # One row per record through ``inline``, so that later filters don't repeat the parse.
    parsed = parsed.select(*others, F.inline(F.array(F.struct(*declared))))

    def members(c: str, schema: StructType) -> Column:
        found = {f.name: F.col(f"{c}.o")[f.name] for f in schema}
        fits = F.col(f"{c}.o").isNotNull() & F.col(f"{c}.whole") & _all_fit(found, schema)
        if plain_pattern(schema) is None:
            return F.when(fits, _struct(found, schema))
        return F.when(F.col(plain[c]).isNotNull(), _plain_struct(F.col(plain[c]), schema)).when(fits, _struct(found, schema))

    return parsed.select(*passed, *[members(c, schema).alias(c) for c, schema in declared.items()])


def _long_literals_are_whole(text: Column, schema: StructType) -> Column:
    whole = F.lit(True)
    for field in schema:
        if isinstance(field.dataType, _WHOLE):
            whole = whole & long_number_is_whole(text, field.name)
    return whole


def encode_declared(row: Column | str, schema: StructType) -> Column:
    """A struct as compact JSON bytes with the declared members; null if a required one is.

    Optional members that are null are left out.
    """
    row = F.col(row) if isinstance(row, str) else row
    complete = row.isNotNull()
    for field in schema:
        if not field.nullable:
            complete = complete & row[field.name].isNotNull()
    members = F.struct(*[row[f.name].alias(f.name) for f in schema])
    return F.when(complete, F.to_json(members, {"ignoreNullFields": "true"})).cast("binary")
