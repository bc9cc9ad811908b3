"""Column expressions that decode and encode the JSON bytes of topic records.

All decoding runs inside the JVM with built-in functions (``from_json``,
variant type inspection, ``try_cast``), so it stays within whole-stage code
generation and never ships rows to Python.

Decoding rules
--------------
* Bytes are read as UTF-8; every invalid byte sequence becomes U+FFFD.
* A text decodes only when it is exactly one JSON object, with nothing but
  JSON white space around it.  Single quotes, ``NaN``, trailing text and
  arrays are rejected.  When a member repeats, the last one counts.
* Key members ``city`` and ``product`` must both be JSON strings; escapes are
  resolved and the text is kept exactly (no trimming, case folding or Unicode
  normalization).
* A numeric value member may be a JSON number or a string holding a number;
  it decodes when its value is whole and fits a signed 32-bit integer, so
  ``5``, ``"5"``, ``5.0`` and ``0.5e1`` all give 5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MIN = -2147483648
INT32_MAX = 2147483647

# Options that make Spark's JSON reader as strict as the JSON grammar.
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

# JSON white space: space, tab, line feed, carriage return.
_JSON_WS = " \t\n\r"


def utf8_text(col: Column | str) -> Column:
    """Bytes as UTF-8 text, each invalid byte sequence replaced by U+FFFD."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def parse_object(text: Column, fields: dict[str, str]) -> Column:
    """Parse ``text`` as a JSON array holding the object, with the given member types.

    The text is wrapped in ``[`` and ``]``: a text with trailing tokens then
    fails to parse.  Use :func:`single_object` on the result (and the text) to
    keep only texts that are exactly one object.  Keep the parse in its own
    projection so that the JSON is parsed once per record.
    """
    members = ",".join(f"`{name}`:{dtype}" for name, dtype in fields.items())
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<struct<{members}>>", _STRICT_JSON)
    # Most records leave no text to parse, and calling the parser for a null costs as much as the rest.
    return F.when(text.isNotNull(), parsed)


def closes_object(text: Column) -> Column:
    """Whether no text follows the object apart from JSON white space.

    This rejects the one trailing form the array wrapping lets through, trailing text that
    starts with ``]``: such a text doesn't parse as the member of an object.
    """
    member = F.from_json(F.concat(F.lit('{"r":'), text, F.lit("}")), "struct<r:variant>", _STRICT_JSON)
    closes = F.endswith(F.rtrim(text, F.lit(_JSON_WS)), F.lit("}")) & (
        ~F.contains(text, F.lit("]")) | member["r"].isNotNull()
    )
    return F.when(text.isNotNull(), closes)


def single_object(parsed: Column, closes: Column) -> Column:
    """The parsed object when the text was exactly one JSON object, else null."""
    return F.when((F.size(parsed) == 1) & closes, F.get(parsed, 0))


def json_string_member(member: Column) -> Column:
    """The member's text when it is a JSON string, else null."""
    return F.when(
        F.schema_of_variant(member) == "STRING", F.variant_get(member, "$", "string")
    )


KEY_FIELDS = {"city": "variant", "product": "variant"}


def is_whole(number_text: Column) -> Column:
    """Whether a number's digits and exponent leave no fraction, however small."""
    shape = r"^\s*[+-]?(\d*)\.?(\d*)(?:[eE]([+-]?\d+))?\s*$"
    fraction = F.regexp_extract(number_text, shape, 2)
    digits = F.concat(F.regexp_extract(number_text, shape, 1), fraction)
    power = F.coalesce(F.regexp_extract(number_text, shape, 3).try_cast("int"), F.lit(0))
    value = F.rtrim(digits, F.lit("0"))
    return (value == "") | (F.length(digits) - F.length(value) >= F.length(fraction) - power)


# A JSON text up to a number of 16 or more characters, and that number.  Strings are passed over whole.
_LONG_NUMBER = (
    r"""\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|-?\d[\d.eE+-]{0,14}+(?![\d.eE+-]))*+)"""
    r"""(?=[\d.eE+-]{16})(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?![\w.+-])"""
)


def has_long_number(text: Column) -> Column:
    """Whether the text may hold a number with more digits than a double keeps."""
    return text.rlike("[0-9.eE+-]{16}")


def exact_numbers(text: Column) -> Column:
    """The JSON text with its long numbers as strings.

    A JSON parser reads a number with a fraction as a double, which rounds the digits that tell
    whether a long one is whole.  A string keeps them.  Few texts hold such a number.
    """
    return F.when(has_long_number(text), F.regexp_replace(text, _LONG_NUMBER, '$1"$2"')).otherwise(text)


def long_number_is_whole(text: Column, member: str) -> Column:
    """False if the object's own last ``member`` is a long number with a fraction."""
    literal = F.get(parse_object(exact_numbers(text), {member: "string"}), 0)[member]
    return ~has_long_number(text) | F.coalesce(is_whole(literal), F.lit(True))


def whole_int32(number_text: Column) -> Column:
    """A text holding a number, as INT when the number is whole and fits 32 bits."""
    value = number_text.try_cast("decimal(38,18)")
    fits = is_whole(number_text) & (value == F.floor(value)) & value.between(INT32_MIN, INT32_MAX)
    return F.when(fits, value.cast("int"))


def decode_key(key: Column | str) -> Column:
    """Decode key bytes to ``struct<city string, product string>`` in one expression.

    Both fields are null unless the key is one JSON object whose last ``city``
    and last ``product`` members are JSON strings.  For whole tables prefer
    :func:`stockflow.operators.records.decode_records`, which stages the work
    so each text is parsed once.
    """
    text = utf8_text(key)
    obj = single_object(parse_object(text, KEY_FIELDS), closes_object(text))
    city = json_string_member(obj["city"])
    product = json_string_member(obj["product"])
    ok = city.isNotNull() & product.isNotNull()
    return F.struct(F.when(ok, city).alias("city"), F.when(ok, product).alias("product"))


def decode_int_member(value: Column | str, member: str) -> Column:
    """Decode value bytes to the INT held by ``member``, or null, in one expression.

    Parsing the member as a string yields a JSON string's content, or the raw
    text of any other token; the numeric cast then accepts numbers and numeric
    strings and rejects ``true``, objects, arrays and ``null``.
    """
    text = exact_numbers(utf8_text(value))
    obj = single_object(parse_object(text, {member: "string"}), closes_object(text))
    return whole_int32(obj[member])


_KEY_HEAD = '{"city":"'
_KEY_SEP = '","product":"'
_KEY_TAIL = '"}'


def canonical_key(text: Column) -> Column:
    """``struct<city, product>`` when the text is exactly ``{"city":"C","product":"P"}``.

    C and P must hold no quote, backslash or control character, so the text
    is a JSON object whose members decode to exactly C and P; any other text
    gives null and needs the full parse.  This is the shape almost every key
    has, and string functions read it far more cheaply than a JSON parser.
    """
    body = F.substring(text, len(_KEY_HEAD) + 1, F.length(text) - len(_KEY_HEAD) - len(_KEY_TAIL))
    city = F.substring_index(body, _KEY_SEP, 1)
    product = F.substring_index(body, _KEY_SEP, -1)
    ok = (
        F.startswith(text, F.lit(_KEY_HEAD))
        & F.endswith(text, F.lit(_KEY_TAIL))
        & (F.octet_length(text) >= len(_KEY_HEAD) + len(_KEY_SEP) + len(_KEY_TAIL))
        & (F.octet_length(body) == F.octet_length(city) + F.octet_length(product) + len(_KEY_SEP))
        & ~F.concat(city, product).rlike('[\\x00-\\x1f"\\\\]')
    )
    return F.when(ok, F.struct(city.alias("city"), product.alias("product")))


def canonical_int_text(text: Column, member: str) -> Column:
    """The digits of ``{"member":N}`` when the text has exactly that shape, else null.

    N must be a 32-bit integer as it is normally written (optional minus, no leading zeros), so
    reading it as a number gives what a JSON parser would.
    """
    head = f'{{"{member}":'
    digits = F.substring(text, len(head) + 1, F.length(text) - len(head) - 1)
    ok = (
        F.startswith(text, F.lit(head))
        & F.endswith(text, F.lit("}"))
        & (digits.try_cast("int").cast("string") == digits)
    )
    return F.when(ok, digits)


def json_string_literal(text: Column) -> Column:
    """Encode text as a compact JSON string literal.

    Only quote, backslash and characters below U+0020 are escaped (as ``\\"``,
    ``\\\\`` and ``\\u00xx``); every other character stays raw UTF-8.  The 32
    control-character replacements only run for the rare text that holds one.
    """
    basic = F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"'))
    escaped = basic
    for code in range(32):
        escaped = F.replace(escaped, F.lit(chr(code)), F.lit("\\u%04x" % code))
    body = F.when(basic.rlike("[\\x00-\\x1f]"), escaped).otherwise(basic)
    return F.concat(F.lit('"'), body, F.lit('"'))


def encode_key(city: Column | str, product: Column | str) -> Column:
    """``{"city":C,"product":P}`` as UTF-8 bytes."""
    c = F.col(city) if isinstance(city, str) else city
    p = F.col(product) if isinstance(product, str) else product
    return F.concat(
        F.lit('{"city":'), json_string_literal(c), F.lit(',"product":'), json_string_literal(p), F.lit("}")
    ).cast("binary")


def encode_int_value(member: str, value: Column | str) -> Column:
    """``{"member":N}`` as UTF-8 bytes, or null (a tombstone) when N is null."""
    v = F.col(value) if isinstance(value, str) else value
    return F.when(
        v.isNotNull(), F.concat(F.lit(f'{{"{member}":'), v.cast("string"), F.lit("}"))
    ).cast("binary")
