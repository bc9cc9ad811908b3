"""Scalar column functions: JSON codec and 32-bit arithmetic."""

from stockflow.functions.int32 import combine_level, wrap_int32
from stockflow.functions.json_codec import (
    decode_int_member,
    decode_key,
    encode_int_value,
    encode_key,
    json_string_literal,
    utf8_text,
    whole_int32,
)

__all__ = [
    "combine_level",
    "decode_int_member",
    "decode_key",
    "encode_int_value",
    "encode_key",
    "json_string_literal",
    "utf8_text",
    "whole_int32",
    "wrap_int32",
]
