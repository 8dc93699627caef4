"""SQL expressions that decode numbers and text from binary data. Offsets are zero-based.

Arguments and results are SQL strings, so an entire file layout is sent to the JVM as just a few expressions.
"""

from __future__ import annotations

from typing import Literal

ByteOrder = Literal["big", "little"]


def bytes_at(content: str, offset: str | int, length: str | int) -> str:
    """Extract ``length`` bytes at ``offset``, or fewer if the content ends first."""
    return f"substring({content}, {offset} + 1, {length})"


def text_at(content: str, offset: str | int, length: str | int) -> str:
    """Decode UTF-8 text, substituting the replacement character for invalid bytes."""
    return f"make_valid_utf8(string({bytes_at(content, offset, length)}))"


def integer_at(
    content: str, offset: str | int, width: int, byte_order: ByteOrder
) -> str:
    """Decode an unsigned integer of up to four bytes. The result is null past the end of the content."""
    return f"bigint(conv({_hex_digits(bytes_at(content, offset, width), width, byte_order)}, 16, 10))"


def integers(content: str, width: int, byte_order: ByteOrder) -> str:
    """Decode bytes into an array of integers, which are signed only if they are eight bytes wide."""
    hex_words = f"regexp_extract_all({_hex_digits(content, width, byte_order)}, '{'..' * width}', 0)"
    return f"transform({hex_words}, word -> bigint(conv(word, 16, -10)))"


def decode_doubles(content: str, byte_order: ByteOrder) -> str:
    """Decode an array of finite IEEE 754 doubles. Each is an integer times a power of two, so decoding is exact."""
    exponent = f"(shiftright(bits, 52) & {2**11 - 1})"
    fraction = f"(bits & {2**52 - 1})"
    magnitude = f"if({exponent} = 0, {fraction} * pow(2, -1074), ({fraction} + {2**52}) * pow(2, {exponent} - 1075))"
    return f"transform({integers(content, 8, byte_order)}, bits -> if(bits < 0, -1, 1) * {magnitude})"


def _hex_digits(content: str, width: int, byte_order: ByteOrder) -> str:
    if byte_order == "big":
        return f"hex({content})"
    reversed_groups = "".join(f"${group}" for group in range(width, 0, -1))
    return f"regexp_replace(hex({content}), '{'(..)' * width}', '{reversed_groups}')"
