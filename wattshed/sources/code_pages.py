"""Text encodings that a shapefile's .cpg file can declare for its attributes.

Decoding a legacy file as UTF-8 would turn every accented letter into the same replacement character, merging regions
whose names differ only in those letters. Publishers spell encoding names in many ways ("1252", "ANSI 1252",
"windows-1252"), so they are matched on digits only. Unrecognised or missing names fall back to UTF-8.
"""

from __future__ import annotations

import re

from wattshed.functions.binary import bytes_at, text_at
from wattshed.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Single-byte DOS, Windows and ISO 8859 encodings, keyed by their digits. All match ASCII for bytes 0-127.
CODE_PAGES = {
    **{str(page): f"cp{page}" for page in (437, 850, 852, 866, *range(1250, 1259))},
    **{f"8859{part}": f"iso8859-{part}" for part in range(1, 17) if part != 12},
}
UPPER_HALF = bytes(range(128, 256))


def resolve_encoding(cpg_text: str) -> str:
    """Return the Python codec name for the contents of a .cpg file."""
    return CODE_PAGES.get(re.sub("[^0-9]", "", cpg_text), "utf-8")


def upper_half_sql(cpg_sql: str) -> str:
    """Return SQL for the characters of bytes 128-255, given SQL for a .cpg file's contents; null for UTF-8."""
    entries = ", ".join(
        f"'{digits}', '{UPPER_HALF.decode(codec, 'replace')}'"
        for digits, codec in CODE_PAGES.items()
    )
    return f"try_element_at(map({entries}), regexp_replace({cpg_sql}, '[^0-9]', ''))"


def decode_text_sql(content: str, offset: str, length: str, charmap: str) -> str:
    """Return SQL that decodes a byte range using ``charmap`` from :func:`upper_half_sql`, or UTF-8 if it is null."""
    latin1_sql = f"decode({bytes_at(content, offset, length)}, 'ISO-8859-1')"
    translated_sql = (
        f"translate({latin1_sql}, '{UPPER_HALF.decode('iso8859-1')}', {charmap})"
    )
    return f"coalesce({translated_sql}, {text_at(content, offset, length)})"
