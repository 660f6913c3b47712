"""Decoders for obfuscated commands and page names. None of them raise on malformed input."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, regexp_replace, replace, url_decode

from tripline.config import DEFAULT_RULES, Rules
from tripline.functions.sql_text import matches_any_sql, quoted

# Matches hex-encoded UTF-16LE: a surrogate pair, an unpaired surrogate, any other code unit, or an odd trailing byte.
_UTF16_UNIT = "(..D[89AB]..D[C-F])|..D[89A-F]|(....)|.."


def utf8_sql(data: str) -> str:
    """Build SQL that decodes bytes as UTF-8, dropping invalid bytes."""
    return f"replace(make_valid_utf8(CAST({data} AS STRING)), '\\uFFFD', '')"


def utf16_sql(data: str) -> str:
    """Build SQL that decodes bytes as UTF-16LE, dropping unpaired surrogates and an odd trailing byte."""
    return f"decode(unhex(regexp_replace(hex({data}), '{_UTF16_UNIT}', '$1$2')), 'UTF-16LE')"


def decode_base64_payload_sql(
    command: str, rules: Rules = DEFAULT_RULES, decoder: Callable[[str], str] = utf8_sql
) -> str:
    """Build SQL for the first decoded base64 token in ``command`` that contains an attack keyword, else null.

    The result is not truncated. Tokens with incomplete padding in their last four-character group are skipped.
    """
    tokens = f"regexp_extract_all({command}, '[A-Za-z0-9+/]{{{rules.encoded_min_length},}}={{0,2}}', 0)"
    unpadded_token = "trim(TRAILING '=' FROM token)"
    valid_tokens = f"filter({tokens}, token -> length(token) DIV 4 * 4 >= length({unpadded_token}))"
    decoded_tokens = (
        f"transform({valid_tokens}, token -> {decoder(f'unbase64({unpadded_token})')})"
    )
    has_keyword = matches_any_sql("contains", "lower(plain)", rules.encoded_keywords)
    return f"get(filter({decoded_tokens}, plain -> {has_keyword}), 0)"


def truncate_for_display_sql(text: str, rules: Rules = DEFAULT_RULES) -> str:
    """Build SQL that truncates decoded text for reports. Keywords are matched before truncation."""
    return f"left({text}, {rules.decoded_display_length})"


def first_keyword(text_col: str, rules: Rules = DEFAULT_RULES) -> Column:
    """Return the first keyword, in configured order, that appears in the column ``text_col``."""
    keywords = ", ".join(map(quoted, rules.encoded_keywords))
    return expr(
        f"get(filter(array({keywords}), word -> contains(lower({text_col}), word)), 0)"
    )


def percent_decoded(text: Column) -> Column:
    """Decode ASCII percent escapes in ``text`` once, preserving plus signs, other escapes and literal ``%``."""
    escaped_text = regexp_replace(text, "%(?![0-7][0-9A-Fa-f])", "%25")
    return url_decode(replace(escaped_text, lit("+"), lit("%2B")))
