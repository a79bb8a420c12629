"""Column expressions: parsing, text normalization, formatting, path patterns."""

from .formatting import (display_columns, format_currency, format_fixed,
                         format_iso_date, format_plain_amount)
from .parsing import (amount_is_valid, date_is_valid, iso_date_is_valid, parse_amount,
                      parse_date, parse_iso_date, present_text, trim_ws,
                      truncate_amount, truncate_amount_text)
from .patterns import extension, glob_to_regex, matches_glob, reader_for
from .text import (STOP_WORDS, normalization_steps, normalize_description,
                   remove_stop_words, stem_text, stem_tokens, tokenize)

__all__ = [
    "STOP_WORDS", "amount_is_valid", "date_is_valid", "display_columns", "extension",
    "format_currency", "format_fixed", "format_iso_date", "format_plain_amount",
    "glob_to_regex", "iso_date_is_valid", "matches_glob", "normalization_steps",
    "normalize_description", "parse_amount", "parse_date", "parse_iso_date",
    "present_text", "reader_for", "remove_stop_words", "stem_text", "stem_tokens", "tokenize",
    "trim_ws", "truncate_amount", "truncate_amount_text",
]
