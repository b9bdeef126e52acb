"""Column expressions: wave parsing, code decoding, CSV field parsing and safe arithmetic."""

from pedalflow.functions.expressions import (
    code_prefix,
    comma_count,
    count_is_valid,
    decode,
    null_token,
    object_name,
    parse_count,
    parse_date,
    parse_time_s,
    pct_change,
    round2,
    safe_ratio,
    strip_line,
    wave_season,
    wave_year,
)

__all__ = [
    "code_prefix", "comma_count", "count_is_valid", "decode", "null_token", "object_name",
    "parse_count", "parse_date", "parse_time_s", "pct_change", "round2", "safe_ratio",
    "strip_line", "wave_season", "wave_year",
]
