"""Column expressions: every per-row rule of the library as built-in Spark functions."""

from accesslens.functions.addresses import (
    ipv4_to_long,
    is_internal_ip,
    is_valid_ipv4,
    mask_ip,
)
from accesslens.functions.text import (
    csv_fields,
    leading_digits_long,
    long_or_zero,
    space_tokens,
    strict_long,
    tab_fields,
)
from accesslens.functions.timefmt import (
    day_from_time_text,
    format_in_zone,
    parse_local_time,
    parse_nginx_time,
    window_label,
)
from accesslens.functions.urls import article_id, article_slug, classify_url

__all__ = [
    "article_id", "article_slug", "classify_url", "csv_fields", "day_from_time_text",
    "format_in_zone", "ipv4_to_long", "is_internal_ip", "is_valid_ipv4", "leading_digits_long",
    "long_or_zero", "mask_ip", "parse_local_time", "parse_nginx_time", "space_tokens",
    "strict_long", "tab_fields", "window_label",
]
