"""Client-address predicates and conversions, all as text tests on the column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from accesslens import config
from accesslens.functions.text import col_of

# Exact internal addresses: health check, loopback, unspecified.
INTERNAL_EXACT = (config.HEALTH_CHECK_IP, "127.0.0.1", "0.0.0.0")

# Private prefixes: 10/8, 192.168/16 and 172.16/12, as text prefixes.
INTERNAL_PREFIX_PATTERN = r"^(10\.|192\.168\.|172\.(1[6-9]|2[0-9]|3[01])\.)"

# Four groups of 1-3 ASCII digits; each group's range is checked separately.
IPV4_PATTERN = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z"


def is_internal_ip(ip) -> Column:
    """True for an empty or null address, the exact internal ones and private prefixes."""
    c = col_of(ip)
    return (c.isNull() | (c == "") | c.isin(*INTERNAL_EXACT)
            | c.rlike(INTERNAL_PREFIX_PATTERN))


def _groups(c: Column) -> list[Column]:
    return [F.regexp_extract(c, IPV4_PATTERN, i).try_cast("int") for i in range(1, 5)]


def is_valid_ipv4(ip) -> Column:
    """Four dotted groups of 1-3 digits, each at most 255; leading zeros allowed."""
    c = col_of(ip)
    ok = c.rlike(IPV4_PATTERN)
    for g in _groups(c):
        ok = ok & (g <= 255)
    return F.coalesce(ok, F.lit(False))


def ipv4_to_long(ip) -> Column:
    """a*2^24 + b*2^16 + c*2^8 + d for a valid IPv4 address, else null."""
    c = col_of(ip)
    a, b, cc, d = [g.cast("bigint") for g in _groups(c)]
    value = a * 16777216 + b * 65536 + cc * 256 + d
    return F.when(is_valid_ipv4(c), value)


def mask_ip(ip) -> Column:
    """First three groups as written followed by '.*'; '*' for anything not IPv4."""
    c = col_of(ip)
    return F.when(is_valid_ipv4(c), F.concat(F.substring_index(c, ".", 3), F.lit(".*"))).otherwise(F.lit("*"))


_HEX_GROUPS = r"[0-9A-Fa-f]{1,4}(:[0-9A-Fa-f]{1,4})*"
_OCTET = r"(25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"


def ipv6_network(ip) -> Column:
    """The first 64 bits of an IPv6 address as a number, from any standard spelling.

    Groups may be in either case, with or without leading zeros, one run of zero
    groups may be written ``::``, and the last two groups as an IPv4 address.
    Null for any other text, and for networks of 2^63 and above (link-local,
    unique local and multicast addresses), which no range table holds.
    """
    # An IPv4 part stands for the last two groups, which are not in the network.
    text = F.regexp_replace(col_of(ip), rf"(?<=:){_OCTET}(\.{_OCTET}){{3}}\z", "0:0")
    halves = F.split(text, "::", -1)
    left, right = (F.filter(F.split(F.coalesce(F.get(halves, F.lit(i)), F.lit("")), ":", -1), lambda g: g != "") for i in (0, 1))
    given = F.size(left) + F.size(right)
    well_formed = F.forall(halves, lambda h: (h == "") | h.rlike(rf"^{_HEX_GROUPS}\z"))
    whole = ((F.size(halves) == 1) & (given == 8)) | ((F.size(halves) == 2) & (given <= 7))
    groups = F.concat(left, F.array_repeat(F.lit("0"), 8 - given), right)
    network = F.array_join(F.transform(F.slice(groups, 1, 4), lambda g: F.lpad(g, 4, "0")), "")
    return F.when(F.contains(col_of(ip), F.lit(":")) & well_formed & whole, F.conv(network, 16, 10).try_cast("bigint"))
