"""Content type and id from a Referer URL.

Two rule sets exist, and both are kept:

* ``batch``: the nightly cleaner.  The id of video, code and learn pages is
  the whole second segment, so ``video/3069?t=1`` has id 0; a lone segment
  has no type; an article id that overflows 64 bits rejects the line.
* ``stream``: the real-time cleaner.  Ids are cut at '?' or '#', a lone
  segment is the type, and an overflowing article id gives ('', 0).

Each builder returns a struct column ``(cms_type, cms_id, rejected)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from accesslens import config
from accesslens.functions.text import col_of, leading_digits_long, split_keep_inner, strict_long


def _zero():
    return F.lit(0).cast("bigint")


def url_segments(url, prefix: str = config.SITE_PREFIX) -> Column:
    """Struct (found, segs): whether the prefix occurs, and the path after it split on '/'.

    Trailing empty segments are dropped.  Computing this once per row and
    classifying from it keeps the split out of every derived column.
    """
    u = col_of(url)
    pos = F.instr(u, prefix)
    found = F.coalesce(u.isNotNull() & (pos > 0), F.lit(False))
    rest = u.substr(pos + F.lit(len(prefix)), F.lit(2147483647))
    return F.struct(found.alias("found"), F.when(found, split_keep_inner(rest, "/")).alias("segs"))


def classify_segments(segments, profile: str = "batch") -> Column:
    """Struct (cms_type, cms_id, rejected) from ``url_segments`` output."""
    if profile not in ("batch", "stream"):
        raise ValueError(f"profile must be 'batch' or 'stream', not {profile!r}")
    sg = col_of(segments)
    found, segs = sg["found"], sg["segs"]
    n = F.coalesce(F.size(segs), F.lit(0))
    seg0 = F.get(segs, 0)
    seg1 = F.get(segs, 1)
    id_text = seg1 if profile == "batch" else F.regexp_extract(seg1, r"^[^?#]*", 0)
    numeric_id = F.coalesce(strict_long(id_text), _zero())
    article_id = leading_digits_long(seg1)
    is_numeric_type = seg0.isin(*config.NUMERIC_ID_TYPES)
    is_article = seg0 == config.ARTICLE_TYPE
    article_overflow = is_article & article_id.isNull()

    cms_id = (F.when(is_numeric_type, numeric_id)
              .when(is_article, F.coalesce(article_id, _zero()))
              .otherwise(_zero()))
    two_or_more = found & (n >= 2)

    if profile == "batch":
        cms_type = F.when(two_or_more, seg0).otherwise(F.lit(""))
        cms_id = F.when(two_or_more, cms_id).otherwise(_zero())
        rejected = F.coalesce(two_or_more & article_overflow, F.lit(False))
    else:
        ok2 = two_or_more & ~F.coalesce(article_overflow, F.lit(False))
        cms_type = (F.when(ok2, seg0)
                    .when(found & (n == 1), seg0)
                    .otherwise(F.lit("")))
        cms_id = F.when(ok2, cms_id).otherwise(_zero())
        rejected = F.lit(False)
    return F.struct(cms_type.alias("cms_type"), cms_id.alias("cms_id"), rejected.alias("rejected"))


def classify_url(url, prefix: str = config.SITE_PREFIX, profile: str = "batch") -> Column:
    """Struct (cms_type, cms_id, rejected) for a URL by the ``batch`` or ``stream`` rules."""
    return classify_segments(url_segments(url, prefix), profile)


def article_slug(url, prefix: str = config.SITE_PREFIX) -> Column:
    """Text after the first ``{prefix}article/`` up to the next '/'; null when absent."""
    u = col_of(url)
    marker = prefix + config.ARTICLE_TYPE + "/"
    pos = F.instr(u, marker)
    rest = u.substr(pos + F.lit(len(marker)), F.lit(2147483647))
    return F.when(pos > 0, F.substring_index(rest, "/", 1))


def article_id(slug) -> Column:
    """Leading digits of an article slug: 0 when none, null on overflow."""
    return leading_digits_long(slug)
