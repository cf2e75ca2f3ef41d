"""Defaults shared by every job. All of them can be overridden per call."""

# Site prefix that content URLs start with: {prefix}{type}/{id}.
SITE_PREFIX = "http://www.coursehub.test/"

# Zone that log times are written in and that day keys and window labels use.
LOCAL_TZ = "+08:00"

# Health-check address that the nightly batch drops.
HEALTH_CHECK_IP = "10.100.0.1"

# Region label for an address without a usable region ("unknown").
UNKNOWN_REGION = "未知"

# Content types whose id is the whole second URL segment.
NUMERIC_ID_TYPES = ("video", "code", "learn")

# Content type whose id is the leading digits of its slug.
ARTICLE_TYPE = "article"

# Expiry of every serving record: 24 hours.
SERVING_TTL_SECONDS = 86400

# Window lengths and slide of the real-time metrics.
MINUTE = "1 minute"
FIVE_MINUTES = "5 minutes"

# Allowed event-time disorder before a window closes.
WATERMARK_DELAY = "5 seconds"

# Default cut of the daily reports and of the hot-content ranking.
TOP_N = 10
CITY_TOP_N = 3

# Report names, in the order the nightly job stores them.
REPORT_NAMES = (
    "video_hits",
    "article_hits",
    "code_hits",
    "video_traffic",
    "ip_hits",
    "city_video_hits",
)
