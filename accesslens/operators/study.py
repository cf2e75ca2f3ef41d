"""Time spent studying, from the progress reports that lesson players send."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens import config
from accesslens.functions.text import space_tokens, token
from accesslens.functions.timefmt import day_from_ts
from accesslens.operators.quality import line_time
from accesslens.operators.stages import materialize


def only_number(body: Column, name: str, digits: int) -> Column:
    """The number that a request body (``a=1&b=2``) gives for ``name``.

    Null unless the name occurs exactly once, with 1 to ``digits`` ASCII digits.
    """
    given = F.filter(F.split(body, "&", -1), lambda pair: pair.startswith(f"{name}="))
    value = F.substring(F.get(given, F.lit(0)), len(name) + 2, 2**31 - 1)
    return F.when((F.size(given) == 1) & value.rlike(rf"^[0-9]{{1,{digits}}}\z"), value.try_cast("bigint"))


def study_time(lines: DataFrame, tz: str = config.LOCAL_TZ) -> DataFrame:
    """Per day and lesson (``mid``): progress reports, learners and seconds studied.

    A player reports the seconds since its last report as ``learn_time``. Lines
    without a readable time, lesson and duration count nowhere. Learners are
    client addresses; each is first summed on its own, so a lesson that everyone
    takes does not end up in one task.
    """
    split = materialize(lines.select("value"), _toks=space_tokens("value"))
    toks = F.col("_toks")
    body = token(toks, 12)
    reports = materialize(split, day=day_from_ts(line_time(toks), tz), mid=only_number(body, "mid", 18),
                          seconds=only_number(body, "learn_time", 9), ip=token(toks, 0))
    reports = reports.where(F.col("day").isNotNull() & F.col("mid").isNotNull() & F.col("seconds").isNotNull())
    per_learner = reports.groupBy("day", "mid", "ip").agg(F.count("*").alias("n"), F.sum("seconds").alias("seconds"))
    return per_learner.groupBy("day", "mid").agg(
        F.sum("n").alias("reports"), F.count("*").alias("learners"), F.sum("seconds").alias("study_seconds"))
