"""Reduce log messages to templates whose variable words are masked.

Messages of a feed with the same number of words grow their templates word by word from the
left. Where the next word takes many different values among the messages that share a template
so far, it is masked for all of them; otherwise each value continues its own template.

Masked messages fall together, so few are left after the variable words. Groups with many
different messages take this step in Spark, one word at a time; once a group is small, one task
finishes it.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorfuse.session import kept, ship_package

MASK = "<*>"
# Different messages and sites of a group that one task may finish.
SMALL_GROUP = 20_000

GROUP = ["feed", "size", "template"]
ROWS = "feed string, site_id string, template string, lines long, error_lines long, first_utc timestamp, last_utc timestamp"


def finished(messages: list[list[str]], most_values: int) -> list[list[str]]:
    """Each message's template; all have the same number of words."""
    done = [list(m) for m in messages]
    open_groups = [(list(range(len(messages))), 0)]
    while open_groups:
        rows, at = open_groups.pop()
        if not rows or at == len(messages[rows[0]]):
            continue
        by_word: dict[str, list[int]] = {}
        for row in rows:
            by_word.setdefault(messages[row][at], []).append(row)
        if len(by_word) > most_values:
            for row in rows:
                done[row][at] = MASK
            open_groups.append((rows, at + 1))
        else:
            open_groups += [(same, at + 1) for same in by_word.values()]
    return done


def _counted(rows: DataFrame) -> DataFrame:
    """One row per message and site, kept in the shared folder."""
    return kept(rows.groupBy(*GROUP, "site_id", "rest").agg(
        F.sum("lines").alias("lines"), F.sum("error_lines").alias("error_lines"),
        F.min("first_utc").alias("first_utc"), F.max("last_utc").alias("last_utc"),
    ), "log_templates")


def log_message_templates(parsed: DataFrame, most_values: int = 10) -> DataFrame:
    """Message templates per feed, from parsed log lines, with what their messages count.

    A word with more than ``most_values`` values among the messages of a template is masked.
    """
    ship_package(parsed.sparkSession)
    words = F.filter(F.split("message", r"\s+"), lambda w: w != "")
    error = F.when(F.col("level") == "ERROR", 1).otherwise(0)
    # template: words decided so far; rest: those that follow
    rows = _counted(parsed.select(
        "feed", F.size(words).alias("size"), F.expr("cast(array() as array<string>)").alias("template"), "site_id", words.alias("rest"),
        F.lit(1).alias("lines"), error.alias("error_lines"), F.col("time_utc").alias("first_utc"), F.col("time_utc").alias("last_utc"),
    ))
    small = []
    while True:
        sizes = rows.groupBy(*GROUP).agg(F.count("*").alias("messages"), F.max(F.size("rest")).alias("left"))
        large = sizes.where((F.col("messages") > SMALL_GROUP) & (F.col("left") > 0)).select(*GROUP)
        small.append(rows.join(large, GROUP, "left_anti"))
        if large.isEmpty():
            break
        rows = rows.join(large, GROUP, "left_semi").withColumn("word", F.col("rest")[0])
        values = rows.select(*GROUP, "word").distinct().groupBy(*GROUP).agg((F.count("*") > most_values).alias("varies"))
        word = F.when(F.col("varies"), MASK).otherwise(F.col("word"))
        grown = rows.join(values, GROUP).withColumns({
            "template": F.concat("template", F.array(word)), "rest": F.slice("rest", 2, F.size("rest")),
        })
        rows = _counted(grown)

    def finish(group: pd.DataFrame) -> pd.DataFrame:
        rest = finished([list(words) for words in group["rest"]], most_values)
        text = [" ".join([*start, *end]) for start, end in zip(group["template"], rest, strict=True)]
        return group.assign(template=text)[[c.split()[0] for c in ROWS.split(", ")]]

    done = [part.groupBy(*GROUP).applyInPandas(finish, ROWS) for part in small]
    every = done[0]
    for part in done[1:]:
        every = every.unionByName(part)
    return every.groupBy("feed", "template").agg(
        F.sum("lines").alias("lines"), F.sum("error_lines").alias("error_lines"), F.countDistinct("site_id").alias("sites"),
        F.min("first_utc").alias("first_utc"), F.max("last_utc").alias("last_utc"),
    )
