"""Parsing time text, and text with blanks around it."""

from __future__ import annotations

import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sensorfuse.functions.text import strip_ws
from sensorfuse.functions.timefn import parse_utc

TIME = datetime.datetime(2026, 5, 1, 10, 20, 30)
FORMS = {
    "2026-05-01T10:20:30Z": TIME,
    "2026-05-01 10:20:30z": TIME,
    "2026-05-01T10:20:30": TIME,
    "2026-05-01T15:50:30+05:30": TIME,
    "2026-05-01T05:20:30-05:00": TIME,
    " \t2026-05-01T10:20:30Z\r\n": TIME,
    "2026-05-01T10:20:30Z\n": TIME,
    "2026-05-01T10:20:30.25+00:00": TIME.replace(microsecond=250_000),
    "2026-02-30T10:20:30Z": None,
    "2026-05-01T10:20Z": None,
    "2026-05-01": None,
    "2026-05-01T10:20:30 Z": None,
    "soon": None,
    "": None,
    None: None,
}


def test_every_form_of_time_text(spark):
    rows = spark.createDataFrame([(text,) for text in FORMS], "text string").select("text", parse_utc("text").alias("ts")).collect()
    assert {r.text: r.ts for r in rows} == FORMS


def test_strict_parsing_fails_on_bad_text_only(spark):
    texts = spark.createDataFrame([(text,) for text, time in FORMS.items() if time or text is None], "text string")
    assert texts.select(F.count(parse_utc("text", strict=True))).first()[0] == 8
    for bad in ("soon", "2026-02-30T10:20:30Z", ""):
        with pytest.raises(PySparkException, match="not ISO 8601"):
            spark.createDataFrame([(bad,)], "text string").select(parse_utc("text", strict=True)).collect()


def test_usual_forms_are_cast_without_trimming(spark):
    assert "TRY_CAST(text AS TIMESTAMP)" in str(parse_utc("text"))


def test_blanks_are_trimmed_without_a_regular_expression(spark):
    assert "regexp" not in str(strip_ws("text"))
    found = spark.createDataFrame([(" \t\n\x0b\f\ra b\r\n ",), (" ",), (None,)], "text string").select(strip_ws("text")).collect()
    assert [r[0] for r in found] == ["a b", "", None]
