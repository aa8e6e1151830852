"""The reason helpers as SQL temporary functions, for Spark SQL users.

``register(spark)`` defines ``normalize_reason``, ``normalize_reason_no_punct``
and ``sentence_case`` in the session with the same expressions the jobs use,
so ad-hoc SQL over the consolidated table cleans text the same way.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from storepulse.functions.text import ASCII_SPACE_RUN, INVISIBLE_CHARS, MATCH_PUNCTUATION, UNICODE_SPACE


def _literal(pattern: str) -> str:
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register(spark: SparkSession) -> None:
    trim = f"^{UNICODE_SPACE}+|{UNICODE_SPACE}+$"
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION normalize_reason(txt STRING) RETURNS STRING RETURN "
        f"upper(regexp_replace(regexp_replace(regexp_replace(txt, {_literal(INVISIBLE_CHARS)}, ''), "
        f"{_literal(ASCII_SPACE_RUN)}, ' '), {_literal(trim)}, ''))"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION normalize_reason_no_punct(txt STRING) RETURNS STRING RETURN "
        f"translate(normalize_reason(txt), {_literal(MATCH_PUNCTUATION)}, '')"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION sentence_case(txt STRING) RETURNS STRING RETURN "
        "concat(upper(substr(txt, 1, 1)), lower(substr(txt, 2)))"
    )
