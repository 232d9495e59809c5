"""Run user-supplied Spark SQL scripts against the warehouse."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession

from tradehouse.functions.literals import text
from tradehouse.operators.numbering import number_in_order
from tradehouse.operators.tables import create_empty_df, union_all
from tradehouse.plans.reporting import publish_warehouse
from tradehouse.runtime import materialize
from tradehouse.sources.filesystem import FileSystem
from tradehouse.sources.warehouse import Warehouse

# Names resolve without a search path, so SET search_path is skipped and scripts can run unmodified.
_SEARCH_PATH = re.compile(r"\bSET\s+search_path\b[\w\s=,]*\Z", re.IGNORECASE)


class ScriptError(Exception):
    """A SQL statement failed; the message identifies the script and statement number."""


class StatementResult(NamedTuple):
    """A statement's 1-based position in its script and its result (no columns for a command)."""

    script: str
    number: int
    rows: DataFrame


def run_scripts(
    warehouse: Warehouse, scripts: Iterable[str]
) -> Iterator[StatementResult]:
    """Publish all tables, views and aggregates, then run the scripts' statements in order.

    Each statement runs only after the caller has consumed the previous result, so a result reflects
    the statements up to and including its own. Execution stops at the first failure.
    """
    spark = warehouse.spark
    contents = [
        (script, FileSystem(spark, script).read_text(script)) for script in scripts
    ]
    publish_warehouse(warehouse)
    for script, content in contents:
        for number, statement in enumerate(split_statements(spark, content), start=1):
            try:
                df = spark.sql(statement)
            except PySparkException as error:
                raise ScriptError(f"{script}, statement {number}: {error}") from error
            yield StatementResult(script, number, df)


def results_to_df(spark: SparkSession, results: Iterable[StatementResult]) -> DataFrame:
    """Union all results as ``script``, ``statement``, ``row_no`` and ``result_row`` (JSON).

    ``row_no`` is the row's 1-based position in its statement's output.
    """
    schema = "result int, script string, statement int, place bigint, result_row string"
    result_dfs = [create_empty_df(spark, schema)]
    for script, number, df in results:
        if df.columns:
            serialized = df.selectExpr(
                f"{len(result_dfs)} AS result",
                f"{text(script.rpartition('/')[2])} AS script",
                f"{number} AS statement",
                "monotonically_increasing_id() AS place",
                "to_json(struct(*), map('ignoreNullFields', 'false')) AS result_row",
            )
            result_dfs.append(materialize(serialized, "script-result"))
    numbered = number_in_order(union_all(result_dfs), "result", "place", "row_no")
    return numbered.select("script", "statement", "row_no", "result_row")


def split_statements(spark: SparkSession, script: str) -> Iterator[str]:
    """Split a script into statements using Spark's SQL parser.

    Semicolon-delimited fragments are buffered until they parse. Any unparseable remainder is
    yielded as the last statement, so running it raises the syntax error.
    """
    parser = spark._jsparkSession.sessionState().sqlParser()

    def can_parse(sql: str, rule: str = "parsePlan") -> bool:
        try:
            getattr(parser, rule)(sql)
        except AnalysisException:
            return False
        return True

    def is_blank(sql: str) -> bool:
        return can_parse(f"a.{_SEARCH_PATH.sub('', sql)} b", "parseTableIdentifier")

    def ends_in_comment(sql: str) -> bool:
        return can_parse(f"{sql};)") and not can_parse(f"{sql};\n)")

    pending: list[str] = []
    for fragment in f"{script}\n".split(";"):
        pending.append(fragment)
        statement = ";".join(pending)
        if is_blank(statement):
            pending = []
        elif can_parse(statement) and not ends_in_comment(statement):
            pending = []
            yield statement.strip()
    if pending:
        yield ";".join(pending).strip()
