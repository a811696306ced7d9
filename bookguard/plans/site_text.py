"""Lines that travel sites repeat on most of their documents, such as menus and contact details."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookguard.operators.reuse import reuse
from bookguard.sources.tables import read_source

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

BOILERPLATE_LINES_SQL = r"""
WITH docs AS (
  SELECT doc_id, translate(host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host, text
  FROM site_documents WHERE host IS NOT NULL AND text IS NOT NULL
),
lines AS (
  SELECT DISTINCT doc_id, host, trim(line, chr(32) || chr(9) || chr(13)) AS line
  FROM (SELECT doc_id, host, unnest(string_split(text, chr(10))) AS line FROM docs)
)
SELECT host, line, count(*) AS line_documents, (SELECT count(*) FROM docs d WHERE d.host = l.host) AS host_documents
FROM lines l WHERE line <> '' GROUP BY host, line
HAVING line_documents >= 2 AND 2 * line_documents > host_documents
"""


def boilerplate_lines(documents: DataFrame) -> DataFrame:
    """Lines that more than half of a host's documents contain, and at least two.

    Hosts are told apart without letter case; lines are compared exactly, without
    blanks at their ends.  A line counts once per document.  Columns: host, line,
    line_documents, host_documents.
    """
    docs = documents.where("host is not null and text is not null").select(F.translate("host", CAPITALS, CAPITALS.lower()).alias("host"), "text")
    hosts = reuse(docs.groupBy("host").agg(F.count(F.lit(1)).alias("host_documents")))
    lines = F.array_distinct(F.transform(F.split("text", "\n", -1), lambda line: F.btrim(line, F.lit(" \t\r"))))
    counts = docs.select("host", F.explode(lines).alias("line")).where("line <> ''").groupBy("host", "line").agg(F.count(F.lit(1)).alias("line_documents"))
    common = counts.where("line_documents >= 2").join(hosts, "host").where("2 * line_documents > host_documents")
    return common.select("host", "line", "line_documents", "host_documents")


def boilerplate_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return boilerplate_lines(read_source(spark, source_dir, "site_documents"))
