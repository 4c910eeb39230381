"""Small tables for the tests; all rows are made up."""

from pyspark.sql import DataFrame, SparkSession

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, rows: list[tuple], more: str = "") -> DataFrame:
    """Rows (doc_id, text[, lang[, source]]) as documents, with extra columns of names that operators use inside."""
    whole = [(*r, *("en", "a")[len(r) - 2 :], len(r[1] or "")) for r in rows]
    df = spark.createDataFrame(whole, DOCUMENT)
    return df.selectExpr("*", "'x' AS score", "'y' AS size", "'z' AS part", "'w' AS key", "'v' AS bucket")
