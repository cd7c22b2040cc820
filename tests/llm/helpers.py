"""Small document tables the tests build."""

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def docs_frame(spark, texts, extra=""):
    """Documents 0, 1, ... with the given texts; ``extra`` adds columns that clash with result names."""
    rows = [(i, t, None, None, len(t) if t else None) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, DOCS)
    for name in extra.split():
        from pyspark.sql import functions as F
        df = df.withColumn(name, F.lit("other"))
    return df
