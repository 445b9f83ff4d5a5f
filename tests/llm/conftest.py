import pytest
from pyspark.sql import types as T

DOCS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                     T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()),
                     T.StructField("n_chars", T.LongType()), T.StructField("label", T.StringType()),
                     T.StructField("node", T.StringType()), T.StructField("size", T.LongType())])


@pytest.fixture
def documents(spark):
    """Builds documents from (doc_id, text, lang, source); columns named like an operator's own come on top."""
    def make(rows):
        full = [(*r, *[None] * (4 - len(r)), None, "x", "y", 3) for r in rows]
        return spark.createDataFrame([(*r[:4], *r[4:]) for r in full], DOCS)

    return make
