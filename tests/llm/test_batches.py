import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from meteomart.llm.batches import BATCH_BYTES, limit_arrow_batch_size

MAX_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_limits_arrow_batch_size_for_long_texts(spark):
    session = spark.newSession()
    limit_arrow_batch_size(session)
    batch_bytes = arrow_udf(lambda texts: pa.repeat(texts.nbytes, len(texts)), "long")
    texts = session.range(0, 200, numPartitions=1).selectExpr(
        "lpad(string(id), 100000, 'x') AS text"
    )
    assert (
        texts.select(batch_bytes("text").alias("size")).agg(F.max("size")).first()[0]
        < 1.1 * BATCH_BYTES
    )


def test_preserves_user_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(MAX_BATCH_BYTES_SETTING, "32m")
    limit_arrow_batch_size(session)
    assert session.conf.get(MAX_BATCH_BYTES_SETTING) == "32m"
