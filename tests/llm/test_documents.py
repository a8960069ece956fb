"""Tests for the size of Arrow text batches sent to Python workers."""

import pyarrow as pa
from pyspark.sql import functions as F

from nextpick.llm.documents import TEXT_BATCH_BYTES, limit_text_batch_size


def test_limits_batch_size_preserves_rows_and_restores_session_config(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [len(batch)], "bytes": [batch.nbytes]})

    texts = spark.range(0, 200, 1, 1).select(F.rpad("id", 100_000, "x").alias("text"))
    original_conf = spark.conf.getAll
    with limit_text_batch_size(spark):
        batch_sizes = texts.mapInArrow(
            measure_batches, "rows long, bytes long"
        ).collect()
    assert sum(batch.rows for batch in batch_sizes) == 200
    assert max(batch.bytes for batch in batch_sizes) < TEXT_BATCH_BYTES + 200_000
    assert spark.conf.getAll == original_conf
