from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from daybook.llm.texts import (
    ARROW_BATCH_BYTES_KEY,
    map_texts,
    small_transfers,
    word_count,
)


def test_results_stay_aligned_with_rows_across_batches(spark):
    df = spark.range(0, 300, 1, 2).selectExpr(
        "id", "repeat('a ', CAST(id AS int)) AS text"
    )
    n_bytes = map_texts(
        df.text, lambda texts: pa.array(texts.sizes), "bigint", batch_bytes=200
    )

    rows = df.select("id", n_bytes, word_count(df.text)).collect()

    assert sorted(map(tuple, rows)) == [(n, 2 * n, n) for n in range(300)]


def test_small_transfers_limits_arrow_batch_bytes(spark):
    df = spark.range(0, 2_000, 1, 1).selectExpr(
        "rpad(CAST(id AS string), 5000, 'a') AS text"
    )
    batch_bytes = map_texts(
        df.text,
        lambda texts: pa.array(np.full(len(texts), len(texts.data))),
        "bigint",
        1 << 30,
    )

    with small_transfers(spark):
        max_batch_bytes, n_rows = (
            df.select(batch_bytes.alias("held"))
            .agg(F.max("held"), F.count("*"))
            .first()
        )

    assert max_batch_bytes < 2_200_000 and n_rows == 2_000


def test_session_config_is_restored_after_failure(spark):
    with pytest.raises(RuntimeError), small_transfers(spark), small_transfers(spark):
        raise RuntimeError

    assert spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None


def test_configured_arrow_batch_size_is_preserved(spark, request):
    request.addfinalizer(lambda: spark.conf.unset(ARROW_BATCH_BYTES_KEY))
    spark.conf.set(ARROW_BATCH_BYTES_KEY, "8m")

    with small_transfers(spark):
        assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == "8m"
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY) == "8m"
