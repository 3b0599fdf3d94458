"""Top-k selection from a large table of counts."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc


def top_k_by_count(counts: DataFrame, limit: int) -> pa.Table:
    """Return the top `limit` rows by descending `n`, breaking ties by the first column.

    A plain sort and limit would send `limit` rows from every partition to a single task. To avoid that, rows are
    prefiltered by the minimum qualifying count, which is computed from a histogram.

    Args:
        counts: a DataFrame with a count column `n`. It is scanned twice.
    """
    histogram = counts.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    thresholds = histogram["n"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) >= limit
    ]
    candidates = counts.filter(col("n") >= int(thresholds.max(initial=0)))
    return candidates.orderBy(desc("n"), counts.columns[0]).limit(limit).toArrow()
