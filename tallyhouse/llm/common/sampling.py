"""Size-limited sampling for model training."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftrightunsigned, xxhash64

# The prefilter oversamples by this factor so that sampling variance does not leave too few rows.
_OVERSAMPLING_FACTOR = 20


def sample_by_id(df: DataFrame, limit: int, *id_cols: str) -> DataFrame:
    """Return up to ``limit`` rows with the lowest hash of ``id_cols`` (default: ``doc_id``).

    Prefilters on the hash; otherwise every task would send ``limit`` rows to a single task.
    """
    id_cols = id_cols or ("doc_id",)
    normalized_hash = shiftrightunsigned(xxhash64(*id_cols), 11) / 2.0**53
    return (
        df.filter(normalized_hash * df.count() < _OVERSAMPLING_FACTOR * limit)
        .orderBy(normalized_hash, *id_cols)
        .limit(limit)
    )
