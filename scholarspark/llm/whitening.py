"""Whitening of embeddings: uncorrelated components of equal variance, strongest first.

Centred vectors are laid out in the blocks of a distributed matrix. The
product of its transpose with itself is their scatter matrix, which is as
small as the vectors are short; its eigenvectors are found in place. A second
distributed product with the whitening matrix projects every row.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarspark.operators.components import saved
from scholarspark.llm.nearest import is_finite
from scholarspark.llm.numbering import numbered

ROWS_PER_BLOCK = 4096
# Row blocks whose products one task adds up.
BLOCKS_PER_TASK = 2
# An eigenvalue below this share of the largest one is rounding, not variance.
_NO_VARIANCE = 1e-12
SCHEMA = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def _blocks(rows: DataFrame, index: str, values: str, width: int, height: int = ROWS_PER_BLOCK) -> BlockMatrix:
    """A distributed matrix of the arrays in ``values``, each in the row that ``index`` names."""
    vectors = MLUtils.convertVectorColumnsFromML(rows.select(F.col(index).alias("index"), array_to_vector(values).alias("vector")), "vector")
    return IndexedRowMatrix(vectors).toBlockMatrix(height, width)


def _rows(matrix: BlockMatrix, index: str, values: str) -> DataFrame:
    """The rows of a distributed matrix as arrays; they stay on the executors."""
    indexed = matrix.toIndexedRowMatrix()  # a name of its own: the JVM's object goes with the last reference here
    rows = callMLlibFunc("getIndexedRows", indexed._java_matrix_wrapper._java_model)
    return rows.select(F.col("index").alias(index), vector_to_array("vector").alias(values))


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """Transpose times matrix. Many tasks share the sum over the row blocks, which would all meet in one task otherwise."""
    shares = max(1, matrix.numRowBlocks // BLOCKS_PER_TASK)
    transposed = matrix.transpose()
    product = transposed._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, shares)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, *, components: int = 8, key: str = "vec_id", vector: str = "embedding", scale: float = 1024.0, shift: int = 100_000) -> DataFrame:
    """Every vector on the ``components`` strongest principal axes of all vectors, each with variance 1.

    A component c counts as the whole number floor(``scale`` * c) + ``shift``,
    so sums, and with them the centre, are exact; these numbers must stay below
    2^62 divided by the number of rows. Returns a row for each vector and
    component: ``key``; ``component`` from 1 by falling variance; ``n``, the
    vectors counted; ``deviation``, the exact sum over dimensions of the squares
    of n * x - (sum of x); ``whitened``, the projection; ``explained``, the
    component's share of the variance; and ``identity_error``, the same in all
    rows, by how much the covariance of the results differs from the identity.

    Vectors that are null or hold a null or non-finite component take no part.
    Shorter vectors are filled up with zeros. Rows with equal or null keys count
    and return one by one. Components without variance, as where all vectors are
    equal, have a null ``whitened``. An empty table gives an empty result.
    """
    whole = F.transform(vector, lambda c: (F.floor(c.cast("double") * scale) + shift).cast("long"))
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    table = numbered(vectors.where(is_finite(vector)).select(F.col(key), whole.alias("__x")).repartition(tasks), "__row")
    width = table.agg(F.max(F.size("__x"))).first()[0] or 0
    if not width:
        return vectors.sparkSession.createDataFrame([], f"`{key}` {vectors.schema[key].dataType.simpleString()}, {SCHEMA}")
    filled = table.withColumn("__x", F.concat("__x", F.array_repeat(F.lit(shift).cast("long"), F.lit(width) - F.size("__x"))))
    n, *sums = filled.agg(F.count("*"), *[F.sum(F.col("__x")[i]) for i in range(width)]).first()

    # n * x - S, still in whole numbers; only the division by n rounds.
    apart = filled.withColumn("__apart", F.zip_with("__x", F.lit(np.array(sums, dtype=np.int64)), lambda x, s: x * n - s))
    matrix = _blocks(apart.withColumn("__centred", F.transform("__apart", lambda a: a / F.lit(float(n)))), "__row", "__centred", width).persist(StorageLevel.MEMORY_AND_DISK)
    covariance = _scatter(matrix) / n
    values, axes = np.linalg.eigh((covariance + covariance.T) / 2)
    kept = min(components, width)
    values, axes, total = np.maximum(values[::-1][:kept], 0), axes[:, ::-1][:, :kept], max(float(np.trace(covariance)), 0.0)
    real = int((values > _NO_VARIANCE * max(total, 1.0)).sum())

    whitening = np.where(np.arange(kept) < real, axes / np.sqrt(np.where(values > 0, values, 1)), 0)
    local = vectors.sparkSession.createDataFrame([(i, row.tolist()) for i, row in enumerate(whitening)], "i long, row array<double>")
    projected = saved(_rows(matrix.multiply(_blocks(local, "i", "row", kept, width)), "__row", "__projected"))
    pairs = [(i, j) for i in range(real) for j in range(i, real)]
    found = projected.agg(F.lit(0), *[F.covar_pop(F.col("__projected")[i], F.col("__projected")[j]) for i, j in pairs]).first()[1:]
    error = max((abs(c - (i == j)) for (i, j), c in zip(pairs, found)), default=None)

    square = lambda a: a.cast("decimal(19,0)") * a.cast("decimal(19,0)")
    deviation = F.aggregate("__apart", F.lit(0).cast("decimal(38,0)"), lambda acc, a: (acc + square(a)).cast("decimal(38,0)"))
    component = F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("component"), (F.col("__projected")[i] if i < real else F.lit(None).cast("double")).alias("whitened"),
                 F.lit(float(values[i] / total) if total else None).cast("double").alias("explained")) for i in range(kept)]))
    return (apart.select(key, "__row", deviation.alias("__deviation")).join(projected, "__row").select(key, "__deviation", component.alias("__c"))
            .select(key, "__c.component", F.lit(n).cast("long").alias("n"), F.col("__deviation").alias("deviation"), "__c.whitened", "__c.explained", F.lit(error).cast("double").alias("identity_error")))
