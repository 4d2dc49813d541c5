"""Two-dimensional PCA projection of encoded customers."""

from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame


def add_pca_projection(encoded: DataFrame) -> DataFrame:
    """Add ``x`` and ``y``, the projection of ``features`` onto its first two principal components."""
    if encoded.limit(2).count() < 2:
        return encoded.selectExpr("*", "0D AS x", "0D AS y")
    vectors = encoded.withColumn("vector", array_to_vector("features"))
    pca_model = PCA(k=2, inputCol="vector", outputCol="point").fit(
        vectors.select("vector")
    )
    # A component's sign is arbitrary. Make its largest-magnitude loading positive so the projection is deterministic.
    signs = [
        1 if max(component, key=abs) > 0 else -1
        for component in pca_model.pc.toArray().T
    ]
    coordinates = {
        name: sign * vector_to_array("point")[index]
        for index, (name, sign) in enumerate(zip("xy", signs))
    }
    return pca_model.transform(vectors).withColumns(coordinates).drop("vector", "point")
