"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _rfm_features() -> list[Column]:
    monetary = F.greatest(F.col("monetary").cast("double"), F.lit(0.0))
    return [F.col("recency").cast("double"), F.log("frequency"), F.log1p(monetary)]


def _standardise_features(means: list[float], scales: list[float]) -> list[Column]:
    feature_stats = zip(_rfm_features(), means, scales, strict=True)
    return [(feature - mean) * scale for feature, mean, scale in feature_stats]


def fit_segments(rfm: DataFrame, k: int = 6, seed: int = 1) -> DataFrame:
    """Fit k-means and return one row per ``segment`` with ``centre``, ``means`` and ``scales``.

    ``rfm`` must have ``recency``, ``frequency`` and ``monetary`` columns and is scanned several
    times. Segments are numbered starting with the most recently active. There may be fewer than
    ``k`` if there are too few distinct feature vectors.
    """
    scales = [
        F.when(F.min(feature) < F.max(feature), 1 / F.stddev_pop(feature)).otherwise(
            0.0
        )
        for feature in _rfm_features()
    ]
    n_customers, means, scales = rfm.agg(
        F.count("*"),
        F.array(
            *(F.coalesce(F.avg(feature), F.lit(0.0)) for feature in _rfm_features())
        ),
        F.array(*scales),
    ).first()
    centres = [[0.0] * len(means)]
    if n_customers:
        feature_vector = array_to_vector(F.array(*_standardise_features(means, scales)))
        kmeans = KMeans(k=k, seed=seed, maxIter=50, tol=0.01)
        model = kmeans.fit(rfm.select(feature_vector.alias("features")))
        centres = sorted(centre.tolist() for centre in model.clusterCenters())
    segments = rfm.sparkSession.tvf.posexplode(F.lit(centres)).toDF("segment", "centre")
    return segments.withColumns({"means": F.lit(means), "scales": F.lit(scales)})


def assign_segments(rfm: DataFrame, model: DataFrame) -> DataFrame:
    """Add the ``segment`` with the nearest centre, including for customers unseen in training."""
    candidates = []
    for row in model.collect():
        coordinates = zip(
            _standardise_features(row.means, row.scales), row.centre, strict=True
        )
        squared_distance = sum(
            (feature - centre) ** 2 for feature, centre in coordinates
        )
        candidates.append(
            F.struct(
                squared_distance.alias("distance"), F.lit(row.segment).alias("segment")
            )
        )
    return rfm.withColumn("segment", F.array_min(F.array(*candidates))["segment"])
