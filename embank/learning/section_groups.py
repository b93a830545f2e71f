"""Cluster sections by defect load using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit, log1p, stddev_pop, struct

from embank.sources.scratch import stage

FEATURES = ("log_density", "open_share", "urgent_share")


def conditions(defect_loads: DataFrame) -> DataFrame:
    """Compute :data:`FEATURES` for sections with a positive length and at least one defect."""
    n_defects = col("n_defects")
    return defect_loads.filter((col("length_m") > 0) & (n_defects > 0)).select(
        "tenant",
        col("section_id").alias("_id"),
        log1p(1000 * n_defects / col("length_m")).alias("log_density"),
        (col("n_open") / n_defects).alias("open_share"),
        (col("n_urgent") / n_defects).alias("urgent_share"),
    )


def cluster_sections(
    sections: DataFrame, n_clusters: int = 5, n_init: int = 2
) -> DataFrame:
    """Cluster on standardized features and add ``group_no``, using the lowest-cost model of ``n_init`` runs."""
    sections = stage(sections)
    moments = sections.agg(
        *(struct(avg(name), stddev_pop(name)) for name in FEATURES)
    ).first()
    scaled = {
        f"scaled_{name}": (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURES, moments)
        if stddev
    }
    if not scaled:
        return sections.withColumn("group_no", lit(0))
    points = VectorAssembler(inputCols=list(scaled), outputCol="features").transform(
        sections.withColumns(scaled)
    )
    models = (
        KMeans(k=n_clusters, seed=seed, tol=0.01, predictionCol="group_no").fit(points)
        for seed in range(n_init)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).select(*sections.columns, "group_no")
