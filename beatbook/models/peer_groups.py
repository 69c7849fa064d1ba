"""Cluster reporting districts into peer groups with similar offence distributions using k-means."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from beatbook.operators.counting import (
    roll_up_counts,
    count_by_keys,
    count_by_non_null_keys,
)
from beatbook.operators.ordered import OrderedWindow, SumBefore
from beatbook.operators.skew import Lookup
from beatbook.sources.outputs import publish_table
from beatbook.sources.workspace import checkpoint, checkpoint_and_measure

_N_RESTARTS = 10


def cluster_district_profiles(
    incidents: DataFrame,
    crime_codes: DataFrame,
    output: str,
    k: int = 5,
    min_reports: int = 10,
) -> DataFrame:
    """Return each district's ``cluster`` and the ``distance`` from its profile to the cluster centroid.

    A profile is the share of each offence category among the district's categorised reports. Districts
    with fewer than `min_reports` of these are excluded. Districts are weighted equally regardless of size,
    and all k clusters are used if there are at least k distinct profiles. Publishes the centroids.
    """
    categorised = crime_codes.select("crm_cd", "category").dropna()
    indexed = OrderedWindow.globally(
        categorised.select("category").distinct(), ["category"]
    ).add(position=SumBefore("1"))
    categories, n_categories = checkpoint_and_measure(indexed.rows(), "count(*)")
    profiles = _district_profiles(
        incidents, categorised.join(categories, "category"), n_categories
    )
    clustered = _assign_clusters(checkpoint(profiles.where(f"n >= {min_reports}")), k)

    shares = clustered.selectExpr("cluster", "posexplode(profile) AS (position, share)")
    shares = checkpoint(
        shares.groupBy("cluster", "position").agg(expr("avg(share) AS share"))
    )
    publish_table(
        shares.join(categories, "position").select("cluster", "category", "share"),
        output,
    )

    centroids = shares.groupBy("cluster").agg(
        expr("sort_array(collect_list((position, share))).share AS mean")
    )
    return (
        Lookup(centroids, ["cluster"])
        .join(clustered, "inner")
        .withColumn(
            "gaps", expr("zip_with(profile, mean, (own, usual) -> own - usual)")
        )
        .selectExpr(
            "rpt_dist_no",
            "n",
            "cluster",
            "sqrt(aggregate(gaps, 0D, (s, gap) -> s + gap * gap)) AS distance",
        )
    )


def _district_profiles(
    incidents: DataFrame, category_positions: DataFrame, n_categories: int
) -> DataFrame:
    code_counts = count_by_non_null_keys(incidents, "rpt_dist_no", "crm_cd")
    counts = roll_up_counts(
        code_counts.join(category_positions, "crm_cd"), "rpt_dist_no", "position"
    )
    profile_expr = f"transform(array_repeat(0, {n_categories}), (zero, place) -> coalesce(counts[place], zero) / n)"
    return (
        counts.groupBy("rpt_dist_no")
        .agg(
            expr("sum(n) AS n"),
            expr("map_from_entries(collect_list((position, n))) AS counts"),
        )
        .selectExpr("rpt_dist_no", "n", f"{profile_expr} AS profile")
    )


def _assign_clusters(districts: DataFrame, k: int) -> DataFrame:
    distinct_profiles = count_by_keys(districts, "profile").withColumn(
        "features", array_to_vector(col("profile"))
    )
    distinct_profiles, n_distinct = checkpoint_and_measure(
        distinct_profiles, "count(*)"
    )
    if n_distinct < 2:
        return districts.withColumn("cluster", lit(0))
    model = _fit(distinct_profiles, min(k, n_distinct))
    assignments = model.transform(distinct_profiles).select("profile", "cluster")
    for cluster in set(range(min(k, n_distinct))) - _non_empty_clusters(model):
        assignments = _fill_empty_cluster(assignments, cluster)
    return checkpoint(districts.join(assignments, "profile"))


def _fit(profiles: DataFrame, k: int) -> KMeansModel:
    """Fit k-means, retrying with random initialisation if any cluster ends up empty."""
    k_means = KMeans(k=k, maxIter=100, weightCol="n", predictionCol="cluster")
    for attempt in range(_N_RESTARTS):
        model = (
            k_means.setSeed(attempt)
            .setInitMode("random" if attempt else "k-means||")
            .fit(profiles)
        )
        if len(_non_empty_clusters(model)) == k:
            break
    return model


def _non_empty_clusters(model: KMeansModel) -> set[int]:
    return {cluster for cluster, size in enumerate(model.summary.clusterSizes) if size}


def _fill_empty_cluster(assignments: DataFrame, empty_cluster: int) -> DataFrame:
    """Reassign one profile from the cluster with the most profiles to `empty_cluster`."""
    candidates = assignments.groupBy("cluster").agg(
        expr("struct(count(*) AS n, max(profile) AS profile) AS offer")
    )
    should_reassign = (
        col("profile") == candidates.selectExpr("max(offer).profile").scalar()
    )
    return assignments.withColumn(
        "cluster", when(should_reassign, empty_cluster).otherwise(col("cluster"))
    )
