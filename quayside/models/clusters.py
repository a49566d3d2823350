"""Group country-years into economic profiles with k-means."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    expr,
    get,
    max_by,
    sqrt,
    zeroifnull,
)

from quayside.session import cached

FEATURES = {
    "income": "ln(double(gdp_usd) / population_total)",
    "inflation": "double(inflation_rate)",
    "unemployment": "double(unemployment_rate)",
}
# Clustering has converged once at most this fraction of rows is closer to another cluster's mean.
CONVERGENCE_TOLERANCE = 0.005
# Floating-point tolerance for the squared distance between identical points and their mean.
_EPSILON = 1e-18
_SEED = 7

Centres = Sequence[Sequence[float]]


def cluster_economic_profiles(countries: DataFrame, k: int = 4) -> DataFrame:
    """Assign each complete country-year to one of ``k`` clusters and compute its distance to the cluster mean.

    The features are log GDP per capita, inflation and unemployment, each standardised.
    """
    complete = countries.where("gdp_usd > 0 and population_total > 0").selectExpr(
        "country_code",
        "year",
        *(f"{expression} as {name}" for name, expression in FEATURES.items()),
    )
    complete = complete.dropna()
    centres, means = [], []
    points = _standardise_features(complete)
    if not complete.isEmpty():
        with cached(points.select(*FEATURES)) as features:
            centres, means = _refine_centres(features, _initial_centres(features, k), k)
    squared_distance = get(_squared_distances(means), col("cluster"))
    return points.withColumn("cluster", _nearest_centre(centres)).select(
        "country_code", "year", "cluster", sqrt(squared_distance).alias("distance")
    )


def _standardise_features(df: DataFrame) -> DataFrame:
    """Scale each feature to mean 0 and standard deviation 1. Constant features become 0."""
    stats = df.selectExpr(
        *(
            f"(avg({name}), if(min({name}) < max({name}), stddev_pop({name}), null))"
            for name in FEATURES
        )
    ).first()
    return df.withColumns(
        {
            name: zeroifnull((col(name) - mean) / stddev)
            for name, (mean, stddev) in zip(FEATURES, stats, strict=True)
        }
    )


def _initial_centres(points: DataFrame, k: int) -> Centres:
    vectors = points.select(array_to_vector(array(*FEATURES)).alias("features"))
    # The default block solver fails when there are fewer distinct points than clusters.
    model = KMeans(k=k, seed=_SEED, maxIter=50, solver="row").fit(vectors)
    return [centre.tolist() for centre in model.clusterCenters()]


def _refine_centres(
    points: DataFrame, centres: Centres, k: int
) -> tuple[Centres, Centres]:
    """Return the converged centres and the exact means of the resulting clusters.

    MLlib may stop early or leave a cluster empty, e.g. when there are few distinct points. This runs further
    k-means iterations, reseeding each empty cluster with the point farthest from its nearest mean.
    """
    reseeds_left = 2 * k
    while True:
        clustered = points.withColumn("cluster", _nearest_centre(centres))
        mean_rows = sorted(clustered.groupBy("cluster").avg(*FEATURES).collect())
        means = [list(mean) for _, *mean in mean_rows]
        if len(means) < len(centres):
            centres = means
            continue
        distances = _squared_distances(means)
        reassignment_rate, has_variance, farthest_point = clustered.agg(
            avg((array_min(distances) < get(distances, col("cluster"))).cast("int")),
            F.max(array_min(distances)) > _EPSILON,
            max_by(array(*FEATURES), array_min(distances)),
        ).first()
        if len(means) < k and has_variance and reseeds_left:
            centres = [*means, farthest_point]
            reseeds_left = reseeds_left - 1
        elif reassignment_rate > CONVERGENCE_TOLERANCE:
            centres = means
        else:
            return centres, means


def _squared_distances(centres: Centres) -> Column:
    def build_distance_sql(centre: Sequence[float]) -> str:
        return " + ".join(
            f"pow({name} - ({value!r}D), 2)"
            for name, value in zip(FEATURES, centre, strict=True)
        )

    return array(*(expr(build_distance_sql(centre)) for centre in centres)).cast(
        "array<double>"
    )


def _nearest_centre(centres: Centres) -> Column:
    distances = _squared_distances(centres)
    return (array_position(distances, array_min(distances)) - 1).cast("int")
