"""Cluster families into need profiles using k-means on the four domain means of their first assessment."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, count, expr

from kinledger.assessments.documents import get_retained_forms
from kinledger.assessments.ratings import PERSON_DOMAINS
from kinledger.plans.parallel import run_in_parallel
from kinledger.plans.run import Run
from kinledger.sources.literals import literal_frame

CENTRES_TABLE = "need_profile_centres"
NUM_PROFILES = 4
# Maps each need score to the assessment domain whose ratings it averages.
NEEDS = {
    "child_need": "child_functioning",
    "caregiver_need": "caregiver_functioning",
    "family_need": "family_functioning",
    "advocacy_need": "caregiver_advocacy",
}
# K-means can converge to a poor local optimum, so fit with several seeds and keep the lowest-cost model.
_SEEDS = (1, 2, 3)


def get_initial_needs(forms: DataFrame) -> DataFrame:
    """Return the four need scores of each form whose first assessment has a valid rating in every domain."""

    def build_ratings_expr(domain: str) -> str:
        entries = f"get(assessments.{domain}, 0)"
        items = (
            f"flatten(array_compact({entries}.ratings))"
            if domain in PERSON_DOMAINS
            else entries
        )
        return f"filter({items}.rating, rating -> rating BETWEEN 0 AND 3)"

    ratings = forms.selectExpr(
        "form_id",
        *(f"{build_ratings_expr(domain)} AS {need}" for need, domain in NEEDS.items()),
    )
    means = (
        f"aggregate({need}, 0L, (total, r) -> total + r) / nullif(size({need}), 0) AS {need}"
        for need in NEEDS
    )
    return ratings.selectExpr("form_id", *means).dropna()


def fit_centres(run: Run, needs: DataFrame) -> list[list[float]]:
    """Fit up to four cluster centres, sorted by ascending total need so profile numbers are consistent across runs."""
    weighted_needs = run.stage(needs.groupBy(*NEEDS).agg(count("*").alias("forms")))
    if (
        len(sample := weighted_needs.drop("forms").take(NUM_PROFILES + 1))
        <= NUM_PROFILES
    ):
        return sorted(map(list, sample), key=lambda centre: (sum(centre), centre))
    points = weighted_needs.select(
        array_to_vector(array(*NEEDS)).alias("features"), "forms"
    )
    estimators = [
        KMeans(
            k=NUM_PROFILES,
            seed=seed,
            weightCol="forms",
            solver="row",
            maxIter=50,
            tol=1e-3,
        )
        for seed in _SEEDS
    ]
    models = run_in_parallel(
        run.spark,
        {estimator.uid: partial(estimator.fit, points) for estimator in estimators},
    )
    best_model = min(models.values(), key=lambda model: model.summary.trainingCost)
    return sorted((centre.tolist() for centre in best_model.clusterCenters()), key=sum)


def nearest_profile(centres: Sequence[Sequence[float]]) -> Column:
    """Return the index of the cluster centre nearest to a row's need scores."""

    def squared_distance(centre: Sequence[float]) -> str:
        return " + ".join(
            f"pow({need} - {value!r}D, 2)"
            for need, value in zip(NEEDS, centre, strict=True)
        )

    candidates = [
        f"struct({squared_distance(centre)}, {index} AS profile)"
        for index, centre in enumerate(centres)
    ]
    return expr(
        f"array_min(array({', '.join(candidates)})).profile" if centres else "int(NULL)"
    )


def assessment_need_profiles(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Return each retained form's four need scores and profile (0 is lowest need), and publish the cluster centres."""
    run = Run(spark, source_dir, **options)
    needs = run.stage(get_initial_needs(get_retained_forms(run)))
    centres = fit_centres(run, needs)
    schema = ", ".join(["profile int", *(f"{need} double" for need in NEEDS)])
    centre_rows = [(index, *centre) for index, centre in enumerate(centres)]
    run.store.publish(
        CENTRES_TABLE, literal_frame(spark, centre_rows, schema), run.run_id
    )
    return needs.withColumn("profile", nearest_profile(centres))
