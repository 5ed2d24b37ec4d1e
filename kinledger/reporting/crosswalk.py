"""Map episode keys between data transfers. Keys include the removal date, so correcting a date changes the key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from kinledger.plans.run import Run
from kinledger.reporting.children import impute_removal_dates
from kinledger.reporting.episodes import episode_key, referral_episodes


def get_episode_keys(run: Run) -> DataFrame:
    """Return the `episode_key` for each `referral_id` and `person_id`."""
    return impute_removal_dates(run).select(
        "referral_id", "person_id", episode_key().alias("episode_key")
    )


def build_crosswalk(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return one row per child, `old_key` and `new_key` linked by a referral, with `referral_count` and `change_type`.

    A key identifies one child and date, so each window partition is bounded by the number of calendar dates.
    """
    join_keys = ["referral_id", "person_id"]
    old_keys = previous.selectExpr(*join_keys, "episode_key AS old_key")
    new_keys = current.selectExpr(*join_keys, "episode_key AS new_key")
    key_pairs = old_keys.join(new_keys, join_keys, "full").groupBy(
        "person_id", "old_key", "new_key"
    )
    return key_pairs.agg(count("*").alias("referral_count")).selectExpr(
        "*",
        """CASE WHEN old_key IS NULL THEN 'added'
                WHEN new_key IS NULL THEN 'dropped'
                WHEN count(new_key) OVER (PARTITION BY person_id, old_key) > 1 THEN 'split'
                WHEN count(old_key) OVER (PARTITION BY person_id, new_key) > 1 THEN 'merged'
                WHEN old_key <> new_key THEN 'redated'
                ELSE 'kept' END AS change_type""",
    )


def episode_key_changes(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Map the episode keys last published in the target to keys from the current sources. Run before a refresh."""
    run = Run(spark, source_dir, **options)
    run.require_target()
    return build_crosswalk(
        run.store.read(referral_episodes.name), get_episode_keys(run)
    )
