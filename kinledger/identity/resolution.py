"""Resolve each person to a single identity across referrals, visits and incidents.

Only referrals carry person ids, and not always. Visits and incidents carry free-text names. Names are far from unique
across the system, so matching is blocked by *household*: the referrals that share a case number. The match rules for
a mention, in order of precedence, are

    person_id     the id provided on the referral;
    same_name     a name that the household's referrals list with an id, ignoring case and whitespace;
    similar_name  such a name with one character inserted, deleted, substituted or moved;
    name_only     the name alone, if no id is known; misspellings map to the listed or most frequent spelling;
    unidentified  the mention has neither id nor name, and gets its own identity.

Fuzzy matching uses single-character deletion variants. One best spelling is selected per variant, so the cost is linear
in the number of distinct spellings, with no pairwise comparison. A name is only corrected to one with the same kind of
role (child, parent or other), and never to one that it co-occurs with on a record.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    lower,
    posexplode,
    struct,
    when,
)

from kinledger.functions.text import normalize_whitespace
from kinledger.operators.skew import HeavyKeys, salted_join
from kinledger.operators.summaries import union_with_label
from kinledger.operators.windows import group_max, group_min, with_windows
from kinledger.plans.run import Run
from kinledger.records.referrals import get_current_referrals, listed_people
from kinledger.records.reports import get_current_reports, with_attendees

_TABLES = ("service_referrals", "visit_reports", "incident_reports", "incident_parties")
# Maps the first two codes of the 'party_type' code list to relationships.
_PARTY_RELATIONSHIP = "CASE party_type WHEN 1 THEN 'Child' WHEN 2 THEN 'Parent' END"
# A mention without a role can match any role kind.
_ROLE_KIND = "IF(role IN ('child', 'sibling'), 'child', IF(role IN ('', 'parent'), role, 'other'))"
# The digit groups of a case number, without leading zeros. Letters and punctuation are entered inconsistently.
_CASE_DIGITS = "array_join(regexp_extract_all(case_number, '0*([0-9]+)'), '-')"
_RAW_NAME_COLUMNS = ["context", "typed_name", "typed_role"]
_PERSON_COLUMNS = ("person_id", "first_name", "last_name", "relationship")


def extract_mentions(run: Run) -> DataFrame:
    """Return each person named on a current referral, current visit or non-deleted incident (their `scene`)."""

    def explode_people(df: DataFrame, id_column: str, people) -> DataFrame:
        exploded = df.select(
            col(id_column).alias("record_id"), "referral_id", posexplode(people)
        )
        return exploded.selectExpr(
            "*",
            "col.*",
            "pos + 1 AS position",
            "record_id AS scene",
            "col.relationship AS role",
        )

    incidents = run.sources["incident_reports"].selectExpr(
        "incident_id", "referral_id", "deleted_at AS withdrawn_at"
    )
    parties = run.join(
        "incident_parties",
        run.sources["incident_parties"],
        incidents,
        "left",
        on="incident_id",
    )
    attendees = explode_people(
        get_current_reports(run, with_attendees), "report_id", "attendees"
    )
    by_source = {
        "referral": explode_people(
            get_current_referrals(run, "children", "parents"),
            "referral_id",
            listed_people(),
        ),
        "visit": attendees.selectExpr("*", "string(NULL) AS person_id"),
        "incident": parties.filter(
            "deleted_at IS NULL AND withdrawn_at IS NULL"
        ).selectExpr(
            "*",
            "party_id AS record_id",
            "1 AS position",
            "string(NULL) AS person_id",
            f"{_PARTY_RELATIONSHIP} AS relationship",
            "coalesce(incident_id, xxhash64(party_id)) AS scene",
            f"coalesce({_PARTY_RELATIONSHIP}, string(party_type)) AS role",
        ),
    }
    columns = (
        "record_id",
        "position",
        "referral_id",
        "scene",
        "role",
        *_PERSON_COLUMNS,
    )
    aligned = {name: df.select(*columns) for name, df in by_source.items()}
    return union_with_label(aligned, "source").withColumn(
        "person_id", expr("nullif(trim(person_id), '')")
    )


def _find_spelling_corrections(
    run: Run, spellings: DataFrame, find_cooccurring: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the corrected spelling (`meant`) of each suspected typo, by `household`, `name` and role `kind`.

    Names listed on a referral are never corrected, so siblings with similar names are not merged. Any other name maps
    to its highest-ranked neighbour and then up to one more hop, which resolves a typo of a typo.
    """
    variant_hash = "xxhash64(IF(dropped = 0, name, overlay(name, '', dropped, 1)))"
    variants = spellings.selectExpr(
        "*", "explode(sequence(0, length(name))) AS dropped"
    )
    # At most one name per character and position yields the same variant, which bounds the window size.
    variant_window = Window.partitionBy("variant", "household")
    priority = struct("is_listed", "uses", "name")
    best = F.max(priority).over(variant_window)
    for kind in ("child", "parent", "other"):
        best = when(
            col("kind") == kind,
            F.max(when(col("kind") == kind, priority)).over(variant_window),
        ).otherwise(best)
    candidates = run.stage(
        variants.withColumn("variant", expr(variant_hash))
        .withColumn("best", best)
        .filter("NOT is_listed AND best.name <> name")
        .groupBy("household", "kind", "name")
        .agg(expr("max(best).name AS neighbour"))
    )

    def add_second_hop(edges: DataFrame) -> DataFrame:
        next_hops = edges.selectExpr(
            "household", "kind", "name AS neighbour", "neighbour AS further"
        )
        hops_expr = "posexplode(array_compact(array(neighbour, further))) AS (distance, neighbour)"
        return edges.join(
            next_hops, ["household", "kind", "neighbour"], "left"
        ).selectExpr(*spelling_key, hops_expr)

    spelling_key = ["household", "kind", "name"]
    link_key = ["household", "name", "neighbour"]
    cooccurring = run.stage(
        find_cooccurring(add_second_hop(candidates).select(link_key).distinct())
    )
    reachable = add_second_hop(
        candidates.join(cooccurring, link_key, "left_anti")
    ).join(cooccurring, link_key, "left_anti")
    return reachable.groupBy(spelling_key).agg(
        expr("max_by(neighbour, distance) AS meant")
    )


def _match_person_ids(
    run: Run, uses: DataFrame, find_cooccurring: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add the canonical spelling (`meant`) and its listed person id, if any, to each distinct name usage.

    A match on the same referral and role takes precedence over one elsewhere in the household. If several ids share
    the name, as with placeholder names for twins, the lowest is used and `is_shared` is set.
    """
    heavy_households = run.heavy_keys_in(uses, "household", *_TABLES)
    # Unless households are skewed, one shuffle co-locates their spellings before they are exploded into variants.
    spellings = (
        (uses if heavy_households else uses.repartition("household"))
        .groupBy("household", "name", "kind")
        .agg(expr("bool_or(is_listed) AS is_listed"), expr("sum(uses) AS uses"))
        .withColumn(
            "is_listed",
            bool_or("is_listed").over(Window.partitionBy("household", "name")),
        )
    )
    corrections = _find_spelling_corrections(run, spellings, find_cooccurring)
    df = salted_join(
        uses, corrections, heavy_households, "context", "left", also_on=["name", "kind"]
    )
    df = df.withColumn("meant", coalesce("meant", "name"))
    for scope, group_keys in {
        "related": ["meant"],
        "nearby": ["meant", "context", "role"],
    }.items():
        df = with_windows(
            df,
            heavy_households,
            ["context"],
            group_keys,
            low=group_min("lowest_id"),
            high=group_max("highest_id"),
        )
        df = df.selectExpr(
            "* EXCEPT (low, high)", f"nvl2(low, struct(low, high), NULL) AS {scope}"
        )
    id_range = "coalesce(nearby, related)"
    return df.selectExpr(
        "*",
        f"{id_range}.low AS listed_id",
        f"{id_range}.low < {id_range}.high AS is_shared",
    )


def _aggregate_name_usages(
    run: Run, described: DataFrame, heavy: HeavyKeys
) -> DataFrame:
    """Count mentions per referral, raw name and role, adding normalized values, household and min/max person id."""
    listings = (
        described.filter("source = 'referral'")
        .groupBy(*_RAW_NAME_COLUMNS)
        .agg(
            expr("count(*) AS listings"),
            expr("min(person_id) AS lowest_id"),
            expr("max(person_id) AS highest_id"),
        )
    )
    uses = (
        described.groupBy(*_RAW_NAME_COLUMNS)
        .agg(count("*").alias("uses"))
        .join(listings, _RAW_NAME_COLUMNS, "left")
        .withColumns(
            {
                "name": lower(normalize_whitespace("typed_name")),
                "role": lower(normalize_whitespace("typed_role")),
            }
        )
    )
    cases = get_current_referrals(run).selectExpr(
        "referral_id AS context", f"{_CASE_DIGITS} AS case_id"
    )
    return salted_join(uses, cases, heavy, "typed_name", "left").selectExpr(
        "* EXCEPT (case_id, listings)",
        "listings IS NOT NULL AS is_listed",
        f"{_ROLE_KIND} AS kind",
        "IF(case_id RLIKE '[1-9]', xxhash64('case', case_id), context) AS household",
    )


def _find_cooccurring_names(
    run: Run, described: DataFrame, uses: DataFrame, heavy: HeavyKeys, links: DataFrame
) -> DataFrame:
    """Return the `links` of each `household` whose `name` and `neighbour` co-occur in the same `scene`."""
    heavy_households = run.heavy_keys_in(uses, "household", *_TABLES)
    raw_name_links = salted_join(
        uses, links, heavy_households, "context", also_on=["name"]
    ).select(*_RAW_NAME_COLUMNS, *links.columns)
    candidates = salted_join(
        described, raw_name_links, heavy, "record_id", also_on=_RAW_NAME_COLUMNS[1:]
    ).select("scene", *links.columns)
    scene_names = described.select(
        "scene", lower(normalize_whitespace("typed_name")).alias("neighbour")
    ).distinct()
    return (
        candidates.distinct()
        .join(scene_names, ["scene", "neighbour"])
        .select(links.columns)
        .distinct()
    )


def resolve_identities(run: Run) -> DataFrame:
    """Return every mention with its `identity_id`, its `person_id` if known, and the `match_rule` used."""
    mentions = run.stage(extract_mentions(run)).selectExpr(
        "* EXCEPT (scene, role)",
        "xxhash64(source, scene) AS scene",
        # A mention without a referral can only be compared with others on its own record.
        "coalesce(referral_id, xxhash64(source, record_id)) AS context",
        "concat_ws(' ', first_name, last_name) AS typed_name",
        "coalesce(role, '') AS typed_role",
    )
    heavy_contexts = run.heavy_keys_in(mentions, "context", *_TABLES)
    uses = run.stage(_aggregate_name_usages(run, mentions, heavy_contexts)).filter(
        "name <> ''"
    )
    matches = _match_person_ids(
        run, uses, partial(_find_cooccurring_names, run, mentions, uses, heavy_contexts)
    ).selectExpr(
        *_RAW_NAME_COLUMNS,
        "listed_id",
        "is_shared",
        "IF(listed_id IS NULL, 'name:' || left(sha2(household || '/' || meant, 256), 32), NULL) AS name_id",
        "IF(listed_id IS NULL, 'name_only', IF(meant = name, 'same_name', 'similar_name')) AS rule",
    )
    resolved = salted_join(
        mentions,
        matches,
        heavy_contexts,
        "record_id",
        "left",
        also_on=_RAW_NAME_COLUMNS[1:],
    )
    return resolved.selectExpr(
        *"source record_id position referral_id first_name last_name relationship".split(),
        """coalesce('person:' || coalesce(person_id, listed_id), name_id,
                    concat_ws(':', source, record_id, position)) AS identity_id""",
        "coalesce(person_id, listed_id) AS person_id",
        "IF(person_id IS NULL, coalesce(rule, 'unidentified'), 'person_id') AS match_rule",
        "person_id IS NULL AND is_shared IS TRUE AS is_ambiguous",
    )


def person_identity_resolution(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Assign one identity to each person across referrals, visits and incidents, despite typos and missing ids."""
    return resolve_identities(Run(spark, source_dir, **options))
