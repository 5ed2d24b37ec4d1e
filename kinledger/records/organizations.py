"""Routing organizations, emergent route rules and provider identities.

A *desk* is a non-deleted organization that routes referrals to providers. An *emergent* route requires a first visit
within 72 hours. For historical reasons, datasets identify these routes with four different rules. Each dataset keeps
its own rule so that published figures stay comparable; the emergent rule comparison shows where they disagree.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from kinledger.functions.parsing import split_part_as_number
from kinledger.plans.run import Run

# Three rules are predicates on a route label; an organization matches if any of its labels does.
EMERGENT_LABEL_RULES = {
    "by_phrase": "contains(label, 'Emergent 72-hour initial visit')",
    "by_prefix": "label LIKE 'Emergent%'",
    "by_queue": "label LIKE 'Emergent%' AND NOT (label LIKE ANY ('%(Region 1)', '%(Region 2)'))",
}
# The fourth rule is a fixed list of emergent desk IDs.
EMERGENT_DESK_IDS = (339, 340, 341, 342, 343)


def get_routing_attributes(run: Run, *columns: str) -> DataFrame:
    """Build an organization lookup from SQL expressions over `org_id`, `is_desk` and the non-null label rule flags."""
    attributes = run.sources["organizations"].selectExpr(
        "org_id",
        "routing_org IS TRUE AND deleted_at IS NULL AS is_desk",
        *(
            f"exists(route_labels, label -> {expr}) IS TRUE AS {rule}"
            for rule, expr in EMERGENT_LABEL_RULES.items()
        ),
    )
    return run.lookup(attributes.selectExpr(*columns), "organizations")


def came_through_emergent_desk() -> Column:
    """Return whether a referral's `routing_org_id` is an emergent desk ID; never null."""
    return F.expr(f"(routing_org_id IN {EMERGENT_DESK_IDS}) IS TRUE")


def provider_number() -> Column:
    """Extract the provider number from `registry_number`, formatted as 'provider number/finance number'."""
    return split_part_as_number("registry_number", "/", 1).alias("provider_number")


def finance_number() -> Column:
    """Extract the finance number, the second part of `registry_number`."""
    return split_part_as_number("registry_number", "/", 2).alias("finance_number")


def get_provider_identities(run: Run, *columns: str) -> DataFrame:
    """Build a lookup of `provider_name`, `provider_number`, `finance_number` and extra `columns` by `org_id`."""
    identities = run.sources["organizations"].select(
        "org_id",
        col("name").alias("provider_name"),
        provider_number(),
        finance_number(),
        *columns,
    )
    return run.lookup(identities, "organizations")


def with_provider_and_desk(run: Run, referrals: DataFrame) -> DataFrame:
    """Add the provider identity and routing organization name, dropping referrals where either has no match."""
    desks = run.sources["organizations"].selectExpr(
        "org_id AS routing_org_id", "name AS routing_org_name"
    )
    return referrals.join(get_provider_identities(run), "org_id").join(
        run.lookup(desks, "organizations"), "routing_org_id"
    )
