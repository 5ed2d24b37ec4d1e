"""Billing rate lookup.

The *effective rate* for an organization, service type and date is chosen from the non-deleted rates that match all
three. Precedence is: organization-specific over default, then service-specific, then latest start, then highest ID.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from kinledger.plans.run import Run

PRICE_COLUMNS = (
    "visit_hour_cents",
    "no_show_cents",
    "intake_hour_cents",
    "incident_cents",
    "mile_cents",
)


def with_rate(run: Run, df: DataFrame, date_col: str) -> DataFrame:
    """Add the effective `rate` struct for each row's `org_id`, `service_type` and `date_col`, or null if none applies.

    Rates are collected into one array per organization in precedence order, so each row is joined once and takes the
    first match. Rows with a null `org_id` match only the default rates that apply to all organizations.
    """
    org_scopes = run.sources["organizations"].selectExpr(
        "org_id AS owner", "explode(array(org_id, NULL)) AS scope"
    )
    org_scopes = org_scopes.union(
        run.spark.range(0, 1, numPartitions=1).selectExpr(
            "bigint(NULL)", "bigint(NULL)"
        )
    )
    rates = run.sources["billing_rates"].filter("deleted_at IS NULL")
    precedence = "isnotnull(org_id), isnotnull(service_type), valid_from, rate_id"
    ranked = f"sort_array(collect_list(struct({precedence}, valid_to, service_type, {', '.join(PRICE_COLUMNS)})), false)"
    org_rates = (
        org_scopes.join(rates, expr("scope <=> org_id"))
        .groupBy("owner")
        .agg(expr(f"{ranked} AS rates"))
    )
    org_rates = (
        broadcast(org_rates)
        if run.is_small("organizations", "billing_rates")
        else org_rates
    )
    rate_filter = f"""r.valid_from <= {date_col} AND (r.valid_to < {date_col}) IS NOT TRUE
                 AND (r.service_type IS NULL OR r.service_type = service_type)"""
    joined = df.join(org_rates, expr("org_id <=> owner"), "left")
    return joined.selectExpr(
        "* EXCEPT (owner, rates)", f"get(filter(rates, r -> {rate_filter}), 0) AS rate"
    )
