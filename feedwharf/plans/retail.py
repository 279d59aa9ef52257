"""Back-office reports on the loaded retail tables. Each job uses the current snapshot of its extract tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedwharf.functions.columns import timestamp_lit
from feedwharf.functions.readings import parse_column
from feedwharf.operators.chains import resolve_chains, trace_paths
from feedwharf.operators.extracts import get_current_snapshot
from feedwharf.operators.joins import join_lookup
from feedwharf.operators.ordered import get_last_row_per_group
from feedwharf.scratch import materialize

AMOUNT_TYPE = "decimal(18,5)"


def flatten_group_hierarchy(item_groups: DataFrame) -> DataFrame:
    """Return each merchandise group's root, depth and path, or nulls if its ancestry has a missing group or a cycle."""
    edges = _select_current_rows(
        item_groups, "node", link=("itemgrp_parent_itemgrp_key", "bigint")
    )
    status = F.col("status")
    has_root = status == "ok"
    return trace_paths(edges).select(
        F.col("node").alias("itemgrp_key"),
        F.when(status == "dangling", "orphan").otherwise(status).alias("status"),
        F.when(has_root, F.col("last_node")).alias("root_key"),
        F.when(has_root, F.col("hops").cast("int")).alias("depth"),
        F.when(has_root, F.col("path")).alias("path"),
    )


def resolve_replacement_chains(vendor_items: DataFrame) -> DataFrame:
    """Return the final item in each vendor item's replacement chain."""
    edges = _select_current_rows(
        vendor_items, "node", link=("venditem_repl_venditem_key", "bigint")
    )
    return resolve_chains(edges).select(
        F.col("node").alias("venditem_key"),
        "status",
        F.col("last_node").alias("final_key"),
        F.col("hops").cast("int"),
    )


def get_effective_costs(
    vendor_costs: DataFrame,
    zone_sites: DataFrame,
    vendor_items: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Return the pack and unit cost in effect at ``as_of`` for each site and vendor item.

    The latest of the site-level and zone-level costs applies. Zone costs are deduplicated to one per item before the
    join to sites, so an item's price history never fans out by the number of sites.
    """
    zones = _select_current_rows(
        zone_sites,
        "row_key",
        zone_key=("vendczsites_vendcostzone_key", "bigint"),
        zone_site=("vendczsites_site_key", "bigint"),
    )
    zones = materialize(zones.select("zone_key", "zone_site").distinct())
    pack_quantities = materialize(
        _select_current_rows(
            vendor_items, "venditem_key", pack_qty=("venditem_pack_qty", AMOUNT_TYPE)
        )
    )

    order_by = ["effective", "vendcost_key"]
    latest_costs = get_last_row_per_group(
        _filter_costs_as_of(vendor_costs, as_of),
        ["venditem_key", "site_key", "zone_key"],
        order_by,
    )
    costs_with_qty = join_lookup(
        materialize(latest_costs), pack_quantities, ["venditem_key"], "left"
    )
    site_costs = join_lookup(costs_with_qty, zones, ["zone_key"], "left").select(
        F.coalesce("site_key", "zone_site").alias("site_key"),
        "venditem_key",
        *order_by,
        "pack_cost",
        F.try_divide(
            F.col("pack_cost").cast("double"), F.col("pack_qty").cast("double")
        ).alias("unit_cost"),
    )
    applicable_costs = site_costs.filter(F.col("site_key").isNotNull())
    return get_last_row_per_group(
        applicable_costs, ["site_key", "venditem_key"], order_by
    ).drop("effective")


def find_paperwork_gaps(
    paperwork_batches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count each site's reported, missing and duplicated business days from ``start_date`` to ``end_date``."""
    batches = _select_current_rows(
        paperwork_batches,
        "row_key",
        site_key=("paperworkbatch_site_key", "bigint"),
        day=("paperworkbatch_busdate", "date"),
    )
    previous_day = F.lag("day").over(Window.partitionBy("site_key").orderBy("day"))
    return (
        batches.filter(
            F.col("site_key").isNotNull() & F.col("day").between(start_date, end_date)
        )
        .groupBy("site_key", "day")
        .agg(F.count("*").alias("batches"))
        .withColumn(
            "skipped", F.coalesce(F.datediff("day", previous_day) - 1, F.lit(0))
        )
        .groupBy("site_key")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").cast("int").alias("reported_days"),
            F.sum("skipped").cast("int").alias("missing_days"),
            F.max("skipped").alias("longest_gap"),
            F.count_if(F.col("batches") > 1).cast("int").alias("doubled_days"),
        )
    )


def _filter_costs_as_of(vendor_costs: DataFrame, as_of: datetime) -> DataFrame:
    """Return the costs that are active at ``as_of``. Site-level costs get a null ``zone_key``."""
    costs = _select_current_rows(
        vendor_costs,
        "vendcost_key",
        venditem_key=("vendcost_venditem_key", "bigint"),
        site_key=("vendcost_site_key", "bigint"),
        zone_key=("vendcost_vendcostzone_key", "bigint"),
        effective=("vendcost_effdate", "timestamp"),
        promo_end=("vendcost_promo_end_date", "date"),
        discontinued=("vendcost_discontinue", "boolean"),
        pack_cost=("vendcost_pack_cost", AMOUNT_TYPE),
    )
    has_ended = (
        (F.col("promo_end") < as_of.date()) | F.col("discontinued")
    ).eqNullSafe(True)
    return (
        costs.dropna(subset=["venditem_key", "pack_cost"])
        .filter((F.col("effective") <= timestamp_lit(as_of)) & ~has_ended)
        .withColumn("zone_key", F.when(F.col("site_key").isNull(), F.col("zone_key")))
        .drop("promo_end", "discontinued")
    )


def _select_current_rows(
    df: DataFrame, key_alias: str, **columns: tuple[str, str]
) -> DataFrame:
    """Select the row key, aliased to ``key_alias``, and the parsed ``columns`` from the current snapshot.

    ``columns`` maps each output name to a (source column, type) pair.
    """
    snapshot = get_current_snapshot(df, [column for column, _ in columns.values()])
    return snapshot.select(
        F.col("row_key").alias(key_alias),
        *(parse_column(*spec).alias(name) for name, spec in columns.items()),
    )
