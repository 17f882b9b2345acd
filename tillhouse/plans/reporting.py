"""Build the daily and monthly statistics and the fact table directly from STAGE."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import functions as F

from tillhouse.operators import reports
from tillhouse.operators.cleaning import clean_products
from tillhouse.operators.joins import purchase_product_facts
from tillhouse.schemas import DATASETS
from tillhouse.session import cached, run_concurrently
from tillhouse.sources.lake import Lake

logger = logging.getLogger(__name__)

# Table name -> (report function, key column).
STATISTICS = {
    "daily_purchase_stats": (reports.daily_purchase_stats, "purchase_date"),
    "monthly_purchase_stats": (reports.monthly_purchase_stats, "purchase_month"),
}


class EmptyStageError(RuntimeError):
    """Raised when STAGE contains none of the three datasets."""


def run_reports(lake: Lake, run_date: date, keep_history: bool = True) -> None:
    """Compute statistics over all staged purchases and rebuild the fact table.

    If ``keep_history`` is set, the statistics are appended under ``run_date``. Otherwise, they overwrite
    ``latest_daily_purchase_stats`` and ``latest_monthly_purchase_stats``. Outputs that depend on
    a missing dataset are skipped.
    """
    missing = {dataset for dataset in DATASETS if not lake.has_staged(dataset)}
    if missing == set(DATASETS):
        raise EmptyStageError(f"No dataset has been staged in {lake.stage_root}")
    if missing:
        logger.warning(
            "STAGE has no %s; outputs that need them are skipped",
            " and no ".join(sorted(missing)),
        )
    if "purchases" in missing:
        return
    steps = [partial(publish_statistics, lake, run_date, keep_history)]
    if "products" not in missing:
        steps.append(partial(rebuild_facts, lake, run_date))
    run_concurrently(lake.spark, *steps)


def publish_statistics(lake: Lake, run_date: date, keep_history: bool) -> None:
    """Write the daily and monthly statistics from a single scan of the staged purchases."""
    with cached(reports.daily_totals(lake.read_staged("purchases"))) as totals:
        for name, (build_report, key_col) in STATISTICS.items():
            if keep_history:
                lake.reports.append_run(name, build_report(totals), run_date, [key_col])
            else:
                lake.reports.reload(f"latest_{name}", build_report(totals))


def rebuild_facts(lake: Lake, run_date: date) -> None:
    """Overwrite the fact table with all staged purchases, enriched with product attributes."""
    facts = purchase_product_facts(
        lake.read_staged("purchases"), clean_products(lake.read_staged("products"))
    )
    lake.facts().replace(facts.withColumn("run_date", F.lit(run_date)))
