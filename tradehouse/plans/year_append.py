"""Append another year of data to an existing star schema, so its facts cover both years."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from tradehouse.model.feed import Level
from tradehouse.model.star import FACTS
from tradehouse.operators.cleaning import clean
from tradehouse.operators.dimensions import extract_raw_members
from tradehouse.plans.star_load import (
    ADDED_FEEDS,
    create_star_if_missing,
    write_additions,
)
from tradehouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def append_year(
    warehouse: Warehouse, raw_dfs: Mapping[Level, DataFrame], feed_name: str
) -> None:
    """Insert new dimension members and append one fact row per raw row in a single commit.

    Existing members and facts keep their keys and values, and are neither rewritten nor shuffled.
    New keys are validated before the commit. The feed is skipped if ``feed_name`` is already
    loaded.
    """
    loaded_feeds = warehouse.marks.get(ADDED_FEEDS, [])
    if feed_name in loaded_feeds:
        log.warning("the feed %s is already loaded and is skipped", feed_name)
        return
    create_star_if_missing(warehouse)
    cleaned_dfs = {fact: clean(raw_dfs[fact.level], fact.level) for fact in FACTS}
    additions = write_additions(warehouse, extract_raw_members(raw_dfs), cleaned_dfs)
    warehouse.commit(append=additions, marks={ADDED_FEEDS: [*loaded_feeds, feed_name]})
