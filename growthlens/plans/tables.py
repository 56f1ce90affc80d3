"""The bundle of clean and fact tables that operators read.

``ShopTables`` builds every clean and fact table lazily from the raw tables
and remembers the DataFrame, so operators that share a table share one plan
fragment (Spark then reuses its exchanges inside one query). Any table can
be replaced by an already published copy with :meth:`ShopTables.use`, which
is how the publishing run makes reports read written clean tables instead
of recomputing them from raw input.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from growthlens.plans import facts
from growthlens.sources import clean
from growthlens.sources.raw import read_raw


class ShopTables:
    """Raw, clean and fact tables of one shop, built lazily."""

    def __init__(self, spark: SparkSession, raw_root: str | None = None):
        self.spark = spark
        self.raw_root = raw_root
        self._raw: dict[str, DataFrame] = {}
        self._replaced: set[str] = set()

    @classmethod
    def from_raw(cls, spark: SparkSession, raw_root: str) -> "ShopTables":
        """Tables computed from the raw Parquet tables under ``raw_root``."""
        return cls(spark, raw_root)

    def raw(self, table: str) -> DataFrame:
        if table not in self._raw:
            if self.raw_root is None:
                raise ValueError(f"no raw location to read {table!r} from")
            self._raw[table] = read_raw(self.spark, self.raw_root, table)
        return self._raw[table]

    def use(self, name: str, df: DataFrame) -> "ShopTables":
        """Replace one raw (``raw:<table>``), clean or fact table by ``df``."""
        if name.startswith("raw:"):
            self._raw[name[4:]] = df
        else:
            self.__dict__[name] = df
            self._replaced.add(name)
        return self

    # -- clean tables ----------------------------------------------------------

    @cached_property
    def campaigns(self) -> DataFrame:
        return clean.clean_campaigns(self.raw("campaigns"))

    @cached_property
    def ad_stats(self) -> DataFrame:
        return clean.clean_ad_stats(self.raw("ad_stats"))

    @cached_property
    def users(self) -> DataFrame:
        return clean.clean_app_users(self.raw("app_users"))

    @cached_property
    def activity(self) -> DataFrame:
        return clean.clean_activity(self.raw("activity"))

    @cached_property
    def activity_tasks(self) -> int:
        """How many tasks should share the events, by the size of the table they are read from."""
        return clean.tasks_for(self.activity if "activity" in self._replaced else self.raw("activity"))

    @cached_property
    def known_events(self) -> DataFrame:
        """Clean activity for metrics that repeated events don't change: from
        raw events it keeps the repeats, which saves a shuffle."""
        return self.activity if "activity" in self._replaced else clean.known_events(self.raw("activity"))

    @cached_property
    def orders(self) -> DataFrame:
        return clean.merge_purchase_changes(self.raw("purchases"))

    @cached_property
    def lines(self) -> DataFrame:
        return clean.clean_purchase_lines(self.raw("purchase_lines"))

    @cached_property
    def products(self) -> DataFrame:
        return clean.clean_products(self.raw("products"))

    # -- facts -----------------------------------------------------------------

    @cached_property
    def attribution(self) -> DataFrame:
        return facts.attribute_users(self.users, self.campaigns)

    @cached_property
    def user_profile(self) -> DataFrame:
        return facts.build_user_profile(self.users, self.campaigns)

    @cached_property
    def user_days(self) -> DataFrame:
        return facts.build_user_days(self.activity)

    @cached_property
    def active_days(self) -> DataFrame:
        """Distinct (user_id, activity_date), from user days where those are
        already published. Repeated events need no removal for this."""
        if self._replaced & {"user_days", "activity"}:
            return self.user_days.select("user_id", "activity_date")
        return facts.build_active_days(self.raw("activity"))

    @cached_property
    def order_facts(self) -> DataFrame:
        return facts.build_order_facts(self.orders, self.lines, self.products)

    @cached_property
    def user_facts(self) -> DataFrame:
        return facts.build_user_facts(self.user_profile, self.order_facts, self.user_days)

    @cached_property
    def campaign_totals(self) -> DataFrame:
        return facts.build_campaign_totals(self.campaigns, self.ad_stats, self.user_facts)
