"""One daily table of sign-ups, activity, sales and ad spend, kept current.

Each refresh takes newly arrived raw rows, finds the dates whose figures they
can change, and works out those dates alone. A late event, a restated ad day or
a refund belongs to the date it is about, not to the one it arrived on.

Arrived rows are kept with that date. Order lines take the date of their order;
lines that arrive before it have none and are looked at with every refresh
until they are folded.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DecimalType, LongType, StructField, StructType

from growthlens.plans.facts import build_active_days, build_order_facts
from growthlens.plans.step_tables import StepTables
from growthlens.sources import clean
from growthlens.sources.raw import RAW_SCHEMAS

DATE = StructField("kpi_date", DateType())
#: Figures and their types; where nothing happened they are 0.
FIGURES = {"new_users": LongType(), "active_users": LongType(), "orders": LongType(), "revenue": DecimalType(38, 2),
           "gross_profit": DecimalType(38, 2), "spend": DecimalType(38, 2), "clicks": LongType()}
KPIS = StructType([DATE, *(StructField(name, kind) for name, kind in FIGURES.items()),
                   StructField("has_rows", BooleanType()), StructField("step", LongType())])

#: The arrived rows that are kept of each raw table, and their columns.
KEPT = {
    "app_users": ["user_id", "registered_at"],
    "activity": ["user_id", "activity_date"],
    "ad_stats": RAW_SCHEMAS["ad_stats"].names,
    "purchases": RAW_SCHEMAS["purchases"].names,
    "purchase_lines": RAW_SCHEMAS["purchase_lines"].names,
    "products": RAW_SCHEMAS["products"].names,
}
#: A table in more folders than this is folded into one.
MOST_FOLDERS = 24


def _kept_schema(table: str) -> StructType:
    types = {f.name: f for f in [*RAW_SCHEMAS[table], StructField("activity_date", DateType())]}
    return StructType([DATE, *(types[c] for c in KEPT[table])])


def refresh_daily_kpis(spark: SparkSession, folder: str, arrived: dict[str, DataFrame]) -> DataFrame:
    """Take newly arrived raw rows into the daily table in ``folder``.

    ``arrived`` maps raw table names (app_users, activity, purchases,
    purchase_lines, products, ad_stats) to their new rows; tables without news
    may be missing. How rows are split over refreshes, their order and repeats
    never matter. If a refresh stops, the table stays as it was and the same
    rows can be given again. Returns the current table, see :func:`daily_kpis`.
    """
    store = StepTables(spark, folder)
    written = {t: store.write(t, _by_date(_dated(store, t, rows, arrived))) for t, rows in arrived.items()}
    news = {t: spark.read.schema(_kept_schema(t)).parquet(f"{folder.rstrip('/')}/{name}")
            for t, name in written.items()}

    def everything(table: str) -> DataFrame:
        known = store.read(table, _kept_schema(table))
        return known.unionByName(news[table]) if table in news else known

    dates = _affected_dates(store, news, everything)
    tables = {t: [*store.folders(t), name] for t, name in written.items()}
    if dates:
        tables["kpis"] = [*store.folders("kpis"), store.write("kpis", _figures(spark, dates, everything)
                                                              .withColumn("step", F.lit(store.next_step).cast("long")))]
    store.finish(tables)
    _fold(spark, store)
    return daily_kpis(spark, folder)


def daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """The current daily table: one row per date on which any figure has a row."""
    versions = StepTables(spark, folder).read("kpis", KPIS)
    latest = versions.groupBy("kpi_date").agg(F.max_by(F.struct(*FIGURES, "has_rows"), "step").alias("now"))
    return latest.where("now.has_rows").select("kpi_date", *(f"now.{name}" for name in FIGURES))


def _by_date(rows: DataFrame) -> DataFrame:
    """Files that each hold few dates, so that reading some dates skips the rest."""
    return rows.repartitionByRange("kpi_date", rows.columns[1]).sortWithinPartitions("kpi_date")


def _dated(store: StepTables, table: str, rows: DataFrame, arrived: dict[str, DataFrame]) -> DataFrame:
    """The kept columns of new rows with the date that they are about."""
    if table == "activity":
        days = build_active_days(rows)
        return days.select(F.col("activity_date").alias("kpi_date"), *KEPT[table])
    if table == "purchase_lines":
        known = store.read("purchases", _kept_schema("purchases")).select("order_id", "kpi_date")
        if "purchases" in arrived:
            known = known.unionByName(arrived["purchases"].select("order_id", F.to_date("ordered_at").alias("kpi_date")))
        return rows.select(KEPT[table]).distinct().join(known.distinct(), "order_id", "left").select("kpi_date", *KEPT[table])
    date = {"app_users": F.to_date("registered_at"), "ad_stats": F.col("stat_date"),
            "purchases": F.to_date("ordered_at"), "products": F.lit(None).cast("date")}[table]
    return rows.select(date.alias("kpi_date"), *KEPT[table]).distinct()


def _affected_dates(store: StepTables, news: dict[str, DataFrame], everything: Callable[[str], DataFrame]) -> list:
    """Dates that new rows are about, and those of orders with a new product."""
    found = [rows.select("kpi_date") for table, rows in news.items() if table != "products"]
    if "products" in news:
        unseen = news["products"].join(store.read("products", _kept_schema("products")).select("product_id"),
                                       "product_id", "left_anti").select("product_id")
        touched = everything("purchase_lines").join(unseen, "product_id", "left_semi").select("order_id")
        found.append(everything("purchases").join(touched, "order_id", "left_semi").select("kpi_date"))
    dates = set()
    for rows in found:
        dates |= {row["kpi_date"] for row in rows.where("kpi_date is not null").distinct().collect()}
    return sorted(dates)


def _figures(spark: SparkSession, dates: list, everything: Callable[[str], DataFrame]) -> DataFrame:
    """The row of each of ``dates``, from the rows about them alone."""
    chosen = f"kpi_date IN ({', '.join(f"DATE'{d}'" for d in dates)})"

    def about(table: str) -> DataFrame:
        return everything(table).where(chosen)

    lines = everything("purchase_lines").where(f"{chosen} OR kpi_date IS NULL")
    orders = build_order_facts(clean.merge_purchase_changes(about("purchases")), clean.clean_purchase_lines(lines),
                               everything("products").dropDuplicates(["product_id"]))
    parts = [
        (about("app_users").dropDuplicates(["user_id"]), "kpi_date", {"new_users": F.count("*")}),
        (about("activity").select("kpi_date", "user_id").distinct(), "kpi_date", {"active_users": F.count("*")}),
        (orders, "order_date", {"orders": F.count("*"), "revenue": F.sum("revenue"),
                                "gross_profit": F.sum("gross_profit")}),
        (clean.clean_ad_stats(about("ad_stats")), "stat_date", {"spend": F.sum("spend"), "clicks": F.sum("clicks")}),
    ]
    rows = spark.createDataFrame([(d,) for d in dates], StructType([DATE]))
    for part, date, figures in parts:
        found = part.groupBy(F.col(date).alias("kpi_date")).agg(*(f.alias(name) for name, f in figures.items()))
        rows = rows.join(found, "kpi_date", "left")
    return rows.select(
        "kpi_date", *(F.coalesce(F.col(name), F.lit(0)).cast(kind).alias(name) for name, kind in FIGURES.items()),
        F.coalesce("new_users", "active_users", "orders", "clicks").isNotNull().alias("has_rows"))


def _fold(spark: SparkSession, store: StepTables) -> None:
    """Rewrite tables that lie in many folders as one, without repeated rows.
    Lines whose order has arrived meanwhile get its date."""
    crowded = [t for t in KEPT if len(store.folders(t)) > MOST_FOLDERS]
    folded = {t: [store.write(t, _by_date(_dated(store, t, store.read(t, _kept_schema(t)), {}) if t != "activity"
                                          else store.read(t, _kept_schema(t)).distinct()))] for t in crowded}
    if len(store.folders("kpis")) > MOST_FOLDERS:
        versions = store.read("kpis", KPIS).groupBy("kpi_date").agg(F.max_by(F.struct(*KPIS.names[1:]), "step").alias("now"))
        folded["kpis"] = [store.write("kpis", versions.select("kpi_date", "now.*").coalesce(1))]
    if folded:
        store.finish(folded)
