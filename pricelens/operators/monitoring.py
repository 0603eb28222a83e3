"""Watching prices over time: change logs, odd prices, rivals, reminders, missed runs and alert digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.keys import month_start
from pricelens.functions.money import unit_price

RUN_SECONDS = 15 * 60
BATCH_TIME_FORMAT = "yyyyMMdd'T'HHmmss"


def price_periods(fact: DataFrame) -> DataFrame:
    """Each product's prices as periods, with the time they held and the change from the one before.

    Of several prices at one time the least counts. Rows are reduced to one for each product and time before they
    are put in order, so a product's share of a task grows with time, not with how often it is seen.
    """
    seen = fact.where("product_key is not null and scraped_at is not null and sale_price > 0")
    seen = seen.groupBy("product_key", "scraped_at").agg(F.min("sale_price").alias("sale_price"))
    in_order = Window.partitionBy("product_key").orderBy("scraped_at")
    starts = F.when(F.lag("sale_price").over(in_order) == F.col("sale_price"), 0).otherwise(1)
    runs = seen.withColumn("starts", starts).withColumn("run", F.sum("starts").over(in_order))
    runs = runs.groupBy("product_key", "run").agg(
        F.min("scraped_at").alias("valid_from"), F.first("sale_price").alias("sale_price"), F.count("*").alias("observations"))
    in_order = Window.partitionBy("product_key").orderBy("run")
    return runs.select(
        "product_key", "sale_price", "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"), "observations",
        (F.col("sale_price") - F.lag("sale_price").over(in_order)).alias("price_change"))


def wait_or_buy(fact: DataFrame, days: int = 7) -> DataFrame:
    """How often each product was cheaper within the next ``days``, and what waiting saved on average, in percent.

    Of several prices at one time the least counts. Times after which the product wasn't seen again in time aren't judged.

    Time is cut into stretches of ``days``. What lies ahead of a time is the rest of its own stretch and the start of the
    next one, up to the same point. Both minima are running ones, so each price is looked at twice, however many there are.
    """
    length = days * 24 * 3600 * 1_000_000
    seen = fact.where("product_key is not null and scraped_at is not null and sale_price > 0")
    seen = seen.groupBy("product_key", F.unix_micros(F.col("scraped_at").cast("timestamp")).alias("at")).agg(F.min("sale_price").alias("price"))
    seen = seen.withColumn("stretch", F.col("at") - F.pmod("at", F.lit(length)))
    rest = Window.partitionBy("product_key", "stretch").orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, -1)
    seen = seen.withColumn("rest_low", F.min("price").over(rest))
    # Each time also asks, one stretch later, for the least price since that stretch began.
    nothing = F.lit(None)
    offer = F.struct("stretch", "at", F.lit(False).alias("asks"), F.col("price").alias("offered"), nothing.alias("price"), nothing.alias("rest_low"))
    asked = F.struct((F.col("stretch") + length).alias("stretch"), (F.col("at") + length).alias("at"), F.lit(True).alias("asks"), nothing.alias("offered"), "price", "rest_low")
    both = seen.select("product_key", F.inline(F.array(offer, asked)))
    start = Window.partitionBy("product_key", "stretch").orderBy("at", "asks").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    judged = both.withColumn("later_low", F.least("rest_low", F.min("offered").over(start))).where("asks and later_low is not null")
    saving = F.greatest(F.col("price") - F.col("later_low"), F.lit(0)) / F.col("price") * 100
    return judged.groupBy("product_key").agg(
        F.count("*").alias("judged_times"), F.count_if(F.col("later_low") < F.col("price")).alias("cheaper_later"), F.avg(saving).alias("average_saving_pct"))


def sale_cycle(fact: DataFrame) -> DataFrame:
    """Prices on double days such as 9 September, on the 15th and on other days, by month.

    ``price_level_pct`` relates each price to the mean price of its product in that month, so dear products weigh no more
    than cheap ones. Rows are summed up by product, month and kind of day before these are compared.
    """
    day = F.dayofmonth("scraped_at")
    kind = F.when(day == F.month("scraped_at"), "double_day").when(day == 15, "mid_month").otherwise("other")
    rows = fact.where("product_key is not null and scraped_at is not null and sale_price > 0")
    kinds = rows.groupBy("product_key", month_start(F.col("scraped_at")).alias("month"), kind.alias("day_kind")).agg(
        F.count("*").alias("n"), F.count_if("is_lowest_in_month").alias("deals"), F.sum(F.col("sale_price").cast("bigint")).alias("total"))
    whole = Window.partitionBy("product_key", "month")
    usual = F.sum("total").over(whole) / F.sum("n").over(whole)
    return kinds.withColumn("relative", F.col("total") / usual).groupBy("month", "day_kind").agg(
        F.sum("n").alias("observations"), F.sum("deals").alias("deals_count"), (F.sum("relative") * 100 / F.sum("n")).alias("price_level_pct"))


def price_anomalies(fact: DataFrame) -> DataFrame:
    """Observations at least twice, or at most half, the median unit price of their product.

    The median is exact. It comes from counts of distinct prices, in hundredths, so that every comparison is between
    whole numbers and a product with very many rows does no harm.
    """
    # Filters can't pass the explode. Moved below it, they would work out each price, and parse its payload, many times.
    priced = fact.where("product_key is not null").select("fact_id", "product_key", F.explode(F.array("unit_price")).alias("unit_price"))
    rows = priced.where("unit_price > 0").select("*", (F.col("unit_price") * 100).cast("long").alias("cents"))
    prices = rows.groupBy("product_key", "cents").count()
    twice = (F.percentile("cents", 0.5, F.col("count")) * 2).cast("long")
    usual = prices.groupBy("product_key").agg(twice.alias("twice_median"))
    kind = F.when(F.col("cents") >= F.col("twice_median"), "high").when(F.col("cents") * 4 <= F.col("twice_median"), "low")
    return rows.join(usual, "product_key").withColumn("kind", kind).where("kind is not null").select(
        "fact_id", "product_key", "unit_price", (F.col("twice_median") / 200).alias("typical_unit_price"), "kind")


def platform_price_gaps(offers: DataFrame, undercut_percent: int = 80) -> DataFrame:
    """Products on several marketplaces: the least unit price on each, and the least on any other.

    ``undercut`` tells whether a rival asks at most ``undercut_percent`` percent. Unit prices are compared as
    fractions: 28 decimal places tell any two quotients of ints apart.
    """
    exact = F.col("sale_price").cast("decimal(30,20)") / F.col("pack_quantity").cast("decimal(10,0)")
    offer = F.struct(exact.alias("exact"), "sale_price", "pack_quantity")
    best = offers.where("product_id != '' and sale_price > 0 and pack_quantity > 0").groupBy("product_id", "platform").agg(F.min(offer).alias("own"))
    # One entry for each marketplace that has the product.
    products = best.groupBy("product_id").agg(F.collect_list(F.struct("platform", "own")).alias("all")).where(F.size("all") > 1)
    pairs = products.select("product_id", "all", F.explode("all").alias("one")).select("product_id", "all", "one.platform", "one.own")
    others = F.filter("all", lambda x: x["platform"] != F.col("platform"))
    pairs = pairs.withColumn("rival", F.array_min(F.transform(others, lambda x: x["own"])))
    whole = lambda c: F.col(c).cast("decimal(10,0)")
    own, rival = whole("own.sale_price") * whole("rival.pack_quantity"), whole("rival.sale_price") * whole("own.pack_quantity")
    return pairs.select(
        "product_id", "platform", unit_price(F.col("own.sale_price"), F.col("own.pack_quantity")).alias("unit_price"),
        unit_price(F.col("rival.sale_price"), F.col("rival.pack_quantity")).alias("rival_unit_price"),
        ((own - rival).cast("double") / own.cast("double") * 100).alias("rival_discount_pct"),
        (rival * 100 <= own * undercut_percent).alias("undercut"))


def sale_reminders(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """For each product, the hour of day at which it was most often at its monthly low; the first of equals."""
    hours = fact.where("product_key is not null and scraped_at is not null").groupBy("product_key", F.hour("scraped_at").alias("hour")).agg(
        F.count_if("is_lowest_in_month").alias("deals_count"), F.count("*").alias("observations"))
    best = F.max_by(F.struct("hour", "deals_count", "observations"), F.struct("deals_count", -F.col("hour")))
    best = hours.where("deals_count > 0").groupBy("product_key").agg(best.alias("best"))
    return best.join(dim_product.select("product_key", "product_name"), "product_key", "left").select("product_key", "product_name", "best.*")


def run_number(batch_id: Column) -> Column:
    """Which quarter hour since 1970 a scheduled batch was due at; null for other ids. Needs a session in UTC."""
    text = F.regexp_extract(batch_id, r"(?s)^price_([0-9]{8}T[0-9]{6})(?:_.*)?\z", 1)
    seconds = F.unix_seconds(F.try_to_timestamp(text, F.lit(BATCH_TIME_FORMAT)))
    return F.when(seconds % RUN_SECONDS == 0, F.floor(seconds / RUN_SECONDS))


def missed_runs(batches: DataFrame) -> DataFrame:
    """Stretches of scheduled runs without any batch, between the first and the last run.

    Only distinct run times are put in order, at most 35,136 a year.
    """
    due = batches.select(run_number(F.col("batch_id")).alias("run")).where("run is not null").distinct()
    gaps = due.withColumn("next", F.lead("run").over(Window.orderBy("run"))).where("next > run + 1")
    at = lambda run: F.timestamp_seconds(run * RUN_SECONDS)
    name = lambda run: F.concat(F.lit("price_"), F.date_format(at(run), BATCH_TIME_FORMAT))
    first, last = F.col("run") + 1, F.col("next") - 1
    return gaps.select(
        at(first).cast("timestamp_ntz").alias("first_missed_at"), at(last).cast("timestamp_ntz").alias("last_missed_at"),
        (last - first + 1).alias("runs"), name(first).alias("first_batch_id"), name(last).alias("last_batch_id"))


def alert_digest(alerts: DataFrame) -> DataFrame:
    """The alerts of each batch as one text, a line for each, in topic order."""
    line = F.replace("alert_text", F.lit("\n"), F.lit(" | ")).alias("line")
    lines = F.array_sort(F.collect_list(F.struct("partition", "offset", line)))
    return alerts.groupBy("batch_id").agg(F.count("*").alias("alerts"), F.array_join(F.transform(lines, lambda x: x["line"]), "\n").alias("digest"))
