"""Network planning: onward connections at each destination and seats expected per airport."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import hours_between
from tarmac.plans.customers import month_number
from tarmac.workspace import materialize


def _with_other(offers: DataFrame, *keys: str) -> DataFrame:
    """Add ``other``: the next offer of the same ``keys`` that goes to another airport."""
    latest_first = Window.partitionBy(*keys).orderBy(F.col("offer").desc())
    following = F.lag("offer").over(latest_first)
    turned = offers.withColumn("_turn", F.when(following["to"] != F.col("offer.to"), following))
    so_far = latest_first.rowsBetween(Window.unboundedPreceding, 0)
    return turned.withColumn("other", F.last("_turn", ignorenulls=True).over(so_far)).drop("_turn")


def onward_connections(flights: DataFrame) -> DataFrame:
    """For every flight, the first onward flight from its destination that does not lead back.

    Of the flights leaving an airport after some moment, only the first and the first to another
    destination than that one can be the answer, whatever airport is ruled out. Both are carried
    backwards in time by windows over one airport's day; what later days offer comes from a table
    with one row per airport and day. So no task holds more than a day of one airport.
    """
    arrival = F.col("departing_timestamp") + F.make_dt_interval(F.lit(0), F.col("duration_hours").cast("int"))
    rows = flights.select("flight_id", "departure_airport", "destination_airport", arrival.alias("arrival_timestamp"))
    landed = rows.where("arrival_timestamp is not null").select(
        "*", F.col("destination_airport").alias("airport"), F.to_date("arrival_timestamp").alias("day"),
        F.col("arrival_timestamp").alias("at"), F.lit(1).alias("lands"),
    )
    leaving = flights.where("departing_timestamp is not null").groupBy(
        F.col("departure_airport").alias("airport"), F.col("departing_timestamp").alias("at"), F.col("destination_airport").alias("to")
    ).agg(F.min("flight_id").alias("flight"))
    offers = _with_other(
        leaving.select("airport", F.to_date("at").alias("day"), "at", F.lit(0).alias("lands"), F.struct("at", "flight", "to").alias("offer")),
        "airport", "day",
    )

    same_day = Window.partitionBy("airport", "day").orderBy(F.desc("at"), "lands", F.desc("offer"))
    seen = F.last(F.when(F.col("lands") == 0, F.struct("offer", "other")), ignorenulls=True)
    met = landed.unionByName(offers, allowMissingColumns=True).withColumn(
        "today", seen.over(same_day.rowsBetween(Window.unboundedPreceding, 0))
    ).where("lands = 1").drop("offer", "other", "at", "lands")

    first = offers.groupBy("airport", "day").agg(F.min(F.struct("offer", "other")).alias("first"))
    two = first.select("airport", "day", F.explode(F.array("first.offer", "first.other")).alias("offer")).where("offer is not null")
    opening = _with_other(two, "airport").groupBy("airport", "day").agg(F.min(F.struct("offer", "other")).alias("opening"))
    days = opening.unionByName(landed.select("airport", "day").distinct(), allowMissingColumns=True)
    days = days.groupBy("airport", "day").agg(F.max("opening").alias("opening"))
    after = Window.partitionBy("airport").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("airport", "day", F.last("opening", ignorenulls=True).over(after).alias("later"))

    choices = [F.col(c) for c in ("today.offer", "today.other", "later.offer", "later.other")]
    onward = F.coalesce(*[F.when(c["to"] != F.col("departure_airport"), c) for c in choices])
    found = met.join(days, ["airport", "day"], "left").select(*rows.columns, onward.alias("onward"))
    return found.unionByName(rows.where("arrival_timestamp is null"), allowMissingColumns=True).select(
        *rows.columns,
        F.col("onward.flight").alias("onward_flight_id"),
        F.col("onward.at").alias("onward_timestamp"),
        F.col("onward.to").alias("onward_airport"),
        hours_between("arrival_timestamp", "onward.at").alias("wait_hours"),
    )


def seat_forecast(fact: DataFrame, horizon: int = 12) -> DataFrame:
    """Seats per departure airport for the next ``horizon`` months, and for the last ones as a test.

    Single airports sell too few seats a month to show a trend of their own. So a straight line is
    fitted to the whole network's monthly seats, and each airport gets its past share of that line.
    The backtest fits on the months before it only. Months without a booking count as 0.
    """
    month = month_number(F.to_date("departing_timestamp")).alias("month")
    monthly = materialize(
        fact.groupBy("departure_airport", month).agg(F.sum(F.coalesce("quantity", F.lit(0))).cast("bigint").alias("seats"))
    )
    first, last = monthly.agg(F.min("month"), F.max("month")).first()
    if last is None:
        first = last = 0
    airports = monthly.select("departure_airport").distinct()
    parts = []
    for part, start in (("backtest", last - horizon + 1), ("forecast", last + 1)):
        known = monthly.where(F.col("month") < start)
        network = known.groupBy("month").agg(F.sum("seats").alias("seats"))
        calendar = fact.sparkSession.range(first, start).select(F.col("id").cast("int").alias("month"))
        seats = F.coalesce("seats", F.lit(0))
        line = calendar.join(network, "month", "left").agg(
            F.avg("month").alias("middle"), F.avg(seats).alias("level"), F.regr_slope(seats, F.col("month")).alias("slope"), F.sum(seats).alias("total")
        ).first()
        expected = F.lit(line.level or 0.0) + F.lit(line.slope or 0.0) * (F.col("month") - F.lit(line.middle or 0.0))
        share = known.groupBy("departure_airport").agg((F.sum("seats") / F.lit(float(line.total or 1))).alias("share"))
        asked = airports.select("departure_airport", F.explode(F.sequence(F.lit(start), F.lit(start + horizon - 1))).alias("month"))
        actual = F.coalesce("seats", F.lit(0)) if part == "backtest" else F.lit(None)
        parts.append(
            asked.join(share, "departure_airport", "left").join(monthly, ["departure_airport", "month"], "left").select(
                "departure_airport",
                F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)).alias("month"),
                F.lit(part).alias("part"),
                actual.cast("bigint").alias("seats"),
                F.greatest(F.lit(0.0), F.coalesce("share", F.lit(0.0)) * expected).alias("predicted_seats"),
            )
        )
    return parts[0].unionByName(parts[1])


# Of each set of destinations, so many at a time are paired with the others in one row.
PAIRED_AT_ONCE = 100
_DIGITS = 18


def _pair_counts(fact: DataFrame) -> DataFrame:
    """``customers`` who belong to both ``a`` and ``b``, for ``a`` up to ``b`` in code point order.

    Customers with the same destinations are counted together first. An account with very many
    destinations is cut into blocks that go to different tasks, so none makes all its pairs.
    """
    belongs = fact.where(F.col("customer_id").isNotNull() & F.col("destination_airport").isNotNull())
    sets = belongs.select("customer_id", "destination_airport").distinct().groupBy("customer_id")
    sets = sets.agg(F.array_sort(F.collect_list("destination_airport")).alias("all")).groupBy("all").agg(F.count("*").alias("n"))
    starts = F.explode(F.sequence(F.lit(1), F.size("all"), F.lit(PAIRED_AT_ONCE)))
    blocks = sets.select("all", "n", starts.alias("start")).select(
        "n", "start", F.slice("all", F.col("start"), F.lit(PAIRED_AT_ONCE)).alias("firsts"), F.slice("all", F.col("start"), F.size("all")).alias("others")
    )
    # A fixed number of partitions: blocks are small, but what is made of them is not.
    tasks = int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = blocks.repartition(tasks, "start", "firsts", "n").select("n", "others", F.explode("firsts").alias("a")).select("n", "a", F.explode("others").alias("b"))
    return pairs.where("a <= b").groupBy("a", "b").agg(F.sum("n").alias("customers"))


def destination_affinity(fact: DataFrame, top: int = 10) -> DataFrame:
    """For each destination, the ``top`` others that share most of its customers.

    Similarity is the number of customers of both over the number of customers of either. Equal
    ones go by airport code. Fractions are compared by 36 digits, which tells apart any two whose
    denominators are below 10**18. Rows without a customer do not count.
    """
    counts = materialize(_pair_counts(fact))
    sizes = counts.where("a = b").select("a", "customers")
    shared = counts.where("a < b").join(sizes.toDF("a", "of_a"), "a").join(sizes.toDF("b", "of_b"), "b")
    shared = shared.withColumn("either", F.expr("of_a + of_b - customers"))
    sides = F.explode(F.array(F.struct(F.col("a").alias("from"), F.col("b").alias("to")), F.struct(F.col("b").alias("from"), F.col("a").alias("to"))))
    scale = f"cast(1e{_DIGITS} as decimal({_DIGITS + 1},0))"
    both = shared.select(
        sides.alias("side"), "customers", (F.col("customers") / F.col("either")).alias("similarity"),
        F.expr(f"(customers * {scale}) div either").alias("digits"),
        F.expr(f"(((customers * {scale}) % either) * {scale}) div either").alias("more_digits"),
    )
    best = Window.partitionBy("side.from").orderBy(F.desc("digits"), F.desc("more_digits"), "side.to")
    ranked = both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select(F.col("side.from").alias("destination_airport"), "rank", F.col("side.to").alias("also_airport"), "customers", "similarity")


def aircraft_needed(flights: DataFrame) -> DataFrame:
    """The fewest aircraft that must stand at each airport at first, so that every flight can be flown.

    That is the most by which departures ever exceed arrivals; ``peak_timestamp`` is the first moment
    at which they do. An aircraft can leave again at the moment it arrives. Running totals are made
    within one airport's day, and over its days, so no task holds all flights of an airport.
    """
    flown = flights.select("flight_id", "departure_airport", "destination_airport", "departing_timestamp", "duration_hours")
    flown = flown.dropna(subset=["departing_timestamp", "duration_hours"]).distinct()
    arrival = F.col("departing_timestamp") + F.make_dt_interval(F.lit(0), F.col("duration_hours").cast("int"))
    ends = F.inline(F.array(
        F.struct(F.col("departure_airport").alias("airport_code"), F.col("departing_timestamp").alias("at"), F.lit(1).alias("leaves")),
        F.struct(F.col("destination_airport").alias("airport_code"), arrival.alias("at"), F.lit(0).alias("leaves")),
    ))
    moments = materialize(flown.select(ends).groupBy("airport_code", "at").agg(F.sum("leaves").alias("departures"), F.sum(1 - F.col("leaves")).alias("arrivals")))
    missing = F.sum(F.col("departures") - F.col("arrivals"))
    earlier = Window.partitionBy("airport_code").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy("airport_code", F.to_date("at").alias("day")).agg(missing.alias("net"))
    days = days.select("airport_code", "day", F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("before"))
    so_far = Window.partitionBy("airport_code", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = moments.withColumn("day", F.to_date("at")).withColumn("today", missing.over(so_far)).join(days, ["airport_code", "day"])
    peak = F.min(F.struct((-F.col("before") - F.col("today")).alias("spare"), "at"))
    totals = running.groupBy("airport_code").agg(F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"), peak.alias("peak"))
    return totals.select(
        "airport_code", "departures", "arrivals", F.greatest(-F.col("peak.spare"), F.lit(0)).alias("aircraft"),
        F.when(F.col("peak.spare") < 0, F.col("peak.at")).alias("peak_timestamp"),
    )


LONGEST_CHANGE_HOURS = 24
# One task makes and compares about so many journeys.
JOURNEYS_PER_TASK = 500_000


def _journey_tasks(timed: DataFrame) -> int:
    """How many tasks share the journeys: those through a busy airport grow with the square of its flights."""
    airports = timed.select("destination_airport").distinct().count()
    ends = F.inline(F.array(
        F.struct(F.col("departure_airport").alias("airport"), F.to_date("departing_timestamp").alias("day"), F.lit(1).alias("leaves")),
        F.struct(F.col("destination_airport").alias("airport"), F.to_date("lands").alias("day"), F.lit(0).alias("leaves")),
    ))
    days = timed.select("flight_class", ends).groupBy("airport", "flight_class", "day").agg(F.sum("leaves").alias("leave"), F.sum(1 - F.col("leaves")).alias("land"))
    direct, changed = days.agg(F.sum("leave"), F.sum(F.col("land") * F.least("leave", F.lit(airports)))).first()
    least = int(timed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, ((direct or 0) + (changed or 0)) // JOURNEYS_PER_TASK + 1)


def cheapest_fares(flights: DataFrame) -> DataFrame:
    """For every airport pair, class and month of departure, the lowest fare, direct or with one change.

    The second flight leaves at most a day after the first one lands: on the same day from then on, or
    on the next day up to the same hour. If the same day's clock runs backwards, both mean the flights
    up to an hour. Of one route's day only those cheaper than all before them can be the answer, each
    until the next one. So a first flight meets one flight per day and place that can be reached, and
    the journeys are only sorted once. Equal fares: direct first, then by the airport of change.
    """
    lands = F.col("departing_timestamp") + F.make_dt_interval(F.lit(0), F.col("duration_hours").cast("int"))
    timed = flights.where("departing_timestamp is not null").groupBy(
        "departure_airport", "destination_airport", "flight_class", "departing_timestamp", lands.alias("lands")
    ).agg(F.min("price_baht").alias("price_baht"))
    timed = materialize(timed)
    tasks = _journey_tasks(timed)
    month = F.trunc(F.to_date("departing_timestamp"), "month").cast("date").alias("month")

    def on_both_days(same: Column, following: Column) -> Column:
        """Rows of ``day``, ``same_day`` and ``clock`` for a moment on the day of landing and one on the next."""
        day, next_day = F.to_date(same), F.to_date(following)
        return F.inline(F.array(
            F.struct(day.alias("day"), F.lit(True).alias("same_day"), (day.cast("timestamp_ntz") - same).alias("clock")),
            F.struct(next_day.alias("day"), F.lit(False).alias("same_day"), (following - next_day.cast("timestamp_ntz")).alias("clock")),
        ))

    change = ["via", "flight_class", "day", "same_day"]
    leaves, latest = F.col("departing_timestamp"), F.col("lands") + F.make_dt_interval(F.lit(0), F.lit(LONGEST_CHANGE_HOURS))
    firsts = timed.where("lands is not null").select(
        F.col("departure_airport").alias("start"), F.col("destination_airport").alias("via"), "flight_class", month,
        F.col("price_baht").alias("paid"), on_both_days(F.col("lands"), latest),
    ).repartition(tasks, *change)
    seconds = timed.select(
        F.col("departure_airport").alias("via"), F.col("destination_airport").alias("end"), "flight_class",
        F.col("price_baht").alias("fare"), on_both_days(leaves, leaves),
    ).withColumnRenamed("clock", "since").repartition(tasks, *change)
    in_turn = Window.partitionBy(*change, "end").orderBy("since", "fare")
    lowest = F.min("fare").over(in_turn.rowsBetween(Window.unboundedPreceding, -1))
    seconds = seconds.withColumn("lowest", lowest).where("lowest is null or fare < lowest").withColumn("until", F.lead("since").over(in_turn))

    changed = firsts.join(seconds, change).where("end != start and since <= clock and (until is null or clock < until)").select(
        F.col("start").alias("departure_airport"), F.col("end").alias("destination_airport"), "flight_class", "month",
        F.struct((F.col("paid") + F.col("fare")).alias("price_baht"), F.lit(1).alias("stops"), F.col("via").alias("via_airport")).alias("best"),
    )
    direct = timed.select("departure_airport", "destination_airport", "flight_class", month, F.struct("price_baht", F.lit(0).alias("stops"), F.lit(None).cast("string").alias("via_airport")).alias("best"))
    keys = ["departure_airport", "destination_airport", "flight_class", "month"]
    return direct.union(changed).repartition(tasks, *keys).groupBy(*keys).agg(F.min("best").alias("best")).select(*keys, "best.*")
