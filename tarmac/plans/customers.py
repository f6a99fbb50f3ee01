"""Customer reports: cohorts of first bookings, campaign scores, shared identities and likely returns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.timestamps import epoch_micros
from tarmac.operators.aggregates import revenue
from tarmac.operators.components import connected_components
from tarmac.operators.ranking import score_by_rank
from tarmac.operators.skew import salted_join
from tarmac.workspace import materialize


def month_number(day: Column) -> Column:
    """Months since year 0, so that a difference counts calendar months."""
    return F.year(day) * 12 + F.month(day) - 1


def booking_cohorts(fact: DataFrame) -> DataFrame:
    """Of the customers who first booked in a month, how many booked in each later month.

    A customer is reduced to the set of months with a booking before the shuffle, so an account
    with any number of bookings moves at most one row per task.
    """
    month = F.trunc(F.to_date("booking_timestamp"), "month")
    per_customer = fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.collect_set(month).alias("months"))
    active = per_customer.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    later = month_number(F.col("month")) - month_number(F.col("cohort_month"))
    counts = active.groupBy("cohort_month", later.alias("months_later")).agg(F.count(F.lit(1)).alias("customers"))
    # Every customer of a cohort booked in its first month.
    everyone = F.max(F.when(F.col("months_later") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_customers", everyone).withColumn("share", F.col("customers") / F.col("cohort_customers"))


def customer_rfm(fact: DataFrame) -> DataFrame:
    """Every customer's last booking, number of bookings and spend, each scored from 1 to 5.

    A score is 1 plus the whole fifths of all customers that have a strictly smaller value, so
    equal values share a score.
    """
    scored = materialize(
        fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
            F.max("booking_timestamp").alias("last_booking"),
            F.count(F.lit(1)).alias("bookings"),
            F.coalesce(F.sum(revenue()), F.lit(0)).cast("bigint").alias("spend_baht"),
        )
    )
    scored = scored.withColumn("_last", epoch_micros("last_booking"))
    for value, score in (("_last", "recency_score"), ("bookings", "frequency_score"), ("spend_baht", "spend_score")):
        scored = score_by_rank(scored, value, score)
    return scored.drop("_last")


def customer_identities(customers: DataFrame) -> DataFrame:
    """For every customer id, the smallest id of the same person and how many ids that person has.

    Ids belong together if they share an email or a phone, directly or through others. Emails are
    compared without blanks and line breaks around them and without regard to the case of A-Z,
    phones by their digits. An empty value links nobody.
    """
    email = F.translate(F.btrim("email", F.lit(" \t\r\n")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    phone = F.regexp_replace("phone", "[^0-9]", "")
    # A first letter keeps emails and phones apart.
    known = F.array(F.when(email != "", F.concat(F.lit("e"), email)), F.when(phone != "", F.concat(F.lit("p"), phone)))
    contacts = materialize(customers.select("customer_id", F.explode(known).alias("contact")).where("contact is not null").distinct())
    # Everyone with a contact is linked to the first of them, never each to each.
    shared = contacts.groupBy("contact").agg(F.min("customer_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    people = connected_components(salted_join(contacts, materialize(shared), "contact"), "customer_id", "first")

    ids = customers.select("customer_id").distinct().join(people, F.col("customer_id") == F.col("node"), "left")
    ids = materialize(ids.select("customer_id", F.coalesce("root", "customer_id").alias("person_id")))
    accounts = materialize(ids.groupBy("person_id").agg(F.count("*").alias("accounts")))
    return salted_join(ids, accounts, "person_id").select("customer_id", "person_id", "accounts")


# Bookings from this number on say no more about a customer's return.
BOOKINGS_COUNTED = 10
# Months since the last booking at which customers are told apart.
MONTHS_SINCE = (3, 6, 12)
# A share among few customers is drawn towards that of a wider group, as if it had so many more.
PRIOR_CUSTOMERS = 200


def repeat_booking_forecast(fact: DataFrame, months: int = 12) -> DataFrame:
    """How likely each customer is to book again within ``months``, and the same for the last ones as a test.

    The estimate is the share of earlier customers with as many bookings, and as long since the
    last one, who did return. The backtest knows only rows up to the moment from which it predicts.
    Without earlier customers to learn from, the estimate is 0.5.
    """
    rows = fact.where(F.col("customer_id").isNotNull())
    ends = rows.agg(*[(F.max("booking_timestamp") - F.make_ym_interval(F.lit(0), F.lit(back))).cast("string") for back in (2 * months, months, 0)]).first()
    learn, test, last = (F.lit(end).cast("timestamp_ntz") for end in ends)

    def state(end: Column) -> Column:
        """A customer's bookings up to ``end``, and the months since the last of them in bands."""
        latest = F.max(F.when(F.col("booking_timestamp") <= end, F.col("booking_timestamp")))
        since = [(latest <= end - F.make_ym_interval(F.lit(0), F.lit(m))).cast("int") for m in MONTHS_SINCE]
        return F.struct(F.count_if(F.col("booking_timestamp") <= end).alias("n"), sum(since[1:], since[0]).alias("since"))

    per_customer = materialize(rows.groupBy("customer_id").agg(state(learn).alias("learn"), state(test).alias("test"), state(last).alias("last")))
    parts = []
    for part, known, asked, later in (("backtest", "learn", "test", "last"), ("forecast", "test", "last", None)):
        following = "test" if known == "learn" else "last"
        returned = (F.col(f"{following}.n") > F.col(f"{known}.n")).cast("int")
        bookings = F.least(F.col(f"{known}.n"), F.lit(BOOKINGS_COUNTED))
        seen = per_customer.where(F.col(f"{known}.n") > 0).groupBy(bookings.alias("n"), F.col(f"{known}.since").alias("since"))
        cells = seen.agg(F.sum(returned).alias("returned"), F.count("*").alias("customers"))
        by_bookings = cells.groupBy("n").agg((F.sum("returned") / F.sum("customers")).alias("share"))
        rate = (F.col("returned") + PRIOR_CUSTOMERS * F.col("share")) / (F.col("customers") + PRIOR_CUSTOMERS)
        # There are at most BOOKINGS_COUNTED * (len(MONTHS_SINCE) + 1) cells.
        rates = F.broadcast(cells.join(F.broadcast(by_bookings), "n").select("n", "since", rate.alias("rate")))
        people = per_customer.where(F.col(f"{asked}.n") > 0).select(
            "customer_id", F.lit(part).alias("part"),
            (F.col(f"{later}.n") > F.col(f"{asked}.n") if later else F.lit(None)).cast("int").alias("rebooked"),
            F.least(F.col(f"{asked}.n"), F.lit(BOOKINGS_COUNTED)).alias("n"), F.col(f"{asked}.since").alias("since"),
        )
        found = people.join(rates, ["n", "since"], "left").join(F.broadcast(by_bookings), "n", "left")
        parts.append(found.select("customer_id", "part", "rebooked", F.coalesce("rate", "share", F.lit(0.5)).alias("probability")))
    return parts[0].unionByName(parts[1])
