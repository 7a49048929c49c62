"""Reports that compare sources or follow them over time."""

from __future__ import annotations

import re
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentlake.functions import safe_double, safe_int, trim_spaces

#: Languages whose market is compared.
LANGUAGES = ("python", "java", "javascript", "typescript", "go", "scala", "rust", "kotlin", "c#", "php", "swift", "dart")


def salary_by_remote_work(pay: DataFrame) -> DataFrame:
    """Respondents with a finite yearly pay in US dollars, and its mean, per remote-work answer and country."""
    amount = F.col("ConvertedCompYearly")
    return (pay.where(amount.isNotNull() & ~F.isnan(amount) & (F.abs(amount) != float("inf")))
            .groupBy(trim_spaces("RemoteWork").alias("remote_work"), trim_spaces("Country").alias("country"))
            .agg(F.count(F.lit(1)).alias("developer_count"), F.avg(amount).alias("avg_salary_yearly")))


def repository_star_growth(repositories: DataFrame) -> DataFrame:
    """Stars of each repository on its first and last collected day, for those seen on two days or more.

    A day's stars are the highest number among its rows; days without a readable number don't count.
    """
    days = (repositories.groupBy("id", "collection_date")
            .agg(F.max(safe_int("stargazers_count")).alias("stars"), F.min(trim_spaces("full_name")).alias("name"))
            .where(F.col("stars").isNotNull()))
    ends = days.groupBy("id").agg(
        F.count(F.lit(1)).alias("days"), F.min(F.struct("collection_date", "stars")).alias("a"),
        F.max(F.struct("collection_date", "stars", "name")).alias("z")).where("days >= 2")
    return ends.select(
        F.col("id").alias("repository_id"), F.col("z.name").alias("full_name"), F.col("a.collection_date").alias("first_day"),
        F.col("z.collection_date").alias("last_day"), F.col("a.stars").alias("first_stars"), F.col("z.stars").alias("last_stars"),
        (F.col("z.stars").cast("long") - F.col("a.stars")).alias("stars_gained"))


NAMED_FIELDS = ("company", "location", "category")


def standard_names(silver_jobs: DataFrame) -> DataFrame:
    """Every company, location and category name of the postings with the spelling to use for it.

    Names are the same if they differ only in case and white space.  The spelling that most postings
    bear wins, then the smallest.
    """
    names = silver_jobs.select(F.explode(F.array(*(
        F.struct(F.lit(f).alias("field"), F.col(f).alias("found_name")) for f in NAMED_FIELDS))).alias("n")).select("n.*")
    counted = names.where(F.col("found_name").isNotNull()).groupBy("field", "found_name").agg(
        F.count(F.lit(1)).alias("posting_count"))
    tidy = F.btrim(F.regexp_replace("found_name", "[\\t-\\r \\x{A0}]+", " "), F.lit(" "))
    counted = counted.withColumn("tidy", tidy).withColumn("name_key", F.lower("tidy"))
    spellings = counted.groupBy("field", "name_key", "tidy").agg(F.sum("posting_count").alias("n"))
    chosen = spellings.groupBy("field", "name_key").agg(
        F.min(F.struct((-F.col("n")).alias("rank"), F.col("tidy"))).getField("tidy").alias("standard_name"))
    return counted.join(chosen, ["field", "name_key"]).select("field", "found_name", "standard_name", "posting_count")


def use_standard_names(silver_jobs: DataFrame, names: DataFrame) -> DataFrame:
    """The postings with standard names in place of the ones found."""
    out = silver_jobs
    for field in NAMED_FIELDS:
        own = names.where(F.col("field") == field).select(F.col("found_name").alias(field), F.col("standard_name").alias("_standard"))
        out = out.join(own, field, "left").withColumn(field, F.col("_standard")).drop("_standard")
    return out.select(*silver_jobs.columns)


def _fold(text: Column | str) -> Column:
    """A to Z in lower case, and nothing else changed."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _people(survey: DataFrame, column: str, name: str) -> DataFrame:
    """Different respondents who list each language."""
    listed = F.array_distinct(F.transform(F.split(_fold(column), ";"), lambda part: F.btrim(part, F.lit(" "))))
    return (survey.select("ResponseId", F.explode(F.array_intersect(listed, F.array(*map(F.lit, LANGUAGES)))).alias("language"))
            .groupBy("language").agg(F.countDistinct("ResponseId").alias(name)))


def language_market(popularity: DataFrame, survey: DataFrame, postings: DataFrame) -> DataFrame:
    """Repositories, stars, developers and adverts of each compared language, all of them listed.

    An advert names a language if its title or description holds the name with no letter, digit,
    underscore, # or + directly beside it.
    """
    edge = r"[\p{L}\p{Nd}_#+]"
    names = "|".join(re.escape(name) for name in sorted(LANGUAGES, key=len, reverse=True))
    pattern = F.lit(f"(?<!{edge})(?:{names})(?!{edge})")
    found = [F.coalesce(F.regexp_extract_all(_fold(c), pattern, F.lit(0)), F.array().cast("array<string>"))
             for c in ("title", "description")]
    adverts = (postings.select("id", F.explode(F.array_union(*found)).alias("language"))
               .groupBy("language").agg(F.countDistinct("id").alias("advert_count")))
    tables = [popularity.select("language", "repo_count", "avg_stars"), _people(survey, "LanguageHaveWorkedWith", "developers_using"),
              _people(survey, "LanguageWantToWorkWith", "developers_wanting"), adverts]
    every = popularity.sparkSession.createDataFrame([(name,) for name in LANGUAGES], "language string")
    return reduce(lambda left, right: left.join(right, "language", "left"), tables, every).fillna(
        0, ["repo_count", "developers_using", "developers_wanting", "advert_count"])


def hourly_repo_activity(events: DataFrame) -> DataFrame:
    """Different events per repository and UTC hour of their creation, however often each arrived."""
    created = F.when(F.col("created_at").rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ$"),
                     F.try_to_timestamp("created_at", F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")))
    hour = F.timestamp_seconds(F.floor(F.unix_seconds(created) / 3600) * 3600)
    return events.groupBy(hour.alias("hour"), "repo_name").agg(F.countDistinct("event_id").alias("event_count"))


def language_moves(survey: DataFrame) -> DataFrame:
    """Developers who leave one language and take up another, per pair, and their share of the first one's users.

    A developer leaves what they worked with and don't want any more, and takes up what they only want.
    """
    def listed(column: str) -> Column:
        names = F.transform(F.split(_fold(column), ";"), lambda part: F.btrim(part, F.lit(" ")))
        return F.coalesce(F.array_distinct(F.filter(names, lambda n: ~n.isin("", "na"))), F.array().cast("array<string>"))

    people = (survey.select("ResponseId", listed("LanguageHaveWorkedWith").alias("used"), listed("LanguageWantToWorkWith").alias("wanted"))
              .dropDuplicates(["ResponseId"]))
    users = people.select(F.explode("used").alias("from_language")).groupBy("from_language").agg(F.count(F.lit(1)).alias("users"))
    moves = (people.select(F.explode(F.array_except("used", "wanted")).alias("from_language"), F.array_except("wanted", "used").alias("new"))
             .select("from_language", F.explode("new").alias("to_language"))
             .groupBy("from_language", "to_language").agg(F.count(F.lit(1)).alias("developer_count")))
    return moves.join(users, "from_language").select(
        "from_language", "to_language", "developer_count", (F.col("developer_count") / F.col("users")).alias("user_share"))


#: Searched countries with their currency and their name in the survey.
COUNTRIES = (("fr", "EUR", "France"), ("gb", "GBP", "United Kingdom of Great Britain and Northern Ireland"), ("de", "EUR", "Germany"),
             ("nl", "EUR", "Netherlands"), ("be", "EUR", "Belgium"), ("us", "USD", "United States of America"))


def stated_salaries(postings: DataFrame) -> DataFrame:
    """The highest lower salary bound that an advert's employer states, per country and advert id."""
    amount = safe_double("salary_min")
    stated = (amount > 0) & (amount < float("inf")) & ~F.col("salary_is_predicted").eqNullSafe("1")
    return postings.where(stated).groupBy("search_country", "id").agg(F.max(amount).alias("salary"))


def advertised_and_earned_pay(postings: DataFrame, pay: DataFrame) -> DataFrame:
    """What adverts offer and developers earn per searched country, both in US dollars.

    The survey's own conversions give the exchange rates.  All countries are listed; what nobody states is null.
    """
    def amount(column: str) -> Column:
        return F.when((F.col(column) > 0) & (F.col(column) < float("inf")), F.col(column))

    pay = pay.select("Currency", trim_spaces("Country").alias("country"), amount("CompTotal").alias("own"),
                     amount("ConvertedCompYearly").alias("usd"))
    rates = pay.where("own is not null and usd is not null").groupBy(F.col("Currency").alias("currency")).agg(
        (F.sum("usd") / F.sum("own")).alias("usd_rate"))
    earned = pay.where("usd is not null").groupBy("country").agg(
        F.count(F.lit(1)).alias("developer_count"), F.avg("usd").alias("developer_pay"))
    offered = stated_salaries(postings).groupBy("search_country").agg(
        F.count(F.lit(1)).alias("advert_count"), F.avg("salary").alias("offer"))
    countries = postings.sparkSession.createDataFrame(COUNTRIES, "search_country string, currency string, country string")
    return (countries.join(rates, "currency", "left").join(offered, "search_country", "left").join(earned, "country", "left")
            .fillna(0, ["advert_count", "developer_count"])
            .select("search_country", "usd_rate", "advert_count", (F.col("offer") * F.col("usd_rate")).alias("advert_pay"),
                    "developer_count", "developer_pay"))
