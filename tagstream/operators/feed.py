"""Jobs over the landed status feed: routing, cleaning and status-level statistics.

A feed row is a status (``id`` set) or a notice (``id`` NULL, one notice column
set). A status can be delivered more than once. "One per distinct id" means one
row per id whose fields are those of the id's first delivery (``status_facts``),
so reports agree with each other even where deliveries disagree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tagstream.functions.quantiles import nearest_rank_percentiles
from tagstream.functions.text import letter_digit_tokens, mentions, phrase_words, words

NOTICE_KINDS = (  # notice column and its kind, in order of precedence
    ("delete_notice", "delete"),
    ("limit_notice", "limit"),
    ("scrub_geo", "scrub_geo"),
    ("stall_warning", "warning"),
)


def statuses(feed: DataFrame) -> DataFrame:
    """Feed rows that are statuses (id set)."""
    return feed.where(F.col("id").isNotNull())


def notice_kind() -> Column:
    """The kind of a notice row, by the first notice column that is set."""
    kind = F.lit(None).cast("string")
    for column, name in reversed(NOTICE_KINDS):
        kind = F.when(F.col(column).isNotNull(), F.lit(name)).otherwise(kind)
    return kind


def notices(feed: DataFrame) -> DataFrame:
    """Notice rows with their kind. They are reported, never applied to stored data."""
    return (feed.where(F.col("id").isNull()).withColumn("kind", notice_kind())
            .where(F.col("kind").isNotNull()))


def route_notices(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a mixed feed into (statuses, notices); one scan feeds both outputs."""
    return statuses(feed), notices(feed)


def filter_language(df: DataFrame, lang: str = "en") -> DataFrame:
    """Rows of one language code."""
    return df.where(F.col("lang") == lang)


def sample_hash(id_col: Column) -> Column:
    """First 8 hex digits of md5(decimal id) as an unsigned 32-bit number."""
    return F.conv(F.substring(F.md5(id_col.cast("string")), 1, 8), 16, 10).cast("long")


def sample_statuses(feed: DataFrame, fraction: float = 0.1) -> DataFrame:
    """A repeatable sample that depends only on the status id, never on partitioning."""
    return (statuses(feed).where(sample_hash(F.col("id")) < F.lit(fraction * 2 ** 32))
            .select("id", "received_at"))


def phrase_words_in_texts(feed: DataFrame, words: DataFrame) -> DataFrame:
    """(id, found): the given words (column token) that each status text holds, for texts that hold any.

    Words of no phrase end here, so later steps see narrow rows whatever the texts' lengths.
    """
    rows = statuses(feed).select("id", F.monotonically_increasing_id().alias("row"), "text")
    # The outer form keeps Catalyst from splitting every text a second time to drop those without words.
    tokens = rows.select("id", "row", F.explode_outer(F.array_distinct(letter_digit_tokens(F.col("text")))).alias("token"))
    return (tokens.join(words, "token", "left_semi").groupBy("row", "id")
            .agg(F.collect_list("token").alias("found")).select("id", "found"))


def keyword_candidates(feed: DataFrame, phrases: DataFrame) -> DataFrame:
    """Texts paired with the active phrases whose rarest word they hold, each with its words.

    A text is paired with a phrase through the phrase's rarest word alone, so a word common to
    many phrases pairs few. The phrase side is the small one, and Spark broadcasts it when its
    measured size allows.
    """
    wanted = (phrases.where(F.col("active")).select("phrase_id", phrase_words(F.col("phrase")).alias("words"))
              .withColumn("token", F.explode("words")))
    texts = phrase_words_in_texts(feed, wanted.select("token"))
    uses = texts.select(F.explode("found").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    rarest = (wanted.join(uses, "token", "left").groupBy("phrase_id", "words")
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)), "token"))["token"].alias("token")))
    return texts.withColumn("token", F.explode("found")).join(rarest, "token")


def filter_keywords(feed: DataFrame, phrases: DataFrame) -> DataFrame:
    """(id, phrase_id) for every active phrase all of whose words occur in one text of the status."""
    return keyword_candidates(feed, phrases).where(F.size(F.array_except("words", "found")) == 0).select("id", "phrase_id").distinct()


def first_value(column: Column, name: str, order: str = "received_at") -> Column:
    """The value on the earliest row; among rows tied on time a set value wins, then the smallest."""
    return F.min(F.struct(F.col(order), column.isNull(), column.alias("v")))["v"].alias(name)


def status_facts(rows: DataFrame, **columns: Column) -> DataFrame:
    """One row per status id: each column as on the id's first delivery, plus first_received_at.

    Deliveries of an id normally agree; where they do not, the earliest delivery
    decides. One hash aggregation, combined map-side, replaces a dropDuplicates.
    """
    return (statuses(rows).groupBy("id")
            .agg(F.min("received_at").alias("first_received_at"),
                 *[first_value(c, name) for name, c in columns.items()]))


def dedupe_feed_statuses(feed: DataFrame) -> DataFrame:
    """One row per status id: first receive time, number of deliveries, and the
    posting time, language and author of its first delivery."""
    counts = statuses(feed).groupBy("id").agg(
        first_value(F.col("created_at"), "created_at"),
        F.min("received_at").alias("first_received_at"),
        F.count(F.lit(1)).alias("n_deliveries"),
        first_value(F.col("lang"), "lang"),
        first_value(F.col("user.id"), "user_id"))
    return counts


def first_deliveries(feed: DataFrame) -> DataFrame:
    """One row per status id with its first receive time and its posting time."""
    return status_facts(feed, created_at=F.col("created_at"))


def apply_delete_notices(feed: DataFrame) -> DataFrame:
    """Statuses, with their first receive time, whose id no delete notice names."""
    deleted = (feed.where(F.col("delete_notice.status_id").isNotNull())
               .select(F.col("delete_notice.status_id").alias("id")))
    return (statuses(feed).groupBy("id").agg(F.min("received_at").alias("first_received_at"))
            .join(deleted, "id", "left_anti"))


def apply_scrub_geo(feed: DataFrame) -> DataFrame:
    """Blank the coordinates of statuses covered by a scrub-geo notice.

    Notices are first reduced to the highest covered status id per user, so the
    status side meets at most one notice row per user.
    """
    reach = (feed.where(F.col("scrub_geo.user_id").isNotNull()
                        & F.col("scrub_geo.up_to_status_id").isNotNull())
             .groupBy(F.col("scrub_geo.user_id").alias("_uid"))
             .agg(F.max("scrub_geo.up_to_status_id").alias("_up_to")))
    geotagged = (status_facts(feed.where(F.col("geo").isNotNull()), _geo=F.col("geo"), _uid=F.col("user.id"))
                 .select("id", F.col("_geo.latitude").alias("latitude"),
                         F.col("_geo.longitude").alias("longitude"), "_uid"))
    scrubbed = F.coalesce(F.col("id") <= F.col("_up_to"), F.lit(False))
    return (geotagged.join(reach, "_uid", "left")
            .select("id",
                    F.when(~scrubbed, F.col("latitude")).alias("latitude"),
                    F.when(~scrubbed, F.col("longitude")).alias("longitude"),
                    scrubbed.alias("scrubbed")))


def delays(feed: DataFrame) -> DataFrame:
    """Seconds from posting to first landing, one row per status id."""
    d = first_deliveries(feed)
    seconds = (F.unix_micros("first_received_at") - F.unix_micros("created_at")) / F.lit(1_000_000.0)
    return d.select("id", F.to_date("created_at").alias("created_date"), seconds.alias("delay_s"))


def delivery_latency(feed: DataFrame, qs=(0.5, 0.9, 0.99)) -> DataFrame:
    """Per UTC day of posting: number of statuses and exact nearest-rank delay percentiles."""
    ranks = nearest_rank_percentiles(delays(feed).where(F.col("delay_s").isNotNull()),
                                     ["created_date"], "delay_s", qs)
    names = {q: f"p{round(q * 100)}" for q in qs}
    return (ranks.groupBy("created_date", "n")
            .agg(*[F.max(F.when(F.col("q") == q, F.col("value"))).alias(name) for q, name in names.items()]))


def approx_latency_quantiles(feed: DataFrame, qs=(0.5, 0.9, 0.99, 0.999),
                             accuracy: int = 10_000) -> DataFrame:
    """Approximate delay percentiles; rank error about n / accuracy, mergeable sketches."""
    est = delays(feed).agg(F.percentile_approx("delay_s", [float(q) for q in qs], accuracy).alias("_est"))
    return est.select(F.posexplode("_est").alias("_i", "delay_s")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("_i") + 1).alias("q"), "delay_s")


def notice_counts_daily(feed: DataFrame) -> DataFrame:
    """Notices per UTC day of landing and kind."""
    return (notices(feed).groupBy(F.to_date("received_at").alias("received_date"), "kind")
            .agg(F.count(F.lit(1)).alias("n")))


def language_mix_daily(feed: DataFrame) -> DataFrame:
    """Statuses per UTC day of posting and language; a NULL language is its own group."""
    return (status_facts(feed, created_at=F.col("created_at"), lang=F.col("lang"))
            .groupBy(F.to_date("created_at").alias("created_date"), "lang").agg(F.count(F.lit(1)).alias("n")))


def account_age_profile(feed: DataFrame) -> DataFrame:
    """Statuses and distinct authors by the UTC year their account was created."""
    return (status_facts(feed.where(F.col("user").isNotNull()), _user=F.col("user"))
            .select(F.year("_user.created_at").alias("account_year"), F.col("_user.id").alias("uid"))
            .where(F.col("account_year").isNotNull())
            .groupBy("account_year")
            .agg(F.count(F.lit(1)).alias("n_statuses"), F.count_distinct("uid").alias("n_users")))


def geotagged_by_cell(feed: DataFrame) -> DataFrame:
    """Geotagged statuses per one-degree cell (floor of latitude and longitude)."""
    located = feed.where(F.col("geo.latitude").isNotNull() & F.col("geo.longitude").isNotNull())
    return (status_facts(located, _geo=F.col("geo"))
            .select(F.floor("_geo.latitude").cast("int").alias("cell_lat"),
                    F.floor("_geo.longitude").cast("int").alias("cell_lon"))
            .groupBy("cell_lat", "cell_lon").agg(F.count(F.lit(1)).alias("n")))


def namesake_names(feed: DataFrame) -> DataFrame:
    """Display names used by at least two account ids, with accounts and statuses under them."""
    return (statuses(feed).where(F.col("user.name").isNotNull() & F.col("user.id").isNotNull())
            .groupBy(F.col("user.name").alias("user_name"))
            .agg(F.count_distinct("user.id").alias("n_accounts"), F.count_distinct("id").alias("n_statuses"))
            .where(F.col("n_accounts") >= 2))


def repeated_texts(feed: DataFrame, min_statuses: int = 5) -> DataFrame:
    """Non-empty texts posted under at least min_statuses status ids, with their distinct authors."""
    return (statuses(feed).where(F.col("text").isNotNull() & (F.col("text") != ""))
            .groupBy("text")
            .agg(F.count_distinct("id").alias("n_statuses"), F.count_distinct("user.id").alias("n_users"))
            .where(F.col("n_statuses") >= min_statuses))


def top_k(df: DataFrame, key: str, k: int, count_name: str = "n") -> DataFrame:
    """Global top-k by count, ties by key; planned as a partial top-k, not a global sort."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
            .orderBy(F.col(count_name).desc(), F.col(key).asc()).limit(k))


def ranked_within(df: DataFrame, groups: list[str], key: str, k: int, count_name: str = "n") -> DataFrame:
    """Top-k keys by count within each group, as rank 1..k; ties by key ascending.

    The rank filter lets Catalyst insert a per-partition group limit before the
    window shuffle.
    """
    counts = df.groupBy(*groups, key).agg(F.count(F.lit(1)).alias(count_name))
    w = Window.partitionBy(*groups).orderBy(F.col(count_name).desc(), F.col(key).asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(*groups, "rank", key, count_name))


def top_mentions(feed: DataFrame, k: int = 10) -> DataFrame:
    """The k most mentioned handles, one count per occurrence."""
    texts = status_facts(feed, text=F.col("text"))
    return top_k(texts.select(F.explode(mentions(F.col("text"))).alias("handle")), "handle", k)


def plain_words(texts: DataFrame, *columns: str) -> DataFrame:
    """The given columns and each word of `text`; hashtags, mentions and links are left out."""
    w = F.col("word")
    return (texts.select(*columns, F.explode(words(F.col("text"))).alias("word"))
            .where(~(w.startswith("#") | w.startswith("@") | w.startswith("http"))))


def top_words_in_posts(feed: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent words of English statuses, hashtags, mentions and links left out."""
    texts = status_facts(filter_language(feed), text=F.col("text"))
    return top_k(plain_words(texts), "word", k)


def per_language_top_topics(feed: DataFrame, k: int = 3) -> DataFrame:
    """The k most used hashtags of each language, one count per occurrence."""
    tagged = (status_facts(feed.where(F.col("lang").isNotNull()), lang=F.col("lang"),
                           _tags=F.col("entities.hashtags.text"))
              .select("lang", F.explode("_tags").alias("hashtag"))
              .where(~F.col("hashtag").isin("", "null")))
    return ranked_within(tagged, ["lang"], "hashtag", k)


def approx_distinct_users(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and estimated distinct authors per landing day (HyperLogLog++ sketches)."""
    return (statuses(feed).where(F.col("user.id").isNotNull())
            .groupBy(F.to_date("received_at").alias("received_date"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.approx_count_distinct("user.id", rsd).alias("est_users")))


def author_activity_rhythm(feed: DataFrame, min_statuses: int = 20) -> DataFrame:
    """How each account's statuses spread over the UTC hours of the day.

    For accounts with at least `min_statuses` statuses (one per id): the number of
    statuses, distinct active hours, the busiest hour (ties: the earlier) and its
    share, and the entropy in bits of the hour-of-day distribution. Automated
    accounts tend to show a flat or a single-peaked rhythm. Counts per
    (account, hour) are combined map-side, so a hot account is at most 24 rows
    before the second aggregation.
    """
    facts = status_facts(feed.where(F.col("user.id").isNotNull()), created_at=F.col("created_at"),
                         user_id=F.col("user.id"))
    hourly = (facts.where(F.col("created_at").isNotNull())
              .groupBy("user_id", F.hour("created_at").alias("hour")).agg(F.count(F.lit(1)).alias("n")))
    per_user = Window.partitionBy("user_id")
    shares = hourly.withColumn("total", F.sum("n").over(per_user)).withColumn("p", F.col("n") / F.col("total"))
    return (shares.groupBy("user_id")
            .agg(F.first("total").alias("n_statuses"), F.count(F.lit(1)).alias("active_hours"),
                 F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("hour"))).alias("_peak"),
                 F.max("p").alias("peak_share"),
                 (-F.sum(F.col("p") * F.log2("p"))).alias("hour_entropy"))
            .where(F.col("n_statuses") >= min_statuses)
            .select("user_id", "n_statuses", "active_hours", F.col("_peak.hour").alias("peak_hour"),
                    "peak_share", "hour_entropy"))


def author_retention(feed: DataFrame) -> DataFrame:
    """Per week of authors' first statuses, how many of them posted in each later week.

    Weeks start on Monday, UTC, and go by posting time. An author is first reduced to
    the weeks with a status, so a busy account is one row per week.
    """
    active = (dedupe_feed_statuses(feed).where(F.col("created_at").isNotNull() & F.col("user_id").isNotNull())
              .select("user_id", F.to_date(F.date_trunc("week", "created_at")).alias("week")).distinct())
    cohorts = active.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    counts = (cohorts.groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"))
              .agg(F.count(F.lit(1)).alias("n_authors")))
    # In the first week all authors of the cohort posted.
    everyone = F.max("n_authors").over(Window.partitionBy("cohort_week"))
    return counts.withColumn("share", F.col("n_authors") / everyone)
