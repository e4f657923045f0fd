"""Lexicon sentiment of tweets and posts, daily indices and label consensus.

Scoring explodes each text into words, looks every word up in the lexicon
with a hash join (the lexicon is broadcast once its size is checked) and
averages the weights per record.  The average is combined map-side, inside
the task that exploded the text, so only one partial row per record (not
one per word) crosses the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.functions import nfc, normalize_lang, word_tokens

LABELS = ("positive", "negative", "neutral")


def normalize_lexicon(lexicon: DataFrame) -> DataFrame:
    """(lang, word, weight): words trimmed, lower-cased and NFC; duplicates averaged."""
    return lexicon.groupBy(
        F.lower(F.trim("lang")).alias("lang"),
        nfc(F.lower(F.trim("word"))).alias("word"),
    ).agg(F.avg("weight").alias("weight"))


def language_free_lexicon(lexicon: DataFrame) -> DataFrame:
    """(word, weight): each normalized word's weight averaged over its languages."""
    return normalize_lexicon(lexicon).groupBy("word").agg(F.avg("weight").alias("weight"))


def _score(records: DataFrame, keys: list[str], text, lexicon: DataFrame, join_on: list[str]) -> DataFrame:
    words = records.select(*keys, F.explode_outer(word_tokens(text)).alias("word"))
    scored = words.join(lexicon, join_on, "left")
    return scored.groupBy(*keys).agg(
        F.count("weight").alias("matched"),
        F.avg("weight").alias("sentiment"),
    )


def tweet_lexicon_sentiment(current_tweets: DataFrame, lexicon: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Per tweet: lexicon words found in its language and their mean weight.

    Only entries of the tweet's own (trimmed, lower-cased) language apply.
    Also carries ``created_ts`` for daily roll-ups and the columns named in
    ``carry``, which saves joining the scores back to the tweets.
    """
    keys = ["id", "lang", "created_ts", *carry]
    records = current_tweets.withColumn("lang", F.lower(F.trim("lang"))).select(*keys, "text")
    return _score(records, keys, F.col("text"), normalize_lexicon(lexicon), ["lang", "word"])


def post_text():
    """Title and body of a post as one text; a missing part is empty."""
    return F.concat(F.coalesce("title", F.lit("")), F.lit(" "), F.coalesce("selftext", F.lit("")))


def post_lexicon_sentiment(current_posts: DataFrame, lexicon: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Per post: lexicon words found in title and body (any language) and their mean weight."""
    keys = ["id", "created_ts", *carry]
    records = current_posts.select(*keys, post_text().alias("text"))
    return _score(records, keys, F.col("text"), language_free_lexicon(lexicon), ["word"])


def daily_tweet_sentiment(tweet_scores: DataFrame) -> DataFrame:
    """Mean tweet sentiment per UTC day, with the number of tweets scored."""
    return tweet_scores.filter(F.col("created_ts").isNotNull()).groupBy(F.to_date("created_ts").alias("day")).agg(
        F.avg("sentiment").alias("tweet_sentiment"), F.count("sentiment").alias("tweets_scored")
    )


def daily_sentiment_index(tweet_scores: DataFrame, post_scores: DataFrame) -> DataFrame:
    """Mean tweet and post sentiment per UTC day, with the number scored."""
    t = daily_tweet_sentiment(tweet_scores)
    p = post_scores.filter(F.col("created_ts").isNotNull()).groupBy(F.to_date("created_ts").alias("day")).agg(
        F.avg("sentiment").alias("post_sentiment"), F.count("sentiment").alias("posts_scored")
    )
    j = t.join(p, "day", "full_outer").select(
        "day",
        "tweet_sentiment",
        F.coalesce("tweets_scored", F.lit(0)).alias("tweets_scored"),
        "post_sentiment",
        F.coalesce("posts_scored", F.lit(0)).alias("posts_scored"),
    )
    return j.filter((F.col("tweets_scored") > 0) | (F.col("posts_scored") > 0))


def hashtag_sentiment(tweet_scores: DataFrame) -> DataFrame:
    """Per lower-cased tag: tweets carrying it, how many scored, their mean sentiment.

    The scores carry ``tags``, the tags of each tweet.
    """
    tagged = tweet_scores.select(F.explode("tags").alias("hashtag"), "sentiment")
    return tagged.groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("tweets"),
        F.count("sentiment").alias("scored"),
        F.avg("sentiment").alias("mean_sentiment"),
    )


def lexicon_coverage(tweet_scores: DataFrame) -> DataFrame:
    """Share of tweets per language in which the lexicon finds at least one word."""
    return tweet_scores.groupBy(normalize_lang("lang").alias("lang")).agg(
        F.count(F.lit(1)).alias("tweets"),
        F.count_if(F.col("matched") > 0).alias("matched"),
    ).withColumn("share", F.col("matched") / F.col("tweets"))


def sentiment_ewma(daily_index: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Exponentially weighted daily tweet sentiment over days with scored tweets.

    The daily series has one row per day, so its length is bounded by the
    calendar, not by the data volume; the recursion runs over that sorted
    series with ``aggregate`` in one pass.
    """
    days = daily_index.filter(F.col("tweets_scored") > 0).select("day", "tweet_sentiment")
    series = days.agg(F.array_sort(F.collect_list(F.struct("day", "tweet_sentiment"))).alias("s"))
    init = F.array().cast("array<struct<day:date,tweet_sentiment:double,ewma:double>>")

    def step(acc, x):
        prev = F.element_at(acc, -1)["ewma"]
        e = F.when(F.size(acc) == 0, x["tweet_sentiment"]).otherwise(
            F.lit(alpha) * x["tweet_sentiment"] + F.lit(1 - alpha) * prev
        )
        return F.concat(acc, F.array(F.struct(x["day"].alias("day"), x["tweet_sentiment"].alias("tweet_sentiment"), e.alias("ewma"))))

    out = series.select(F.explode(F.aggregate("s", init, step)).alias("r"))
    return out.select("r.day", "r.tweet_sentiment", "r.ewma")


def label_consensus(labels: DataFrame) -> DataFrame:
    """One majority label per labelled tweet; null on a tie or with no valid vote."""
    norm = labels.select("tweet_id", F.lower(F.trim("label")).alias("label"))
    valid = F.col("label").isin(*LABELS)
    counts = norm.groupBy("tweet_id").agg(
        F.count_if(valid).alias("n_labels"),
        *[F.count_if(F.col("label") == lab).alias(lab) for lab in LABELS],
    )
    top = F.greatest(*[F.col(lab) for lab in LABELS])
    winners = F.filter(
        F.array(*[F.when(F.col(lab) == top, F.lit(lab)) for lab in LABELS]), lambda x: x.isNotNull()
    )
    return counts.select(
        "tweet_id",
        "n_labels",
        F.when((F.col("n_labels") > 0) & (F.size(winners) == 1), winners[0]).alias("label"),
        F.when(F.col("n_labels") > 0, top / F.col("n_labels")).alias("agreement"),
    )
