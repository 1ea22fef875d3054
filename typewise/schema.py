"""Column names, defaults and raw schemas shared by every module."""

from pyspark.sql import types as T

# The 22 model features, in model column order.
FEATURES = [
    "followers_friends_ratio", "is_verified", "has_profile_url",
    "hashtags", "mentions", "favs", "rts", "media_ll", "url_ll", "reply_ll",
    "tokens_count", "word_length", "sent_length", "vocab_size", "tweet_length",
    "named_entities", "question_marks", "exclamation_marks", "numbers",
    "adjectives", "emoticons", "special_characters",
]

# Features stored as booleans in the feature table; models hold them as 1.0 / 0.0.
BOOLEAN_FEATURES = ("is_verified", "has_profile_url")

LINGUISTIC_FEATURES = FEATURES[10:]

# Newest status id of the frozen snapshot (2020-08-23 12:00:01 UTC).
MAX_STATUS_ID = 1297503860567801856
# Statuses requested per author timeline before reposts are removed.
TIMELINE_SIZE = 120

# The 16 personality types: one letter from each pair, in this order.
TYPE_PATTERN = r"^[EI][NS][FT][JP]$"
TYPE_LETTERS = ("EI", "NS", "FT", "PJ")

DEFAULT_TRAIN_FILE = "train_de.json"
DEFAULT_GOLD_FILE = "gold_de.json"
DEFAULT_BATCH_FILE = "batch_2020_09.json"
DEFAULT_MODEL = "de_2020_full"
DEFAULT_SEED = 42

# Raw status records as archived from the timeline endpoint.
RAW_STATUS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("user", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("screen_name", T.StringType()),
    ])),
    T.StructField("text", T.StringType()),
    T.StructField("truncated", T.BooleanType()),
    T.StructField("lang", T.StringType()),
    T.StructField("favorite_count", T.LongType()),
    T.StructField("retweet_count", T.LongType()),
    T.StructField("in_reply_to_status_id", T.LongType()),
    T.StructField("retweeted_status", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("user_id", T.LongType()),
    ])),
    T.StructField("entities", T.StructType([
        T.StructField("hashtags", T.ArrayType(T.StructType([T.StructField("text", T.StringType())]))),
        T.StructField("user_mentions", T.ArrayType(T.StructType([
            T.StructField("id", T.LongType()),
            T.StructField("screen_name", T.StringType()),
        ]))),
        T.StructField("urls", T.ArrayType(T.StructType([T.StructField("url", T.StringType())]))),
        T.StructField("media", T.ArrayType(T.StructType([T.StructField("id", T.LongType())]))),
    ])),
    T.StructField("fetched_at", T.TimestampType()),
])

# Profile snapshots as archived from the user lookup endpoint.
RAW_PROFILE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("followers_count", T.LongType()),
    T.StructField("friends_count", T.LongType()),
    T.StructField("verified", T.BooleanType()),
    T.StructField("url", T.StringType()),
    T.StructField("protected", T.BooleanType()),
    T.StructField("fetched_at", T.TimestampType()),
])

FETCH_ATTEMPT_SCHEMA = T.StructType([
    T.StructField("attempt_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("error_code", T.IntegerType()),
    T.StructField("returned_count", T.IntegerType()),
    T.StructField("max_id", T.LongType()),
])

LEXICON_SCHEMA = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("lemma", T.StringType()),
    T.StructField("pos", T.StringType()),
    T.StructField("ent_type", T.StringType()),
])

MODEL_SCHEMA = T.StructType(
    [T.StructField("model_name", T.StringType()),
     T.StructField("row_index", T.IntegerType()),
     T.StructField("mbti", T.StringType())]
    + [T.StructField(f, T.DoubleType()) for f in FEATURES]
)
