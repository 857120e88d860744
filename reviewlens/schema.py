"""Fixed schemas of the review data.

Review files are read under an explicit schema, never an inferred one, so a file
that lacks a field (for example ``vote``) still loads and extra fields are ignored.
"""

from pyspark.sql import types as T

# The ten review fields the job works with, in their natural file order.
REVIEW_FIELDS = [
    "asin",
    "overall",
    "reviewText",
    "reviewTime",
    "reviewerID",
    "reviewerName",
    "summary",
    "unixReviewTime",
    "verified",
    "vote",
]

REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("asin", T.StringType()),
        T.StructField("overall", T.DoubleType()),
        T.StructField("reviewText", T.StringType()),
        T.StructField("reviewTime", T.StringType()),
        T.StructField("reviewerID", T.StringType()),
        T.StructField("reviewerName", T.StringType()),
        T.StructField("summary", T.StringType()),
        T.StructField("unixReviewTime", T.LongType()),
        T.StructField("verified", T.BooleanType()),
        T.StructField("vote", T.StringType()),
    ]
)

STYLE_TYPE = T.StructType(
    [
        T.StructField("format", T.StringType()),
        T.StructField("color", T.StringType()),
        T.StructField("size", T.StringType()),
    ]
)

# A stored review: the ten fields plus the variant reviewed, attached images and
# the category file the review came from.
STORED_REVIEW_SCHEMA = T.StructType(
    REVIEW_SCHEMA.fields
    + [
        T.StructField("style", STYLE_TYPE),
        T.StructField("image", T.ArrayType(T.StringType())),
        T.StructField("source_file", T.StringType()),
    ]
)

STORED_REVIEW_FIELDS = [f.name for f in STORED_REVIEW_SCHEMA.fields]

# One raw line of the review feed.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_offset", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

# The key that identifies one review across loads and edits.
REVIEW_KEY = ["reviewerID", "asin", "unixReviewTime"]
