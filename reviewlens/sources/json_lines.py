"""Review records from JSON text.

Review files hold one JSON object per line.  The reader never infers a schema:
each line is parsed once into Spark's semi-structured ``variant`` value, and the
ten review fields are taken from it by exact name with a JSON-type check, so a
field of the wrong JSON type reads as null instead of failing the load.  All of
this is built-in SQL; no Python runs per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.schema import REVIEW_FIELDS, REVIEW_SCHEMA

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# Reasons a line cannot become a review record, in the order they are checked.
BAD_LINE_REASONS = ["blank", "not json", "not an object", "missing field", "bad field"]

# The fields every usable review record must carry.
REQUIRED_FIELDS = ["asin", "reviewerID", "overall", "unixReviewTime"]


def _field(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "variant")


def _json_type(v: Column, name: str) -> Column:
    """Type name of a field of a parsed object; null when absent, ``VOID`` for JSON null."""
    return F.schema_of_variant(_field(v, name))


def _is_number(t: Column) -> Column:
    return t.isin(*_INTEGER_TYPES, "FLOAT", "DOUBLE") | t.startswith("DECIMAL")


def _typed_field(v: Column, name: str, data_type) -> Column:
    """One review field under the fixed schema; a wrong JSON type gives null."""
    t = _json_type(v, name)
    typ = data_type.simpleString()
    if typ == "string":
        if name == "vote":
            # Votes are sometimes written as JSON numbers; keep their digits as text.
            ok = (t == "STRING") | _is_number(t)
        else:
            ok = t == "STRING"
        return F.when(ok, F.variant_get(v, f"$.{name}", "string"))
    if typ == "double":
        return F.when(_is_number(t), F.variant_get(v, f"$.{name}", "double"))
    if typ == "bigint":
        return F.when(t.isin(*_INTEGER_TYPES), F.variant_get(v, f"$.{name}", "bigint"))
    if typ == "boolean":
        return F.when(t == "BOOLEAN", F.variant_get(v, f"$.{name}", "boolean"))
    raise ValueError(f"unsupported review field type {typ}")


def _object_with_repeated_keys(line: Column) -> Column:
    """The review fields of one JSON object that has some key more than once; null for any other text.

    Semi-structured values reject repeated keys, so this reader takes the review fields alone, the
    last of each name.  It shares the habit of stopping after the first value, hence both wrappings.
    """
    fields = ", ".join(f"{f.name}: variant" for f in REVIEW_SCHEMA.fields)
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": "_bad"}
    member = F.from_json(F.concat(F.lit('{"v":'), line, F.lit("}")), f"struct<v: struct<{fields}>, _bad: string>", strict)
    listed = F.from_json(F.concat(F.lit('{"v":['), line, F.lit("]}")), f"struct<v: array<struct<{fields}>>, _bad: string>", strict)
    whole = member["_bad"].isNull() & listed["_bad"].isNull() & (F.size(listed["v"]) == 1)
    return F.when(whole, F.to_variant_object(member["v"]))


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse JSON text lines into review records, keeping every input column.

    Adds the ten review fields and ``bad_reason``: null for a line that holds one
    JSON object, else ``blank``, ``not json`` or ``not an object``.  Review fields
    are null unless the line is an object.  Use :func:`feed_records` for the
    stricter check of a usable review record.  Of a repeated key the last value counts,
    whatever the session's settings; a repeated key within an ID, the rating or the time,
    or within an array, makes the line ``not json``.
    """
    line = F.col(line_col)
    v = F.try_parse_json(line)
    # The parser stops after the first complete value, so trailing content is caught
    # by parsing the line inside brackets: exactly one value gives a one-element array.
    wrapped = F.try_parse_json(F.concat(F.lit("["), line, F.lit("]")))
    # A bracket in that content could close the array early; it cannot also close an object.
    member = F.try_parse_json(F.concat(F.lit('{"v":'), line, F.lit("}")))
    one_value = v.isNotNull() & member.isNotNull() & F.coalesce(F.size(F.variant_get(wrapped, "$", "array<variant>")) == 1, F.lit(False))
    repeated = F.when(v.isNull(), _object_with_repeated_keys(line))
    top = F.schema_of_variant(F.coalesce(v, repeated))
    is_blank = line.isNull() | (F.regexp_replace(line, r"(?U)\s", "") == "")
    reason = (
        F.when(is_blank, F.lit("blank"))
        .when(~one_value & repeated.isNull(), F.lit("not json"))
        .when(~top.startswith("OBJECT"), F.lit("not an object"))
    )
    parsed = lines.withColumn("_v", F.coalesce(v, repeated)).withColumn("bad_reason", reason)
    obj = F.when(F.col("bad_reason").isNull(), F.col("_v"))
    fields = [_typed_field(obj, f.name, f.dataType).alias(f.name) for f in REVIEW_SCHEMA.fields]
    return parsed.select(*[F.col(c) for c in lines.columns], *fields, "bad_reason", "_v")


def _record_reason(v: Column) -> Column:
    """Why a parsed JSON object is not a usable review record (null when it is)."""
    types = {name: _json_type(v, name) for name in REQUIRED_FIELDS}
    missing = None
    for name in REQUIRED_FIELDS:
        cond = types[name].isNull() | (types[name] == "VOID")
        missing = cond if missing is None else (missing | cond)
    bad = (
        (types["asin"] != "STRING")
        | (F.variant_get(v, "$.asin", "string") == "")
        | (types["reviewerID"] != "STRING")
        | (F.variant_get(v, "$.reviewerID", "string") == "")
        | ~_is_number(types["overall"])
        | ~types["unixReviewTime"].isin(*_INTEGER_TYPES)
    )
    return F.when(missing, F.lit("missing field")).when(bad, F.lit("bad field"))


def feed_records(feed: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse and validate feed lines.

    Returns every input column, the ten review fields, and ``reason``: null for a
    usable review record, else the first failing check of ``blank``, ``not json``,
    ``not an object``, ``missing field`` (an ID, the rating or the time absent or
    JSON null) and ``bad field`` (an ID not a non-empty string, a rating that is not
    a number or a time that is not an integer).  Other fields never make a line bad.
    """
    parsed = parse_lines(feed, line_col)
    reason = F.coalesce(F.col("bad_reason"), _record_reason(F.col("_v")))
    return parsed.withColumn("reason", reason).drop("bad_reason", "_v")


def parse_review_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Review rows from JSON lines, as a review file reader sees them.

    Blank lines give no row; a line holding a JSON object gives its ten fields; any
    other line gives a placeholder row with all ten fields null, so malformed input
    is visible in counts but never reaches the model (it has no IDs).
    """
    parsed = parse_lines(lines, line_col)
    return parsed.where(F.col("bad_reason").isNull() | (F.col("bad_reason") != "blank")).select(*REVIEW_FIELDS)


def split_review_lines(lines: DataFrame, line_col: str = "line", keep=()) -> tuple[DataFrame, DataFrame]:
    """Split JSON lines into parsed review rows and quarantined lines.

    Returns ``(reviews, quarantine)``: lines holding a JSON object give review rows
    (with the ``keep`` columns in front); blank, non-JSON and non-object lines go to
    the quarantine with their raw text and the reason.
    """
    parsed = parse_lines(lines, line_col)
    good = parsed.where(F.col("bad_reason").isNull()).select(*keep, *REVIEW_FIELDS)
    bad = parsed.where(F.col("bad_reason").isNotNull()).select(
        *keep, F.col(line_col), F.col("bad_reason").alias("reason")
    )
    return good, bad


def read_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines review files under the fixed ten-column schema.

    ``path`` is any Spark path (a file, a folder or a glob); a name without the
    ``.json`` suffix is read as given, so callers pass the files they mean.

    Lines are judged as in :func:`parse_review_lines`: absent and wrongly typed fields
    are null, extra fields are ignored, and a malformed line becomes a row of nulls,
    which the rating model later drops.
    """
    return parse_review_lines(spark.read.text(path), "value")


def _typed_sql(name: str, kind: str) -> str:
    t = f"json_type(line, '$.{name}')"
    if kind == "string":
        return f"CASE WHEN {t} = 'VARCHAR' THEN json_extract_string(line, '$.{name}') END AS {name}"
    if kind == "vote":
        return (
            f"CASE WHEN {t} = 'VARCHAR' THEN json_extract_string(line, '$.{name}') "
            f"WHEN {t} IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(line, '$.{name}') AS VARCHAR) END AS {name}"
        )
    if kind == "double":
        return f"CASE WHEN {t} IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(line, '$.{name}') AS DOUBLE) END AS {name}"
    if kind == "bigint":
        return f"CASE WHEN {t} IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(line, '$.{name}') AS BIGINT) END AS {name}"
    return f"CASE WHEN {t} = 'BOOLEAN' THEN CAST(json_extract(line, '$.{name}') AS BOOLEAN) END AS {name}"


_FIELD_KINDS = {
    "asin": "string", "overall": "double", "reviewText": "string", "reviewTime": "string",
    "reviewerID": "string", "reviewerName": "string", "summary": "string", "unixReviewTime": "bigint",
    "verified": "boolean", "vote": "vote",
}

_LINE_REASON_SQL = """CASE WHEN line IS NULL OR regexp_matches(line, '^\\s*$') THEN 'blank'
  WHEN NOT json_valid(line) THEN 'not json'
  WHEN json_type(line) <> 'OBJECT' THEN 'not an object' END"""

_RECORD_REASON_SQL = """CASE
  WHEN coalesce(json_type(line, '$.asin'), 'NULL') = 'NULL' OR coalesce(json_type(line, '$.reviewerID'), 'NULL') = 'NULL'
    OR coalesce(json_type(line, '$.overall'), 'NULL') = 'NULL' OR coalesce(json_type(line, '$.unixReviewTime'), 'NULL') = 'NULL'
    THEN 'missing field'
  WHEN json_type(line, '$.asin') <> 'VARCHAR' OR json_extract_string(line, '$.asin') = ''
    OR json_type(line, '$.reviewerID') <> 'VARCHAR' OR json_extract_string(line, '$.reviewerID') = ''
    OR json_type(line, '$.overall') NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE')
    OR json_type(line, '$.unixReviewTime') NOT IN ('UBIGINT', 'BIGINT') THEN 'bad field' END"""

# Feed lines with their validity reason and the ten typed review fields (DuckDB).
FEED_RECORDS_SQL = f"""
SELECT feed_offset, arrived_at, source_file, line,
       coalesce(line_reason, CASE WHEN line_reason IS NULL THEN {_RECORD_REASON_SQL} END) AS reason,
       {", ".join(f"CASE WHEN line_reason IS NULL THEN {_typed_sql(n, k).rsplit(' AS ', 1)[0]} END AS {n}" for n, k in _FIELD_KINDS.items())}
FROM (SELECT *, {_LINE_REASON_SQL} AS line_reason FROM review_feed)
"""

FEED_BAD_LINES_SQL = f"SELECT feed_offset, source_file, reason FROM ({FEED_RECORDS_SQL}) WHERE reason IS NOT NULL"

_FIELDS_SQL = ", ".join(_FIELD_KINDS)

PARSE_REVIEW_LINES_SQL = f"""
SELECT {_FIELDS_SQL} FROM ({FEED_RECORDS_SQL}) WHERE reason IS NULL OR reason <> 'blank'
"""

REVIEW_FILE_INGEST_SQL = f"""
SELECT feed_offset, source_file, {_FIELDS_SQL} FROM ({FEED_RECORDS_SQL})
WHERE reason IS NULL OR reason NOT IN ('blank', 'not json', 'not an object')
"""
