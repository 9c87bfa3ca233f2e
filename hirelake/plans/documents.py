"""Parse API responses into raw job records.

A response body is expected to be the JSON document `{"data": {"jobs": [job, ...]}}`. Any other body
produces no records and does not affect other documents.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    concat,
    count,
    crc32,
    explode_outer,
    from_json,
    get,
    get_json_object,
    inline,
    left,
    lit,
    map_entries,
    nvl,
    posexplode_outer,
    regexp_replace,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from hirelake.functions.text import map_lookup, strip_whitespace
from hirelake.operators.keyed import deduplicate_by_key
from hirelake.schemas import JOB_FIELDS, RAW_JOB_SCHEMA

# Spark's defaults accept some invalid JSON and reject valid JSON with very long strings.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": "_error",
}

# A JSON string. Group 1 is a field name without its closing quote, group 2 a value's opening quote.
_JSON_STRING_PATTERN = r'''("(?:[^"\\]++|\\.)*+(?="\s*+:))"|(")(?:[^"\\]++|\\.)*+"'''

# Maps a value's first character, once strings are emptied, to its JSON type. Excludes numbers.
_JSON_TYPES = {
    "": "string",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
}


def is_failed_request() -> Column:
    """Check whether a request received no response or an HTTP 4xx or 5xx status."""
    return col("status").isNull() | col("status").between(400, 599)


def successful_responses(responses: DataFrame) -> DataFrame:
    """Return successful responses deduplicated by `response_id`, regardless of body content."""
    return deduplicate_by_key(
        responses.filter(~is_failed_request()).drop("status"), "response_id"
    )


def _body_checksum() -> Column:
    return crc32("body").cast("string")


def _parse_with_sentinel(body_schema: str) -> Column:
    """Parse the body as `parts[0]`, with a sentinel as `parts[1]` if the body is exactly one value.

    `from_json` ignores anything after the first value. Inside an array, trailing text either causes
    a syntax error or displaces the sentinel, a checksum that the body cannot easily spoof.
    """
    wrapped_body = concat(
        lit('{"parts":['), "body", lit(',{"seal":"'), _body_checksum(), lit('"}]}')
    )
    return from_json(
        wrapped_body, f"parts array<{body_schema}>, _error string", _STRICT_JSON_OPTIONS
    )


def _job_elements(body: Column) -> Column:
    """Extract each element of `data.jobs` as text. String elements are unquoted."""
    return from_json(body, "data struct<jobs: array<string>>", _STRICT_JSON_OPTIONS)[
        "data"
    ]["jobs"]


def _element_shapes() -> Column:
    """Extract the elements with string values emptied, so no string is mistaken for nested JSON."""
    return _job_elements(regexp_replace("body", _JSON_STRING_PATTERN, '$1$2"'))


def _parse_if_object(shape: Column, element: Column, data_type: str) -> Column:
    return when(
        shape.startswith("{"), from_json(element, data_type, _STRICT_JSON_OPTIONS)
    )


def parse_documents(documents: DataFrame) -> DataFrame:
    """Add `jobs`, the document's raw records, and `outcome`: ok, no_jobs, corrupt or blank.

    Documents that match the schema are parsed once. The rest are parsed again to distinguish syntax
    errors from schema mismatches and to recover objects from mixed-type arrays.
    """
    job_schema = f"struct<{RAW_JOB_SCHEMA}>"
    body_schema = f"struct<data: struct<jobs: array<{job_schema}>>, seal: string>"
    parts = col("_parsed.parts")
    matches_schema = col("_parsed._error").isNull() & (
        get(parts, 1)["seal"] == _body_checksum()
    )
    is_json = (
        get_json_object(get(_parse_with_sentinel("string")["parts"], 1), "$.seal")
        == _body_checksum()
    )
    fallback_jobs = zip_with(
        _element_shapes(),
        _job_elements(col("body")),
        lambda shape, job: _parse_if_object(shape, job, job_schema),
    )
    jobs = when(matches_schema, get(parts, 0)["data"]["jobs"]).when(
        is_json, fallback_jobs
    )
    outcome = (
        when(size("jobs") > 0, "ok")
        .when(coalesce(strip_whitespace("body"), lit("")) == "", "blank")
        .when(is_json, "no_jobs")
        .otherwise("corrupt")
    )
    return (
        documents.withColumn("_parsed", _parse_with_sentinel(body_schema))
        .withColumn("jobs", jobs)
        .withColumn("outcome", outcome)
        .drop("_parsed")
    )


def document_outcomes(documents: DataFrame) -> DataFrame:
    """Add each document's parse `outcome` and `job_count`."""
    job_count = coalesce(array_size("jobs"), lit(0))
    return parse_documents(documents).withColumn("job_count", job_count).drop("jobs")


def explode_jobs(documents: DataFrame) -> DataFrame:
    """Return one raw record per `data.jobs` element, with its response ID and 0-based position."""
    # For an inner explode Spark adds a filter on the array, which would parse every body twice.
    element = posexplode_outer("jobs").alias("job_pos", "job")
    return (
        parse_documents(documents)
        .select("response_id", "fetched_at", element)
        .filter(col("job_pos").isNotNull())
        .select("response_id", "job_pos", "fetched_at", "job.*")
    )


def schema_drift(documents: DataFrame) -> DataFrame:
    """Report each field name and JSON type observed in job records, and when it was seen."""

    def infer_field_type(entry: Column) -> Column:
        mapped_type = map_lookup(left(entry["value"], lit(1)), _JSON_TYPES, "string")
        json_type = when(entry["value"].isNull(), "null").otherwise(
            nvl(mapped_type, lit("number"))
        )
        return struct(entry["key"].alias("field_name"), json_type.alias("json_type"))

    job_entries = map_entries(
        _parse_if_object(col("shape"), col("shape"), "map<string, string>")
    )
    shapes = when(col("jobs").isNotNull(), _element_shapes())
    return (
        parse_documents(documents)
        .select("fetched_at", explode_outer(shapes).alias("shape"))
        .select(
            "fetched_at",
            inline(array_distinct(transform(job_entries, infer_field_type))),
        )
        .groupBy("field_name", "json_type")
        .agg(
            count("*").alias("occurrences"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
        .withColumn(
            "declared", col("field_name").isin([field.source for field in JOB_FIELDS])
        )
    )
