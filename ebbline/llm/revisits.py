"""Resolution of "not modified" revisit records to their original content.

When a server returns 304, a crawler stores only headers. The content comes from the latest earlier full
response for the same canonical URL, provided that their validators match (RFC 9111, section 4.3.4).

The as-of join unions responses and revisits into one series per URL and forward-fills the latest
response. Heavily crawled URLs are split into chunks like any other long series. The join only uses
headers; payloads are read only for resolved revisits.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.llm.frames import bind, stored
from ebbline.llm.warc import header, parse_headers, with_payloads
from ebbline.operators.series import highest, build_series

# Headers that a 304 response may update (RFC 9110, section 15.4.5). None describes the stored payload bytes.
UPDATABLE_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)

_URL_PART_PATTERNS = (
    r"^<?([A-Za-z][A-Za-z0-9+.-]*)://",
    r"(?:[^/?#@]*+@)?([^/?#>]+)",
    r"/?([^?#>]*)",
    r"\??([^#>]*)",
)
_DEFAULT_PORT_PATTERN = r"^(?:(http:.*):80|(https:.*):443)$"
_TRACKING_PARAMETER_PATTERN = r"^(?i)(utm_\w+|fbclid|gclid)(=|$)"


def canonicalize_url(url: Column | str) -> Column:
    """Return the canonical form that web archives use to index a URL, or null if the URL is invalid.

    The host is lowercased and stripped of `www.`, default ports and credentials; `http` and `https` are
    equivalent. The fragment and tracking parameters are dropped, and the remaining parameters are sorted.
    """
    trimmed_url = F.trim(url)
    scheme, host, path, query = (
        F.regexp_extract(trimmed_url, "".join(_URL_PART_PATTERNS[:group]), group)
        for group in range(1, 5)
    )
    origin = F.regexp_replace(
        F.lower(F.concat(scheme, F.lit("://"), F.nullif(host, F.lit("")))),
        _DEFAULT_PORT_PATTERN,
        "$1$2",
    )
    site = F.regexp_replace(origin, r"^https?://(www\.)?", "")
    query_params = F.filter(
        F.split(query, "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER_PATTERN),
    )
    query_string = F.regexp_replace(
        F.array_join(F.sort_array(query_params), "&"), r"^(?!\z)", "?"
    )
    return F.concat(
        site,
        F.lit("/"),
        path,
        F.when(trimmed_url.contains("?"), query_string).otherwise(""),
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Resolve the not-modified revisits in the output of `warc.read_warc`, returning one row per distinct revisit.

    Each row has the revisit's `record_id`, `url` and `captured_at`, the `response_id` and `response_at` of
    the latest strictly earlier, complete 200 response, and an `outcome`:

    - `resolved`: `http_headers` holds the response's headers updated by the revisit, and `payload` its body.
    - `mismatch`: a validator, digest or reference identifies different content. No older response is tried.
    - `unverified`: the two records have no comparable fields.
    - `no_response`: no such response exists, or the revisit lacks a valid URL or date.

    Ties between responses with the same timestamp go to the greatest record id. Unrelated records, corrupt
    records and extra columns are ignored. Empty and long payloads are returned intact. Without revisits,
    the result is empty.
    """
    captures_df = stored(_extract_warc_fields(records)).filter("is_full IS NOT NULL")
    has_join_keys = F.expr("url IS NOT NULL AND captured_at IS NOT NULL")
    common_columns = ("record_id", "payload_digest", "http_head")
    responses_df = captures_df.filter(F.col("is_full") & has_join_keys).select(
        "url",
        "captured_at",
        F.struct("captured_at", *common_columns, "payload_at").alias("response"),
    )
    revisits_df = captures_df.filter("NOT is_full").select(
        "url", "captured_at", *common_columns, "refers_to", "refers_to_date"
    )
    revisits_df = revisits_df.distinct()

    # Sort revisits first on timestamp ties, so that they only match strictly earlier responses.
    position = F.expr("2 * unix_micros(captured_at) + int(response IS NOT NULL)")
    combined_df = revisits_df.filter(has_join_keys).unionByName(
        responses_df, allowMissingColumns=True
    )
    series = build_series(
        combined_df.withColumn("position", position),
        ["url"],
        "position",
        sized_by=captures_df.filter(has_join_keys),
    )
    matched_df = series.running(latest=highest("response")).rows.filter(
        "response IS NULL"
    )

    is_resolved = F.col("outcome") == "resolved"
    validated_df = (
        matched_df.unionByName(
            revisits_df.filter(~has_join_keys), allowMissingColumns=True
        )
        .withColumn("outcome", _validate_revisit())
        .select(
            "record_id",
            "url",
            "captured_at",
            F.col("latest.record_id").alias("response_id"),
            F.col("latest.captured_at").alias("response_at"),
            "outcome",
            F.when(is_resolved, F.col("latest.http_head")).alias("stored_head"),
            F.when(is_resolved, F.col("http_head")).alias("fresh_head"),
            F.when(is_resolved, F.col("latest.payload_at")).alias("payload_at"),
        )
    )
    # Parse and merge headers last: two raw strings are cheaper to move than an array of fields.
    http_headers = F.when(
        is_resolved,
        _merge_headers(parse_headers("stored_head"), parse_headers("fresh_head")),
    ).alias("http_headers")
    output_columns = validated_df.drop(
        "stored_head", "fresh_head", "payload_at"
    ).columns
    return with_payloads(validated_df).select(*output_columns, http_headers, "payload")


def _extract_warc_fields(records: DataFrame) -> DataFrame:
    """Select the required WARC fields. `is_full` is true for full responses, false for revisits and null otherwise."""
    is_full = F.expr("record_type = 'response' AND status = 200 AND truncated IS NULL")
    is_revisit = F.expr(
        "record_type = 'revisit' AND profile RLIKE '/revisit/server-not-modified>?$'"
    )
    return records.select(
        F.when(is_full, True).when(is_revisit, False).alias("is_full"),
        "record_id",
        canonicalize_url("target_uri").alias("url"),
        F.col("date").try_cast("timestamp").alias("captured_at"),
        "payload_digest",
        "refers_to",
        F.col("refers_to_date").try_cast("timestamp").alias("refers_to_date"),
        F.coalesce("http_head", F.lit("")).alias("http_head"),
        "payload_at",
    )


def _validate_revisit() -> Column:
    """Derive the outcome by comparing the fields present on both records. ETag takes precedence over Last-Modified."""
    etag = header("http_head", "ETag")
    stored_etag = header("latest.http_head", "ETag")
    last_modified_matches = header("http_head", "Last-Modified") == header(
        "latest.http_head", "Last-Modified"
    )
    all_match = F.least(
        # A weak ETag on the revisit matches a stored strong ETag with the same value, but not vice versa.
        F.coalesce(
            etag.isin(stored_etag, F.concat(F.lit("W/"), stored_etag)),
            last_modified_matches,
        ),
        F.expr("lower(payload_digest) = lower(latest.payload_digest)"),
        F.expr("refers_to = latest.record_id"),
        F.expr("refers_to_date = latest.captured_at"),
    )
    outcome = F.get(F.lit(["mismatch", "resolved"]), all_match.cast("int"))
    return F.coalesce(
        outcome, F.when(F.col("latest").isNull(), "no_response").otherwise("unverified")
    )


def _merge_headers(stored_headers: Column, revisit_headers: Column) -> Column:
    """Upsert the revisit's `UPDATABLE_HEADERS` into the stored headers, replacing all fields with the same name."""

    def apply_updates(updates: Column) -> Column:
        updated_names = F.transform(updates, lambda update: F.lower(update["name"]))
        return F.concat(
            F.filter(
                stored_headers,
                lambda field: ~F.array_contains(updated_names, F.lower(field["name"])),
            ),
            updates,
        )

    return bind(
        F.filter(
            revisit_headers,
            lambda field: F.lower(field["name"]).isin(*UPDATABLE_HEADERS),
        ),
        apply_updates,
    )
