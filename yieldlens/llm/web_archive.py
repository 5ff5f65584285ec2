"""Archive web pages to WARC files with payload deduplication, and restore them."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    length,
    lit,
    md5,
    regexp_replace,
    sha2,
    when,
)

from yieldlens.llm.warc_source import register_warc
from yieldlens.operators.joins import broadcast_if_small, join_lookup
from yieldlens.operators.reshaping import with_shuffle_reuse
from yieldlens.storage.scratch import materialize, temporary_tables

# Extension header that holds the ID of the archived page.
PAGE_ID_HEADER = "WARC-Page-ID"

# Standard WARC profile for a revisit record whose payload is identical to that of the referenced record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str = "true",
    **options: str | int | bool,
) -> DataFrame:
    """Read a WARC file or directory. See :mod:`~yieldlens.llm.warc_source` for the columns and options.

    Header predicates in ``where`` are pushed down, so the payloads of non-matching records are not decoded.
    Filters applied to the returned DataFrame are not pushed down, so it is safe to reuse across queries.
    """
    register_warc(spark)
    return with_shuffle_reuse(
        spark.read.load(path, format="warc", pushFilters=True, **options).filter(where)
    )


def archive_pages(
    pages_df: DataFrame,
    path: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> None:
    """Append one WARC record per row to the directory ``path``, with the UTF-8 encoded HTML as the payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest integer ID is written as a
    response record and the rest as revisit records with no payload. Only digests are shuffled to find duplicates.

    Null HTML becomes an empty payload and a null URL becomes ``about:blank``. A page with a null ID is always a
    response. Pages are never truncated, and duplicate rows produce duplicate records. Other columns are ignored
    regardless of their names, and an empty input produces an empty directory.
    """
    payload = coalesce(col(html_col).cast("binary"), lit(b""))
    hashed_df = pages_df.select(
        col(id_col).cast("long").alias("id"),
        coalesce(col(url_col), lit("about:blank")).alias("url"),
        payload.alias("payload"),
    ).withColumn("digest", sha2("payload", 256))
    warc_date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    is_revisit = coalesce(col("id") > col("first_id"), lit(False))
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("id"),
        "WARC-Date": lit(warc_date),
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("first_id")),
        PAGE_ID_HEADER: col("id").cast("string"),
        "Content-Type": lit("application/http; msgtype=response"),
    }
    register_warc(pages_df.sparkSession)
    with temporary_tables():
        duplicate_digests_df = materialize(
            hashed_df.filter(length("payload") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
            .filter(col("first_id") < col("last_id"))
            .drop("last_id")
        )
        records_df = join_lookup(
            hashed_df, duplicate_digests_df, ["digest"], "left"
        ).select(
            create_map(
                *[
                    part
                    for name, value in headers.items()
                    for part in (lit(name), value)
                ]
            ).alias("headers"),
            concat(lit(_HTTP_HEADER_PREFIX), length("payload"), lit("\r\n\r\n"))
            .cast("binary")
            .alias("http_head"),
            when(~is_revisit, col("payload")).alias("payload"),
        )
        records_df.write.save(path, format="warc", mode="append")


def restore_pages(spark: SparkSession, path: str, **payload_exprs: Column) -> DataFrame:
    """Read the pages written by :func:`archive_pages`, one row per record.

    The columns are ``page_id``, ``url``, ``record_type``, ``refers_to`` and ``payload``. A revisit gets the payload
    of the response it references, and that page's ID as ``refers_to``; both are null if the response is not in the
    directory. Keyword arguments are named expressions over ``payload`` that replace it in the output. They are
    evaluated while reading the responses, so only their results are materialized and joined.
    """
    value_exprs = payload_exprs or {"payload": col("payload")}

    def read_by_type(record_type: str, payload: bool) -> DataFrame:
        type_filter = col("record_type") == record_type
        return read_warc(
            spark,
            path,
            type_filter,
            payload=payload,
            headerColumns=f"page_id={PAGE_ID_HEADER}",
        )

    page_cols = [
        col("page_id").try_cast("long").alias("page_id"),
        col("target_uri").alias("url"),
        "record_type",
    ]
    value_cols = [expr.alias(name) for name, expr in value_exprs.items()]
    responses_df = materialize(
        read_by_type("response", payload=True).select(
            *page_cols, "record_id", *value_cols
        )
    )
    revisits_df = materialize(
        read_by_type("revisit", payload=False).select(
            *page_cols, col("refers_to").alias("record_id")
        )
    )
    referenced_ids_df = broadcast_if_small(
        materialize(revisits_df.select("record_id").distinct())
    )
    originals_df = responses_df.join(
        referenced_ids_df, "record_id", "left_semi"
    ).dropDuplicates(["record_id"])
    originals_df = materialize(
        originals_df.select(
            "record_id", col("page_id").alias("refers_to"), *value_exprs
        )
    )
    pages_df = responses_df.unionByName(
        join_lookup(revisits_df, originals_df, ["record_id"], "left"),
        allowMissingColumns=True,
    )
    return pages_df.select("page_id", "url", "record_type", "refers_to", *value_exprs)


def _record_id(id_col: str) -> Column:
    """Build a deterministic UUID from the page ID and payload digest, so a revisit can derive its response's ID."""
    md5_hex = md5(
        concat_ws(" ", coalesce(col(id_col).cast("string"), col("url")), "digest")
    )
    return regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
