"""Admin operations for the relay queue: list requests and servers, and clear requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tallybridge.errors import ConfigurationError
from tallybridge.functions.expressions import is_true
from tallybridge.operators.keyed import first_per_key, join_lookup
from tallybridge.operators.listing import ListRequest, Relation, list_rows
from tallybridge.operators.paging import Page
from tallybridge.sources.tables import read_table
from tallybridge.storage.folders import resolve_output_folder
from tallybridge.storage.tables import Table


def list_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    fields: str = "",
    filters: Sequence[str] = (),
    order: Sequence[str] = (),
    page: int = 1,
    page_size: int = 50,
    required: Sequence[str] = (),
) -> DataFrame:
    """Return one page of the queue; see `ListRequest` for the query syntax.

    Servers are exposed as the 'source' and 'destination' relations. Listing a relation in `required`
    excludes requests for which that server is not registered.
    """
    servers = first_per_key(
        read_table(spark, data_dir, "relay_servers"), ["name"], ["server_id"]
    )
    relations = {
        role: Relation(servers, "name", f"{role}_server", role in required)
        for role in ("source", "destination")
    }
    request = ListRequest(fields, filters, order, Page(page, page_size))
    return list_rows(
        read_table(spark, data_dir, "relay_requests"), "request_id", request, relations
    )


def list_servers(
    spark: SparkSession,
    data_dir: str,
    *,
    fields: str = "",
    filters: Sequence[str] = (),
    order: Sequence[str] = (),
    page: int = 1,
    page_size: int = 50,
) -> DataFrame:
    """Return one page of the server registry; see `ListRequest` for the query syntax."""
    request = ListRequest(fields, filters, order, Page(page, page_size))
    return list_rows(read_table(spark, data_dir, "relay_servers"), "server_id", request)


def request_list_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the most retried JSON requests, using a query that includes typical user input errors."""
    requests = list_requests(
        spark,
        data_dir,
        fields="request_id,status,retries,created_at,bogus,destination[name,url]",
        filters=[
            "content_type:EQ:application/json",
            "retries:GE:1",
            "retries:lt:8",
            "created_at:GT:2025-01-10 12:00:00",
            "created_at:LE:2025-06-20 00:00:00",
            "suspended:IS:false",
            "junk",
        ],
        order=["retries:desc", "bogus:asc", "created_at:ASC"],
    )
    return requests.select(
        "request_id",
        "item_no",
        "status",
        "retries",
        "created_at",
        "destination_name",
        "destination_url",
        "total",
    )


def clear_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batch_id: str | None = None,
    district: str | None = None,
) -> DataFrame:
    """Delete the requests matching either `batch_id` or `district` from the `relay_requests` table.

    The table is initialized from the data folder, and the deleted row count is written to `clear_totals`.
    Returns the remaining requests, flagging those whose dependency was just deleted.
    """
    if not batch_id and not district:
        raise ConfigurationError("name a batch or a district to clear")
    output = resolve_output_folder(spark, output_dir)
    table = Table(output / "relay_requests", ["request_id"])
    requests = table.read(read_table(spark, data_dir, "relay_requests"))
    delete_condition = is_true(
        (col("batch_id") == lit(batch_id or None))
        | (col("district") == lit(district or None))
    )

    table.delete(delete_condition, requests)
    deleted = requests.filter(delete_condition).selectExpr(
        "request_id AS depends_on", "true AS dependency_deleted"
    )
    Table(output / "clear_totals").replace(deleted.agg(count("*").alias("n_deleted")))
    flagged = join_lookup(table.read(), deleted, "depends_on").fillna(
        {"dependency_deleted": False}
    )
    return flagged.select(
        "request_id", "batch_id", "district", "status", "dependency_deleted"
    )


def request_clear(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete requests in the NightlyLoad batch or the Velmora district from a copy of the queue."""
    return clear_requests(
        spark, data_dir, output_dir, batch_id="NightlyLoad", district="Velmora"
    )
