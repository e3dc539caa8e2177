"""Search the accounts that can post submissions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tallybridge.functions.expressions import equality_filter
from tallybridge.operators.paging import DEFAULT_PAGE_SIZE, Page, paginate
from tallybridge.sources.tables import read_table


def paginate_accounts(accounts: DataFrame, page: Page, **wanted: object) -> DataFrame:
    """Return one page of accounts matching the `wanted` equality filters, newest first. None values are ignored."""
    return paginate(
        accounts.filter(equality_filter(**wanted)), [desc("account_id")], page
    )


def search_accounts(
    spark: SparkSession,
    data_dir: str,
    *,
    account_id: int | None = None,
    uid: str | None = None,
    username: str | None = None,
    email: str | None = None,
    active: bool | None = None,
    admin: bool | None = None,
    page: int = 1,
    page_size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return one page of accounts matching the given filters, newest first."""
    filters = dict(
        account_id=account_id,
        uid=uid,
        username=username,
        email=email,
        active=active,
        admin=admin,
    )
    return paginate_accounts(
        read_table(spark, data_dir, "accounts"), Page(page, page_size), **filters
    )
