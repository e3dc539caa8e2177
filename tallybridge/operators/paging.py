"""Offset pagination for ordered DataFrames, with pagination metadata."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, least, lit, row_number

from tallybridge.functions.expressions import chunk_no
from tallybridge.operators.numbering import add_row_numbers

DEFAULT_PAGE_SIZE = 20

# Pages that end within this many rows use a top-k query. Deeper pages require a distributed sort.
TOP_K_LIMIT = 10_000


@dataclass
class Page:
    """A page request. A number below 1 selects the first page; a size below 1 uses the default size."""

    number: int = 1
    size: int = DEFAULT_PAGE_SIZE

    def __post_init__(self) -> None:
        self.number = max(self.number, 1)
        self.size = self.size if self.size >= 1 else DEFAULT_PAGE_SIZE

    @property
    def offset(self) -> int:
        """The number of rows before the page."""
        return (self.number - 1) * self.size

    @property
    def end(self) -> int:
        """The number of the page's last item, assuming the page is full."""
        return self.number * self.size

    def figures(self, total: Column) -> dict[str, Column]:
        """Return pagination metadata columns for `total` rows. Past the last page, `first_item` is `total + 1`."""
        return {
            "total_pages": chunk_no(total, self.size),
            "first_item": least(lit(self.offset), total) + 1,
            "last_item": least(lit(self.end), total),
            "has_previous": lit(self.number > 1) & (total > self.offset - self.size),
            "has_next": total > self.end,
        }


def with_total_count(df: DataFrame, full_df: DataFrame) -> DataFrame:
    """Add `total`, the number of rows in `full_df`."""
    return df.withColumn("total", full_df.agg(count("*")).scalar())


def paginate(df: DataFrame, order_by: Sequence[Column | str], page: Page) -> DataFrame:
    """Return the page's rows with `item_no`, `total` and the `Page.figures` columns. `order_by` must have no ties."""
    if page.end <= TOP_K_LIMIT:
        top_rows = df.orderBy(*order_by).limit(page.end)
        numbered = top_rows.withColumn(
            "item_no", row_number().over(Window.orderBy(*order_by)).cast("long")
        )
    else:
        numbered = add_row_numbers(df, order_by)
    page_rows = numbered.filter(col("item_no").between(page.offset + 1, page.end))
    return with_total_count(page_rows, df).withColumns(page.figures(col("total")))
