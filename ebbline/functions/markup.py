"""HTML from string expressions, so that any number of pages render in parallel."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def concat_markup(*parts: Column | str) -> Column:
    """Markup and columns in a row; null columns are left out."""
    return F.concat_ws("", *map(F.lit, parts))


def whole(*parts: Column | str) -> Column:
    """Markup and columns in a row; null if any column is."""
    return F.concat(*map(F.lit, parts))


def escape_html(name: str) -> Column:
    """A column as text that cannot open a tag."""
    return F.expr(f"replace(replace(string({name}), '&', '&amp;'), '<', '&lt;')")


def html_link(target: Column | str, label: Column | str) -> Column:
    """A link and a space after it; null without a target."""
    return whole('<a href="', target, '">', label, "</a> ")


def concat_ordered(order: str, text: Column) -> Column:
    """Aggregate: a group's texts, joined in order."""
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order, text.alias("text"))))["text"], ""
    )
