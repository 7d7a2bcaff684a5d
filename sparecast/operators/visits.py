"""Validate customer visit forms and aggregate them by seller and month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sparecast.functions.text import has_content


def get_accepted_visits(forms: DataFrame) -> DataFrame:
    """Return forms with a non-blank comment, in the log's schema. `follow_up_date` is null unless `needs_follow_up`."""
    return forms.where(has_content("visit_comment")).selectExpr(
        "form_id",
        "visit_date",
        "seller_name",
        "customer_name",
        "visit_type",
        "visit_comment",
        "product_interest",
        "needs_follow_up",
        "if(needs_follow_up, follow_up_date, NULL) AS follow_up_date",
    )


def get_rejected_visits(forms: DataFrame) -> DataFrame:
    """Return forms with a null or blank comment, unchanged except for an added rejection `reason`."""
    reason = expr("if(visit_comment IS NULL, 'missing_comment', 'blank_comment')")
    return forms.where(~has_content("visit_comment")).withColumn("reason", reason)


def count_monthly_visits(accepted: DataFrame, rejected: DataFrame) -> DataFrame:
    """Count accepted forms, rejected forms and follow-ups per seller and visit month."""
    columns = [
        "seller_name",
        "last_day(visit_date) AS month",
        "needs_follow_up",
        "follow_up_date",
    ]
    forms = accepted.selectExpr(*columns, "true AS logged").union(
        rejected.selectExpr(*columns, "false AS logged")
    )
    return forms.groupBy("seller_name", "month").agg(
        expr("count_if(logged) AS accepted"),
        expr("count_if(NOT logged) AS rejected"),
        expr("count_if(logged AND needs_follow_up) AS follow_ups"),
        expr(
            "max(follow_up_date) FILTER (WHERE logged AND needs_follow_up) AS last_follow_up"
        ),
    )
