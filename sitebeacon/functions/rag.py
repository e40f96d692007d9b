"""Red, amber and green (RAG) statuses and their thresholds.

Jobs encode each colour as an integer severity, so the worst status can be computed with a max aggregation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

GREEN, AMBER, RED = 1, 2, 3


def colour_to_severity(colour: Column | str) -> Column:
    """Map a colour name (case-insensitive) to its severity, or null if unrecognised."""
    return F.try_element_at(
        F.expr(f"map('green', {GREEN}, 'amber', {AMBER}, 'red', {RED})"),
        F.lower(colour),
    )


def severity_to_colour(severity: Column | str) -> Column:
    """Map a severity to 'GREEN', 'AMBER' or 'RED', or null if unrecognised."""
    return F.try_element_at(
        F.expr(f"map({GREEN}, 'GREEN', {AMBER}, 'AMBER', {RED}, 'RED')"), severity
    )


def report_aging_rag(max_age_weekdays: Column, overdue_percent: Column) -> Column:
    """Return the RAG status of a visit report backlog. Assumes some reports are overdue, so it is never green."""
    return F.when((max_age_weekdays > 19) | (overdue_percent >= 25), "RED").when(
        overdue_percent < 25, "AMBER"
    )


def change_order_rag(days_open: Column) -> Column:
    """Return the RAG status of an unsigned change order. A null age defaults to green."""
    return (
        F.when(days_open > 120, "RED").when(days_open >= 60, "AMBER").otherwise("GREEN")
    )


def payment_rag(score: Column) -> Column:
    """Return the RAG band of a payment score, or null between bands. The lowest band is published as 'RAW'."""
    return (
        F.when(score.between(0, 3), "RAW")
        .when(score.between(4, 7), "AMBER")
        .when(score.between(8, 10), "GREEN")
    )


def query_aging_rag(aged_percent: Column) -> Column:
    """Return the RAG status for a percentage of aged data queries."""
    return (
        F.when(aged_percent > 20, "RED")
        .when(aged_percent > 10, "AMBER")
        .when(aged_percent.isNotNull(), "GREEN")
    )


def data_entry_rag(median_days: Column) -> Column:
    """Return the RAG status for a median time to data entry, or null if it is strictly between 29 and 30 days."""
    return (
        F.when(median_days < 8, "GREEN")
        .when(median_days <= 29, "AMBER")
        .when((median_days >= 30) & ~F.isnan(median_days), "RED")
    )
