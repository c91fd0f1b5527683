"""Customer activity status and RFM segment rules. The two define 'At Risk' differently."""

from __future__ import annotations


def activity_status(recency: str) -> str:
    """Assign an activity status based only on days since the last purchase."""
    return f"""CASE
        WHEN {recency} <= 30 THEN 'Active'
        WHEN {recency} <= 90 THEN 'At Risk'
        WHEN {recency} <= 180 THEN 'Lapsing'
        ELSE 'Churned' END"""


def rfm_segment(recency: str, frequency: str, monetary: str) -> str:
    """Assign an RFM segment from days since the last purchase, transaction count and spend."""
    return f"""CASE
        WHEN {recency} <= 30 AND {frequency} >= 10 AND {monetary} >= 1000 THEN 'Champions'
        WHEN {recency} <= 60 AND {frequency} >= 5 AND {monetary} >= 500 THEN 'Loyal Customers'
        WHEN {recency} <= 90 AND {frequency} >= 3 THEN 'Potential Loyalists'
        WHEN {recency} <= 30 THEN 'New Customers'
        WHEN {recency} <= 90 THEN 'Others'
        WHEN {recency} <= 180 THEN 'At Risk'
        ELSE 'Churned' END"""
