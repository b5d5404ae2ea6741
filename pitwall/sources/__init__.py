"""Feed definitions and readers for raw deliveries and landed tables."""

from pitwall.sources.feeds import FEEDS, FEED_ORDER, Feed, feed
from pitwall.sources.readers import (
    delivery_dates,
    latest_delivery,
    read_delivery_files,
    read_landed,
    validate_delivery_date,
)

__all__ = [
    "FEEDS", "FEED_ORDER", "Feed", "feed", "delivery_dates", "latest_delivery",
    "read_delivery_files", "read_landed", "validate_delivery_date",
]
