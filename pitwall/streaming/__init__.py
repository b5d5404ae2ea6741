"""Structured Streaming jobs that apply feed deliveries as they land."""

from pitwall.streaming.deliveries import (
    DELIVERY_NOTICE_SCHEMA,
    STEPS,
    delivery_notices,
    run_delivery_stream,
    start_delivery_stream,
)

__all__ = ["DELIVERY_NOTICE_SCHEMA", "STEPS", "delivery_notices", "run_delivery_stream",
           "start_delivery_stream"]
