"""Tables maintained incrementally with Structured Streaming.

Each ``maintain_*`` function starts a query that updates a table in an output directory, and a matching ``read_*``
function reads it. Late data is never dropped, and results do not depend on batch boundaries or arrival order.
"""
