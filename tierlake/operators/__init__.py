"""DataFrame-to-DataFrame building blocks: joins, unions, dedupe, upserts,
expiry, distributed ordering, connected components and profiles."""
