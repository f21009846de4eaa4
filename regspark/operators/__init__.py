"""DataFrame building blocks: cleaning, histories, as-of selection, snapshots."""
