"""Data sources and storage for price bars: feeds, snapshots and warehouse tables."""
