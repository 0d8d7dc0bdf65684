"""Transformations for video channels: catalogue, daily analytics, backfill and public snapshots."""
