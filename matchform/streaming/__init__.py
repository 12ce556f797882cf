"""Incremental, restartable versions of the ingest and feature jobs."""
