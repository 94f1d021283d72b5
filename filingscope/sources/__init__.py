"""Warehouse tables, landed inputs and output sinks."""
