"""Warehouse tables and views defined as DataFrame transformations, with no storage I/O."""
