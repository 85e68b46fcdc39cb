"""Pipelines (bronze -> silver -> gold) and the reports built on the gold tables.

Each pipeline module has pure DataFrame steps (no storage) and, where the layer is
stored, a ``run_*`` function that writes the layers to a
:class:`ledgerloom.sources.warehouse.Warehouse`.
"""
