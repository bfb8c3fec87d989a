"""Jobs that read landed or stored data, apply operators, and store or export the result.

Every job is called as ``job(spark, landing_dir, warehouse_dir=None, *, options...)`` and returns
a DataFrame. See :class:`geoloom.plans.workspace.Workspace` for how the two directories are used.
"""
