"""The pipeline's jobs: each composes operators over named tables and, where the job stores results,
writes them through a :class:`~driftguard.sources.warehouse.Warehouse`."""
