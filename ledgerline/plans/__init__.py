"""Job plans: model wiring, read queries, reports, metrics and batch jobs."""
