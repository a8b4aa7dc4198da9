"""End-to-end pipelines over the surveillance tables."""
