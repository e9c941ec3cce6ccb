"""End-to-end plans: the document build and the jobs that read project tables by name."""
