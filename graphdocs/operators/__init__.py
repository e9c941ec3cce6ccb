"""Relational steps of the document build and the jobs around it, as DataFrame transforms."""
