"""Payment and revenue fact pipelines, and the jobs that publish and refresh the tables."""
