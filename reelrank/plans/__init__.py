"""Jobs of (spark, base_dir): batch jobs in ``jobs``, streaming jobs in ``streams``."""
