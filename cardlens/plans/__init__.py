"""Jobs: each function takes (spark, base_dir, **parameters) and returns one DataFrame
built from the extract tables under ``base_dir``."""
