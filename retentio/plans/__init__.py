"""Jobs over a location of source tables: each takes (spark, location, ...)."""
