"""Query plans over the landed tables; each public query takes (spark, data_dir)."""
