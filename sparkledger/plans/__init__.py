"""Jobs over a data folder: each query is a function of (spark, data_folder)."""
