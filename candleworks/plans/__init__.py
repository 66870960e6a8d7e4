"""Jobs of ``(spark, data_dir)``: read the landed tables and run one report or load."""
